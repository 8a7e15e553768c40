"""Quality rules: a few exact counts, then a classifier of hashed word and character n-grams.

Logistic regression over hashed words, word pairs and runs of characters,
trained on labelled texts and calibrated on some kept aside, gives each text a
probability of good quality. A text is kept if it passes the base rules and
reaches a fixed probability.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import WordTable, corpus_table

BUCKETS = 1 << 18
#: The most labelled texts that a classifier learns from, each of them whole.
LABELLED_TEXTS = 3000
MIN_CHANCE = 0.5
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
#: Bytes that start no character of a word: white space and the later bytes of UTF-8 characters.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

STATS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, chance double"


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its runs of three bytes, borders included."""
    text = b"<" + word + b">"
    return [zlib.crc32(g) % BUCKETS for g in (text, *(text[i : i + 3] for i in range(len(text) - 2)))]


def word_hash(word: bytes) -> int:
    return zlib.crc32(word)


def pair_features(hashes: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words."""
    left, right = hashes[:-1].astype(np.uint64), hashes[1:].astype(np.uint64)
    return ((left * np.uint64(0x9E3779B1) + right * np.uint64(0x85EBCA77)) >> np.uint64(13)) % np.uint64(BUCKETS)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text's words and neighbouring words, and how many of its features fall into each."""
    words = text.encode().split()
    times = Counter(words)
    singles = np.array([(b, n) for w, n in times.items() for b in word_features(w)], np.int64).reshape(-1, 2)
    numbers = {w: word_hash(w) for w in times}
    pairs = pair_features(np.array([numbers[w] for w in words], np.int64)).astype(np.int64)
    buckets, at = np.unique(np.concatenate([singles[:, 0], pairs]), return_inverse=True)
    return buckets, np.bincount(at, np.concatenate([singles[:, 1], np.ones(len(pairs))]), len(buckets)).astype(np.int64)


@dataclass
class QualityModel:
    """Weights of the buckets and the offset, on the calibrated scale."""

    weights: np.ndarray
    bias: float


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, good, buckets, times) of up to LABELLED_TEXTS documents with a quality label, chosen by a hash of doc_id."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("quality").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    @F.arrow_udf("buckets array<int>, times array<bigint>")
    def features(column: pa.Array) -> pa.Array:
        rows = [dict(zip(("buckets", "times"), text_features(t))) for t in column.to_pylist()]
        return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))]))

    return texts.select("doc_id", F.col("good").cast("double").alias("good"), features("text").alias("f")).select("doc_id", "good", "f.*")


def train(documents: DataFrame, labels: DataFrame, epochs: int = 8, rate: float = 1500.0) -> QualityModel:
    """Learn from ``text`` and ``quality``; every fifth sampled text calibrates.

    Without labels of both kinds every text gets an even chance.
    """
    rows = training_sample(documents, labels).toArrow().sort_by("doc_id")
    good = rows["good"].to_numpy()
    if len(set(good)) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    # Each text's distinct buckets, and the share of its features that fall into each.
    texts = [np.asarray(b.values) for b in rows["buckets"]]
    shares = [np.asarray(t.values) / max(1, np.asarray(t.values).sum()) for t in rows["times"]]
    random = np.random.default_rng(7)
    weights, bias = np.zeros(BUCKETS), 0.0
    learn = [i for i in range(len(rows)) if i % 5]
    steps = epochs * len(learn)
    for step in range(steps):
        if step % len(learn) == 0:
            random.shuffle(learn)
        i = learn[step % len(learn)]
        wrong = (logistic(shares[i] @ weights[texts[i]] + bias) - good[i]) * (1 - step / steps)
        weights[texts[i]] -= rate * wrong * shares[i]
        bias -= 0.05 * wrong
    aside = [i for i in range(len(rows)) if i % 5 == 0]
    raw = np.array([shares[i] @ weights[texts[i]] + bias for i in aside])
    scale, shift = platt(raw, good[aside])
    return QualityModel(weights * scale, bias * scale + shift)


def platt(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make the scores of texts kept aside probabilities, by Newton's method."""
    x, at = np.stack([raw / (raw.std() + 1e-9), np.ones_like(raw)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(x @ at)
        slope = x.T @ (good - p) - 1e-2 * at
        at = at + np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), slope)
    return (float(at[0] / (raw.std() + 1e-9)), float(at[1])) if at[0] > 0 else (1.0, 0.0)


def repeated_words(rows: np.ndarray) -> int:
    """Words inside three-word windows that the text holds twice or more, the first ones included."""
    if len(rows) < 4:
        return 0
    _, ids = np.unique(rows, return_inverse=True)
    _, pairs = np.unique(ids[:-1] * np.int64(len(ids)) + ids[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * np.int64(len(ids)) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift : len(twice) + shift] |= twice
    return int(covered.sum())


class Judge:
    def __init__(self, model: QualityModel) -> None:
        self.model = model
        self.weights = model.weights.tolist()
        self.words = WordTable(self.word_numbers, 3)

    def word_numbers(self, word: bytes) -> tuple[float, float, float]:
        buckets = word_features(word)
        return sum(map(self.weights.__getitem__, buckets)), len(buckets), word_hash(word)

    def judge(self, text: str | None) -> tuple[int, int, int, int, int, float]:
        raw = (text or "").encode()
        words = raw.split()
        if not words:
            return 0, 0, 0, 0, 0, float(logistic(self.model.bias))
        rows = self.words.rows(words)
        sums, counts, hashes = self.words.values[rows].T
        pairs = pair_features(hashes.astype(np.int64))
        mean = (sums.sum() + self.model.weights[pairs].sum()) / (counts.sum() + len(pairs))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        return (
            len(words),
            len(raw.translate(None, NOT_COUNTED)),
            len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(rows),
            float(logistic(mean + self.model.bias)),
        )


@functools.lru_cache(maxsize=1)
def judge(model: Broadcast) -> Judge:
    return Judge(model.value)


def text_quality(text: str | Column, model: Broadcast) -> Column:
    """Counts of a whole text and its calibrated chance of good quality, as a struct (null: no words)."""

    @F.arrow_udf(STATS)
    def stats(texts: pa.Array) -> pa.Array:
        rows = [judge(model).judge(t) for t in texts.to_pylist()]
        names = [field.split()[0] for field in STATS.split(", ")]
        columns = zip(*rows) if rows else [()] * len(names)
        types = [pa.int64()] * 5 + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return stats(text)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the base rules and the classifier.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them in repeated windows), kept
    and chance (the classifier's calibrated probability).
    """
    documents = corpus_table(spark, tables_dir, "documents")
    model = spark.sparkContext.broadcast(train(documents, corpus_table(spark, tables_dir, "labels")))
    stats = documents.select("doc_id", text_quality("text", model).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("chance") >= MIN_CHANCE)).alias("kept"), "chance",
    )
