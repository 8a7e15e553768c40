"""Language identification by averaged hashed subword embeddings under a linear softmax.

A text's vector is the mean of the embeddings of its words' subwords, hashed
into a fixed number of buckets. Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled texts; a
temperature fitted on texts kept aside turns scores into probabilities, and
texts below the confidence that nearly all right answers reach are rejected.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import WordTable, corpus_table, fold, small_batches
from logtables.operators.ranking import top_n_per_group

BUCKETS = 1 << 16
WIDTH = 16
#: The training sample: whole texts for each language.
TEXTS_PER_LANGUAGE = 600
#: Texts are first ranked within so many parts of a language, which bounds what its last ranking sees.
PARTS = 16
LETTER = regex.compile(r"\p{L}")


def subwords(word: bytes) -> list[int]:
    """Buckets of a word with its borders and of its runs of three and four bytes."""
    text = b"<" + word.lower() + b">"
    grams = [text, *(text[i : i + 3] for i in range(len(text) - 2)), *(text[i : i + 4] for i in range(len(text) - 3))]
    return [zlib.crc32(g) % BUCKETS for g in grams]


@dataclass
class LanguageModel:
    """Scores of each bucket for each language, already scaled by the fitted temperature."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    min_score: float


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def training_sample(documents: DataFrame) -> DataFrame:
    """(lang, pick, text) of up to TEXTS_PER_LANGUAGE different texts of each language, chosen by a hash of their text."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    picks = labelled.select("lang", F.xxhash64("text").alias("pick")).distinct().withColumn("part", F.pmod("pick", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        picks = top_n_per_group(picks, group, [F.asc("pick")], TEXTS_PER_LANGUAGE).drop("rank")
    chosen = labelled.select("lang", "text", F.xxhash64("text").alias("pick")).join(
        F.broadcast(picks.select("lang", "pick")), ["lang", "pick"]
    )
    return chosen.groupBy("lang", "pick").agg(F.first("text").alias("text"))


def bucket_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's subwords, and the share of its subwords that fall into each."""
    words = Counter(text.encode().split())
    buckets = [subwords(word) for word in words]
    times = np.repeat([*words.values()], [len(b) for b in buckets])
    counts = np.bincount(np.fromiter(chain.from_iterable(buckets), np.int64), times)
    distinct = np.flatnonzero(counts)
    return distinct, counts[distinct] / counts.sum()


def train(documents: DataFrame, epochs: int = 5, rate: float = 0.5) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of documents; every fifth sampled text calibrates.

    Without any labelled text the model knows no language and rejects every text.
    """
    rows = sorted(training_sample(documents).toArrow().to_pylist(), key=lambda r: (r["pick"], r["lang"]))
    rows = [r for r in rows if LETTER.search(r["text"])]
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    texts, shares = zip(*(bucket_shares(r["text"]) for r in rows))
    targets = np.eye(len(languages))[[languages.index(r["lang"]) for r in rows]]
    random = np.random.default_rng(7)
    embedding = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    weights, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    learn = [i for i in range(len(rows)) if i % 5 or len(rows) < 5]
    steps = epochs * len(learn)
    for step in range(steps):
        if step % len(learn) == 0:
            random.shuffle(learn)
        i = learn[step % len(learn)]
        mean = shares[i] @ embedding[texts[i]]
        wrong = (softmax(mean @ weights + bias) - targets[i]) * rate * (1 - step / steps)
        embedding[texts[i]] -= np.outer(shares[i], 20 * (weights @ wrong))
        weights -= np.outer(mean, wrong)
        bias -= wrong * 0.05
    scores = embedding @ weights
    aside = [i for i in range(len(rows)) if i % 5 == 0]
    raw = np.array([shares[i] @ scores[texts[i]] + bias for i in aside])
    truth = targets[aside].astype(bool)
    scale = min(np.geomspace(0.2, 5, 30), key=lambda s: -np.log(softmax(raw * s)[truth] + 1e-12).sum())
    sure = softmax(raw * scale)
    right = sure[truth][sure.argmax(1) == truth.argmax(1)]
    # The confidence that 99.9% of the right answers reach, but never a demand for more than an even chance.
    min_score = float(min(0.5, np.quantile(right, 0.001))) if len(right) else 0.5
    return LanguageModel(languages, scores * scale, bias * scale, min_score)


class Identifier:
    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.words = WordTable(self.word_scores, len(model.languages) + 1, np.float32)

    def word_scores(self, word: bytes) -> np.ndarray:
        buckets = subwords(word)
        return np.append(self.model.scores[buckets].sum(0), len(buckets))

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.model.languages or not LETTER.search(text):
            return "und", 0.0, True
        rows = self.words.rows(text.encode().split())
        sums = self.words.values[rows].sum(0, dtype=np.float64)
        chances = softmax(sums[:-1] / sums[-1] + self.model.bias)
        best = int(chances.argmax())
        return self.model.languages[best], float(chances[best]), bool(chances[best] < self.model.min_score)


@functools.lru_cache(maxsize=1)
def identifier(model: Broadcast) -> Identifier:
    return Identifier(model.value)


def identify(text: str | Column, model: Broadcast) -> Column:
    """Language of a whole text: struct of lang, score and rejected.

    Texts without a letter (null and empty ones too) get ``und`` with score 0 and are rejected.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def guess(texts: pa.Array) -> pa.Array:
        lang, score, rejected = zip(*map(identifier(model).identify, texts.to_pylist())) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    return guess(text)


def keep_identified(documents: DataFrame) -> DataFrame:
    """Documents whose language can be told, with their columns as they are; the others are left out."""
    spark = documents.sparkSession
    small_batches(spark)
    model = spark.sparkContext.broadcast(train(documents))
    return documents.where(~identify(documents["text"], model)["rejected"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning only from those outside the held-out third.

    Returns doc_id, held_out, lang_pred (``und`` for texts without a letter), score and rejected.
    """
    documents = corpus_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = spark.sparkContext.broadcast(train(documents.where(~F.col("held_out"))))
    return documents.select("doc_id", "held_out", identify("text", model).alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.rejected"
    )
