"""Finding test items inside training texts, edited copies included.

Seeds are three words of a test item in a row, or with one word left out between
them. Wherever a text holds a seed, the passage around it is aligned with each of
the seed's items word by word (Smith-Waterman), so replaced, added and missing
words lower the score instead of hiding the copy, even if every third word differs.
Items of one or two words are found as whole lines. A run that many items share, as questions on one reading
passage do, brings them all up; they are first compared with the passage
together, by the words in common. Items are searched for in blocks of a fixed
size, each one small enough to be sent to every task.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table, small_batches, written

#: Test items searched for in one pass.
BLOCK_ITEMS = 20_000
#: More passages of one text than this are sifted together before any is aligned.
FEW_PASSAGES = 16
#: Passages sifted together begin and end at multiples of so many words.
SPAN = 64
#: Seeds looked up at a time.
HITS = 1 << 20
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, 1, 1
#: Code of every word that no test item holds; odd like all codes of words, and no likely hash.
OTHER = 1
#: Distinct words whose codes a Python worker keeps.
CACHED_WORDS = 150_000
#: Places of a seed's three words. All seeds share one hash, so a word may be left out in the item, the text or both.
SEED_PLACES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
LEAKS = "array<struct<item_id:bigint,start_word:int,score:double>>"


def split_lower(text: str | None) -> list[bytes]:
    """Words of a text in lower case."""
    return (text or "").lower().encode().split()


def bare(word: bytes) -> bytes:
    """A word without the punctuation around it."""
    if word.isalnum():
        return word
    text = word.decode()
    a, b = 0, len(text)
    while a < b and not text[a].isalnum():
        a += 1
    while b > a and not text[b - 1].isalnum():
        b -= 1
    return text[a:b].encode()


class ItemWords(dict):
    """Codes of words as texts have them: a hash if a test item holds the word, 0 for punctuation alone, else ``OTHER``.

    Most distinct words of a corpus are in no item, so these are told apart by one look-up and never hashed.
    """

    def __init__(self, items: list[str]) -> None:
        super().__init__()
        held = {bare(word) for text in items for word in split_lower(text)}
        self.codes = {word: xxhash.xxh64_intdigest(word) | 1 for word in held} | {b"": 0}

    def __missing__(self, word: bytes) -> int:
        self[word] = code = self.codes.get(bare(word), OTHER)
        return code

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        words = split_lower(text)
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return codes[codes != 0]


def seeds_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each seed of a text and the number of its first word."""
    seeds, first = [], []
    for places in SEED_PLACES:
        count = max(0, len(codes) - places[-1])
        a, b, c = (codes[i : i + count] for i in places)
        seeds.append((a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c)
        first.append(np.arange(count))
    return np.concatenate(seeds), np.concatenate(first)


def held_by(passage: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which of the words a passage, of one word at least, holds."""
    ordered = np.sort(passage)
    return ordered[np.minimum(np.searchsorted(ordered, words), len(ordered) - 1)] == words


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of an item's words in a passage: 1 for a whole exact copy, 0 for nothing in common."""
    slope = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        reached = np.maximum(row - GAP, 0)
        reached[1:] = np.maximum(reached[1:], row[:-1] + np.where(passage == word, MATCH, -MISMATCH))
        row = np.maximum.accumulate(reached + slope) - slope
        best = max(best, row.max())
    return float(best / (MATCH * len(item)))


class ItemIndex:
    """One block of test items with their seeds; items of one or two words have none and are looked up by line."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.codes = ItemWords([text for _, text in items if text]).of
        self.ids = [i for i, _ in items]
        self.items = [self.codes(text) for _, text in items]
        self.lengths = np.array([len(i) for i in self.items], np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.vocabulary, self.flat = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.items]), return_inverse=True)
        self.marked = np.zeros(len(self.vocabulary), bool)
        runs = [seeds_of(codes) for codes in self.items]
        seeds = np.concatenate([np.zeros(0, np.uint64), *(run for run, _ in runs)])
        owners = np.repeat(np.arange(len(runs)), [len(run) for run, _ in runs])
        offsets = np.concatenate([np.zeros(0, np.int64), *(first for _, first in runs)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.offsets = seeds[order], owners[order], offsets[order]
        self.sieve = np.zeros(1 << 22, bool)
        self.sieve[self.seeds >> np.uint64(42)] = True
        self.lines: dict[bytes, list[int]] = {}
        for owner in np.flatnonzero((self.lengths == 1) | (self.lengths == 2)).tolist():
            self.lines.setdefault(self.items[owner].tobytes(), []).append(owner)

    def whole_lines(self, text: str) -> dict[int, tuple[float, int]]:
        """Items of one or two words that are a line of the text, with the score of an exact copy and their first place."""
        found: dict[int, tuple[float, int]] = {}
        at = 0
        for line in text.split("\n") if self.lines else []:
            codes = self.codes(line)
            for owner in self.lines.get(codes.tobytes(), []):
                found.setdefault(owner, (1.0, at))
            at += len(codes)
        return found

    def copies(self, seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that share a seed with a text, and where their copies would start; distinct and in order."""
        at = np.flatnonzero(self.sieve[seeds >> np.uint64(42)])
        first, last = np.searchsorted(self.seeds, seeds[at]), np.searchsorted(self.seeds, seeds[at], "right")
        found = last > first
        at, first, times = places[at[found]], first[found], (last - first)[found]
        parts = []
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(times) // HITS)) + 1):
            count = times[part]
            posting = np.repeat(first[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
            starts = np.repeat(at[part], count) - self.offsets[posting]
            parts.append(np.unique((self.owners[posting] << 32) + starts + (1 << 31)))
        hits = np.unique(np.concatenate(parts))
        return hits >> 32, (hits & 0xFFFFFFFF) - (1 << 31)

    def likely(self, codes: np.ndarray, owners: np.ndarray, begin: np.ndarray, end: np.ndarray, min_score: float) -> np.ndarray:
        """Which passages have enough of their item's words for an alignment to reach the score; some that have not may pass."""
        rows = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        rows = np.where(self.vocabulary[rows] == codes, rows, -1)
        spans, of = np.unique((begin // SPAN << 32) + end // SPAN + 1, return_inverse=True)
        order, enough = np.argsort(of, kind="stable"), np.zeros(len(owners), bool)
        for span, members in zip(spans.tolist(), np.split(order, np.cumsum(np.bincount(of))[:-1])):
            near = rows[(span >> 32) * SPAN : (span & 0xFFFFFFFF) * SPAN]
            near = near[near >= 0]
            self.marked[near] = True
            lengths = self.lengths[owners[members]]
            ends = np.cumsum(lengths)
            words = np.repeat(self.firsts[owners[members]] - ends + lengths, lengths) + np.arange(ends[-1])
            shared = np.add.reduceat(self.marked[self.flat[words]], ends - lengths, dtype=np.int64)
            enough[members] = shared >= min_score * lengths
            self.marked[near] = False
        return enough

    def leaks(self, text: str | None, min_score: float) -> list[dict]:
        """Items found in a whole text, each with its best passage."""
        best = self.whole_lines(text or "")
        codes = self.codes(text)
        owners, starts = self.copies(*seeds_of(codes))
        if len(owners):
            self.align(codes, owners, starts, min_score, best)
        return [{"item_id": self.ids[o], "start_word": at, "score": score} for o, (score, at) in sorted(best.items())]

    def align(self, codes: np.ndarray, owners: np.ndarray, starts: np.ndarray, min_score: float, best: dict[int, tuple[float, int]]) -> None:
        """Note the best passage of each item whose alignment reaches the score."""
        lengths = self.lengths[owners]
        # Hits of one item whose copies would start close together belong to one passage.
        breaks = np.flatnonzero((np.diff(owners) != 0) | (np.diff(starts) > lengths[1:] // 2)) + 1
        first, last = np.append(0, breaks), np.append(breaks, len(owners)) - 1
        owners, lengths, starts, ends = owners[first], lengths[first], starts[first], starts[last] + lengths[first]
        begin, end = np.maximum(0, starts - lengths // 2), ends + lengths // 2
        passages = np.arange(len(owners))
        if len(passages) > FEW_PASSAGES:
            passages = np.flatnonzero(self.likely(codes, owners, begin, end, min_score))
        for at in passages.tolist():
            owner = int(owners[at])
            item, passage = self.items[owner], codes[begin[at] : end[at]]
            if best.get(owner, (0.0, 0))[0] == 1:
                continue
            if held_by(passage, item).mean() < min_score:
                continue  # too few words in common for any alignment to reach the score
            score = alignment(item, passage)
            if score >= min_score and score > best.get(owner, (0.0, 0))[0]:
                best[owner] = score, max(0, int(starts[at]))


@functools.lru_cache(maxsize=1)
def item_index(items: Broadcast) -> ItemIndex:
    return ItemIndex(items.value)


def find_leaks(text: str | Column, items: Broadcast, min_score: float = MIN_SCORE) -> Column:
    """Test items of one block that a whole text holds (null and empty texts: none)."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([item_index(items).leaks(t, min_score) for t in texts.to_pylist()], kind)

    return leaks(text)


def item_blocks(benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> list[Broadcast]:
    """The distinct test texts (item_id, text) in blocks of about ``block_items``, ready for the tasks.

    Items with equal texts are reported under their least item_id.
    """
    spark = benchmark.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    blocks = -(-items.count() // block_items)
    block = F.pmod(F.xxhash64("text"), F.lit(max(1, blocks)))
    return [
        spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in items.where(block == i).orderBy("item_id", "text").collect()])
        for i in range(blocks)
    ]


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents that hold no test item, with their columns as they are."""
    small_batches(documents.sparkSession)
    blocks = item_blocks(benchmark)
    for i, items in enumerate(blocks):
        documents = documents.where(F.size(find_leaks(documents["text"], items, min_score)) == 0)
        if i + 1 < len(blocks):
            documents = written(documents, "clean-documents")
    return documents


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (document, test item) pair in which the document holds the item or an edited copy of it.

    Returns doc_id, item_id, start_word (about where, counted in words) and score (1: an exact copy of the whole item).
    Items with equal texts are searched for once and all reported; items without a word are never found.
    """
    documents = corpus_table(spark, tables_dir, "documents")
    items = corpus_table(spark, tables_dir, "benchmark").select("item_id", "text", F.xxhash64("text").alias("key"))
    found = documents.where(F.lit(False)).select("doc_id", F.explode(F.array().cast(LEAKS)).alias("leak"))
    for block in item_blocks(items.select(F.col("key").alias("item_id"), "text")):
        found = found.unionAll(documents.select("doc_id", F.explode(find_leaks("text", block)).alias("leak")))
    named = items.where(F.col("text").isNotNull()).select("key", "item_id").distinct()
    return found.join(named, F.col("leak.item_id") == F.col("key")).select("doc_id", "item_id", "leak.start_word", "leak.score")
