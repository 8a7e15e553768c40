"""Phrases of a language: runs of words that stand together far more often than by chance.

Counting uses stripes. Each word keys one associative counter of what follows it,
from nothing up to the longest phrase, so a stripe holds the word's own total, all
its extensions and the counts of longer phrases at once. Tasks build stripes over
many texts, Spark merges them entry by entry, and one table of counts then answers
how often a phrase, its parts and the longer phrases around it occur.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table, written
from logtables.operators.ranking import top_n_per_group

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
SUBSUMED_PERCENT = 50
TOP = 2000
#: Words that a task counts before it hands on its stripes.
CHUNK_WORDS = 1_000_000
#: The stripe of one word is dealt over so many buckets, by the word that follows.
PARTS = 16
#: A-Z in lower case, tabs as blanks, and each sign that ends a piece of text as a line feed.
FOLD = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t.,;:!?\x0b\x0c\r", string.ascii_lowercase.encode() + b" " + b"\n" * 9
)


class Vocabulary(dict):
    """Numbers of words in order of first use; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, text: bytes) -> np.ndarray:
        parts = text.translate(FOLD).replace(b"\n", b" \n ").split(b" ")
        return np.fromiter(map(self.__getitem__, filter(None, [*parts, b"\n"])), np.int64)


def counted(words: np.ndarray, spelled: pa.Array, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """(first word, second word or 0, all words after the first, occurrences) of all distinct phrases, one length after the other."""
    words = np.concatenate([words, np.zeros(max_words, np.int64)])
    at = np.flatnonzero(words)
    first, phrase, counts = np.unique(words[at], return_inverse=True, return_counts=True)
    second, rest = np.zeros_like(first), pa.array([b""] * len(first), pa.binary())
    yield first, second, rest, counts
    for length in range(2, max_words + 1):
        following = words[at + length - 1]
        goes_on = following > 0
        at, keys = at[goes_on], phrase[goes_on] * len(spelled) + following[goes_on]
        numbers, phrase, counts = np.unique(keys, return_inverse=True, return_counts=True)
        shorter, last = np.divmod(numbers, len(spelled))
        ends = spelled.take(pa.array(last))
        rest = ends if length == 2 else pc.binary_join_element_wise(rest.take(pa.array(shorter)), ends, b" ")
        first, second = first[shorter], last if length == 2 else second[shorter]
        yield first, second, rest, counts


def in_groups(keys: np.ndarray, texts: pa.Array, separator: bytes) -> tuple[np.ndarray, pa.Array]:
    """The start of each stretch of equal keys, and its texts joined."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return starts, pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(keys)), pa.int32()), texts), separator)


def stripes(texts: dict[str, list[np.ndarray]], spelled: pa.Array, max_words: int, buckets: int) -> pa.RecordBatch:
    """The stripes of texts by language, as text: a row per bucket.

    A line has the number of a language, a word, and then the count and the words of all that follows it,
    with tabs between them. The line without a word counts all words. A frequent word has a line in several
    buckets, by the word after it.
    """
    every, phrases = [], [pa.array([], pa.binary())]
    for lang, numbers in enumerate(texts.values()):
        words = np.concatenate(numbers)
        every.append(np.array([[lang], [0], [0], [np.count_nonzero(words)]]))
        phrases.append(pa.array([b""], pa.binary()))
        for first, second, rest, counts in counted(words, spelled, max_words):
            every.append(np.stack([np.full_like(first, lang), first, second, counts]))
            phrases.append(rest)
    langs, first, second, counts = np.concatenate([np.empty((4, 0), np.int64), *every], axis=1)
    hashes = np.fromiter((zlib.crc32(word.as_buffer()) for word in spelled), np.int64, len(spelled))
    keys = ((hashes[first] + hashes[second] % PARTS) % buckets * len(texts) + langs) * len(spelled) + first
    order = np.argsort(keys, kind="stable")
    entries = pc.binary_join_element_wise(decimal(counts[order]), pa.concat_arrays(phrases).take(pa.array(order)), b" ")
    starts, followers = in_groups(keys[order], entries, b"\t")
    bucket, line = np.divmod(keys[order][starts], len(spelled) * max(len(texts), 1))
    lang, first = np.divmod(line, len(spelled))
    lines = pc.binary_join_element_wise(decimal(lang), spelled.take(pa.array(first)), followers, b"\t")
    starts, joined = in_groups(bucket, lines, b"\n")
    columns = [pa.array(bucket[starts], pa.int32()), pa.array([list(texts)] * len(starts), pa.list_(pa.string())), joined.cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "langs", "stripes"])


def decimal(numbers: np.ndarray) -> pa.Array:
    return pa.array(numbers).cast(pa.string()).cast(pa.binary())


def stripe_counter(max_words: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (lang, text as bytes): stripes of every CHUNK_WORDS words, or of one longer text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, texts, held = Vocabulary(), defaultdict(list), 0

        def hand_on() -> pa.RecordBatch:
            return stripes(texts, pa.array([b"", *list(vocabulary)[1:]], pa.binary()), max_words, buckets)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers = vocabulary.numbers(text.as_py())
                texts[lang].append(numbers)
                held += len(numbers)
                if held >= CHUNK_WORDS:
                    yield hand_on()
                    vocabulary, texts, held = Vocabulary(), defaultdict(list), 0
        yield hand_on()

    return count


def merged_stripes(stripes: DataFrame, buckets: int) -> DataFrame:
    """(lang, first, rest, n): equal entries of all stripes added up, after one shuffle of whole buckets."""
    lines = stripes.repartitionById(buckets, F.col("bucket")).select("bucket", "langs", F.explode(F.split("stripes", "\n")).alias("line"))
    start = F.substring_index("line", "\t", 2)
    followers = F.split(F.substr("line", F.length(start) + 2), "\t")
    lang = F.get("langs", F.substring_index(start, "\t", 1).cast("int"))
    entries = lines.select("bucket", lang.alias("lang"), F.substring_index(start, "\t", -1).alias("first"), F.explode(followers).alias("entry"))
    count = F.substring_index("entry", " ", 1)
    counted = entries.select("bucket", "lang", "first", F.substr("entry", F.length(count) + 2).alias("rest"), count.cast("long").alias("n"))
    return counted.groupBy("bucket", "lang", "first", "rest").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n_words, n) of phrases that occur at least ``min_count`` times, single words included.

    The row with an empty phrase (n_words 0) has the number of all words of the language.
    """
    texts = documents.where("text IS NOT NULL").select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    # Most phrases are rare, so the merged stripes are large: small buckets keep them in memory.
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes = texts.mapInArrow(stripe_counter(max_words, buckets), "bucket int, langs array<string>, stripes string")
    merged = merged_stripes(stripes, buckets)
    phrase = F.concat_ws(" ", "first", F.nullif("rest", F.lit("")))
    n_words = F.when(F.col("first") == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return merged.where((F.col("n") >= min_count) | (F.col("first") == "")).select("lang", phrase.alias("phrase"), n_words.alias("n_words"), "n")


def joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, phrase, cut): for each candidate the cut with the lowest score, as score, k, l and r.

    The score of a cut is floor(1000000 a² / (l r)), computed in decimals of 38 digits.
    """
    cuts = candidates.select("lang", "phrase", "a", F.split("phrase", " ").alias("words"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", joined(F.col("words"), F.lit(1), F.col("k")).alias("left"), joined(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn(
        "score", F.expr("1000000 * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) DIV (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    )
    return scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def longest_hold(candidates: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the count of the most frequent longer candidate that holds a phrase of two words or more."""
    size, words = F.col("n_words"), F.split("phrase", " ")
    longer = candidates.where(size > 2).select("lang", "a", "n_words", words.alias("words"), F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    held = longer.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    inner = joined(F.col("words"), F.col("start"), F.col("length"))
    return held.groupBy("lang", inner.alias("phrase")).agg(F.max("a").alias("longer"))


def mine_phrases(
    documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, subsumed_percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """Phrases of two to ``max_words`` words with their counts: lang, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and ``n`` all words of
    the language. Texts are cut into pieces at punctuation and line ends, and no phrase spans two
    pieces. A null lang is ``und``; null texts, empty texts and empty tables have no phrase.
    """
    counts = written(phrase_counts(documents, max_words, min_count), "phrase-counts")
    candidates = counts.where("n_words > 1").withColumnRenamed("n", "a")
    own = candidates.join(longest_hold(candidates), ["lang", "phrase"], "left")
    own = own.where(F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("a")))
    totals = counts.where("n_words = 0").select("lang", "n")
    found = own.join(weakest_cuts(candidates, counts), ["lang", "phrase"]).join(totals, "lang")
    return found.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(spark: SparkSession, tables_dir: str, top: int = TOP) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    phrases = mine_phrases(corpus_table(spark, tables_dir, "documents")).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that the last ranking of a language never sees more than PARTS times ``top`` rows.
    best = top_n_per_group(top_n_per_group(phrases, ["lang", "part"], order, top).drop("rank"), ["lang"], order, top)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
