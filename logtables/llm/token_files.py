"""Token ids as Parquet files: one list of ids per document, in document order, read back in parts.

Ids are dictionary-coded, document numbers delta-coded. Row groups and pages
are small and indexed, so a reader can fetch the counts without the ids, or the
ids of a few documents without the rest.
"""

from __future__ import annotations

import functools
import os
import string
import unicodedata
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtables.llm.bpe import default_tokenizer, id_lists, split_words
from logtables.llm.corpus import corpus_table, run_folder

#: Distinct words whose ids a Python worker keeps.
CACHED_WORDS = 500_000

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
}


class WordIds(dict):
    """The ids that the tokenizers library gives for each word, asked for in batches of new words and kept as raw 32-bit integers.

    No token of this vocabulary spans white space, so a text's ids are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        # Spark already runs a worker per core; the library's own threads would only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        if len(self) > CACHED_WORDS:  # words of the last round stay at hand, so frequent ones are not encoded again
            self.earlier = dict(self)
            self.clear()
        lists = word_lists(texts)
        words = lists.flatten().dictionary_encode()
        # Ids are looked up once for each distinct part, joined for each distinct word and then copied to where the words stand.
        parts, whole = word_parts(words.dictionary)
        parts = parts.dictionary_encode()
        ids = self.part_ids(parts, whole).take(parts.indices)
        ids = pa.ListArray.from_arrays(ids.offsets[::2], ids.values).take(words.indices)
        ends = ids.offsets.to_numpy()[lists.offsets.to_numpy()[1:]]
        bounds = ends + np.arange(1, len(ends) + 1)
        return np.split(np.insert(ids.values.to_numpy(), ends, end_id), bounds)[:-1]

    def part_ids(self, parts: pa.DictionaryArray, whole: np.ndarray) -> pa.ListArray:
        """Ids of each distinct part; ``whole`` tells which parts are words that have no parts themselves."""
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [*map(self.get, names)]
        unknown = [i for i, ids in enumerate(found) if ids is None]
        if unknown:
            self.update((names[i], self.earlier[names[i]]) for i in unknown if names[i] in self.earlier)
            alone = np.ones(len(names), bool)
            alone[parts.indices.to_numpy()[~whole]] = False
            new = [i for i in unknown if names[i] and names[i] not in self]
            self.add_pieces([names[i] for i in new if not alone[i]])
            self.add([names[i] for i in new if alone[i]])
            self[""] = b""
            for i in unknown:
                found[i] = self[names[i]]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32) // 4
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def add_pieces(self, pieces: list[str]) -> None:
        """Encode new words that the vocabulary does not split further, as one text: each ends with a token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, np.int32)
        ends = 4 * (np.flatnonzero(self.is_end[ids]) + 1)
        if len(ends) != len(pieces):
            self.add(pieces)
            return
        raw, bounds = ids.tobytes(), [0, *ends.tolist()]
        self.update((piece, raw[a:b]) for piece, a, b in zip(pieces, bounds, bounds[1:]))

    def add(self, words: list[str]) -> None:
        """Encode new words of any kind in one call; the library says which word each id comes from."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ends = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1))
        ids = array("i", found.ids).tobytes()
        self.update((word, ids[a:b]) for word, a, b in zip(words, ends.tolist(), ends[1:].tolist()))


def word_lists(texts: list[str | None]) -> pa.ListArray:
    """The words of each text (null: none); an empty word may stand at either end."""
    column = pa.array([text or "" for text in texts], pa.string())
    if pc.any(pc.match_substring_regex(column, "[\x1c-\x1f]")).as_py():
        return pa.array([split_words(text or "") for text in texts], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(column)


def word_parts(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Two parts of each word as the vocabulary sees it: a plain word without capitals A-Z, and the punctuation after it.

    So the many forms of a frequent word are encoded once. A word that is not letters and then punctuation
    stays whole, with an empty second part. Also tells for each part whether it belongs to such a word.
    """
    plain = pc.ascii_rtrim(words, characters=string.punctuation)
    ascii_only = pc.string_is_ascii(plain)
    letters = pc.ascii_is_alpha(plain).to_numpy(zero_copy_only=False).copy()
    others = np.flatnonzero(~ascii_only.to_numpy(zero_copy_only=False))
    # A few letters turn into a letter and a mark, which the vocabulary joins to the punctuation after it.
    letters[others] = [w.isalpha() and unicodedata.normalize("NFC", w).lower().isalpha() for w in plain.take(pa.array(others)).to_numpy(zero_copy_only=False)]
    starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    bounds = np.repeat(starts, 2)[:-1]
    bounds[1::2] = np.where(letters, starts[:-1] + pc.binary_length(plain).to_numpy(), starts[1:])
    parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), words.buffers()[2])
    lower = np.repeat(letters & ascii_only.to_numpy(zero_copy_only=False), 2)
    return pc.if_else(pa.array(lower), pc.ascii_lower(parts), parts), np.repeat(~letters, 2)


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokens_with_end(text: str | Column, tokenizer: str, end_id: int) -> Column:
    """Token ids of a text column by the tokenizers library, ``end_id`` after each text (null: only that)."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return id_lists(word_ids(tokenizer).encode(texts.to_pylist(), end_id))

    return ids(text)


def ids_crc32(ids: str | Column) -> Column:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc32(lists: pa.Array) -> pa.Array:
        flat = np.asarray(lists.flatten()).astype("<u4")
        ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        return pa.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc32(ids)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode (doc_id, text) rows and write (shard, doc_id, n_tokens, ids) in ascending doc_id order.

    Rows are dealt by ranges of doc_id, so file after file and row after row the
    ids are in order; ``shard`` numbers the files. A null doc_id comes first.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select("doc_id", tokens_with_end("text", tokenizer, end_id).alias("ids"))
    encoded.select(
        F.spark_partition_id().alias("shard"), "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    ).write.options(**PARQUET_OPTIONS).parquet(path)


def token_starts(files: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each one.

    Counts are summed within a file and then over the files before it, so no task sees more than one file's rows.
    """
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("shard").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    within = files.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return within.join(offsets, "shard").withColumn("start", F.col("offset") + F.col("within")).drop("offset", "within")


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files and report what the files hold.

    Returns doc_id, start (ids before the document), n_tokens (its ids, the end id included) and ids_crc32.
    """
    path = run_folder(spark, "token-files")
    documents = corpus_table(spark, tables_dir, "documents")
    write_token_files(documents, path, tokenizer or default_tokenizer())
    files = spark.read.schema("shard int, doc_id bigint, n_tokens bigint, ids array<int>").parquet(path)
    checked = files.select("shard", "doc_id", "n_tokens", F.col("_metadata.row_index"), ids_crc32("ids").alias("ids_crc32"))
    return token_starts(checked).select("doc_id", "start", "n_tokens", "ids_crc32")
