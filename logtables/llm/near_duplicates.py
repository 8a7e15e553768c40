"""Near duplicates by SimHash: fingerprints that differ in few bits link their documents.

A fingerprint is eight bytes in fixed positions. Two fingerprints that differ in
at most two bits share at least six of the eight positional bytes, so an
inverted index keyed by six positional bytes at a time brings together exactly
the pairs that reach this count. Within one list only two bytes can vary, so a
list holds at most 65,536 distinct fingerprints however large a group of copies
is; there the bits are compared, and each member is linked to one fingerprint of
its cluster instead of to every other member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table, small_batches, written
from logtables.operators.graph import bipartite_components

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 15


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a whole text: each bit is set if over half of the shingles' hashes set it.

    A-Z are lower-cased; shingles are runs of ``words`` words, repeats included, or
    all words of a shorter text. A text without words has fingerprint zero.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(min(words, len(parts)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        rows = hashes[start : start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, words) for t in texts.to_pylist()], pa.int64())

    return hashed(text)


def linked(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints, the position of the first member that each can reach over links of ``max_bits`` bits."""
    label = np.arange(len(members))
    while True:
        new = label.copy()
        for start in range(0, len(members), 512):
            block = slice(start, start + 512)
            near = np.bitwise_count(members[block, None] ^ members[None, :]) <= max_bits
            new[block] = np.where(near, label[None, :], len(members)).min(1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Link distinct fingerprints (column ``fp``) that differ in at most ``max_bits`` bits.

    Returns (fp, hub): fingerprints with one hub are linked, directly or through others of the same list.
    """
    shared = 8 - max_bits  # positional bytes that a linked pair has in common at least
    masks = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posting = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)]))
    postings = fingerprints.select("fp", posting.alias("key"))
    lists = postings.groupBy("key").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps, hubs = [], []
            for row in batch.column(0):
                members = np.sort(np.asarray(row.values))
                first = linked(members, max_bits)
                joined = np.bincount(first, minlength=len(members))[first] > 1
                fps.append(members[joined])
                hubs.append(members[first[joined]])
            if fps:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(fps)), pa.array(np.concatenate(hubs))], ["fp", "hub"])

    return lists.select("members").mapInArrow(verify, "fp bigint, hub bigint").distinct()


def grouped_prints(documents: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprints of all rows, the component of each distinct fingerprint, and the first row of each component.

    Returns (doc_id, text_hash, fp), (fp, component) and (component, first), where
    ``first`` has the least doc_id, or none if no row of the component has one.
    """
    small_batches(documents.sparkSession)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text", words).alias("fp"))
    prints = written(rows, "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = prints.groupBy("fp").agg(F.min(row).alias("first"))
    components = bipartite_components(near_links(distinct.select("fp"), max_bits), "fp", "hub")
    known = distinct.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    return prints, known.select("fp", "component"), known.groupBy("component").agg(F.min("first").alias("first"))


def duplicate_components(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) of each document; component_id is the least doc_id reachable over links.

    Exact copies share a fingerprint and are carried as one. Null and empty texts
    have fingerprint zero and link like any other. Null doc_ids join their
    component without naming it.
    """
    prints, known, firsts = grouped_prints(documents, words, max_bits)
    named = known.join(firsts, "component").select("fp", F.col("first.doc_id").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_first_of_each(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate component, the one with the least doc_id; all its columns stay.

    Rows are told apart by doc_id and text together, so different texts stay even if they repeat a doc_id or have none.
    """
    _, _, components = grouped_prints(documents, words, max_bits)
    firsts = components.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    same = documents["doc_id"].eqNullSafe(firsts["first_id"]) & (F.xxhash64(documents["text"]) == firsts["first_hash"])
    return documents.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group near duplicates.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the least doc_id of the group).
    """
    found = duplicate_components(corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
