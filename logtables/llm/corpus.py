"""Shared pieces of the corpus jobs: reading tables, batch size, splits and per-word caches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.session import prepare, shared_dir
from logtables.sources.tables import read_table

#: Rows handed to Python at a time, so that a batch of long texts stays small.
BATCH_ROWS = 256


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table, with the session set for text work in small Arrow batches."""
    small_batches(spark)
    return read_table(spark, tables_dir, name)


def small_batches(spark: SparkSession) -> None:
    """Set the session for text work: Arrow batches of few rows."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, below the cluster's shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back, which ends its lineage."""
    path = run_folder(df.sparkSession, name)
    # Writers hold a row group in memory; small ones leave room for the Python workers beside them.
    df.write.option("parquet.block.size", str(16 << 20)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str | Column, folds: int) -> Column:
    """A stable fold number of a row: the CRC-32 of its key as text, modulo ``folds`` (null key: empty text)."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


class WordTable(dict):
    """Numbers computed once for each distinct word, kept as rows of one matrix.

    ``rows`` turns a text's words into row numbers of ``values``. When more than
    ``limit`` words are held a new round starts between two texts; the words of
    the last round stay at hand, so frequent words are not computed again.
    Memory is bounded by the limit and the longest text.
    """

    def __init__(self, compute: Callable[[bytes], Any], width: int, dtype: type = np.float64, limit: int = 150_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit
        self.values = np.zeros((4096, width), dtype)
        self.earlier: dict[bytes, int] = {}
        self.earlier_values = self.values

    def __missing__(self, word: bytes) -> int:
        row = len(self)
        if row == len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        known = self.earlier.get(word)
        self.values[row] = self.compute(word) if known is None else self.earlier_values[known]
        self[word] = row
        return row

    def rows(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.earlier, self.earlier_values = dict(self), self.values
            self.values = np.zeros((4096, self.values.shape[1]), self.values.dtype)
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))
