"""Batch reads of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtables.functions.folders import NULL_FOLDER
from logtables.sinks.fs import first_name


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; the schema comes from the files."""
    return spark.read.parquet(table_path(tables_dir, name))


def file_name() -> Column:
    """The path of a row's file as readers take it; Spark gives it as a URL, in which a plus sign is one."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def folder_text(key: str) -> Column:
    """The value of the ``key=value`` folder that a row's file lies in, null for the folder of null values."""
    name = F.regexp_extract(file_name(), f"^.*/{key}=([^/]*)/", 1)
    return F.when(name != NULL_FOLDER, F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def read_folders(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Read a directory with a folder for each combination of ``keys``, however many there are.

    Spark's discovery of partition folders takes time that grows with the square of their number, so
    the values of ``keys`` come from the path of each file. A condition on them alone still
    decides which files are opened. A directory without such folders is read as it is.
    """
    if not first_name(spark, path).startswith(f"{keys[0]}="):
        return read_landed(spark, path, schema)
    stored = T.StructType([field for field in schema if field.name not in keys])
    rows = spark.read.option("recursiveFileLookup", "true").schema(stored).parquet(path)
    return rows.select(*stored.names, *[folder_text(key).cast(schema[key].dataType).alias(key) for key in keys])


def read_landed(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    layout: str = "hive",
) -> DataFrame:
    """Read a landed directory.

    ``hive`` layout: ``key=value`` partition folders, discovered and pruned.
    Passing the schema (data and partition columns) keeps partition values as
    their declared types, so ``007`` is not read back as 7, and lets an empty
    directory be read. ``bare`` layout: ``yyyy/MM/dd`` folders as the daily
    device landing writes them; the day is taken from each file's path and
    returned as ``event_day``.
    """
    if layout == "hive":
        reader = spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if layout == "bare":
        reader = spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        day = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$", 1)
        return df.withColumn("event_day", day)
    raise ValueError(f"unknown layout {layout!r}")
