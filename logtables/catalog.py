"""Naming landed directories for SQL.

A session view serves one session; an external catalog table points at the
same files, so no data moves, and dropping it leaves the files. A view over a
directory a stream writes must be re-registered to see new files; tables are
refreshed with ``refresh``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_name(name: str) -> str:
    """The name, if it is a plain identifier."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def register_view(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """(Re-)register a session view over the Parquet files at ``path``; returns it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    df.createOrReplaceTempView(check_name(name))
    return spark.table(name)


def register_table(spark: SparkSession, name: str, path: str, like_view: str | None = None) -> DataFrame:
    """Create an external table over existing files at ``path`` (no data is copied).

    The schema is copied from ``like_view`` (a view over the same files) when
    given, which also reads partitioned directories without a partition
    recovery step; otherwise it is taken from the files.
    """
    check_name(name)
    location = path.replace("'", "\\'")
    if like_view:
        spark.sql(f"CREATE TABLE {name} LIKE {check_name(like_view)} USING parquet LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def store_view(spark: SparkSession, name: str, query_text: str) -> None:
    """Create or replace a view that is kept in the catalog, for all sessions."""
    spark.sql(f"CREATE OR REPLACE VIEW {check_name(name)} AS {query_text}")


def refresh(spark: SparkSession, name: str) -> None:
    """Make files written after registration visible through a table."""
    spark.catalog.refreshTable(check_name(name))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {check_name(name)}")


def query(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL text over the registered views and tables."""
    return spark.sql(text, args=dict(args) if args else None)
