"""Helpers to compare a Spark result with DuckDB over the same stored tables."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["weblog_records", "device_records", "consumer_offsets", "weblog_landed", "device_landed"]


def duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, places=9):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def rows(records, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in records), key=_key)


def spark_rows(df):
    return rows([r.asDict() for r in df.collect()], df.columns)


def duck_rows(con, sql, cols):
    return rows(con.sql(sql).df().to_dict("records"), cols)
