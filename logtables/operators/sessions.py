"""Gap-based sessions that stay parallel when one key holds much of the data.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, so a client sending a tenth of all traffic becomes one enormous task.
Here rows are first split by (key, time bucket): sessions are found inside each
bucket in parallel, and only a one-row summary per (key, bucket) is ordered per
key to stitch sessions that cross bucket edges. Keys with few rows need none of
this: ``busy_keys`` tells them apart, and a plain window serves them with one
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def busy_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that hold more rows than a shuffle partition does on average.

    There are fewer of them than partitions, and never more than 10,000, so the
    result can be broadcast whatever the number of rows. Counts are estimates
    from one pass with bounded memory; use them to spread work only.
    """
    most = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 10_000)
    top = df.agg(
        F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(10 * most)).alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return top.select(F.inline("_top"), "_rows").where(F.col("count") * most > F.col("_rows")).select(F.col("item").alias(key))


def assign_sessions(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    gap: int,
    bucket: int | None = None,
    order: Sequence[str | Column] = (),
    until: str | None = None,
) -> DataFrame:
    """Add ``session_start`` (the session's first ``t``) and ``_prev_same`` helpers.

    ``t`` is a numeric time column (seconds or milliseconds, same unit as
    ``gap`` and ``bucket``). Per key, rows sorted by ``t`` start a new session
    at the first row and whenever the gap to the previous row exceeds ``gap``.
    Rows with a null key or time are left out.
    ``bucket`` is the width of the parallel time slices; it only affects speed.
    Without it, one task orders all rows of a key: one shuffle, after which
    grouping by the keys needs no other, but only for keys that are not busy.
    ``order`` adds tie-breaking sort columns after ``t``.
    ``until``, for use without ``bucket``, names the last time of rows that each
    stand for a stretch of events since ``t``; stretches of a key do not overlap.

    With ``bucket`` the result also carries ``_bucket`` and ``_seq_first``
    (true for the first row of its bucket), used to pair consecutive rows.
    """
    tc = F.col(t)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(tc, *order)
        rows = df.dropna(subset=[*keys, t]).withColumn("_prev_t", F.lag(until or t).over(w))
        first = F.col("_prev_t").isNull() | ((tc - F.col("_prev_t")) > F.lit(gap))
        start = F.max(F.when(first, tc)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return rows.withColumn("session_start", start).drop("_prev_t")
    b = F.floor(tc / F.lit(bucket)).cast("long")
    w = Window.partitionBy(*keys, "_bucket").orderBy(tc, *order)
    rows = df.withColumn("_bucket", b)
    prev = F.lag(tc).over(w)
    rows = rows.withColumn("_prev_t", prev)
    brk = F.col("_prev_t").isNotNull() & ((tc - F.col("_prev_t")) > F.lit(gap))
    rows = rows.withColumn("_brk", brk)
    # Start of the local segment (inside the bucket) a row belongs to.
    rows = rows.withColumn(
        "_seg",
        F.max(F.when(F.col("_prev_t").isNull() | F.col("_brk"), tc)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    summary = rows.groupBy(*keys, "_bucket").agg(
        F.min(tc).alias("_first"),
        F.max(tc).alias("_last"),
        F.max(F.when(F.col("_brk"), tc)).alias("_last_break"),
    )
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(ws)
    summary = summary.withColumn("_prev_last", prev_last).withColumn(
        "_starts_new", F.col("_prev_last").isNull() | ((F.col("_first") - F.col("_prev_last")) > F.lit(gap))
    )
    open_start = F.coalesce(F.col("_last_break"), F.when(F.col("_starts_new"), F.col("_first")))
    summary = summary.withColumn("_open", open_start).withColumn(
        "_carried", F.last("_open", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
    )
    summary = summary.select(
        *keys,
        "_bucket",
        "_first",
        "_starts_new",
        F.when(F.col("_starts_new"), F.col("_first")).otherwise(F.col("_carried")).alias("_first_seg_start"),
    )
    out = rows.join(summary, on=[*keys, "_bucket"], how="inner")
    return out.withColumn(
        "session_start",
        F.when(F.col("_seg") == F.col("_first"), F.col("_first_seg_start")).otherwise(F.col("_seg")),
    ).withColumn("_seq_first", F.col("_prev_t").isNull())


def previous_in_session(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    value: str,
    gap: int,
    bucket: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``_prev_value``: ``value`` of the row just before in the same session, else null.

    Rows are ordered per key by ``t`` then ``order``; a gap above ``gap`` ends a
    session. Pairs are found inside (key, time bucket) slices in parallel; the
    first row of a slice is paired with the last row of the key's previous
    non-empty slice through a one-row-per-slice summary.
    """
    tc = F.col(t)
    w = Window.partitionBy(*keys, "_bucket").orderBy(tc, *[F.col(o) for o in order])
    rows = df.withColumn("_bucket", F.floor(tc / F.lit(bucket)).cast("long"))
    rows = rows.withColumn("_pv", F.lag(value).over(w)).withColumn("_pt", F.lag(t).over(w))
    last = F.max_by(F.struct(F.col(value).alias("v"), tc.alias("t")), F.struct(tc, *[F.col(o) for o in order]))
    summary = rows.groupBy(*keys, "_bucket").agg(last.alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lag("_last").over(ws).alias("_before"))
    rows = rows.join(summary, [*keys, "_bucket"])
    prev_v = F.when(F.col("_pt").isNull(), F.col("_before.v")).otherwise(F.col("_pv"))
    prev_t = F.when(F.col("_pt").isNull(), F.col("_before.t")).otherwise(F.col("_pt"))
    same = prev_t.isNotNull() & ((tc - prev_t) <= F.lit(gap))
    return rows.withColumn("_prev_value", F.when(same, prev_v)).drop("_bucket", "_pv", "_pt", "_before")
