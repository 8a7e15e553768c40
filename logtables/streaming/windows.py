"""Windows of record time on streams, emitted once per window.

Each aggregation runs in append mode behind a watermark: a window's row is
written once, when the watermark (latest event time seen minus the lateness
allowance) passes its end, and its state is then dropped, so state stays
bounded by the allowance. Rows later than the allowance are left out by Spark;
choose the allowance wider than the latest lateness you expect. For times that
no allowance bounds, see ``logtables.streaming.partials``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sliding_counts(
    rows: DataFrame, ts: str = "timestamp", length: str = "30 seconds", slide: str = "5 seconds", delay: str = "1 day"
) -> DataFrame:
    """Rows per sliding window [start, start + length), starts every ``slide``."""
    df = rows.withWatermark(ts, delay).groupBy(F.window(ts, length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")


def tumbling_status_counts(rows: DataFrame, ts: str = "timestamp", length: str = "1 minute", delay: str = "1 day") -> DataFrame:
    """Requests and bytes per (tumbling window, status code)."""
    df = rows.withWatermark(ts, delay).groupBy(F.window(ts, length).alias("w"), "responseCode").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("contentSize").cast("long").alias("bytes")
    )
    return df.select(F.col("w.start").alias("window_start"), "responseCode", "requests", "bytes")


def error_rate_alerts(
    rows: DataFrame,
    ts: str = "timestamp",
    threshold: float = 0.05,
    min_requests: int = 20,
    length: str = "1 minute",
    delay: str = "1 day",
) -> DataFrame:
    """Windows with at least ``min_requests`` requests and a 5xx share of at least ``threshold``."""
    code = F.col("responseCode")
    df = rows.withWatermark(ts, delay).groupBy(F.window(ts, length).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when((code >= 500) & (code <= 599), 1)).alias("server_errors")
    )
    df = df.select(
        F.col("w.start").alias("window_start"),
        "requests",
        "server_errors",
        (F.col("server_errors") / F.col("requests")).alias("error_rate"),
    )
    return df.where((F.col("requests") >= min_requests) & (F.col("error_rate") >= threshold))


def dedupe_positions(records: DataFrame, delay: str = "7 hours") -> DataFrame:
    """Pass the first copy of each (topic, partition, offset); seen positions are kept for ``delay``."""
    return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
