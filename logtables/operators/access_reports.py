"""Reports over landed access-log rows (the nine typed columns).

Every function takes a DataFrame of landed rows and returns a DataFrame; rows
repeated by at-least-once landing count as separate requests unless a report
says otherwise. Request times are the text dates read by
``logtables.functions.access.request_time``; rows whose text names no real time
are left out of time-based reports. UTC days and hours assume a UTC session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.access import (
    ipv4_network,
    path_extension,
    request_path,
    request_time,
    status_class,
)
from logtables.operators.ranking import top_n_per_group
from logtables.operators.sessions import assign_sessions, busy_keys
from logtables.schemas import ACCESS_COLUMNS


def with_request_time(logs: DataFrame) -> DataFrame:
    """Add ``request_time`` and drop rows where it is null."""
    return logs.withColumn("request_time", request_time(F.col("dateTimeString"))).where(
        F.col("request_time").isNotNull()
    )


def method_status_summary(logs: DataFrame) -> DataFrame:
    """Requests and bytes for each (method, responseCode)."""
    return logs.groupBy("method", "responseCode").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("contentSize").cast("long").alias("bytes")
    )


def requests_per_hour_by_status(logs: DataFrame) -> DataFrame:
    """Requests and bytes per (UTC hour of request time, status code)."""
    df = with_request_time(logs)
    return df.groupBy(F.date_trunc("hour", "request_time").alias("hour"), "responseCode").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("contentSize").cast("long").alias("bytes")
    )


def _top(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge
    of at most n rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_endpoints(logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most requested paths (query string removed)."""
    counts = logs.groupBy(request_path(F.col("endpoint")).alias("path")).agg(F.count(F.lit(1)).alias("requests"))
    return _top(counts, n, [F.col("requests").desc(), F.col("path").asc()]).select("rank", "path", "requests")


def top_clients_by_bytes(logs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` client addresses that received the most bytes."""
    sums = logs.groupBy("ipAddress").agg(
        F.sum("contentSize").cast("long").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return _top(sums, n, [F.col("bytes").desc(), F.col("ipAddress").asc()]).select(
        "rank", "ipAddress", "bytes", "requests"
    )


def error_rate_by_path(logs: DataFrame, min_requests: int = 100) -> DataFrame:
    """Client and server error counts and the server error share per path."""
    code = F.col("responseCode")
    df = logs.groupBy(request_path(F.col("endpoint")).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when((code >= 400) & (code <= 499), 1)).alias("client_errors"),
        F.count(F.when((code >= 500) & (code <= 599), 1)).alias("server_errors"),
    )
    return df.where(F.col("requests") >= min_requests).withColumn(
        "error_rate", F.col("server_errors") / F.col("requests")
    )


def status_class_daily_mix(logs: DataFrame) -> DataFrame:
    """Requests per (UTC day, status class) and their share of the day."""
    df = with_request_time(logs)
    counts = df.groupBy(
        F.to_date("request_time").alias("day"), status_class(F.col("responseCode")).alias("status_class")
    ).agg(F.count(F.lit(1)).alias("requests"))
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("requests") / day_total)


def distinct_clients_per_day(logs: DataFrame) -> DataFrame:
    """Exact distinct addresses and signed-in users per UTC day."""
    df = with_request_time(logs)
    return df.groupBy(F.to_date("request_time").alias("day")).agg(
        F.count_distinct("ipAddress").alias("clients"),
        F.count_distinct(F.when(F.col("userID") != "-", F.col("userID"))).alias("users"),
        F.count(F.lit(1)).alias("requests"),
    )


def approx_distinct_clients_per_day(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per UTC day, with exact requests.

    ``rsd`` is the relative standard deviation of the estimate; the sketch per
    group is a few kilobytes whatever the number of rows.
    """
    df = with_request_time(logs)
    return df.groupBy(F.to_date("request_time").alias("day")).agg(
        F.approx_count_distinct("ipAddress", rsd).alias("clients"), F.count(F.lit(1)).alias("requests")
    )


def exact_percentiles(
    df: DataFrame, group: str, value: str, qs: dict[str, float], slices: int = 64
) -> DataFrame:
    """Exact nearest-rank percentiles: the value at position ceil(q n) of the sorted group.

    Counts each distinct (group, value) first, so equal values travel as one
    row. Running counts are then a two-level prefix sum: each group's distinct
    values are cut into ``slices`` value ranges (cut points from a small
    sketch), running counts are taken inside each (group, range) in parallel,
    and each range is offset by the total of the ranges below it. No task ever
    sorts all distinct values of one group.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    if slices > 1:
        probs = [i / slices for i in range(1, slices)]
        cuts = counts.groupBy(group).agg(F.percentile_approx(value, probs, 1000).alias("_cuts"))
        counts = counts.join(cuts, group).withColumn(
            "_slice", F.size(F.filter("_cuts", lambda x: x < F.col(value)))
        ).drop("_cuts")
    else:
        counts = counts.withColumn("_slice", F.lit(0))
    per_slice = counts.groupBy(group, "_slice").agg(F.sum("_c").alias("_sc"))
    ws = Window.partitionBy(group).orderBy("_slice")
    per_slice = per_slice.select(
        group,
        "_slice",
        (F.sum("_sc").over(ws.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_sc")).alias("_below"),
        F.sum("_sc").over(Window.partitionBy(group)).alias("_n"),
    )
    w = Window.partitionBy(group, "_slice").orderBy(value)
    counts = counts.join(per_slice, [group, "_slice"]).withColumn(
        "_cum", F.col("_below") + F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    aggs = [F.first("_n").alias("requests")]
    for name, q in qs.items():
        target = F.ceil(F.col("_n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return counts.groupBy(group).agg(*aggs)


def size_median_by_status(logs: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of contentSize per status code."""
    return exact_percentiles(logs, "responseCode", "contentSize", {"p50": 0.5, "p95": 0.95}).select(
        "responseCode", "requests", "p50", "p95"
    )


def approx_size_quantiles_by_method(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of contentSize per method.

    A Greenwald-Khanna sketch per group; rank error at most n / accuracy.
    """
    q = F.percentile_approx("contentSize", [0.5, 0.9, 0.99], accuracy)
    df = logs.groupBy("method").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return df.select(
        "method",
        "requests",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def client_sessions(logs: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 60) -> DataFrame:
    """Visits per client: requests separated by more than ``gap_minutes`` start a new one.

    The requests of an ordinary client meet in one task and are shuffled once.
    Those of a busy client are spread over tasks by slices of ``bucket_seconds``.
    """
    busy = F.broadcast(busy_keys(logs, "ipAddress"))
    visit = ["ipAddress", "session_start"]

    def sessions(requests: DataFrame, bucket: int | None = None) -> DataFrame:
        df = with_request_time(requests).withColumn("_t", F.unix_micros("request_time"))
        return assign_sessions(df, ["ipAddress"], "_t", gap_minutes * 60 * 1_000_000, bucket)

    end, requests, size = F.max("_t"), F.count(F.lit(1)), F.sum("contentSize")
    spread = sessions(logs.join(busy, "ipAddress", "left_semi"), bucket_seconds * 1_000_000).groupBy(*visit).agg(
        end.alias("_end"), requests.alias("requests"), size.alias("bytes"), F.count_distinct("endpoint").alias("paths")
    )
    # Running totals over a visit sorted by path: its last row has them in full, and no
    # hash table of paths is held in memory. Null paths sort first and count as none.
    w = Window.partitionBy(*visit).orderBy("endpoint")
    paths = F.dense_rank().over(w) - F.max(F.col("endpoint").isNull().cast("int")).over(w)
    ordinary = sessions(logs.join(busy, "ipAddress", "left_anti")).select(
        *visit,
        end.over(w).alias("_end"),
        requests.over(w).alias("requests"),
        size.over(w).alias("bytes"),
        paths.cast("long").alias("paths"),
        F.lead("_t").over(w).isNull().alias("_last"),
    ).where("_last").drop("_last")
    return ordinary.unionByName(spread).select(
        "ipAddress",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "requests",
        F.col("bytes").cast("long").alias("bytes"),
        "paths",
    )


def traffic_rollup_day_hour(logs: DataFrame) -> DataFrame:
    """Requests and bytes per (day, hour), per day, and in total, in one result."""
    df = with_request_time(logs)
    return df.rollup(
        F.to_date("request_time").alias("day"), F.hour("request_time").cast("int").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum("contentSize").cast("long").alias("bytes"))


def traffic_cube_method_status_protocol(logs: DataFrame) -> DataFrame:
    """Request counts over all eight grouping sets of method, status and protocol."""
    df = logs.cube("method", "responseCode", "protocol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.grouping("method").alias("_gm"),
        F.grouping("responseCode").alias("_gs"),
        F.grouping("protocol").alias("_gp"),
    )
    return df.select(
        "method",
        "responseCode",
        "protocol",
        (F.col("_gm") == 1).alias("method_all"),
        (F.col("_gs") == 1).alias("status_all"),
        (F.col("_gp") == 1).alias("protocol_all"),
        "requests",
    )


def user_activity_summary(logs: DataFrame) -> DataFrame:
    """Requests, distinct clients and first/last request time per signed-in user."""
    df = logs.where(F.col("userID") != "-").withColumn("request_time", request_time(F.col("dateTimeString")))
    return df.groupBy("userID").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ipAddress").alias("clients"),
        F.min("request_time").alias("first_seen"),
        F.max("request_time").alias("last_seen"),
    )


def new_vs_returning_clients(logs: DataFrame) -> DataFrame:
    """Per UTC day: active clients, those seen for the first time, and the rest."""
    active = with_request_time(logs).select("ipAddress", F.to_date("request_time").alias("day")).distinct()
    first = active.groupBy("ipAddress").agg(F.min("day").alias("_first"))
    df = active.join(first, "ipAddress")
    out = df.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("new_clients")
    )
    return out.withColumn("returning", F.col("active") - F.col("new_clients"))


def rolling_24h_requests_by_path(logs: DataFrame) -> DataFrame:
    """Hourly requests per path with the sum over that hour and the 23 before it."""
    df = with_request_time(logs)
    hourly = df.groupBy(
        request_path(F.col("endpoint")).alias("path"), F.date_trunc("hour", "request_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("path").orderBy(F.unix_seconds("hour")).rangeBetween(-23 * 3600, 0)
    return hourly.withColumn("trailing_24h", F.sum("requests").over(w))


def daily_client_rank(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest clients of each UTC day, with their share of the day."""
    df = with_request_time(logs)
    counts = df.groupBy(F.to_date("request_time").alias("day"), "ipAddress").agg(F.count(F.lit(1)).alias("requests"))
    totals = df.groupBy(F.to_date("request_time").alias("day")).agg(F.count(F.lit(1)).alias("_total"))
    order = [F.col("requests").desc(), F.col("ipAddress").asc()]
    ranked = top_n_per_group(counts, ["day"], order, n)
    # One row per day: small enough to broadcast whatever the data volume.
    ranked = ranked.join(F.broadcast(totals), "day")
    return ranked.select("day", "rank", "ipAddress", "requests", (F.col("requests") / F.col("_total")).alias("share"))


def count_copies(logs: DataFrame, **counts: Column) -> DataFrame:
    """One row per distinct nine-column row with ``copies``, its number of occurrences.

    Conditions given by name replace ``copies``: each becomes a column that
    counts the occurrences that meet it.

    Every distinct row is shuffled. The columns that vary least stand first in it,
    so that neighbouring rows begin alike and take less space when compressed.
    """
    steady_first = [
        "protocol", "method", "clientIdentd", "responseCode", "dateTimeString", "userID", "ipAddress", "contentSize", "endpoint"
    ]
    counts = counts or {"copies": F.lit(True)}
    df = logs.groupBy(*steady_first).agg(*[F.count(F.when(met, 1)).alias(name) for name, met in counts.items()])
    return df.select(*ACCESS_COLUMNS, *counts)


def bytes_by_extension(logs: DataFrame) -> DataFrame:
    """Requests and bytes per file extension of the requested path."""
    ext = path_extension(request_path(F.col("endpoint")))
    return logs.groupBy(ext.alias("extension")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("contentSize").cast("long").alias("bytes")
    )


def subnet_traffic(logs: DataFrame) -> DataFrame:
    """Distinct clients, requests and bytes per IPv4 /24 network (``other`` for the rest)."""
    return logs.groupBy(ipv4_network(F.col("ipAddress")).alias("network")).agg(
        F.count_distinct("ipAddress").alias("clients"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("contentSize").cast("long").alias("bytes"),
    )


def hourly_traffic_anomalies(logs: DataFrame, sigmas: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Client-hours whose request count exceeds the client's hourly mean by ``sigmas`` deviations.

    Only clients active in at least ``min_hours`` distinct hours are judged.
    Statistics are per client over its hourly counts (population deviation).
    """
    df = with_request_time(logs)
    hourly = df.groupBy("ipAddress", F.date_trunc("hour", "request_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    stats = hourly.groupBy("ipAddress").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.avg("requests").alias("mean"),
        F.stddev_pop("requests").alias("stddev"),
    ).where(F.col("_hours") >= min_hours)
    out = hourly.join(stats, "ipAddress").where(
        F.col("requests") > F.col("mean") + F.lit(sigmas) * F.col("stddev")
    )
    return out.select(
        "ipAddress",
        "hour",
        "requests",
        "mean",
        "stddev",
        ((F.col("requests") - F.col("mean")) / F.col("stddev")).alias("z"),
    )


def typed_request_times(logs: DataFrame) -> DataFrame:
    """Each distinct text request time with the instant it names (or null)."""
    return logs.select("dateTimeString").distinct().withColumn(
        "request_time", request_time(F.col("dateTimeString"))
    )
