"""Streaming jobs: windowed counts, alerts, sessions, running totals,
deduplication and per-batch counts over streams of bus records.

Functions named after a report take a stream of bus records and an output
folder, run the stream until its input is exhausted (a replay) and return the
output table read back; with a ``trigger`` interval they run until the query
is stopped. For a live source, compose the operators of
``logtables.streaming.windows`` with ``logtables.streaming.land.land``, which
returns the running query while the output table grows as windows close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtables.operators.parsing import DEVICE_TOPIC, WEBLOG_TOPICS, access_status, parse_access_records, parse_device_records
from logtables.schemas import ACCESS_COLUMNS
from logtables.session import prepare, run_dir
from logtables.sources.bus import replay_table, select_topics
from logtables.streaming import partials, windows
from logtables.streaming.land import each_batch, land, run


def _parsed(records: DataFrame) -> DataFrame:
    return parse_access_records(select_topics(records, WEBLOG_TOPICS), keep=["timestamp"])


def _decoded(records: DataFrame) -> DataFrame:
    return parse_device_records(select_topics(records, [DEVICE_TOPIC]), on_error="drop", keep=["timestamp"])


def _land_and_read(df: DataFrame, out: str, trigger=None) -> DataFrame:
    run(land(df, f"{out}/table", f"{out}/checkpoint", trigger=trigger))
    return df.sparkSession.read.parquet(f"{out}/table")


def sliding_window_request_counts(
    records: DataFrame, out: str, length: str = "30 seconds", slide: str = "5 seconds", delay: str = "1 day", trigger=None
) -> DataFrame:
    """Parsed requests per sliding window of record time, each window written once when closed."""
    return _land_and_read(windows.sliding_counts(_parsed(records), "timestamp", length, slide, delay), out, trigger)


def stream_tumbling_status_counts(records: DataFrame, out: str, delay: str = "1 day", trigger=None) -> DataFrame:
    """Requests and bytes per minute of record time and status code."""
    return _land_and_read(windows.tumbling_status_counts(_parsed(records), "timestamp", "1 minute", delay), out, trigger)


def stream_error_rate_alerts(
    records: DataFrame, out: str, threshold: float = 0.05, min_requests: int = 20, delay: str = "1 day", trigger=None
) -> DataFrame:
    """One alert per minute of record time whose 5xx share reaches ``threshold``, written to its own table."""
    alerts = windows.error_rate_alerts(_parsed(records), "timestamp", threshold, min_requests, "1 minute", delay)
    return _land_and_read(alerts, out, trigger)


def device_session_windows(records: DataFrame, out: str, trigger=None) -> DataFrame:
    """Event-time device sessions (30-minute covers that overlap or touch merge), however late an event comes."""
    run(partials.land_partials(
        _decoded(records), partials.device_activity, partials.added_activity, f"{out}/partials", f"{out}/checkpoint", trigger
    ))
    return partials.merged_sessions(partials.read_partials(records.sparkSession, f"{out}/partials"))


def app_event_counts(records: DataFrame, out: str, trigger=None) -> DataFrame:
    """Events and distinct devices per five-minute window of event time and app, however late an event comes."""
    run(partials.land_partials(
        _decoded(records), partials.app_device_counts, partials.added_app_counts, f"{out}/partials", f"{out}/checkpoint", trigger
    ))
    return partials.merged_app_counts(partials.read_partials(records.sparkSession, f"{out}/partials"))


def dedupe_stream(records: DataFrame, out: str, delay: str = "7 hours", trigger=None) -> DataFrame:
    """Pass each (topic, partition, offset) once; seen positions are checkpointed for restarts."""
    return _land_and_read(windows.dedupe_positions(records, delay), out, trigger)


def publish_running_totals(parsed: DataFrame, out: str, view: str | None = None, trigger=None) -> DataFrame:
    """Keep per-client totals current and publish them after every batch.

    Each batch lands only the sums of its own clients; the published totals (and
    session view ``view``, if named) add up those of all batches.
    """
    spark = parsed.sparkSession

    def totals() -> DataFrame:
        return partials.merged_client_totals(partials.read_partials(spark, f"{out}/partials"))

    def publish() -> None:
        if view:
            totals().createOrReplaceTempView(view)

    merge = partials.merged_client_totals
    run(partials.land_partials(parsed, partials.client_totals, merge, f"{out}/partials", f"{out}/checkpoint", trigger, publish))
    return totals()


def count_batches(records: DataFrame, out: str, trigger=None) -> DataFrame:
    """Land a stream's parsed access-log rows and count records and valid rows per micro-batch.

    The counts are an observation on the same pass that writes the rows (no
    second pass over the batch) and are written right after them, so a restart
    keeps the counts of all batches. Rows land in ``<out>/table`` below the UTC
    hour of their record time and their batch, which a repeated batch replaces;
    a batch without valid rows writes no data file there. ``<out>/counts`` has one
    row per batch; batch_hour is the start of the hour of its earliest record time.
    """
    partials.refuse_other_checkpoint(records.sparkSession, f"{out}/counts", f"{out}/checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        # Parsing takes most of the time and a batch may come as one file, so its records are dealt to all tasks first.
        records = select_topics(batch, WEBLOG_TOPICS).select("timestamp", "value").hint("rebalance")
        observed = access_status(records, keep=["timestamp"]).observe(
            seen,
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("parsed"), 1)).alias("valid_rows"),
            F.min(F.unix_micros("timestamp")).alias("first"),
        )
        hour = F.date_trunc("hour", "timestamp").alias("arrival_hour")
        rows = observed.where("parsed").select(*ACCESS_COLUMNS, hour, F.lit(batch_id).alias("batch"))
        # No shuffle after the observation: adaptive execution would drop it for a batch without valid rows.
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("arrival_hour", "batch").parquet(f"{out}/table")
        counts = [F.lit(seen.get[name]).cast("long").alias(name) for name in ("first", "records", "valid_rows")]
        row = batch.sparkSession.range(0, 1, 1, 1).select(*counts)
        row.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    run(each_batch(records, write, f"{out}/checkpoint", trigger))
    done = records.sparkSession.read.parquet(f"{out}/counts").where("records > 0")
    return done.select(F.date_trunc("hour", F.timestamp_micros("first")).alias("batch_hour"), "records", "valid_rows")


# Jobs that replay a stored records table directly.
def stream_dedupe_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    records = replay_table(spark, tables_dir, "weblog_records")
    return dedupe_stream(records, run_dir(spark, "dedupe-stream"))


def stream_client_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    records = replay_table(spark, tables_dir, "weblog_records")
    return publish_running_totals(_parsed(records), run_dir(spark, "client-totals"), view="client_request_totals")


def stream_device_session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return device_session_windows(replay_table(spark, tables_dir, "device_records"), run_dir(spark, "device-sessions"))


def stream_app_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return app_event_counts(replay_table(spark, tables_dir, "device_records"), run_dir(spark, "app-counts"))
