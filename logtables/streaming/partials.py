"""Streamed aggregates without stream state: each batch lands its partial results, and reads merge them.

No row is ever too late, however wrong a device's clock is, nothing has to be
held between batches, and a result can be read at any time. Every function that
makes partial results has a partner that adds up those of several batches, and one
that turns them into the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtables.sinks.fs import exists, read_note, write_note
from logtables.streaming.land import each_batch

#: So many folders of one generation are merged into one of the next.
FOLDERS = 8


def land_partials(
    rows: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger: str | dict | None = None,
    landed: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Write ``partial(batch)`` to a folder of its own for every micro-batch, then call ``landed``.

    A note in ``path`` names the folders that count; ``read_partials`` follows it. Once
    FOLDERS folders of one generation are there, ``combine`` turns them into one of the next,
    so their number grows with the logarithm of the batches and each row is rewritten as
    seldom. A batch that is run again after a failure counts once. Folders no longer named stay
    on disk for readers that still use them.
    """
    spark = rows.sparkSession
    refuse_other_checkpoint(spark, path, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        note = read_note(spark, f"{path}/_current") or {"batch": -1, "folders": []}
        if note["batch"] < batch_id:
            folders = [*note["folders"], (0, written_part(partial(batch), path))]
            while len(full := [f for g, f in folders if g == folders[-1][0]]) >= FOLDERS:
                merged = combine(spark.read.parquet(*[f"{path}/{folder}" for folder in full]))
                generation = folders[-1][0] + 1
                folders = [*folders[: -len(full)], (generation, written_part(merged, path))]
            write_note(spark, f"{path}/_current", {"batch": batch_id, "folders": folders})
        if landed:
            landed()

    return each_batch(rows, write, checkpoint, trigger)


def written_part(rows: DataFrame, path: str) -> str:
    folder = f"part-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    return folder


def read_partials(spark: SparkSession, path: str) -> DataFrame:
    """The partial results of all batches so far."""
    note = read_note(spark, f"{path}/_current")
    if not note:
        raise FileNotFoundError(f"no batch has landed in {path}")
    return spark.read.parquet(*[f"{path}/{folder}" for _, folder in note["folders"]])


def refuse_other_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """A new checkpoint numbers its batches from zero and would replace the folders of an earlier stream."""
    if exists(spark, path) and not exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{path} already holds a streamed table; resume it with its own checkpoint, not {checkpoint}")


def client_totals(parsed: DataFrame) -> DataFrame:
    """Requests, bytes and latest record time per client address."""
    return parsed.groupBy("ipAddress").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("contentSize").cast("long").alias("bytes"),
        F.max("timestamp").alias("last_seen"),
    )


def merged_client_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("ipAddress").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"), F.max("last_seen").alias("last_seen")
    )


def app_device_counts(decoded: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Events per event-time window, app and device; events without a time are left out."""
    timed = decoded.where(F.col("time") != 0).groupBy(
        F.window(F.timestamp_millis("time"), length)["start"].alias("window_start"), "appName", "deviceId"
    )
    return timed.agg(F.count(F.lit(1)).alias("events"))


def added_app_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "appName", "deviceId").agg(F.sum("events").alias("events"))


def merged_app_counts(partials: DataFrame) -> DataFrame:
    """Events and distinct devices per window and app."""
    return added_app_counts(partials).groupBy("window_start", "appName").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("devices")
    )


def device_activity(decoded: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """First and last event time and event count per device and stretch of ``gap_ms``.

    Events of one stretch are closer than the gap, so they always share a session.
    """
    stretch = F.col("time") - F.pmod("time", F.lit(gap_ms))
    return decoded.where(F.col("time") != 0).groupBy("deviceId", stretch.alias("stretch")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("events")
    )


def added_activity(partials: DataFrame) -> DataFrame:
    return partials.groupBy("deviceId", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")
    )


def merged_sessions(partials: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions per device: events at most ``gap_ms`` apart share one, which ends that long after its last event."""
    stretches = added_activity(partials)
    in_order = Window.partitionBy("deviceId").orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    numbered = stretches.withColumn("opens", opens.cast("long")).withColumn("session", F.sum("opens").over(in_order))
    sessions = numbered.groupBy("deviceId", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")
    )
    return sessions.select(
        "deviceId",
        F.timestamp_millis("first").alias("session_start"),
        F.timestamp_millis(F.col("last") + gap_ms).alias("session_end"),
        "events",
    )
