"""Reports over raw bus records and committed consumer positions.

Records have the seven-column bus shape. Rows equal in (topic, partition,
offset) are copies of one record (replayed chunks); the same payload at another
offset is a separate record (a producer retry).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.access import decode_utf8, request_time
from logtables.functions.device import top_level_keys
from logtables.operators.parsing import DEVICE_TOPIC, WEBLOG_TOPICS, access_status, device_status
from logtables.operators.ranking import top_n_per_group

POSITION = ["topic", "partition", "offset"]


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: [from_offset, until_offset), distinct positions and gaps."""
    df = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("positions"),
    )
    return df.withColumn("missing", F.col("until_offset") - F.col("from_offset") - F.col("positions"))


def envelope_quality(records: DataFrame) -> DataFrame:
    """Per topic: records, null keys and values, invalid UTF-8, repeats at one position, empty values."""
    per_position = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("_null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("_null_values"),
        F.count(F.when(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")), 1)).alias("_bad"),
        F.count(F.when(F.length("value") == 0, 1)).alias("_empty"),
    )
    return per_position.groupBy("topic").agg(
        F.sum("_copies").alias("records"),
        F.sum("_null_keys").alias("null_keys"),
        F.sum("_null_values").alias("null_values"),
        F.sum("_bad").alias("bad_utf8"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("_empty").alias("empty_values"),
    )


def dedupe_positions(records: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset); copies are identical, any serves."""
    return records.dropDuplicates(POSITION)


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads found at two or more positions of a topic, with the first position.

    Hashes alone tell which payloads may repeat; only those are gathered and compared byte for byte.
    """
    hashed = records.where(F.col("value").isNotNull()).withColumn("_hash", F.xxhash64("topic", "value"))
    place = F.struct("partition", "offset")
    repeated = hashed.groupBy("_hash").agg(F.min(place).alias("_a"), F.max(place).alias("_b")).where("_a < _b")
    positions = hashed.join(repeated, "_hash", "left_semi").groupBy("topic", "value", "partition", "offset").agg(
        F.min("timestamp").alias("timestamp")
    )
    first = F.min(F.struct("timestamp", "partition", "offset"))
    df = positions.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("positions"), first.alias("_f"))
    return df.where(F.col("positions") >= 2).select(
        "topic",
        "value",
        "positions",
        F.col("_f.timestamp").alias("first_timestamp"),
        F.col("_f.partition").alias("first_partition"),
        F.col("_f.offset").alias("first_offset"),
    )


def hot_keys(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most rows per topic and their share of the topic's rows."""
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    order = [F.col("records").desc(), F.col("key").asc()]
    top = top_n_per_group(per_key.where(F.col("key").isNotNull()), ["topic"], order, n)
    # One row per topic: small enough to broadcast whatever the data volume.
    df = top.join(F.broadcast(totals), "topic")
    return df.select(
        "topic", "rank", decode_utf8(F.col("key")).alias("key_text"), "records", (F.col("records") / F.col("_total")).alias("share")
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Rows per topic partition against the topic's total and mean partition."""
    per = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic")
    return per.select(
        "topic",
        "partition",
        "records",
        (F.col("records") / F.sum("records").over(w)).alias("share"),
        (F.col("records") / F.avg("records").over(w)).alias("skew"),
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the newest commit (ties: larger offset) and commit count."""
    newest = F.max_by(F.struct("commit_time", "committed_offset"), F.struct("commit_time", "committed_offset"))
    df = offsets.groupBy("group_id", "topic", "partition").agg(newest.alias("_n"), F.count(F.lit(1)).alias("commits"))
    return df.select(
        "group_id",
        "topic",
        "partition",
        F.col("_n.committed_offset").alias("committed"),
        F.col("_n.commit_time").alias("committed_at"),
        "commits",
    )


def lander_group(topic: Column) -> Column:
    """The landing consumer group reading a topic."""
    return (
        F.when(topic.startswith("weblog."), F.lit("weblog-lander"))
        .when(topic == DEVICE_TOPIC, F.lit("device-lander"))
    )


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """End offset, newest committed offset and lag per group and topic partition with records."""
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    ends = ends.withColumn("group_id", lander_group(F.col("topic"))).where(F.col("group_id").isNotNull())
    commits = latest_commits(offsets).select("group_id", "topic", "partition", "committed")
    df = ends.join(commits, ["group_id", "topic", "partition"], "left")
    return df.select(
        "group_id", "topic", "partition", "end_offset", "committed",
        (F.col("end_offset") - F.col("committed")).alias("lag"),
    )


def resume_positions(records: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Where a consumer group stands in each topic partition with records, and where it will once it has read them.

    ``start_offset`` is the newest commit, null where the group never committed.
    ``committed_offset`` is the partition's end, or the start if that lies beyond.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    commits = latest_commits(offsets.where(F.col("group_id") == group_id)).select("topic", "partition", F.col("committed").alias("start_offset"))
    df = ends.join(commits, ["topic", "partition"], "left")
    return df.select("topic", "partition", "start_offset", F.greatest("start_offset", "_end").alias("committed_offset"))


def committed_start_positions(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per landing group, the start document of a live topic stream that reads only what has not landed.

    ``start_positions`` is the JSON that ``logtables.sources.kafka_stream`` takes as
    ``starting_offsets``: topic to partition to the newest committed offset, or -1
    (the latest position) where the group never committed. It lists the topic
    partitions with records, counted in ``partitions``; ``uncommitted`` counts those at -1.
    """
    known = consumer_lag(records, offsets).withColumn("start", F.coalesce("committed", F.lit(-1)))
    listed = F.sort_array(F.collect_list(F.struct("partition", "start")))
    topics = known.groupBy("group_id", "topic").agg(
        F.map_from_entries(F.transform(listed, lambda p: F.struct(p["partition"].cast("string"), p["start"]))).alias("starts"),
        F.count(F.lit(1)).alias("partitions"),
        F.count(F.when(F.col("committed").isNull(), 1)).alias("uncommitted"),
    )
    # Sorted by topic name alone: maps have no order of their own.
    by_topic = F.array_sort(
        F.collect_list(F.struct("topic", "starts")),
        lambda a, b: F.when(a["topic"] < b["topic"], -1).when(a["topic"] > b["topic"], 1).otherwise(0),
    )
    return topics.groupBy("group_id").agg(
        F.to_json(F.map_from_entries(by_topic)).alias("start_positions"),
        F.sum("partitions").alias("partitions"),
        F.sum("uncommitted").alias("uncommitted"),
    )


def from_positions(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after the start position of their topic partition.

    ``starts`` has one row per topic partition, so its size grows with the
    number of bus partitions, not with the data; it is broadcast.
    """
    df = records.join(F.broadcast(starts), ["topic", "partition"])
    return df.where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each stored row independently with probability ``fraction``.

    Rows are chosen by a hash of the seed, their file and their place in it, so
    a seed picks the same rows however the files are split over tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return records.where(F.pmod(place, F.lit(1 << 32)) < F.lit(int(fraction * (1 << 32))))


def landing_volume(weblog: DataFrame, device: DataFrame) -> DataFrame:
    """Records, landed rows, rejects and payload bytes per (topic, UTC day of record time).

    A weblog-topic record lands when its line parses; a device-topic record
    when its message decodes; records of any other topic are counted but never
    land.
    """
    keep = ["topic", "timestamp", "value"]
    w = access_status(weblog.select(*keep), keep=keep).select(
        *keep, (F.col("parsed") & F.col("topic").isin(*WEBLOG_TOPICS)).alias("_ok")
    )
    d = device_status(device.select(*keep), keep=keep).select(
        *keep, ((F.col("status") == "ok") & (F.col("topic") == DEVICE_TOPIC)).alias("_ok")
    )
    df = w.unionByName(d)
    out = df.groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_ok"), 1)).alias("landed"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("bytes"),
    )
    return out.select("topic", "day", "records", "landed", (F.col("records") - F.col("landed")).alias("rejected"), "bytes")


def rejects_per_day(access_rejects: DataFrame, device_rejects: DataFrame) -> DataFrame:
    """Rejected records per (UTC day of record time, topic, reason) from both parsers."""
    a = access_rejects.select("topic", "timestamp", "reason")
    d = device_rejects.select("topic", "timestamp", "reason")
    return a.unionByName(d).groupBy(F.to_date("timestamp").alias("day"), "topic", "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def delay_band(delay_seconds: Column) -> Column:
    return (
        F.when(delay_seconds.isNull(), F.lit("no_time"))
        .when(delay_seconds < 0, F.lit("ahead"))
        .when(delay_seconds < 60, F.lit("under_1m"))
        .when(delay_seconds < 3600, F.lit("under_1h"))
        .when(delay_seconds < 86400, F.lit("under_1d"))
        .otherwise(F.lit("days"))
    )


def late_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines per (topic, delay band between request time and record time)."""
    rt = request_time(F.col("dateTimeString"))
    delay = (F.unix_micros("timestamp") - F.unix_micros(rt)) / F.lit(1_000_000.0)
    return parsed.groupBy("topic", delay_band(delay).alias("band")).agg(F.count(F.lit(1)).alias("lines"))


def days_touched(decoded: DataFrame) -> DataFrame:
    """Per hourly batch (UTC hour of record time): rows, event days written to, late rows."""
    df = decoded.withColumn("batch_hour", F.date_trunc("hour", "timestamp"))
    late = F.to_date(F.col("event_day"), "yyyy/MM/dd") < F.to_date("batch_hour")
    return df.groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_day").alias("days"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def select_weblog(records: DataFrame) -> DataFrame:
    """Records of the three weblog topics."""
    return records.where(F.col("topic").isin(*WEBLOG_TOPICS))


def select_device(records: DataFrame) -> DataFrame:
    """Records of the device topic."""
    return records.where(F.col("topic") == DEVICE_TOPIC)


def message_key_report(records: DataFrame) -> DataFrame:
    """Top-level keys carried by one-object JSON messages, with how often and how often null.

    Only messages that are exactly one JSON object count (whether or not their
    fields convert). ``share`` is the key's messages over all such messages.
    One pass builds the per-key table, which also counts every message once
    (an object without keys included); that total, one number, is read back
    from the cached table.
    """
    objects = records.select(top_level_keys(decode_utf8(F.col("value"))).alias("m")).where(F.col("m").isNotNull())
    rows = objects.select(F.posexplode_outer("m").alias("pos", "key_name", "v"))
    per_key = rows.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("key_name").isNotNull() & F.col("v").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1)).alias("_firsts"),
    ).persist()
    total = per_key.agg(F.sum("_firsts")).collect()[0][0] or 0
    return per_key.where(F.col("key_name").isNotNull()).select(
        "key_name", "messages", (F.col("messages") / F.lit(float(total) if total else None)).alias("share"), "null_values"
    )


def consumer_time_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far behind in time each landing group is, per topic partition with records.

    ``newest`` is the latest record time in the partition; ``resume_at`` the
    record time at the group's newest committed offset (the next record it
    would read), null when that offset is past the end or nothing was
    committed. ``behind_seconds`` is newest minus resume_at; 0 when the group
    is at the end, null when it never committed.
    """
    ends = records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.max("timestamp").alias("newest")
    )
    ends = ends.withColumn("group_id", lander_group(F.col("topic"))).where(F.col("group_id").isNotNull())
    commits = latest_commits(offsets).select("group_id", "topic", "partition", "committed")
    # One row per group and bus partition: small whatever the number of records.
    wanted = F.broadcast(commits.select("topic", "partition", "committed").distinct())
    at = records.withColumnRenamed("offset", "committed").join(wanted, ["topic", "partition", "committed"])
    at = at.groupBy("topic", "partition", "committed").agg(F.min("timestamp").alias("resume_at"))
    df = ends.join(commits, ["group_id", "topic", "partition"], "left").join(
        at, ["topic", "partition", "committed"], "left"
    )
    behind = (
        F.when(F.col("committed").isNull(), F.lit(None))
        .when(F.col("committed") >= F.col("end_offset"), F.lit(0.0))
        .otherwise((F.unix_micros("newest") - F.unix_micros("resume_at")) / F.lit(1_000_000.0))
    )
    return df.select(
        "group_id", "topic", "partition", "committed", "end_offset", "newest", "resume_at",
        behind.cast("double").alias("behind_seconds"),
    )
