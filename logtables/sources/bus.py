"""Message-bus sources.

``kafka_stream`` reads topics from Kafka brokers (needs the
``spark-sql-kafka-0-10`` package on the cluster). ``replay_stream`` reads
Parquet files holding rows of the same seven-column record shape, so every
step after the source runs the same against a replay as against a live topic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.functions.access import decode_utf8
from logtables.schemas import ENVELOPE
from logtables.sinks.fs import data_files
from logtables.sources.tables import table_path


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """Topics from a list or comma string: names trimmed, empty names and repeats dropped."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    out: list[str] = []
    for t in items:
        name = t.strip()
        if name and name not in out:
            out.append(name)
    if not out:
        raise ValueError("no topic given")
    return out


def kafka_options(
    brokers: str, topics: str | Iterable[str], starting_offsets: str = "latest", **extra: str
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribing to the given topics."""
    if not brokers:
        raise ValueError("brokers are required")
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topic_list(topics)),
        "startingOffsets": starting_offsets,
    }
    opts.update(extra)
    return opts


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "latest",
    **extra: str,
) -> DataFrame:
    """An unbounded stream of records from Kafka topics.

    Starts at the latest offset unless the checkpoint of the query holds a
    position or ``starting_offsets`` says otherwise (``earliest`` or a JSON map
    of per-partition offsets). ``extra`` passes further source options such as
    ``maxOffsetsPerTrigger`` (rate limit) or ``minPartitions``: keyed producers
    put a hot key's records in one bus partition, and ``minPartitions`` above
    the partition count splits large partitions into several Spark tasks by
    offset range.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(brokers, topics, starting_offsets, **extra).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE.fieldNames())


def replay_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """A stream of bus records replayed from Parquet files in a directory.

    Files are taken in modification-time order, however old;
    ``max_files_per_trigger`` cuts the replay into one micro-batch per file (or
    per N files). ``recursive`` also reads files in sub-folders (without
    treating folder names as columns).
    """
    reader = spark.readStream.schema(ENVELOPE).option("maxFileAge", "36500d")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def replay_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the bus records in ``<tables_dir>/<name>.parquet``, be it one file or a folder of part files.

    A table without any data file is an error, not an empty stream.
    """
    path = table_path(tables_dir, name)
    if not data_files(spark, path):
        raise FileNotFoundError(f"no Parquet file in {path}")
    # A file source takes folders and patterns but no plain file; this pattern fits either layout.
    return replay_stream(spark, path[:-1] + f"[{path[-1]}]", max_files_per_trigger=max_files_per_trigger)


def select_topics(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Keep records of the given topics (a repeated name counts once)."""
    return records.where(F.col("topic").isin(topic_list(topics)))


def message_text(value: Column | None = None) -> Column:
    """The record payload as text, invalid UTF-8 replaced by U+FFFD."""
    return decode_utf8(F.col("value") if value is None else value)


def message_values(records: DataFrame) -> DataFrame:
    """Payloads only, as text; key and metadata are discarded."""
    return records.select(message_text().alias("value"))
