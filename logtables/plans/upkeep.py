"""Upkeep of landed directories: erasing rows on request, watching file counts, and keeping daily summaries right."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtables.functions.access import request_path, request_time
from logtables.functions.folders import exact_column, folder_schema, with_folder_names
from logtables.plans.ingest import ACCESS_PARTITIONS, landed_access_logs
from logtables.schemas import ACCESS_LOG
from logtables.session import prepare
from logtables.sinks.files import spread_for_write
from logtables.sinks.fs import copy_file, delete, full_path, names_in, read_note, replace_files, write_note
from logtables.sinks.staged import stage
from logtables.sources.tables import file_name

log = logging.getLogger(__name__)


def rewrite_without(spark: SparkSession, path: str, touched: Iterable[str], unwanted: Column, schema: T.StructType) -> None:
    """Replace each of the ``touched`` files by one that lacks the ``unwanted`` rows.

    All new files are written before the first is put in place, under the old name and in one step
    each. A stop at any point thus leaves whole files, old or new, and no row twice. Columns that only
    some of the files have are kept. A file that would be empty is replaced by one without rows.
    """
    files = {str(number): file for number, file in enumerate(sorted(touched))}
    stored = spark.read.option("mergeSchema", "true").parquet(*files.values()).schema
    folders = next(iter(files.values())).removeprefix(full_path(spark, path)).split("/")[1:-1]
    keys = [schema[folder.partition("=")[0]] for folder in folders]
    rows = spark.read.schema(T.StructType(stored.fields + keys)).option("basePath", path).parquet(*files.values())
    for field in schema:  # columns that a condition may name although no file has them
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    numbers = spark.createDataFrame([*files.items()], "number string, file string")
    kept = rows.where(~F.coalesce(unwanted, F.lit(False))).select(*stored.names, file_name().alias("file"))
    # The table of file names is as long as the list of files; each file's rows go to one task and so into one new file.
    numbered = kept.join(numbers, "file").select(*stored.names, "number").repartition("number")
    new = stage(numbered, path, ["number"], checksums=True)
    none = stage(spark.createDataFrame([], stored).coalesce(1), path)
    written = {name.partition("=")[2]: name for name in names_in(spark, new) if name.startswith("number=")}
    empty = next(name for name in names_in(spark, none) if name.endswith(".parquet"))

    def replacement(number: str) -> str:
        if number in written:
            folder = f"{new}/{written[number]}"
            return f"{folder}/{next(n for n in names_in(spark, folder) if n.endswith('.parquet'))}"
        copy_file(spark, f"{none}/{empty}", f"{none}/{number}")
        return f"{none}/{number}"

    replace_files(spark, [(replacement(number), file) for number, file in files.items()])
    delete(spark, new)
    delete(spark, none)


def erase_rows(spark: SparkSession, path: str, clients: Iterable[str] = (), users: Iterable[str] = ()) -> int:
    """Erase all rows of the given client addresses and user names from an access-log directory; returns how many.

    Names are compared exactly. Only files that hold such a row are rewritten; in a landing by client only
    the folders of the given clients are searched, unless users are given too. Erasing again changes nothing. A folder
    named after a client stays, without rows.
    """
    clients, users = list(clients), list(users)
    schema = folder_schema(ACCESS_LOG, ACCESS_PARTITIONS)
    address = F.coalesce(exact_column("ipAddress"), "ipAddress")
    named = with_folder_names(spark.createDataFrame([(c,) for c in clients], "ipAddress string"), ["ipAddress"])
    folders = [r.ipAddress for r in named.collect()]
    # Stored texts are whole in a flat directory and folder names in a landing by client.
    unwanted = (F.col("ipAddress").isin(clients + folders) & address.isin(clients)) | F.col("userID").isin(users)
    found = spark.read.schema(schema).parquet(path).where(unwanted).groupBy(file_name().alias("file")).count()
    touched = {r.file: r["count"] for r in found.collect()}  # names of files, not rows
    if touched:
        rewrite_without(spark, path, touched, unwanted, schema)
    log.info("erased %d rows from %d files of %s", sum(touched.values()), len(touched), path)
    return sum(touched.values())


def erase_client_rows(spark: SparkSession, path: str, clients: Iterable[str] = (), users: Iterable[str] = ()) -> DataFrame:
    """``erase_rows``, and then every row left in the directory."""
    erase_rows(spark, path, clients, users)
    spark.catalog.refreshByPath(path)
    return landed_access_logs(spark, path)


def folder_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files and their bytes per folder of a landed directory: folder, files, bytes.

    ``folder`` is relative to the directory, '' for the directory itself. Any layout will do. Executors list
    the folders of large directories; no file is opened.
    """
    root = full_path(spark, path).rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    place = F.substr("path", F.lit(len(root) + 2))
    visible = files.select(place.alias("place"), "length").where(~F.col("place").rlike("(^|/)[_.]"))
    return visible.groupBy(F.regexp_replace("place", "/?[^/]*$", "").alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


CLIENT_DAYS = "day date, path string, ipAddress string, requests long, bytes long"
PATH_DAYS = "day date, path string, requests long, bytes long, clients long"


def client_days(logs: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day of request time, path and client; rows without a readable time are left out."""
    day = F.to_date(request_time(F.col("dateTimeString")))
    dated = logs.select(day.alias("day"), request_path(F.col("endpoint")).alias("path"), "ipAddress", "contentSize").where("day IS NOT NULL")
    return dated.groupBy("day", "path", "ipAddress").agg(F.count(F.lit(1)).alias("requests"), F.sum("contentSize").alias("bytes"))


def read_days(spark: SparkSession, path: str, part: str, schema: str, days: dict[str, str]) -> DataFrame:
    """The rows of some days, given the refresh that wrote each."""
    folders = [f"{path}/{refresh}/{part}/of_day={day}" for day, refresh in days.items()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def refresh_path_summary(spark: SparkSession, path: str, logs: DataFrame) -> None:
    """Add a batch of access logs to the daily path summary at ``path``, which need not exist yet.

    Next to the summary lie its counts per client, from which distinct clients stay exact. Both are written
    anew for the days of the batch alone, into folders of their own; then a note is replaced that says for
    each day which folder counts. So readers see a day before or after the refresh, never half of it. Folders that
    the note no longer names stay for readers that still use them.
    """
    refresh = f"refresh-{uuid.uuid4().hex}"
    current = read_note(spark, f"{path}/_days") or {}
    batch = f"{path}/{refresh}/batch"
    client_days(logs).write.parquet(batch)
    fresh = spark.read.schema(CLIENT_DAYS).parquet(batch)
    days = [str(r.day) for r in fresh.select("day").distinct().collect()]
    if not days:
        return
    before = read_days(spark, path, "clients", CLIENT_DAYS, {day: current[day] for day in days if day in current})
    clients = fresh.unionByName(before).groupBy("day", "path", "ipAddress").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))

    def write(rows: DataFrame, part: str) -> None:
        spread_for_write(rows.withColumn("of_day", F.col("day")), ["of_day"]).write.partitionBy("of_day").parquet(f"{path}/{refresh}/{part}")

    write(clients, "clients")
    counted = read_days(spark, path, "clients", CLIENT_DAYS, dict.fromkeys(days, refresh))
    summary = counted.groupBy("day", "path").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("clients")
    )
    write(summary, "summary")
    write_note(spark, f"{path}/_days", current | dict.fromkeys(days, refresh))


def path_summary(spark: SparkSession, path: str) -> DataFrame:
    """The daily path summary: day, path, requests, bytes and distinct clients."""
    return read_days(spark, path, "summary", PATH_DAYS, read_note(spark, f"{path}/_days") or {})


def refreshed_path_summary(spark: SparkSession, path: str, *batches: DataFrame) -> DataFrame:
    """Add batches to the summary at ``path`` one after the other and return it."""
    prepare(spark)
    for logs in batches:
        refresh_path_summary(spark, path, logs)
    return path_summary(spark, path)
