"""Erasing rows, listing folders and refreshing the daily path summary."""

import os

import pytest
from pyspark.sql import functions as F
from logtables.plans import upkeep
from logtables.schemas import ACCESS_LOG


def log_row(client, user="-", size=1, time="30/Mar/2025:10:00:00 +0000", endpoint="/"):
    """A made-up access-log row for the tests."""
    return (client, "-", user, time, "GET", endpoint, "HTTP/1.1", 200, size)


def file_times(folder):
    return {f"{at}/{n}": os.stat(f"{at}/{n}").st_mtime_ns for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


LONG = "x" * 300
ROWS = [log_row(c, u, i) for i, (c, u) in enumerate([("007", "ann"), ("7", "-"), (LONG, "-"), (LONG + "y", "ann"), ("a+b %", "Ann"), ("é", "bob"), ("7", "bob")])]


def test_summary_refreshes_only_days_of_the_batch(spark, scratch):
    rows = [log_row(f"c{i % 4}", size=i, time=f"{1 + i % 5}/Apr/2025:23:30:00 {zone}", endpoint=f"/p{i % 3}?{i}") for i in range(60) for zone in ("+0000", "-0500")]
    rows.append(log_row("c", time="no time"))
    logs, path = spark.createDataFrame(rows, ACCESS_LOG), f"{scratch}/summary"
    first, late = logs.where("contentSize < 40"), logs.where("contentSize >= 40 AND dateTimeString LIKE '2/Apr%'")
    upkeep.refreshed_path_summary(spark, path, first)
    times = file_times(path)
    got = upkeep.refreshed_path_summary(spark, path, late, late.limit(0))
    day = F.to_date(F.try_to_timestamp("dateTimeString", F.lit("d/MMM/yyyy:HH:mm:ss Z")))
    afresh = first.unionAll(late).where("dateTimeString != 'no time'").groupBy(day.alias("day"), F.split("endpoint", "[?]")[0].alias("path")).agg(
        F.count("*").alias("requests"), F.sum("contentSize").alias("bytes"), F.count_distinct("ipAddress").alias("clients"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, afresh.collect()))
    untouched = [f for f in got.inputFiles() if f.removeprefix("file://") in times]
    assert {f.split("of_day=")[1][:10] for f in untouched} == {"2025-04-01", "2025-04-04", "2025-04-05", "2025-04-06"}
    assert upkeep.path_summary(spark, f"{scratch}/none").count() == 0
