"""Tables stored as one file or as a folder of part files give the same results, and repeats are harmless."""

import json

import pytest
from logtables.plans import  reports, streams
from logtables.sinks.fs import read_note
from logtables.sources.bus import replay_table
from logtables.streaming import partials


def _as_folders(spark, source, target, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize(
    "job, name",
    [
        (streams.stream_client_request_totals, "weblog_records"),
    ],
)
def test_streams_read_folders(spark, data_dir, scratch, job, name):
    tables = f"{data_dir}/sf0.001"
    folders = _as_folders(spark, tables, scratch, [name])
    one, many = job(spark, tables), job(spark, folders)
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_dedupe_stream_reads_folders(spark, data_dir, scratch):
    # Which copy of a position passes first depends on the order of files, so positions are compared.
    folders = _as_folders(spark, f"{data_dir}/sf0.001", scratch, ["weblog_records"])
    place = ["topic", "partition", "offset"]
    passed = streams.stream_dedupe_positions(spark, folders).select(place)
    wanted = spark.read.parquet(f"{data_dir}/sf0.001/weblog_records.parquet").select(place).distinct()
    assert passed.exceptAll(wanted).count() == 0 and wanted.exceptAll(passed).count() == 0


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        replay_table(spark, scratch, "weblog_records")


def test_sample_does_not_depend_on_splits(spark, data_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before, found = spark.conf.get(key), []
    try:
        for size in ("128m", "64k"):
            spark.conf.set(key, size)
            rows = reports.sample_access_records(spark, f"{data_dir}/sf0.01", 0.05, 3)
            found.append(sorted((r.topic, r.partition, r.offset) for r in rows.select("topic", "partition", "offset").collect()))
    finally:
        spark.conf.set(key, before)
    total = spark.read.parquet(f"{data_dir}/sf0.01/weblog_records.parquet").count()
    assert found[0] == found[1] and 0.03 * total < len(found[0]) < 0.07 * total


def test_committed_start_positions(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = {r.group_id: r for r in reports.committed_start_positions(spark, tables).collect()}
    commits = {}
    for r in spark.read.parquet(f"{tables}/consumer_offsets.parquet").collect():
        key = (r.group_id, r.topic, r.partition)
        commits[key] = max(commits.get(key, (r.commit_time, -1)), (r.commit_time, r.committed_offset))
    for group, name in (("weblog-lander", "weblog_records"), ("device-lander", "device_records")):
        want = {}
        places = spark.read.parquet(f"{tables}/{name}.parquet").select("topic", "partition").distinct().collect()
        for topic, partition in sorted((r.topic, r.partition) for r in places):
            want.setdefault(topic, {})[str(partition)] = commits.get((group, topic, partition), (None, -1))[1]
        assert got[group].start_positions == json.dumps(want, separators=(",", ":"))
        assert got[group].partitions == len(places)
        assert got[group].uncommitted == sum(o == -1 for t in want.values() for o in t.values())


def test_partial_results_are_merged_step_by_step(spark, scratch):
    # A made-up stream of one client per batch, and one seen in every batch.
    total = partials.FOLDERS * 2 + 3
    for i in range(total):
        spark.createDataFrame([("a", 1, i), (f"c{i}", 2, i)], "ipAddress string, contentSize long, n int").selectExpr(
            "ipAddress", "contentSize", "timestamp_seconds(n) AS timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
    stream = spark.readStream.schema("ipAddress string, contentSize long, timestamp timestamp").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/rows")
    land = lambda: partials.land_partials(stream, partials.client_totals, partials.merged_client_totals, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    land()
    folders = read_note(spark, f"{scratch}/out/_current")["folders"]
    assert [generation for generation, _ in folders] == [1, 1, 0, 0, 0]
    totals = {r.ipAddress: (r.requests, r.bytes, r.last_seen.second) for r in partials.merged_client_totals(partials.read_partials(spark, f"{scratch}/out")).collect()}
    assert totals == {"a": (total, total, total - 1)} | {f"c{i}": (1, 2, i) for i in range(total)}
    land()
    assert read_note(spark, f"{scratch}/out/_current")["folders"] == folders
