"""Landing streams, sinks and catalog: restarts, layouts, appends, compaction, publishing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logtables import catalog
from logtables.plans import  streams
from logtables.schemas import ENVELOPE
from logtables.sources.bus import replay_stream
from logtables.streaming import partials

BASE = dt.datetime(2025, 3, 30, 10, 0, 0, tzinfo=dt.timezone.utc)


def line(i, code=200, size="5"):
    """A made-up access-log line for the tests."""
    return f'10.0.0.{i % 3} - u{i} [30/Mar/2025:10:{i % 60:02d}:00 +0000] "GET /p{i % 4}?q={i} HTTP/1.1" {code} {size}'


def records(spark, rows):
    """rows: (offset, value text or None, topic, seconds after BASE)"""
    data = [
        (None, None if v is None else v.encode(), topic, 0, off, BASE + dt.timedelta(seconds=sec), 0)
        for off, v, topic, sec in rows
    ]
    return spark.createDataFrame(data, ENVELOPE)


def write_chunk(spark, rows, folder):
    records(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def device(i, t, app="a"):
    return '{"deviceId":%d,"appName":"%s","time":%d}' % (i, app, t)


def test_sliding_windows_match_brute_force(spark, scratch):
    src = f"{scratch}/bus"
    rows = [(i, line(i), "weblog.edge", sec) for i, sec in enumerate([0, 3, 4, 12, 31, 31, 90])]
    write_chunk(spark, rows, src)
    # Made-up end-of-replay record far in the future, so every real window closes.
    end = [(None, line(0).encode(), "weblog.edge", 0, 99, dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc), 0)]
    spark.createDataFrame(end, ENVELOPE).write.parquet(f"{scratch}/end")
    stream = replay_stream(spark, src).unionByName(replay_stream(spark, f"{scratch}/end"))
    got = {(r.window_start, r.requests) for r in streams.sliding_window_request_counts(stream, f"{scratch}/out").collect()}
    expected = {}
    for _, _, _, sec in rows:
        t = int(BASE.timestamp()) + sec
        for start in range(t - t % 5 - 25, t + 1, 5):
            expected[start] = expected.get(start, 0) + 1
    assert {(int(ws.replace(tzinfo=dt.timezone.utc).timestamp()), n) for ws, n in got} == set(expected.items())


def test_stream_dedupe_passes_each_position_once(spark, scratch):
    src = f"{scratch}/bus"
    rows = [(0, line(0), "weblog.edge", 0), (1, line(1), "weblog.edge", 1), (2, line(1), "weblog.edge", 2)]
    write_chunk(spark, rows, src)
    write_chunk(spark, rows[:2], src)  # a replayed chunk: same positions again
    got = streams.dedupe_stream(replay_stream(spark, src), f"{scratch}/out")
    assert sorted(r.offset for r in got.collect()) == [0, 1, 2]


def test_count_batches_one_hour_per_batch(spark, scratch):
    src = f"{scratch}/bus"
    hours = [
        [(0, line(0), "weblog.edge", 0), (1, "junk", "weblog.edge", 10)],
        [(2, "junk", "weblog.api", 3600)],
        [(3, line(3), "weblog.api", 7300), (4, line(4), "weblog.legacy", 7400), (5, None, "weblog.api", 7500)],
    ]
    for i, rows in enumerate(hours):
        folder = f"{src}/hour{i}"
        write_chunk(spark, rows, folder)
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                # File times in hour order: the replay reads the oldest file first.
                os.utime(os.path.join(folder, name), (1_000_000_000 + i, 1_000_000_000 + i))
    records = replay_stream(spark, src, max_files_per_trigger=1, recursive=True)
    got = streams.count_batches(records, f"{scratch}/out")
    rows = sorted((r.batch_hour.hour, r.records, r.valid_rows) for r in got.collect())
    assert rows == [(10, 2, 1), (11, 1, 0), (12, 3, 2)]
    assert spark.read.parquet(f"{scratch}/out/table").count() == 3
    folders = sorted(n for n in os.listdir(f"{scratch}/out/table") if n.startswith("arrival_hour="))
    assert len(folders) == 2


def test_count_batches_parses_one_file_in_several_tasks(spark, scratch):
    # Made-up log lines of 640 random hex digits each, which shuffle files hardly compress.
    path = F.concat(*(F.sha2(F.concat("id", F.lit(f" {i}")), 256) for i in range(10)))
    text = F.concat(F.lit('192.0.2.1 - - [30/Mar/2025:10:00:00 +0000] "GET /'), path, F.lit(' HTTP/1.1" 200 5'))
    value = F.when(F.col("id") % 10 == 0, F.lit("junk")).otherwise(text).cast("binary")
    for topic, n in (("weblog.edge", 8000), ("weblog.other", 3)):
        envelope = [F.lit(None).cast("binary"), value, F.lit(topic), F.lit(0), F.col("id"), F.lit(BASE), F.lit(0)]
        rows = spark.range(0, n, 1, 1).select(*(c.alias(name) for c, name in zip(envelope, ENVELOPE.fieldNames())))
        rows.write.mode("append").parquet(f"{scratch}/bus")
    got = streams.count_batches(replay_stream(spark, f"{scratch}/bus", max_files_per_trigger=1), f"{scratch}/out").collect()
    assert [(r.records, r.valid_rows) for r in got] == [(8000, 7200)]
    assert len([name for _, _, names in os.walk(f"{scratch}/out/table") for name in names if name.endswith(".parquet")]) > 1


def test_device_sessions_merge_touching_covers(spark, scratch):
    base = 1743292800000
    times = [base, base + 1_800_000, base + 5_400_001, base + 7_200_001]
    rows = [(i, '{"deviceId":1,"time":%d}' % t, "device.events", 0) for i, t in enumerate(times)]
    write_chunk(spark, rows, f"{scratch}/bus")
    stream = replay_stream(spark, f"{scratch}/bus")
    got = sorted((r.session_start, r.session_end, r.events) for r in
                 streams.device_session_windows(stream, f"{scratch}/out").collect())
    start = dt.datetime(2025, 3, 30)
    assert got == [
        (start, start + dt.timedelta(hours=1), 2),
        (start + dt.timedelta(milliseconds=5_400_001), start + dt.timedelta(milliseconds=9_000_001), 2),
    ]


def test_topic_list_and_kafka_options():
    from logtables.sources.bus import kafka_options, topic_list

    assert topic_list(" a, b,a ,") == ["a", "b"]
    assert topic_list(["b", "a", "b"]) == ["b", "a"]
    opts = kafka_options("h1:9092,h2:9092", "a,b,a", maxOffsetsPerTrigger="1000")
    assert opts == {
        "kafka.bootstrap.servers": "h1:9092,h2:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    with pytest.raises(ValueError):
        topic_list(" , ")


def _with_end(spark, scratch, rows, end_value, topic):
    write_chunk(spark, rows, f"{scratch}/bus")
    # Made-up end-of-replay record far in the future, so every real window closes.
    end = [(None, end_value, topic, 0, 10_000, dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc), 0)]
    spark.createDataFrame(end, ENVELOPE).write.parquet(f"{scratch}/end")
    return replay_stream(spark, f"{scratch}/bus").unionByName(replay_stream(spark, f"{scratch}/end"))


def test_tumbling_counts_and_alerts(spark, scratch):
    rows = [(i, line(i, 503 if i < 3 else 200, "7"), "weblog.api", i) for i in range(25)]  # minute 0: 25 requests
    rows += [(100 + i, line(i, 500), "weblog.api", 65 + i) for i in range(5)]  # minute 1: 5 errors, too few
    stream = _with_end(spark, scratch, rows, line(0).encode(), "weblog.api")
    counts = streams.stream_tumbling_status_counts(stream, f"{scratch}/counts")
    got = sorted((r.window_start.minute, r.responseCode, r.requests, r.bytes) for r in counts.collect())
    assert got == [(0, 200, 22, 154), (0, 503, 3, 21), (1, 500, 5, 25)]
    stream = _with_end(spark, f"{scratch}/again", rows, line(0).encode(), "weblog.api")
    alerts = streams.stream_error_rate_alerts(stream, f"{scratch}/alerts")
    assert [(r.window_start.minute, r.requests, r.server_errors) for r in alerts.collect()] == [(0, 25, 3)]


def test_app_event_counts_with_late_events(spark, scratch):
    base = 1743292800000  # 2025-03-30T00:00:00Z
    msgs = [(1, base, "a"), (2, base + 60_000, "a"), (1, base + 120_000, "a"), (3, base + 400_000, "b"),
            (4, base - 86_400_000 * 2, "a")]  # an event two days late
    rows = [(i, '{"deviceId":%d,"time":%d,"appName":"%s"}' % m, "device.events", i) for i, m in enumerate(msgs)]
    rows.append((9, '{"deviceId":5,"time":%d}' % (base + 10), "device.events", 9))  # no app name
    write_chunk(spark, rows, f"{scratch}/bus")
    stream = replay_stream(spark, f"{scratch}/bus")
    got = sorted(((r.window_start - dt.datetime(2025, 3, 30)).total_seconds(), r.appName or "", r.events, r.devices)
                 for r in streams.app_event_counts(stream, f"{scratch}/out").collect())
    assert got == [(-172800.0, "a", 1, 1), (0.0, "", 1, 1), (0.0, "a", 3, 2), (300.0, "b", 1, 1)]


def test_wrong_clocks_count_alike_in_one_batch_and_in_many(spark, scratch):
    base = 1743292800000
    # Made-up events: a time in seconds, a clock years ahead, and a session whose parts come in different batches.
    times = [[base, base + 1_700_000], [base // 1000, base + 10**11], [base + 3_000_000, base - 600_000], [base + 60_000]]
    for c, chunk in enumerate(times):
        rows = [(10 * c + i, '{"deviceId":%d,"time":%d,"appName":"a"}' % (i % 2, t), "device.events", c) for i, t in enumerate(chunk)]
        write_chunk(spark, rows, f"{scratch}/bus/c{c}")
    for job in (streams.device_session_windows, streams.app_event_counts):
        one = job(replay_stream(spark, f"{scratch}/bus", recursive=True), f"{scratch}/one-{job.__name__}")
        many = job(replay_stream(spark, f"{scratch}/bus", 1, recursive=True), f"{scratch}/many-{job.__name__}")
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
        assert sum(r.events for r in many.collect()) == 7


def test_batch_counts_survive_a_restart(spark, scratch):
    write_chunk(spark, [(0, line(0), "weblog.edge", 0), (1, "junk", "weblog.edge", 5)], f"{scratch}/bus/a")
    streams.count_batches(replay_stream(spark, f"{scratch}/bus", recursive=True), f"{scratch}/out")
    write_chunk(spark, [(2, line(2), "weblog.edge", 3600)], f"{scratch}/bus/b")
    got = streams.count_batches(replay_stream(spark, f"{scratch}/bus", recursive=True), f"{scratch}/out")
    assert sorted((r.batch_hour.hour, r.records, r.valid_rows) for r in got.collect()) == [(10, 2, 1), (11, 1, 1)]
    with pytest.raises(ValueError):
        partials.refuse_other_checkpoint(spark, f"{scratch}/out/counts", f"{scratch}/other")


COMMITS = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, commit_metadata string"
