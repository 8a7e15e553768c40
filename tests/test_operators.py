"""Sessions, graphs, sketches and percentiles against brute-force versions on built rows."""

import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtables.operators.access_reports import client_sessions, count_copies, exact_percentiles
from logtables.operators.device_reports import app_sessions
from logtables.operators.graph import bipartite_components, pagerank
from logtables.operators.sessions import assign_sessions, busy_keys, previous_in_session
from logtables.operators.sketches import heavy_hitters
from logtables.schemas import ACCESS_LOG


def brute_sessions(rows, gap):
    out = {}
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        start = prev = None
        for t in ts:
            if prev is None or t - prev > gap:
                start = t
            out.setdefault(key, []).append((t, start))
            prev = t
    return sorted((k, t, s) for k, v in out.items() for t, s in v)


def test_sessions_cross_buckets(spark):
    rng = random.Random(3)
    rows = []
    for key in ["hot", "a", "b"]:
        t = 0
        for _ in range(400 if key == "hot" else 40):
            t += rng.choice([0, 1, 5, 9, 10, 11, 30, 100])
            rows.append((key, t))
    rows.append(("a", 5))  # a repeated time
    df = spark.createDataFrame(rows, "k string, t long")
    got = assign_sessions(df, ["k"], "t", gap=10, bucket=7).select("k", "t", "session_start").collect()
    assert sorted(tuple(r) for r in got) == brute_sessions(rows, 10)


def test_sessions_of_ordinary_keys_take_one_shuffle(spark):
    rng = random.Random(4)
    rows = [(key, rng.randrange(-300, 300)) for key in "abc" for _ in range(60)] + [("a", 5), ("a", 5)]
    df = spark.createDataFrame([*rows, (None, 1), ("a", None)], "k string, t long")
    got = assign_sessions(df, ["k"], "t", gap=10)
    assert sorted(tuple(r) for r in got.collect()) == brute_sessions(rows, 10)
    plan = got.groupBy("k", "session_start").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_busy_keys_hold_more_than_an_average_partition(spark):
    rows = [("hot",)] * 40 + [("warm",)] * 20 + [(None,)] * 30 + [(f"c{i}",) for i in range(50)]
    df = spark.createDataFrame(rows, "k string")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    expected = {k for k, n in (("hot", 40), ("warm", 20), (None, 30)) if n * parts > len(rows)}
    assert {r.k for r in busy_keys(df, "k").collect()} == expected
    assert busy_keys(df.limit(0), "k").count() == 0


def test_client_sessions_of_busy_and_ordinary_clients(spark):
    rng = random.Random(6)
    requests = [("hot", 60 * rng.randrange(3000), f"/{rng.randrange(9)}", 1) for _ in range(300)]
    requests += [(f"c{i % 40}", 60 * rng.randrange(900), f"/{rng.randrange(3)}", i) for i in range(200)]
    requests += [(ip, s, None, n) for ip, s, _, n in requests[::9]] + requests[:20] + requests[-20:]
    day = dt.datetime(2025, 3, 1)
    text = [(ip, (day + dt.timedelta(seconds=s)).strftime("%d/%b/%Y:%H:%M:%S +0000"), e, n) for ip, s, e, n in requests]
    text += [(None, text[0][1], "/", 1), ("hot", "no time", "/", 1), ("c1", None, "/", 1)]
    logs = spark.createDataFrame(text, "ipAddress string, dateTimeString string, endpoint string, contentSize long")
    starts = {(k, t): s for k, t, s in brute_sessions([r[:2] for r in requests], 1800)}
    expected = {}
    for ip, s, endpoint, size in requests:
        expected.setdefault((ip, starts[ip, s]), []).append((s, endpoint, size))
    got = client_sessions(logs).select(
        "ipAddress", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "requests", "bytes", "paths"
    )
    zero = int(day.replace(tzinfo=dt.timezone.utc).timestamp())
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        (ip, zero + start, zero + max(r[0] for r in rs), len(rs), sum(r[2] for r in rs), len({r[1] for r in rs} - {None}))
        for (ip, start), rs in expected.items()
    )


@pytest.mark.parametrize("gap", [0, 1, 10, 1000])
def test_app_sessions_travel_as_slices(spark, gap):
    rng = random.Random(gap)
    rows = [(rng.randrange(3), rng.choice("ab"), rng.randrange(-900, 900) or 1) for _ in range(300)]
    rows += rows[:20] + [(7, "a", -(1 << 63)), (7, "a", 5 - (1 << 63)), (8, "a", (1 << 63) - 1), (8, "a", (1 << 63) - 12)]
    left_out = [(None, "a", 1), (1, None, 1), (1, "a", None), (1, "a", 0)]
    events = spark.createDataFrame(rows + left_out, "deviceId long, appName string, time long")
    expected = {}
    for key, t, start in brute_sessions([(r[:2], r[2]) for r in rows], gap):
        expected.setdefault((*key, start), []).append(t)
    got = app_sessions(events, gap)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert sorted(tuple(r) for r in got.collect()) == sorted((*k, max(ts), len(ts)) for k, ts in expected.items())


def test_copies_are_shuffled_with_steady_columns_first(spark):
    row = ("10.0.0.1", "-", "-", "09/Mar/2025:07:08:41 +0000", "GET", "/", "HTTP/1.1", 200, 5)
    empty = (None, *row[1:])
    got = count_copies(spark.createDataFrame([row, empty, row, empty, empty], ACCESS_LOG))
    plan = got._jdf.queryExecution().executedPlan().toString()
    keys = re.search(r"Exchange hashpartitioning\((.*)\), ENSURE", plan)[1]
    assert re.findall(r"([a-zA-Z]+)#", keys)[::8] == ["protocol", "endpoint"]
    assert got.columns == [*ACCESS_LOG.names, "copies"]
    assert {tuple(r) for r in got.collect()} == {(*row, 2), (*empty, 3)}


def test_previous_in_session(spark):
    rows = [("c", 0, "/a"), ("c", 3, "/b"), ("c", 3, "/a"), ("c", 20, "/c"), ("c", 45, "/d"), ("d", 1, "/x")]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = previous_in_session(df, ["k"], "t", "v", gap=20, bucket=4, order=["v"]).select("k", "t", "v", "_prev_value")
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [("c", 0, "/a", None), ("c", 3, "/a", "/a"), ("c", 3, "/b", "/a"), ("c", 20, "/c", "/b"),
         ("c", 45, "/d", None), ("d", 1, "/x", None)]
    )


def test_components(spark):
    links = [("u1", "ip1"), ("u2", "ip1"), ("u2", "ip2"), ("u3", "ip2"), ("u4", "ip3"), ("u5", "ip4"), ("u5", "ip3"),
             ("u6", "ip6")]
    df = spark.createDataFrame(links, "user string, ip string")
    got = {r.user: r.component for r in bipartite_components(df, "user", "ip").collect()}
    assert got == {"u1": "u1", "u2": "u1", "u3": "u1", "u4": "u4", "u5": "u4", "u6": "u6"}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.score for r in pagerank(e, n).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((5, 5))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(5, 0.2)
    for _ in range(1000):
        dangling = sum(r[idx[x]] for x in nodes if x not in out)
        r = 0.15 / 5 + 0.85 * (m @ r + dangling / 5)
    for x in nodes:
        assert math.isclose(got[x], r[idx[x]], abs_tol=1e-8)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)


def test_heavy_hitters(spark):
    rng = random.Random(5)
    items = ["hot"] * 3000 + ["warm"] * 300 + ["edge"] * 101 + [f"c{rng.randrange(20000)}" for _ in range(6599)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "ip string").repartition(7)
    got = {r.ip: r.est_requests for r in heavy_hitters(df, "ip", 0.01, 0.001).collect()}
    n = len(items)
    assert {"hot", "warm", "edge"} <= set(got)
    for ip, est in got.items():
        true = items.count(ip)
        assert true - 0.001 * n <= est <= true
        assert true >= 0.005 * n


@pytest.mark.parametrize("slices", [1, 3, 64])
def test_exact_percentiles(spark, slices):
    rng = random.Random(9)
    vals = [(g, rng.randrange(500)) for g in range(3) for _ in range(rng.randrange(1, 400))]
    vals += [(3, 7)] * 50  # one group holding a single repeated value
    df = spark.createDataFrame(vals, "g int, v long")
    qs = {"p50": 0.5, "p95": 0.95}
    got = {r.g: (r.requests, r.p50, r.p95) for r in exact_percentiles(df, "g", "v", qs, slices).collect()}
    for g in range(4):
        xs = sorted(v for gg, v in vals if gg == g)
        n = len(xs)
        assert got[g] == (n, xs[math.ceil(0.5 * n) - 1], xs[math.ceil(0.95 * n) - 1])


def test_components_on_a_long_chain(spark):
    n = 200
    links = [(f"u{i:04d}", f"ip{i}") for i in range(n)] + [(f"u{i + 1:04d}", f"ip{i}") for i in range(n - 1)]
    df = spark.createDataFrame(links, "user string, ip string")
    got = {r.user: r.component for r in bipartite_components(df, "user", "ip", max_rounds=30).collect()}
    assert set(got.values()) == {"u0000"} and len(got) == n
