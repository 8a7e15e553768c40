"""Access-log and device-message parsing on hand-made lines and messages."""

import pytest
from logtables.operators.parsing import access_rejects, device_rejects, parse_access_records, parse_device_records

# All lines and messages below are made up for the tests, some deliberately broken.
T = "[02/Jan/2024:03:04:05 +0000]"
R = '"GET /a HTTP/1.1"'

ACCESS_CASES = [
    ('203.0.113.9 - - [03/Feb/2023:04:15:09 +0530] "GET /docs/guide.html HTTP/1.1" 200 7310', ("203.0.113.9", 200, 7310)),
    ('198.51.100.4 - - [9/Mar/2022:7:08:41 -0500] "GET /index.txt HTTP/1.1" 200 512', ("198.51.100.4", 200, 512)),
    (f"192.0.2.1 - - {T} {R} 304 -", ("192.0.2.1", 304, 0)),
    (f'192.0.2.1 - - {T} {R} 200 5 "-" "agent/1.0"', ("192.0.2.1", 200, 5)),
    (f"www.example.com 192.0.2.1 - - {T} {R} 200 5", ("192.0.2.1", 200, 5)),
    (f"::1 - - {T} {R} 099 +5", ("::1", 99, 5)),
    (f"192.0.2.1 - - {T} {R} 200 -5", ("192.0.2.1", 200, -5)),
    (f"192.0.2.1 - - [soon +0000] {R} 200 5", ("192.0.2.1", 200, 5)),
    (f"192.0.2.1 - - {T} {R} 200 5\r\n192.0.2.2 - - {T} {R} 404 6", ("192.0.2.1", 200, 5)),
    (f"192.0.2.1 - - {T} {R} 200 12kb", "bad_size"),
    (f"192.0.2.1 - - {T} {R} 200 9223372036854775808", "bad_size"),
    (f"192.0.2.1 - - {T} {R} 200 1.5", "bad_size"),
    (f"192.0.2.1 - - {T} {R} 2000 5", "no_match"),
    (f'192.0.2.1 - - {T} "-" 408 -', "no_match"),
    (f'192.0.2.1 - - {T} "GET /a b HTTP/1.1" 200 5', "no_match"),
    (f"192.0.2.1 - - [02/Jan/2024:03:04:05] {R} 200 5", "no_match"),
    ("", "no_match"),
    (None, "null_value"),
]


def _records(spark, values, binary=True):
    rows = [("t", 0, i, None if v is None else (v.encode("utf-8") if binary else v)) for i, v in enumerate(values)]
    kind = "binary" if binary else "string"
    return spark.createDataFrame(rows, f"topic string, partition int, offset long, value {kind}")


def test_access_lines(spark):
    df = _records(spark, [c[0] for c in ACCESS_CASES])
    got = {r.offset: r for r in parse_access_records(df, keep=["offset"]).collect()}
    rejects = {r.offset: r.reason for r in access_rejects(df).collect()}
    for i, (_, expected) in enumerate(ACCESS_CASES):
        if isinstance(expected, tuple):
            row = got[i]
            assert (row.ipAddress, row.responseCode, row.contentSize) == expected, i
            assert i not in rejects
        else:
            assert i not in got and rejects[i] == expected, i


def test_access_full_row_and_white_space_in_date(spark):
    df = _records(spark, [ACCESS_CASES[0][0], f"192.0.2.1 - - [02/Jan/2024:03:04:05\t+0000] {R} 200 5"])
    rows = sorted(parse_access_records(df, keep=["offset"]).collect(), key=lambda r: r.offset)
    assert tuple(rows[0])[:9] == (
        "203.0.113.9", "-", "-", "03/Feb/2023:04:15:09 +0530", "GET", "/docs/guide.html", "HTTP/1.1", 200, 7310,
    )
    assert rows[1].dateTimeString == "02/Jan/2024:03:04:05\t+0000"


def test_invalid_utf8_becomes_replacement(spark):
    # A made-up line with a deliberately invalid byte in its path.
    raw = f"192.0.2.1 - - {T} ".encode() + b'"GET /a\xff HTTP/1.1" 200 5'
    df = spark.createDataFrame([("t", 0, 0, raw)], "topic string, partition int, offset long, value binary")
    (row,) = parse_access_records(df).collect()
    assert row.endpoint == "/a�"


def test_long_token_parses_quickly(spark):
    # A 200,000-character path: the search must stay linear in the line length.
    line = f"192.0.2.1 - - {T} " + '"GET /' + "x" * 200_000 + ' HTTP/1.1" 200 5'
    df = _records(spark, [line, "y" * 200_000])
    assert parse_access_records(df).count() == 1


DEVICE_CASES = [
    ('{"appName":"notes","deviceId":7,"time":1717200000000}', (1717200000000, 7, None, "notes", 0.0, 0.0)),
    ('{"time":5}] x', "not_object"),
    ('{"time":5}]', "not_object"),
    ('{"time":5}],[1', "not_object"),
    ('{"time":5},{"closing element":"1"}', "not_object"),
    ('{"time":"5\\n"}', "bad_field"),
    ('{"time":5,"lat":"1.5\\n"}', "bad_field"),
    ('{"time":5,"deviceId":2,"deviceModel":"m","appName":"地图","lat":39.5,"lng":-116.25}', (5, 2, "m", "地图", 39.5, -116.25)),
    ("{}", (0, 0, None, None, 0.0, 0.0)),
    ('{"time":5,"extra":[1]}', (5, 0, None, None, 0.0, 0.0)),
    ('{"time":"5","lat":"1.5"}', (5, 0, None, None, 1.5, 0.0)),
    ('{"time":null,"appName":12}', (0, 0, None, "12", 0.0, 0.0)),
    ("{time:5}", (5, 0, None, None, 0.0, 0.0)),
    ('{"TIME":5}', (0, 0, None, None, 0.0, 0.0)),
    (' \n{"time":7}\t', (7, 0, None, None, 0.0, 0.0)),
    ('{"time":"abc"}', "bad_field"),
    ('{"time":1.9}', "bad_field"),
    ('{"time":9223372036854775807}', "bad_field"),
    ('{"lat":"n/a"}', "bad_field"),
    ('{"lat":1e400}', "bad_field"),
    ('{"time":5', "not_object"),
    ('[{"time":5}]', "not_object"),
    ('{"time":5}{"time":6}', "not_object"),
    ('﻿{"time":5}', "not_object"),
    ("", "not_object"),
    (None, "null_value"),
]


def test_device_messages(spark):
    df = _records(spark, [c[0] for c in DEVICE_CASES], binary=False)
    good = {r.offset: r for r in parse_device_records(df, on_error="drop", keep=["offset"]).collect()}
    bad = {r.offset: r.reason for r in device_rejects(df).collect()}
    for i, (_, expected) in enumerate(DEVICE_CASES):
        if isinstance(expected, tuple):
            assert tuple(good[i])[:6] == expected, i
        else:
            assert i not in good and bad[i] == expected, i


def test_device_fail_mode_raises(spark):
    df = _records(spark, ['{"time":5}', '{"time":"abc"}'], binary=False)
    with pytest.raises(Exception, match="bad device message"):
        parse_device_records(df, on_error="fail").collect()


def test_conform_gives_fixed_schema_even_when_empty(spark):
    from logtables.schemas import ACCESS_LOG, conform

    df = spark.createDataFrame([], "contentSize string, ipAddress string, extra int, responseCode string, "
                                   "method string, endpoint string, protocol string, userID string, "
                                   "clientIdentd string, dateTimeString string")
    out = conform(df, ACCESS_LOG)
    assert out.schema.simpleString() == ACCESS_LOG.simpleString() and out.count() == 0
