"""Table-level parsing of bus records into access-log and device-event rows.

Each parse runs once per record: the parsed struct is produced by a generator
(``explode`` of a one-element array), which Catalyst does not inline into the
filters that follow, so the pattern search and the JSON decode are not repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.functions.access import (
    access_log_fields, access_log_match, decode_utf8, match_tokens, quoted_pair, reject_reason,
)
from logtables.functions.device import device_event_fields, event_day, raw_object
from logtables.schemas import ACCESS_COLUMNS, DEVICE_COLUMNS

WEBLOG_TOPICS = ("weblog.edge", "weblog.api", "weblog.legacy")
DEVICE_TOPIC = "device.events"


def _once(df: DataFrame, keep: Sequence[str | Column], parsed: Column) -> DataFrame:
    return df.select(*keep, F.explode(F.array(parsed)).alias("_p"))


def _access_parsed(df: DataFrame, keep: Sequence[str], line: str) -> DataFrame:
    """Add the parsed struct ``_p``: match once, split once, then build the fields."""
    df = df.select(*keep, line, access_log_match(F.col(line)).alias("_m"))
    df = df.select(*keep, line, "_m", match_tokens(F.col("_m")).alias("_t"))
    return _once(df, [*keep, line], access_log_fields(F.col("_m"), F.col("_t")))


def _text(df: DataFrame) -> Column:
    """The record value as text whatever its stored type."""
    value_type = dict(df.dtypes)["value"]
    return decode_utf8(F.col("value")) if value_type == "binary" else F.col("value")


def parse_access_records(records: DataFrame, keep: Iterable[str] = (), on_error: str = "drop") -> DataFrame:
    """Parse the ``value`` of each record into the nine access-log columns.

    Lines that do not match, have a bad size or are null yield no row with
    ``on_error="drop"`` (the default) and fail the job with ``"fail"``.
    ``keep`` names record columns (``topic``, ``timestamp``...) carried along
    after the nine columns.
    """
    keep = list(keep)
    df = records.select(*keep, _text(records).alias("_line"))
    df = _access_parsed(df, keep, "_line")
    reason = reject_reason(F.col("_line"), F.col("_p"))
    if on_error == "fail":
        df = df.where(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("bad access-log line: "), reason))))
    elif on_error == "drop":
        df = df.where(F.col("_p.matched") & F.col("_p.size_ok"))
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    return df.select(*[F.col(f"_p.{c}").alias(c) for c in ACCESS_COLUMNS], *keep)


def parse_combined_records(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The rows of ``parse_access_records`` with ``referrer`` and ``userAgent`` after the nine columns."""
    keep = list(keep)
    df = records.select(*keep, _text(records).alias("_line"))
    df = df.select(*keep, "_line", quoted_pair(F.col("_line"), access_log_match(F.col("_line"))).alias("_q"))
    df = _access_parsed(df, [*keep, "_q"], "_line").where(F.col("_p.matched") & F.col("_p.size_ok"))
    return df.select(*[F.col(f"_p.{c}").alias(c) for c in ACCESS_COLUMNS], "_q.referrer", "_q.userAgent", *keep)


def access_rejects(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Records the access-log parser drops, with the line and the reason.

    ``line`` is the value as text (null for a null value); ``reason`` is
    ``null_value``, ``no_match`` or ``bad_size``. ``keep`` adds record columns.
    """
    cols = ["topic", "partition", "offset", *keep]
    df = records.select(*cols, _text(records).alias("line"))
    df = _access_parsed(df, cols, "line")
    df = df.select(*cols, "line", reject_reason(F.col("line"), F.col("_p")).alias("reason"))
    return df.where(F.col("reason").isNotNull())


def access_status(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Each record with ``parsed`` (bool) and the nine columns where it parsed."""
    keep = list(keep)
    df = records.select(*keep, _text(records).alias("_line"))
    df = _access_parsed(df, keep, "_line")
    ok = F.col("_p.matched") & F.col("_p.size_ok")
    return df.select(*keep, F.coalesce(ok, F.lit(False)).alias("parsed"), *[F.col(f"_p.{c}").alias(c) for c in ACCESS_COLUMNS])


def parse_device_records(
    records: DataFrame,
    on_error: str = "fail",
    tz: str = "UTC",
    keep: Iterable[str] = (),
    with_day: bool = True,
) -> DataFrame:
    """Decode each record's JSON ``value`` into the six device-event columns.

    ``on_error="fail"`` (the default) fails the job on the first bad record;
    ``"drop"`` leaves bad records out. With ``with_day`` an ``event_day``
    column (``yyyy/MM/dd`` in ``tz``) follows the six columns.
    """
    keep = list(keep)
    df = records.select(*keep, _text(records).alias("_msg"))
    df = df.select(*keep, "_msg", raw_object(F.col("_msg")).alias("_o"))
    df = _once(df, keep, device_event_fields(F.col("_msg"), F.col("_o")))
    status = F.col("_p.status")
    if on_error == "fail":
        df = df.where(
            F.when(status == "ok", F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("bad device message: "), status))
            )
        )
    elif on_error == "drop":
        df = df.where(status == "ok")
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    cols = [F.col(f"_p.{c}").alias(c) for c in DEVICE_COLUMNS]
    if with_day:
        cols.append(event_day(F.col("_p.time"), tz).alias("event_day"))
    return df.select(*cols, *keep)


def device_status(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Each record with the decode ``status`` and the six columns."""
    keep = list(keep)
    df = records.select(*keep, _text(records).alias("_msg"))
    df = df.select(*keep, "_msg", raw_object(F.col("_msg")).alias("_o"))
    df = _once(df, [*keep, "_msg"], device_event_fields(F.col("_msg"), F.col("_o")))
    return df.select(*keep, F.col("_msg").alias("message"), F.col("_p.status").alias("status"),
                     *[F.col(f"_p.{c}").alias(c) for c in DEVICE_COLUMNS])


def device_rejects(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Records the device decoder deems bad, with the message and the reason.

    ``reason`` is ``null_value``, ``not_object`` or ``bad_field``. ``keep`` adds record columns.
    """
    cols = ["topic", "partition", "offset", *keep]
    df = device_status(records, keep=cols)
    return df.where(F.col("status") != "ok").select(*cols, "message", F.col("status").alias("reason"))
