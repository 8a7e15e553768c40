"""Access-log line parsing and derived columns.

A line yields a row when the Common Log Format pattern below is found in it
(searched, not anchored; the first match wins). Text before the match is
skipped and text after it (referrer, agent) is ignored. A matching line whose
size is neither ``-`` nor a signed 64-bit integer is rejected, as is a null
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Common Log Format pattern: address, identd, user, [date zone],
# "method endpoint protocol", three-digit status, size. The leading
# look-behind only makes a match start at the beginning of a token, which is
# where the leftmost match always starts anyway; it keeps the unanchored search
# linear on very long tokens.
ACCESS_LOG_PATTERN = (
    r'(?<!\S)(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+)'
)

# What follows the match in Combined Log Format: two quoted texts, in which a backslash
# keeps the character after it from ending the text.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
QUOTED_PAIR = rf"(?s)^ {_QUOTED} {_QUOTED}"

# Java's white-space class, the one the pattern's \s and \S refer to.
_WHITE_SPACE = r"[ \t\n\x0B\f\r]"

# Request time as written in the brackets, e.g. 9/Mar/2022:7:08:41 -0500.
REQUEST_TIME_SHAPE = (
    r"^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{1,2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
)
REQUEST_TIME_FORMAT = "d/MMM/yyyy:H:mm:ss Z"


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def content_size(token: Column) -> Column:
    """``-`` gives 0; an optional sign and ASCII digits within 64 bits give the number; else null."""
    return (
        F.when(token == "-", F.lit(0).cast("long"))
        .when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("long"))
    )


def status_code(token: Column) -> Column:
    """Three-digit status text to an integer (``099`` gives 99)."""
    return token.try_cast("int")


def access_log_match(line: Column) -> Column:
    """The first match of the pattern in the line, '' when there is none."""
    return F.regexp_extract(line, ACCESS_LOG_PATTERN, 0)


def match_tokens(match: Column) -> Column:
    """The ten white-space separated tokens of a match.

    Every field is a run of non-white-space characters and the separators are
    single characters, so splitting the match recovers the pattern's groups
    (the bracketed date is split in two at its one white-space character).
    """
    return F.split(match, _WHITE_SPACE)


def access_log_fields(match: Column, tokens: Column | None = None) -> Column:
    """A struct of the nine access-log fields from a match and its tokens.

    Also carries ``matched`` (the pattern was found) and ``size_ok`` (the size
    converted). Pass the match and its tokens as separate columns computed
    once each (see ``logtables.operators.parsing``), so one pattern search
    serves all nine fields.
    """
    m = match
    parts = match_tokens(m) if tokens is None else tokens
    p = [F.get(parts, F.lit(i)) for i in range(10)]
    # The date group runs from after "[" up to before "]" and keeps its
    # white-space character as found.
    date_start = F.length(p[0]) + F.length(p[1]) + F.length(p[2]) + F.lit(5)
    date_len = F.length(p[3]) + F.length(p[4]) - F.lit(1)
    size = content_size(p[9])
    return F.struct(
        p[0].alias("ipAddress"),
        p[1].alias("clientIdentd"),
        p[2].alias("userID"),
        F.substring(m, date_start, date_len).alias("dateTimeString"),
        F.substring(p[5], 2, 1 << 30).alias("method"),
        p[6].alias("endpoint"),
        F.substring(p[7], F.lit(1), F.length(p[7]) - F.lit(1)).alias("protocol"),
        status_code(p[8]).alias("responseCode"),
        size.alias("contentSize"),
        (F.length(m) > 0).alias("matched"),
        size.isNotNull().alias("size_ok"),
    )


def quoted_pair(line: Column, match: Column) -> Column:
    """A struct of ``referrer`` and ``userAgent``, the two quoted texts right after the match, as written; null without them."""
    tail = F.substr(line, F.instr(line, match) + F.length(match))
    texts = F.struct(F.regexp_extract(tail, QUOTED_PAIR, 1).alias("referrer"), F.regexp_extract(tail, QUOTED_PAIR, 2).alias("userAgent"))
    return F.when(tail.rlike(QUOTED_PAIR), texts)


def reject_reason(line: Column, fields: Column) -> Column:
    """Why a line yields no row: ``null_value``, ``no_match`` or ``bad_size``; null if it parses."""
    return (
        F.when(line.isNull(), F.lit("null_value"))
        .when(~fields["matched"], F.lit("no_match"))
        .when(~fields["size_ok"], F.lit("bad_size"))
    )


def request_time(date_time_string: Column) -> Column:
    """The instant a text request time names, or null.

    The text must be day (one or two digits), English month abbreviation,
    four-digit year, hour 0-23 (one or two digits), minutes, seconds, a space
    and a signed four-digit zone offset, and must name a real date and time.
    """
    return F.when(
        date_time_string.rlike(REQUEST_TIME_SHAPE),
        F.try_to_timestamp(date_time_string, F.lit(REQUEST_TIME_FORMAT)),
    )


def request_path(endpoint: Column) -> Column:
    """The endpoint up to, not including, its first ``?``."""
    return F.substring_index(endpoint, "?", 1)


def path_extension(path: Column) -> Column:
    """Lower-cased text after the last ``.`` of the path's last segment, or ''."""
    segment = F.substring_index(path, "/", -1)
    return F.when(F.instr(segment, ".") > 0, F.lower(F.substring_index(segment, ".", -1))).otherwise(
        F.lit("")
    )


_OCTET = r"([0-9]{1,3})"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_network(address: Column) -> Column:
    """The /24 network of a dotted IPv4 address (``a.b.c.0/24``), else ``other``."""
    octets = [F.regexp_extract(address, _IPV4, i).try_cast("int") for i in range(1, 5)]
    ok = address.rlike(_IPV4)
    for o in octets:
        ok = ok & (o <= 255)
    prefix = F.substring_index(address, ".", 3)
    return F.when(ok, F.concat(prefix, F.lit(".0/24"))).otherwise(F.lit("other"))


def status_class(code: Column) -> Column:
    """``1xx`` to ``5xx`` for codes 100 to 599 by first digit, else ``other``."""
    return F.when(
        (code >= 100) & (code <= 599), F.concat((code / 100).cast("int").cast("string"), F.lit("xx"))
    ).otherwise(F.lit("other"))
