"""Common Log Format field extractors.

Each field is matched on its own, so a damaged line still yields the fields
that survive.  A failed match is null, never empty text.  ``\\d`` and ``\\s``
are ASCII classes in Java regular expressions, as the format requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwright.functions.parsing import clf_local_time, nonempty

# Leading run of non-space characters followed by white space (dotless hosts allowed).
HOST_PATTERN = r"^(\S+)\s"
# Bracketed dd/Mon/yyyy:HH:mm:ss followed by a space, a sign and four digits.
TIME_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]"
# Quoted request: method, endpoint and an optional protocol.  It matches what
# "(\S+)\s(\S+)\s*(\S*)" matches, but an endpoint is either a whole run of characters
# or ends at a quote, so a line without a closing quote is not tried at every length.
REQUEST_PATTERN = r"\"(\S++)\s(\S++(?=\s+\S*\")|\S+(?=\"))\s*(\S*)\""
# First three-digit number with white space on both sides.
STATUS_PATTERN = r"\s(\d{3})\s"
# Digits ending the line after white space.
SIZE_PATTERN = r"\s(\d+)\z"
# A whole line in the usual form.  No quote stands before or inside the request and the size
# fits a bigint, so each of the seven fields is found.  Other lines may have them all too.
COMPLETE_PATTERN = (r"^[^\s\"]+ [^\s\"]+ [^\s\"]+ " + TIME_PATTERN
                    + r" \"[^\s\"]+ [^\s\"]+ [^\s\"]+\" \d{3} \d{1,18}\z")

FIELDS = ["host", "ts_text", "method", "endpoint", "protocol", "status", "content_size"]


def _extract(value: Column, pattern: str, group: int) -> Column:
    return nonempty(F.regexp_extract(value, pattern, group))


def _request_parts(value: Column) -> list[Column]:
    """Method, endpoint and protocol of the quoted request, as aliased columns."""
    return [_extract(value, REQUEST_PATTERN, i).alias(name) for i, name in enumerate(("method", "endpoint", "protocol"), 1)]


def log_fields(value: Column) -> list[Column]:
    """The seven parsed fields of a raw log line, as aliased columns."""
    return [
        _extract(value, HOST_PATTERN, 1).alias("host"),
        _extract(value, TIME_PATTERN, 1).alias("ts_text"),
        *_request_parts(value),
        _extract(value, STATUS_PATTERN, 1).try_cast("int").alias("status"),
        _extract(value, SIZE_PATTERN, 1).try_cast("bigint").alias("content_size"),
    ]


def surely_complete(value: Column) -> Column:
    """Whether one search shows that no field of the line is missing; false where only parsing can tell."""
    return F.coalesce(value.rlike(COMPLETE_PATTERN), F.lit(False))


def has_status(value: Column) -> Column:
    return F.coalesce(value.rlike(STATUS_PATTERN), F.lit(False))


def has_size(value: Column) -> Column:
    return F.coalesce(value.rlike(SIZE_PATTERN), F.lit(False))


def log_time(ts_text: Column) -> Column:
    """Local time shown in the line, ignoring its offset; null when absent or impossible."""
    return clf_local_time(ts_text)


def log_time_utc(ts_text: Column) -> Column:
    """The same instant in UTC: local time minus the line's numeric offset (e.g. -0400 adds four hours)."""
    local = log_time(ts_text)
    sign = F.when(F.substring(ts_text, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(ts_text, 23, 2).try_cast("int") * 60 + F.substring(ts_text, 25, 2).try_cast("int"))
    return local - F.make_dt_interval(F.lit(0), F.lit(0), minutes)
