"""Strict, never-failing parsers for text fields.

Every parser returns null for text it cannot read instead of raising, so the
same expressions work with ANSI mode on, and malformed rows can be counted or
quarantined rather than stopping a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign then ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Month/day/two-digit-year, one or two digits for month and day.
SHORT_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"

# English month abbreviations, as written in web-server logs.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nonempty(c: Column) -> Column:
    """Null for an empty string, the value otherwise; ``c`` is computed once."""
    return F.nullif(c, F.lit(""))


def parse_int(text: Column, type_: str = "int", trim: bool = True) -> Column:
    """Integer from text with an optional sign, or null."""
    t = strip_space(text) if trim else text
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_))


def parse_decimal(text: Column, type_: str = "double", trim: bool = True) -> Column:
    """Number from text of the form [sign]digits[.digits], or null (NaN, '$4.99', '1,99' fail)."""
    t = strip_space(text) if trim else text
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_))


def is_json_object(text: Column) -> Column:
    """Whether text is exactly one valid JSON object; false for null.

    The parser stops after the first value, so the text is put inside a list
    and inside an object: only a single whole value fits into both.  An object
    that repeats a name is not accepted.
    """
    wrapped = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"value":', "}"))]
    return F.json_object_keys(text).isNotNull() & wrapped[0].isNotNull() & wrapped[1].isNotNull()


def parse_short_date(text: Column, pivot: int = 69) -> Column:
    """Date from M/D/YY text; years at or above ``pivot`` are 19xx, below it 20xx.

    Impossible dates (2/30/24) give null.
    """
    m = F.regexp_extract(text, SHORT_DATE_PATTERN, 1)
    d = F.regexp_extract(text, SHORT_DATE_PATTERN, 2)
    yy = F.regexp_extract(text, SHORT_DATE_PATTERN, 3)
    year = F.when(yy.cast("int") >= pivot, F.lit(1900) + yy.cast("int")).otherwise(F.lit(2000) + yy.cast("int"))
    iso = F.concat_ws("-", year.cast("string"), m, d)
    return F.when(text.rlike(SHORT_DATE_PATTERN), F.try_to_date(iso, "yyyy-M-d"))


def parse_compact_date(text: Column) -> Column:
    """Date from yyyyMMdd text, null when malformed or not a real date."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(text: Column) -> Column:
    """Date from exactly yyyy-MM-dd text, null otherwise."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def month_number(abbrev: Column) -> Column:
    """1-12 for an English month abbreviation (case-sensitive), else null."""
    table = F.create_map(*[x for i, name in enumerate(MONTHS) for x in (F.lit(name), F.lit(i + 1))])
    return F.try_element_at(table, abbrev)


def clf_local_time(ts_text: Column) -> Column:
    """Zone-less timestamp from 'dd/Mon/yyyy:HH:mm:ss ...', ignoring any offset.

    The month abbreviation is matched case-sensitively; a date that does not
    exist (31/Feb) gives null.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(ts_text, start, length)

    return F.try_make_timestamp_ntz(
        part(8, 4).try_cast("int"), month_number(part(4, 3)), part(1, 2).try_cast("int"),
        part(13, 2).try_cast("int"), part(16, 2).try_cast("int"), part(19, 2).try_cast("decimal(8,6)"),
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Date from three integers, null when they do not form a real date."""
    return F.try_to_date(F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string")), "yyyy-M-d")
