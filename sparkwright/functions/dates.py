"""Calendar helpers as Column expressions (weekends, month ends, business months)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_weekend(c: Column) -> Column:
    """True on Saturday and Sunday (Spark's ``dayofweek``: Sunday 1, Saturday 7)."""
    return F.dayofweek(c).isin(1, 7)


def last_weekday_of_month(d: Column) -> Column:
    """The last Monday-to-Friday date of ``d``'s month."""
    end = F.last_day(d)
    dow = F.dayofweek(end)
    return F.when(dow == 7, F.date_sub(end, 1)).when(dow == 1, F.date_sub(end, 2)).otherwise(end)


def business_month_end(d: Column) -> Column:
    """Business month-end bucket: rows after the month's last weekday roll into next month."""
    own = last_weekday_of_month(d)
    return F.when(d > own, last_weekday_of_month(F.add_months(F.trunc(d, "month"), 1))).otherwise(own)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
