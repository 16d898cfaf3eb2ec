"""Time-series operators over many series at once.

Every operator takes the series key columns and the order column and works on
all series together with windows partitioned by the key.  Windows sharing one
partitioning and ordering are evaluated after a single sort.  A series is
processed in one task, which suits many series of bounded length (such as one
row per trading day per symbol).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: list[str], order: str, n: int):
    """Frame of the current row and the ``n - 1`` rows before it."""
    return series_window(keys, order).rowsBetween(1 - n, 0)


def running(keys: list[str], order: str):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def carried_forward(value: str, keys: list[str], order: str) -> Column:
    """Last non-null value up to the current row."""
    return F.last(F.col(value), ignorenulls=True).over(running(keys, order))


def pct_change_filled(value: str, keys: list[str], order: str) -> tuple[Column, Column, Column]:
    """(previous, current, pct) on the value carried forward over nulls; pct is 0 with no earlier value."""
    cur = carried_forward(value, keys, order)
    prev = F.lag(cur).over(series_window(keys, order))
    pct = F.when(prev.isNull() | cur.isNull(), F.lit(0.0)).otherwise(F.try_divide(cur, prev) - 1)
    return prev, cur, pct


def rolling_mean_full(value: str, keys: list[str], order: str, n: int) -> Column:
    """Mean of the last ``n`` rows, null unless all ``n`` exist and are non-null."""
    w = trailing(keys, order, n)
    return F.when(F.count(F.col(value)).over(w) == n, F.avg(value).over(w))


def rolling_mean_partial(value: str, keys: list[str], order: str, n: int) -> Column:
    """Mean of the non-null values among the last ``n`` rows (from the first row on)."""
    return F.avg(value).over(trailing(keys, order, n))


def rolling_std_full(value: Column, keys: list[str], order: str, n: int) -> Column:
    """Sample deviation of the last ``n`` rows, null with fewer than ``n`` rows."""
    w = trailing(keys, order, n)
    return F.when(F.count(F.lit(1)).over(w) == n, F.stddev_samp(value).over(w))


def cumulative_product(value: Column, keys: list[str], order: str) -> Column:
    return F.product(value).over(running(keys, order))


def changed_rows(df: DataFrame, keys: list[str], order: str, watched: list[str]) -> DataFrame:
    """Rows that start a series or where any watched value differs from the previous row.

    A comparison involving null counts as a change.
    """
    w = series_window(keys, order)
    first = F.row_number().over(w) == 1
    change = F.lit(False)
    for c in watched:
        change = change | F.coalesce(F.col(c) != F.lag(c).over(w), F.lit(True))
    return df.withColumn("_keep", first | change).where("_keep").drop("_keep")
