"""Column helpers: means across columns, recoding, name cleaning and controlled blanking."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.sampling import key_uniform


def row_mean(*cols: Column) -> Column:
    """Mean of the non-null values across columns; null when all are null."""
    arr = F.filter(F.array(*[c.cast("double") for c in cols]), lambda x: x.isNotNull())
    return F.try_divide(F.aggregate(arr, F.lit(0.0), lambda s, x: s + x), F.size(arr).cast("double"))


def harmonic_mean(*cols: Column) -> Column:
    """n divided by the sum of reciprocals; null when any value is null or zero."""
    recip = None
    for c in cols:
        r = F.try_divide(F.lit(1.0), c.cast("double"))
        recip = r if recip is None else recip + r
    return F.try_divide(F.lit(float(len(cols))), recip)


def recode(c: Column, mapping: dict, default=None) -> Column:
    """Map labels to values (which may change the type), e.g. No/Yes to 0/1."""
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    out = F.try_element_at(table, c)
    return out if default is None else F.coalesce(out, F.lit(default))


def clean_column_names(df: DataFrame) -> DataFrame:
    """Strip names and turn runs of spaces into underscores; refuse names that would collide."""
    new = [re.sub(r"\s+", "_", c.strip()) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"cleaned column names collide: {new}")
    return df.toDF(*new)


def blank_together(df: DataFrame, columns: list[str], share: float, seed: int, keys: list[str]) -> DataFrame:
    """Set ``columns`` to null together in a repeatable ``share`` of rows (chosen by a keyed hash)."""
    hit = key_uniform(seed, *keys) < share
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(hit, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return out
