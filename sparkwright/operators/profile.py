"""Profiling operators: describe, shape, histograms, codebooks, null and duplicate checks.

Each profile is computed with one wide aggregate over the table (one scan,
partial aggregation per partition) and then reshaped to one row per column by
exploding a small array of structs; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, strip_space
from sparkwright.operators.quantiles import exact_quantiles


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _long(columns: list[str], wide: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Reshape ``wide`` (columns named ``<col>__<stat>``) into one row per column."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(_quote(f"{c}__{s}")).cast(t).alias(s) for s, t in fields.items()])
        for c in columns
    ])).alias("r")
    return wide.select(rows).select("r.*")


def describe(df: DataFrame, columns: list[str], quartiles: bool = True) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles per column."""
    aggs = []
    for c in columns:
        x = F.col(_quote(c)).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    fields = {"count": "bigint", "mean": "double", "std": "double", "min": "double"}
    base = _long(columns, df.agg(*aggs), {**fields, "max": "double"})
    if not quartiles:
        return base
    melted = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_quote(c)).cast("double").alias("x")) for c in columns
    ])).alias("m")).select("m.*")
    qs = exact_quantiles(melted, "x", [0.25, 0.5, 0.75], ["column_name"])
    out = base.join(qs.select("column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                              F.col("q2").alias("p75")), "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def shape_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Population skewness m3/m2^1.5 and excess kurtosis m4/m2^2 - 3 per column (null when m2 is 0)."""
    aggs = []
    for c in columns:
        x = F.col(_quote(c)).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.skewness(x).alias(f"{c}__skewness"),
                 F.kurtosis(x).alias(f"{c}__kurtosis"), F.var_pop(x).alias(f"{c}__m2")]
    out = _long(columns, df.agg(*aggs), {"n": "bigint", "skewness": "double", "kurtosis": "double", "m2": "double"})
    ok = F.col("m2") > 0
    return out.select("column_name", "n", F.when(ok, F.col("skewness")).alias("skewness"),
                      F.when(ok, F.col("kurtosis")).alias("kurtosis"))


def histogram(df: DataFrame, value: str, bins: int = 10, keys: list[str] | None = None) -> DataFrame:
    """Equal-width histogram from min to max per group; last bin closed; empty bins listed with 0.

    When min equals max, bin 1 holds every value and all bins have lo = hi = min.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    keys = list(keys or [])
    x = F.col(_quote(value)).cast("double")
    data = df.select(*keys, x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    rng = data.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    if keys:
        counted = data.join(rng, keys)
    else:
        # one global range: attach it as two scalar subqueries, computed once
        counted = data.select("_x", rng.select("_lo").scalar().alias("_lo"), rng.select("_hi").scalar().alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("_x") - F.col("_lo")) / width).cast("int") + 1))
    counts = counted.groupBy(*keys, b.alias("bin")).agg(F.count("*").alias("n"))
    spine = rng.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    flat = F.col("_hi") == F.col("_lo")
    lo = F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    hi = F.when(flat, F.col("_lo")).when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width)
    return spine.join(counts, keys + ["bin"], "left").select(
        *keys, "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))


def codebook(df: DataFrame) -> DataFrame:
    """Position, name, simple type and non-null count of every column, plus the row count."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.col(_quote(f.name))).alias(f"c{i}") for i, f in enumerate(fields)],
                  F.count("*").alias("_rows"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("n_non_null"))
        for i, f in enumerate(fields)
    ])).alias("r")
    return wide.select(rows, "_rows").select("r.*", F.col("_rows").alias("n_rows"))


def empty_columns(df: DataFrame) -> DataFrame:
    """For each column in schema order: kept is false when it holds no non-null value."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.col(_quote(f.name))).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 (F.coalesce(F.col(f"c{i}"), F.lit(0)) > 0).alias("kept"))
        for i, f in enumerate(fields)
    ])).alias("r")
    return wide.select(rows).select("r.*")


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Describe the given numeric columns that contain a null (NaN counts as null)."""
    aggs = []
    for c in columns:
        raw = F.col(_quote(c))
        x = F.when(~F.isnan(raw.cast("double")), raw.cast("double"))
        aggs += [F.count_if(x.isNull()).alias(f"{c}__n_null"), F.count(x).alias(f"{c}__count"),
                 F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    fields = {"n_null": "bigint", "count": "bigint", "mean": "double", "std": "double", "min": "double", "max": "double"}
    return _long(columns, df.agg(*aggs), fields).where(F.col("n_null") > 0)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def duplicate_groups(df: DataFrame, columns: list[str] | None = None, count_name: str = "row_count") -> DataFrame:
    """Groups of rows equal on ``columns`` (all by default; null matches null) occurring more than once."""
    cols = columns or df.columns
    return df.groupBy(*[_quote(c) for c in cols]).agg(F.count("*").alias(count_name)).where(F.col(count_name) > 1)


def duplicate_rate(df: DataFrame, keys: list[str], value: str, threshold: float = 0.005) -> DataFrame:
    """Per key, rows, rows repeating an earlier identical value, their share and a flag above ``threshold``."""
    per_value = df.groupBy(*keys, value).agg(F.count("*").alias("_c"))
    out = per_value.groupBy(*keys).agg(F.sum("_c").alias("n_rows"), F.sum(F.col("_c") - 1).alias("n_repeats"))
    rate = (F.col("n_repeats") / F.col("n_rows")).cast("double")
    return out.select(*keys, F.col("n_rows").cast("bigint"), F.col("n_repeats").cast("bigint"),
                      rate.alias("dup_rate"), (rate > threshold).alias("needs_action"))


def group_nonnull_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the non-null count of every other column; rows with a null key are left out."""
    others = [c for c in df.columns if c not in keys]
    keyed = df.dropna(subset=keys)
    return keyed.groupBy(*[_quote(k) for k in keys]).agg(*[F.count(F.col(_quote(c))).alias(c) for c in others])


def infer_types(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Type of every column in each file of comma-separated lines, from one pass over the text.

    ``lines`` has file_name and value.  Types are ordered int, double, string:
    a column takes the first that holds all its values, and string if it has
    none.  Only counts per type are kept, so every task counts its own lines and
    the counts of a file are added up, however many tasks read it.  Blank lines and
    repeats of the header are no data, white space around fields is ignored,
    missing fields are empty and surplus ones are not read.
    """
    text = strip_space(F.col("value"))
    fields = F.transform(F.split(text, ",", len(columns) + 1), strip_space)
    kind = F.transform(fields, lambda f: F.when(f == "", 0).when(f.rlike(INTEGER_PATTERN), 1).when(f.rlike(DECIMAL_PATTERN), 2).otherwise(3))
    data = (text != "") & (text != ",".join(columns))
    kinds = lines.select("file_name", F.when(data, kind).alias("kinds"))

    def count(i: int, *wanted: int) -> Column:
        return F.count_if(F.get("kinds", F.lit(i)).isin(*wanted))

    counted = kinds.groupBy("file_name").agg(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), count(i, 1, 2, 3).alias("n_values"),
        count(i, 1, 2).alias("n_numeric"), count(i, 1).alias("n_int")).alias(f"c{i}") for i, name in enumerate(columns)])
    each = counted.select("file_name", F.explode(F.array(*[f"c{i}" for i in range(len(columns))])).alias("c")).select("file_name", "c.*")
    inferred = F.when(F.col("n_values") == 0, "string").when(F.col("n_int") == F.col("n_values"), "int") \
        .when(F.col("n_numeric") == F.col("n_values"), "double").otherwise("string")
    return each.select("file_name", "position", "column_name", inferred.alias("inferred_type"), "n_values", "n_numeric")
