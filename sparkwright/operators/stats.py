"""Statistical operators: correlations, goodness of fit, densities, box plots and simple regression.

Each figure is one grouped aggregate (partial aggregation before the shuffle)
over the data, followed by arithmetic on the few aggregated rows.  Where a
distribution function is needed (p-values, t quantiles) it runs in a pandas
UDF on the aggregated row, never on raw data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.distributions import chi2_sf, t_ppf
from sparkwright.operators.quantiles import exact_quantiles


def _chi2_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(a, int(k)) if k and k > 0 else None for a, k in zip(x, dof)], dtype="float64")


def _t_ppf(p: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_ppf(a, k) if k and k > 0 else None for a, k in zip(p, dof)], dtype="float64")


def _chi2_sf_udf(x: Column, dof: Column) -> Column:
    """p-value column, evaluated by a pandas UDF on the aggregated row."""
    return F.pandas_udf(_chi2_sf, "double")(x, dof)


def _t_ppf_udf(p: Column, dof: Column) -> Column:
    return F.pandas_udf(_t_ppf, "double")(p, dof)


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null, with that count.

    Each row is unfolded into its column pairs (a, b) with a <= b, and one
    grouped aggregate per pair computes count, covariance and deviations, so
    the plan stays small however many columns there are.  Null when either
    column is constant over those rows or fewer than two rows exist.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    unfolded = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y"))
        for a, b in pairs])).alias("p")).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats_ = unfolded.groupBy("a", "b").agg(
        F.count("*").alias("n"), F.covar_samp("x", "y").alias("c"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("c") / (F.col("sx") * F.col("sy")))))
    half = stats_.select("a", "b", "n", F.when(ok, r).alias("corr"))
    mirrored = half.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr")
    full = half.unionByName(mirrored)
    # pairs with no complete row at all still get a row (n = 0, corr null)
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in columns for b in columns], "a string, b string")
    out = grid.join(full, ["a", "b"], "left")
    return out.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"),
                      F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "corr")


def spearman_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spearman rank correlation of every ordered pair, ties ranked by their average.

    Ranks come from MLlib's distributed sort; rows with any null are left out.
    A constant feature has no correlation, not even with itself.
    """
    spark = df.sparkSession
    whole = df.dropna(subset=columns)
    spread = whole.agg(*[(F.min(c) < F.max(c)).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    clean = whole.select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])).alias("features"))
    m = Correlation.corr(clean, "features", "spearman").head()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            v = float(m[i, j])
            varied = spread[i] and spread[j] and not math.isnan(v)
            rows.append((a, b, (1.0 if i == j else v) if varied else None))
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def chi_square_uniform(df: DataFrame, category: str) -> DataFrame:
    """Goodness of fit of category counts to a uniform law: statistic, degrees of freedom, p-value."""
    return chi_square_counts(df.groupBy(category).agg(F.count("*").alias("o")))


def chi_square_counts(counts: DataFrame) -> DataFrame:
    """The same test for counts ``o`` that are already there, one row per category."""
    expected = counts.agg(F.sum("o").cast("double") / F.count("*")).scalar()
    s = counts.agg(F.count("*").alias("k"), F.sum(F.pow(F.col("o") - expected, 2) / expected).alias("statistic"))
    out = s.select(F.col("k").cast("int").alias("n_categories"), "statistic",
                   (F.col("k") - 1).cast("int").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("dof") > 0, _chi2_sf_udf(F.col("statistic"), F.col("dof"))))


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth by Scott's rule.

    Each value adds its kernel to every grid point inside the map-side partial
    aggregate, so only ``points`` partial sums per partition are shuffled.
    """
    x = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    st = x.agg(F.count("*").alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    n = st.select("n").scalar()
    h = st.select(F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).scalar()
    lo = st.select("lo").scalar()
    hi = st.select("hi").scalar()
    step = (hi - lo) / F.lit(max(points - 1, 1))
    grid = x.select("x", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("i"))
    t = lo + (F.col("i") - 1) * step
    kern = F.exp(-F.pow((t - F.col("x")) / h, 2) / 2)
    sums = grid.groupBy("i").agg(F.sum(kern).alias("s"))
    dens = F.col("s") / (n * h * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(F.col("i").cast("int"), (lo + (F.col("i") - 1) * step).alias("t"), dens.alias("density"))


def box_stats(df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per feature and group."""
    melted = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features
    ])).alias("m")).select("m.feature", *keys, "m.x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    q = exact_quantiles(melted, "x", [0.25, 0.5, 0.75], ["feature", *keys]).select(
        "feature", *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # one row per (feature, group); broadcast only after counting it
    q = q.cache()
    bounds = q.select("feature", *keys, "_lo", "_hi")
    j = melted.join(F.broadcast(bounds) if q.count() <= 100000 else bounds, ["feature", *keys])
    wh = j.groupBy("feature", *keys).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("whisker_high"))
    counted = j.join(wh, ["feature", *keys]).groupBy("feature", *keys).agg(
        F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high"))).alias("n_outliers"))
    return q.join(wh, ["feature", *keys]).join(counted, ["feature", *keys]).select(
        "feature", *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def simple_ols(df: DataFrame, y: str, x: str, level: float = 0.95) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with R², standard errors and confidence intervals."""
    d = df.select(F.col(y).cast("double").alias("y"), F.col(x).cast("double").alias("x")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    a = d.agg(F.count("*").alias("n"), F.regr_slope("y", "x").alias("slope"),
              F.regr_intercept("y", "x").alias("intercept"), F.regr_sxx("y", "x").alias("sxx"),
              F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"), F.avg("x").alias("mx"))
    sse = F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy"))
    s2 = F.try_divide(sse, (F.col("n") - 2).cast("double"))
    out = a.select("n", "slope", "intercept",
                   F.when(F.col("syy") > 0, 1 - sse / F.col("syy")).alias("r2"),
                   F.sqrt(F.try_divide(s2, F.col("sxx"))).alias("se_slope"),
                   F.sqrt(s2 * (1 / F.col("n") + F.col("mx") * F.col("mx") / F.col("sxx"))).alias("se_intercept"),
                   F.when(F.col("n") > 2, _t_ppf_udf(F.lit(0.5 + level / 2), (F.col("n") - 2).cast("double"))).alias("_t"))
    return out.select(
        "n", "slope", "intercept", "r2", "se_slope", "se_intercept",
        (F.col("slope") - F.col("_t") * F.col("se_slope")).alias("slope_lo"),
        (F.col("slope") + F.col("_t") * F.col("se_slope")).alias("slope_hi"),
        (F.col("intercept") - F.col("_t") * F.col("se_intercept")).alias("intercept_lo"),
        (F.col("intercept") + F.col("_t") * F.col("se_intercept")).alias("intercept_hi"))


def feature_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """Count, mean, sample and population variance, non-zero count, min and max per feature."""
    aggs = []
    for c in features:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"), F.var_samp(v).alias(f"{c}__var_samp"),
                 F.var_pop(v).alias(f"{c}__var_pop"), F.count_if(v != 0).alias(f"{c}__n_nonzero"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    w = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__var_samp").alias("var_samp"), F.col(f"{c}__var_pop").alias("var_pop"),
        F.col(f"{c}__n_nonzero").alias("n_nonzero"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in features]))
    return w.select(rows.alias("r")).select("r.*")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each label value (null is its own class)."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(label, "n", (F.col("n") / total).alias("share"))


def population_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, min, max and population deviation and variance per column (one aggregate)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max"), F.stddev_pop(v).alias(f"{c}__stddev_pop"),
                 F.var_pop(v).alias(f"{c}__var_pop")]
    w = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(k) for k in
                                         ("count", "mean", "min", "max", "stddev_pop", "var_pop")])
        for c in columns]))
    return w.select(rows.alias("r")).select("r.*")
