import numpy as np
from pyspark.sql import functions as F

from sparkwright.operators.quantiles import exact_quantiles
from sparkwright.session import spread_for_cpu


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    n = 40000
    vals = np.round(rng.standard_exponential(n) * 100, 2)
    groups = rng.integers(0, 2, n)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    qs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "v", qs, ["g"]).collect()
    for r in got:
        expect = np.quantile(vals[groups == r.g], qs)
        assert r.n == int((groups == r.g).sum())
        np.testing.assert_allclose([r.q0, r.q1, r.q2, r.q3, r.q4], expect, rtol=1e-12)


def test_exact_quantiles_skip_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,), (2.0,), (4.0,)], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5]).collect()[0]
    assert r.n == 4 and r.q0 == 1.75 and r.q1 == 2.5


def test_spread_only_when_few_partitions(spark):
    many = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread_for_cpu(many) is many
    few = spark.range(1000).coalesce(1)
    spread = spread_for_cpu(few)
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(1000))


def test_lookback_cli(spark, small, scratch_dir):
    from sparkwright.cli import lookback
    from sparkwright.plans import shop
    from sparkwright.sources import sinks
    assert lookback.main(["-d", "2024-03-20", "-l", "-7", "--input", small, "--output", f"{scratch_dir}/w"]) == 0
    out = spark.read.parquet(sinks.latest_run(spark, f"{scratch_dir}/w"))
    assert out.count() == shop.lookback_window_read(spark, small, "2024-03-20", 7).count()
    assert out.agg(F.min("key_date"), F.max("key_date")).first()[1].isoformat() <= "2024-03-18"


def test_date_spine_guards_reversed_range(spark):
    from sparkwright.operators.relational import date_spine
    b = spark.createDataFrame([("a", "2024-02-27", "2024-03-01"), ("b", "2024-03-02", "2024-03-01")],
                              "k string, start string, end string")
    got = sorted((r.k, str(r.day)) for r in date_spine(b).collect())
    assert got == [("a", "2024-02-27"), ("a", "2024-02-28"), ("a", "2024-02-29"), ("a", "2024-03-01")]


def test_log_time_with_offset(spark):
    from sparkwright.functions.logs import log_time, log_time_utc
    df = spark.createDataFrame([("05/Mar/2024:22:30:00 -0400",), ("05/Mar/2024:01:00:00 +0200",)], "t string")
    got = [(str(r.a), str(r.b)) for r in df.select(log_time(F.col("t")).alias("a"), log_time_utc(F.col("t")).alias("b")).collect()]
    assert got == [("2024-03-05 22:30:00", "2024-03-06 02:30:00"), ("2024-03-05 01:00:00", "2024-03-04 23:00:00")]


def test_population_stats(spark):
    from sparkwright.operators.stats import population_stats
    r = population_stats(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double"), ["x"]).collect()[0]
    assert (r["count"], r.mean, r["min"], r["max"]) == (3, 2.0, 1.0, 3.0)
    assert abs(r.var_pop - 2.0 / 3) < 1e-12 and abs(r.stddev_pop - (2.0 / 3) ** 0.5) < 1e-12


def test_group_nonnull_counts(spark):
    from sparkwright.operators.profile import group_nonnull_counts
    df = spark.createDataFrame([("a", 1, None), ("a", None, "x"), ("b", 2, "y"), (None, 3, "z")],
                               "k string, v int, s string")
    got = {r.k: (r.v, r.s) for r in group_nonnull_counts(df, ["k"]).collect()}
    assert got == {"a": (1, 1), "b": (1, 1)}
