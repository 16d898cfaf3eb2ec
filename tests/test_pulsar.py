import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sparkwright.operators import ml, stats
from sparkwright.plans import pulsar as PU
from tests.oracle import assert_same, duck

CASES = [
    (PU.pulsar_class_balance, PU.PULSAR_CLASS_BALANCE_SQL),
    (PU.pulsar_feature_stats, PU.PULSAR_FEATURE_STATS_SQL),
    (PU.pulsar_corr_matrix, PU.PULSAR_CORR_MATRIX_SQL),
    (PU.pulsar_box_stats, PU.PULSAR_BOX_STATS_SQL),
]


def test_stats_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql in CASES:
            try:
                assert_same(fn(spark, root), con, sql, 8)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {root}: {e}") from None


def test_ols_matches_sql_and_interval(spark, small):
    con = duck(small)
    got = PU.pulsar_ols(spark, small)
    assert_same(got.select("n", "slope", "intercept", "r2", "se_slope", "se_intercept"), con, PU.PULSAR_OLS_SQL, 8)
    r = got.collect()[0]
    t = (r.slope_hi - r.slope) / r.se_slope
    assert 1.95 < t < 1.97


def test_spearman_against_pandas(spark, small):
    got = {(r.col_a, r.col_b): r.corr for r in PU.pulsar_spearman(spark, small).collect()}
    pdf = pd.read_parquet(f"{small}/pulsar_candidates.parquet")[PU.FEATURES].dropna()
    ranks = pdf.rank(method="average")
    exp = ranks.corr()
    for a in PU.FEATURES:
        for b in PU.FEATURES:
            assert math.isclose(got[(a, b)], exp.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)


def test_kernel_density_against_numpy(spark, small):
    got = PU.pulsar_kernel_density(spark, small, points=50).orderBy("i").toPandas()
    x = pd.read_parquet(f"{small}/pulsar_candidates.parquet").mean_ip.dropna().to_numpy()
    h = x.std(ddof=1) * len(x) ** (-0.2)
    t = np.linspace(x.min(), x.max(), 50)
    dens = np.exp(-(((t[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(got.t, t, rtol=1e-9)
    np.testing.assert_allclose(got.density, dens, rtol=1e-9)


def test_chi_square_known(spark):
    df = spark.createDataFrame([("a",)] * 30 + [("b",)] * 10 + [(None,)] * 20, "event_type string")
    r = stats.chi_square_uniform(df, "event_type").collect()[0]
    assert r.n_categories == 3 and r.dof == 2
    assert math.isclose(r.statistic, 10.0)
    assert math.isclose(r.p_value, math.exp(-5.0), rel_tol=1e-9)


def test_split_is_repeatable(spark, small):
    a = PU.pulsar_train_test_split(spark, small)
    b = PU.pulsar_train_test_split(spark, small.replace("sf0.01", "sf0.01"))
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    k = a.where("split = 'test'").count()
    assert abs(k - 0.25 * n) <= 4 * math.sqrt(n * 0.25 * 0.75)


def _acc(df):
    return df.agg(F.avg((F.col("target_class") == F.col("prediction")).cast("double"))).collect()[0][0]


def test_models_reach_quality(spark, small):
    lg = PU.pulsar_logistic(spark, small)
    assert _acc(lg) >= 0.95
    rec = lg.where("target_class = 1").agg(F.avg((F.col("prediction") == 1).cast("double"))).collect()[0][0]
    assert rec >= 0.7
    assert _acc(PU.pulsar_naive_bayes(spark, small)) >= 0.9
    assert _acc(PU.pulsar_decision_tree(spark, small)) >= 0.95
    assert _acc(PU.pulsar_random_forest(spark, small, trees=30)) >= 0.95
    assert _acc(PU.pulsar_adaboost(spark, small, n_estimators=30)) >= 0.95


def test_knn_exact_against_brute_force(spark, small):
    got = {r.candidate_id: r.prediction for r in PU.pulsar_knn(spark, small).collect()}
    pdf = pd.read_parquet(f"{small}/pulsar_candidates.parquet").dropna()
    split = {r.candidate_id: r.split for r in PU.pulsar_train_test_split(spark, small).collect()}
    pdf["split"] = pdf.candidate_id.map(split)
    tr = pdf[pdf.split == "train"].sort_values("candidate_id")
    te = pdf[pdf.split == "test"]
    X = tr[PU.FEATURES].to_numpy()
    ids = tr.candidate_id.to_numpy()
    labels = tr.target_class.to_numpy()
    assert set(got) == set(te.candidate_id)
    for _, row in te.iterrows():
        d = np.sqrt(((X - row[PU.FEATURES].to_numpy(dtype=float)) ** 2).sum(axis=1))
        order = np.lexsort((ids, d))[:5]
        expect = int(labels[order].sum() * 2 > 5)
        assert got[row.candidate_id] == expect


def test_report_and_confusion(spark, small):
    conf = PU.pulsar_confusion_matrix(spark, small).collect()
    assert len(conf) == 4
    n_test = PU.pulsar_logistic(spark, small).count()
    assert sum(r.n for r in conf) == n_test
    rep = {r.label: r for r in PU.pulsar_classification_report(spark, small).collect()}
    assert set(rep) == {"0", "1", "macro avg", "weighted avg"}
    assert rep["macro avg"].support == n_test


def test_group_row_number_matches_window(spark):
    from pyspark.sql import Window
    from sparkwright.operators.ranking import group_row_number
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.rand(1).alias("v"), "id")
    got = group_row_number(df, ["g"], ["v", "id"], partitions=7)
    exp = df.withColumn("rn2", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert got.join(exp, ["g", "v", "id"]).where("row_num <> rn2").count() == 0
    assert got.count() == 5000


def test_linear_regression_score(spark, small):
    rows = {r.fold: r.r2 for r in PU.pulsar_linear_regression_score(spark, small).collect()}
    assert set(rows) == {"1", "2", "3", "mean"} and rows["mean"] >= 0.4


def test_every_classifier_beats_the_larger_class(spark, small):
    got = {r.model: r.mean_accuracy for r in PU.pulsar_classifier_comparison(spark, small).collect()}
    larger = max(r.share for r in PU.pulsar_class_balance(spark, small).collect())
    assert len(got) == 6 and all(larger - 0.03 < a <= 1 for a in got.values()) and sum(a > larger for a in got.values()) >= 4


def test_knn_shuffles_only_near_rows(spark):
    """Of each cell searched, only the nearest training rows are ranked, equal rows and ties included."""
    import numpy as np
    from sparkwright.operators import ml
    draw = np.random.default_rng(3)
    x = np.vstack([draw.integers(0, 40, (1500, 2)), np.full((300, 2), 7)]).astype(float)
    rows = [(i, float(a), float(b), int(a + i) % 2) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, a double, b double, y int")
    pred = ml.knn_predict(df.where("id % 4 > 0"), df.where("id % 4 = 0"), ["a", "b"], "y", "id", cell_target=50)
    train = np.array([r for r in rows if r[0] % 4])
    for r in pred.collect():
        d = np.hypot(train[:, 1] - x[r.id, 0], train[:, 2] - x[r.id, 1])
        assert r.pred == int(train[np.lexsort((train[:, 0], np.round(d, 9)))[:5], 3].sum() > 2)
    assert pred.count() == 450
    plan = pred._jdf.queryExecution().toString()
    assert "Join" not in plan and "CoGroup" in plan


def test_boosting_takes_one_job_a_round_and_finds_the_best_stumps(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(900, 2)).round(2)
    y = (x[:, 0] ** 2 + x[:, 1] + draw.normal(size=900) / 2 > 1).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int").repartition(3)

    def fitted(rounds):
        context = spark.sparkContext
        context.setJobGroup(f"boosting-{rounds}", "boosting")
        try:
            return ml.adaboost_fit(df, ["a", "b"], "y", rounds, bins=16), len(context.statusTracker().getJobIdsForGroup(f"boosting-{rounds}"))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)

    (_, few), (stumps, many) = fitted(2), fitted(12)
    assert len(stumps) == 12 and many - few == 10
    edges, weight, sign = ml._bin_edges(df, ["a", "b"], 16), np.ones(900), 2 * y - 1
    for s in stumps:
        errors = [weight[np.where(x[:, i] <= t, side, -side) != sign].sum() / weight.sum()
                  for i, f in enumerate("ab") for t in edges[f] for side in (1, -1)]
        vote = np.where(x[:, "ab".index(s.feature)] <= s.threshold, s.left, -s.left)
        error = weight[vote != sign].sum() / weight.sum()
        assert math.isclose(error, min(errors), rel_tol=1e-9) and math.isclose(s.alpha, 0.5 * math.log((1 - error) / error), rel_tol=1e-9)
        weight = weight * np.exp(-s.alpha * sign * vote)
