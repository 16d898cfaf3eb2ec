"""Pulsar candidates: feature statistics, correlations, densities and classifiers.

The hold-out split and folds are drawn from a hash of (seed, candidate_id),
so every model sees the same rows on any cluster.  Models train through
``pyspark.ml`` or through the DataFrame-built learners in
``sparkwright.operators.ml``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import ml
from sparkwright.operators import stats
from sparkwright.session import cut_lineage, read_table

FEATURES = ["mean_ip", "sd_ip", "kurt_ip", "skew_ip", "mean_dm", "sd_dm", "kurt_dm", "skew_dm"]
LABEL = "target_class"
ID = "candidate_id"
SEED = 42


def candidates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pulsar_candidates")


def _split(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = SEED) -> DataFrame:
    c = ml.complete_rows(candidates(spark, root), FEATURES, LABEL)
    return ml.assemble(ml.hold_out(c, ID, test_size, seed), FEATURES).withColumn(LABEL, F.col(LABEL).cast("int"))


def _train_test(spark: SparkSession, root: str):
    s = cut_lineage(_split(spark, root))
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def _out(pred: DataFrame, with_probability: bool = False) -> DataFrame:
    cols = [ID, F.col(LABEL).cast("int").alias(LABEL)]
    if with_probability:
        cols.append(F.col("probability1").alias("probability"))
    return pred.select(*cols, F.col("pred").cast("int").alias("prediction"))


def pulsar_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each class label."""
    return stats.class_balance(candidates(spark, root), LABEL)


def pulsar_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, variances, non-zero count and extremes of each feature."""
    return stats.feature_stats(candidates(spark, root), FEATURES)


def pulsar_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of features and the label."""
    return stats.pearson_matrix(candidates(spark, root), FEATURES + [LABEL])


def pulsar_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of every ordered pair of features."""
    return stats.spearman_matrix(candidates(spark, root), FEATURES)


def pulsar_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers per feature and class."""
    return stats.box_stats(candidates(spark, root), FEATURES, [LABEL])


def pulsar_kernel_density(spark: SparkSession, root: str, feature: str = "mean_ip", points: int = 200) -> DataFrame:
    """Gaussian kernel density of one feature on an even grid."""
    return stats.kernel_density(candidates(spark, root), feature, points)


def pulsar_ols(spark: SparkSession, root: str, y: str = "mean_ip", x: str = "kurt_ip") -> DataFrame:
    """Least-squares line of one feature on another with R² and 95% intervals."""
    return stats.simple_ols(candidates(spark, root), y, x)


def pulsar_train_test_split(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = SEED) -> DataFrame:
    """Repeatable, unstratified train/test assignment of every candidate."""
    return ml.hold_out(candidates(spark, root), ID, test_size, seed).select(ID, "split")


def pulsar_logistic(spark: SparkSession, root: str) -> DataFrame:
    """L2-regularised logistic regression: class-1 probability and prediction for each test row."""
    train, test = _train_test(spark, root)
    return _out(ml.scored(ml.fit_logistic(train, LABEL), test), with_probability=True)


def pulsar_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes predictions for the test rows."""
    train, test = _train_test(spark, root)
    return _out(ml.scored(ml.fit_naive_bayes(train, LABEL), test))


def pulsar_decision_tree(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """Gini decision-tree predictions for the test rows."""
    train, test = _train_test(spark, root)
    return _out(ml.scored(ml.fit_tree(train, LABEL, max_depth), test))


def pulsar_random_forest(spark: SparkSession, root: str, trees: int = 100) -> DataFrame:
    """Random-forest class-1 probability and prediction for the test rows."""
    train, test = _train_test(spark, root)
    return _out(ml.scored(ml.fit_forest(train, LABEL, trees), test), with_probability=True)


def pulsar_adaboost(spark: SparkSession, root: str, n_estimators: int = 50) -> DataFrame:
    """Boosted decision stumps predictions for the test rows."""
    train, test = _train_test(spark, root)
    stumps = ml.adaboost_fit(train, FEATURES, LABEL, n_estimators)
    return _out(ml.adaboost_predict(test, stumps))


def pulsar_knn(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Majority vote of the five nearest training candidates for each test row."""
    train, test = _train_test(spark, root)
    pred = ml.knn_predict(train, test, FEATURES, LABEL, ID, k)
    return test.select(ID, LABEL).join(pred, ID).select(ID, LABEL, F.col("pred").cast("int").alias("prediction"))


def pulsar_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted class counts for the logistic model on the test rows."""
    return ml.confusion(pulsar_logistic(spark, root), LABEL, "prediction")


def pulsar_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return ml.report(pulsar_confusion_matrix(spark, root))


def pulsar_linear_regression_score(spark: SparkSession, root: str, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Out-of-fold R² of a least-squares fit of the label on the features, per fold and on average."""
    c = ml.complete_rows(candidates(spark, root), FEATURES, LABEL)
    data = cut_lineage(ml.assemble(ml.random_folds(c, ID, folds, seed), FEATURES).withColumn(
        "y", F.col(LABEL).cast("double")))
    rows = []
    for k in range(folds):
        model = ml.fit_linear(data.where(F.col("fold") != k), "y")
        held = model.transform(data.where(F.col("fold") == k))
        r2 = held.agg(ml.r_squared("y")).collect()[0][0]
        rows.append((str(k + 1), None if r2 is None else float(r2)))
    vals = [v for _, v in rows if v is not None]
    rows.append(("mean", sum(vals) / len(vals) if vals else None))
    return spark.createDataFrame(rows, "fold string, r2 double")


#: Each compared classifier: its predictions for test rows after training on others.
CLASSIFIERS = {
    "logistic_regression": lambda train, test: ml.scored(ml.fit_logistic(train, LABEL), test),
    "gaussian_naive_bayes": lambda train, test: ml.scored(ml.fit_naive_bayes(train, LABEL), test),
    "decision_tree": lambda train, test: ml.scored(ml.fit_tree(train, LABEL), test),
    "random_forest": lambda train, test: ml.scored(ml.fit_forest(train, LABEL), test),
    "adaboost_stumps": lambda train, test: ml.adaboost_predict(test, ml.adaboost_fit(train, FEATURES, LABEL, 50)),
    "knn_5": lambda train, test: test.select(ID, LABEL).join(ml.knn_predict(train, test, FEATURES, LABEL, ID, 5), ID),
}


def pulsar_classifier_comparison(spark: SparkSession, root: str, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Mean stratified 3-fold cross-validated accuracy of six classifiers.

    Classifiers and folds are independent, and most of their jobs are short, so
    all are submitted from parallel threads and share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    c = ml.complete_rows(candidates(spark, root), FEATURES, LABEL).withColumn(LABEL, F.col(LABEL).cast("int"))
    data = cut_lineage(ml.assemble(ml.stratified_folds(c, ID, LABEL, folds, seed), FEATURES))

    def fold_accuracy(name: str, k: int) -> float:
        return ml.accuracy(CLASSIFIERS[name](data.where(F.col("fold") != k), data.where(F.col("fold") == k)), LABEL)

    with ThreadPoolExecutor(max_workers=folds * len(CLASSIFIERS)) as pool:
        found = {name: [pool.submit(fold_accuracy, name, k) for k in range(folds)] for name in CLASSIFIERS}
        rows = [(name, sum(f.result() for f in per_fold) / folds) for name, per_fold in found.items()]
    return spark.createDataFrame(rows, "model string, mean_accuracy double")


def event_type_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square goodness of fit of event-type counts to a uniform law."""
    return stats.chi_square_uniform(read_table(spark, root, "events"), "event_type")


PULSAR_CLASS_BALANCE_SQL = """
SELECT target_class, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM pulsar_candidates GROUP BY target_class
"""

PULSAR_FEATURE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, COUNT({c}) AS count, AVG({c}) AS mean, VAR_SAMP({c}) AS var_samp, VAR_POP({c}) AS var_pop, "
    f"COUNT(*) FILTER (WHERE {c} <> 0) AS n_nonzero, MIN({c}) AS min, MAX({c}) AS max FROM pulsar_candidates"
    for c in FEATURES)

PULSAR_CORR_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN '{a}' = '{b}' AND STDDEV_SAMP({a}) > 0 THEN 1.0 ELSE CORR(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS corr "
    f"FROM pulsar_candidates"
    for a in FEATURES + [LABEL] for b in FEATURES + [LABEL])

_MELT = " UNION ALL ".join(f"SELECT '{c}' AS feature, target_class, CAST({c} AS DOUBLE) AS x FROM pulsar_candidates"
                           for c in FEATURES)

PULSAR_BOX_STATS_SQL = f"""
WITH m AS (SELECT * FROM ({_MELT}) WHERE x IS NOT NULL AND NOT isnan(x)),
q AS (SELECT feature, target_class, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM m GROUP BY 1, 2),
w AS (SELECT feature, target_class, MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM m JOIN q USING (feature, target_class) GROUP BY 1, 2),
o AS (SELECT feature, target_class, COUNT(*) FILTER (WHERE x < whisker_low OR x > whisker_high) AS n_outliers
      FROM m JOIN w USING (feature, target_class) GROUP BY 1, 2)
SELECT feature, target_class, n, q1, median, q3, whisker_low, whisker_high, n_outliers
FROM q JOIN w USING (feature, target_class) JOIN o USING (feature, target_class)
"""

PULSAR_OLS_SQL = """
WITH d AS (SELECT mean_ip AS y, kurt_ip AS x FROM pulsar_candidates WHERE mean_ip IS NOT NULL AND kurt_ip IS NOT NULL),
a AS (SELECT COUNT(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx,
             regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, AVG(x) AS mx FROM d),
b AS (SELECT *, GREATEST(0, syy - slope * sxy) AS sse FROM a)
SELECT n, slope, intercept, 1 - sse / syy AS r2, sqrt(sse / (n - 2) / sxx) AS se_slope,
       sqrt(sse / (n - 2) * (1.0 / n + mx * mx / sxx)) AS se_intercept
FROM b
"""
