"""Classifiers, splits, cross-validation and metrics on labelled feature tables.

Models come from ``pyspark.ml`` where MLlib has them.  Two learners MLlib
lacks are composed from DataFrame operations:

* ``knn_predict`` – exact k-nearest-neighbour voting.  Training rows are cut
  into cells of similar size; each test row searches its own cell and then
  only those cells that can hold a nearer row.
* ``adaboost_fit`` – discrete two-class boosting of decision stumps.  Each
  round is one grouped aggregate of row weights per (feature, bin, label),
  from which the best stump is read; weights are a function of the stumps so
  far, looked up by bin, so every round costs the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sparkwright.functions.sampling import key_uniform
from sparkwright.operators.ranking import group_row_number
from sparkwright.session import cut_lineage, stored


def complete_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows with every feature and the label present (NaN counts as missing)."""
    cond = F.col(label).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Add a feature vector column (rows must be complete)."""
    return VectorAssembler(inputCols=features, outputCol=out).transform(df)


def hold_out(df: DataFrame, id_col: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' or 'train', drawn per row from a hash of (seed, id)."""
    return df.withColumn("split", F.when(key_uniform(seed, id_col) < test_size, "test").otherwise("train"))


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each label, rows are shuffled by a keyed hash and dealt in turn."""
    shuffled = df.withColumn("_draw", key_uniform(seed, id_col))
    numbered = group_row_number(shuffled, [label], ["_draw", id_col], name="_pos")
    return numbered.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop("_draw", "_pos")


def random_folds(df: DataFrame, id_col: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1 drawn independently per row."""
    return df.withColumn("fold", F.least(F.floor(key_uniform(seed, id_col) * k), F.lit(k - 1)).cast("int"))


# ---------------------------------------------------------------- MLlib models

def fit_logistic(train: DataFrame, label: str, reg_param: float = 0.001):
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=reg_param, elasticNetParam=0.0,
                              maxIter=200, family="binomial").fit(train)


def fit_naive_bayes(train: DataFrame, label: str):
    return NaiveBayes(featuresCol="features", labelCol=label, modelType="gaussian").fit(train)


def fit_tree(train: DataFrame, label: str, max_depth: int = 5, seed: int = 42):
    return DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=max_depth, impurity="gini",
                                  seed=seed).fit(train)


def fit_forest(train: DataFrame, label: str, trees: int = 100, seed: int = 42):
    return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, impurity="gini",
                                  featureSubsetStrategy="sqrt", bootstrap=True, seed=seed).fit(train)


def scored(model, test: DataFrame) -> DataFrame:
    """Model output with ``probability1`` (class-1 probability when the model gives one) and integer ``pred``."""
    out = model.transform(test)
    if "probability" in out.columns:
        out = out.withColumn("probability1", vector_to_array("probability")[1])
    return out.withColumn("pred", F.col("prediction").cast("int"))


# ---------------------------------------------------------------- boosted stumps

@dataclass
class Stump:
    feature: str
    threshold: float
    left: int      # predicted sign (+1/-1) when value <= threshold
    alpha: float


#: Size of the binned rows that one task of a boosting round goes through.
TASK_BYTES = 4 << 20


def _bin_edges(df: DataFrame, features: list[str], bins: int) -> dict[str, list[float]]:
    probs = [i / bins for i in range(1, bins)]
    qs = df.approxQuantile(features, probs, 1.0 / (4 * bins))
    return {f: sorted(set(v for v in q if v is not None and not math.isnan(v))) for f, q in zip(features, qs)}


def _stump_vote(stumps: list[Stump]) -> Column:
    vote = F.lit(0.0)
    for s in stumps:
        side = F.when(F.col(s.feature) <= F.lit(s.threshold), F.lit(float(s.left))).otherwise(F.lit(float(-s.left)))
        vote = vote + F.lit(s.alpha) * side
    return vote


def adaboost_fit(train: DataFrame, features: list[str], label: str, rounds: int = 50, bins: int = 64) -> list[Stump]:
    """Discrete AdaBoost (two classes, labels 0/1) over depth-1 stumps on binned thresholds.

    All stumps of a feature together are a table of votes by bin.  So a row's weight
    takes one look-up per feature in any round, and the stored rows stay as they are.
    """
    edges = _bin_edges(train, features, bins)
    width = max(map(len, edges.values())) + 1
    size = len(features) * width

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Place of every row's bins in a table by feature and bin, which class 1 has to itself after the others."""
        for batch in batches:
            found = [np.searchsorted(edges[f], x.to_numpy(zero_copy_only=False)) + i * width for i, (f, x) in enumerate(zip(features, batch.columns))]
            at = np.stack(found) + size * batch.column(len(features)).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([at.astype("<i4").tobytes()])], names=["places"])

    y = F.when(F.col(label) == 1, 1).otherwise(0).alias("_y")
    binned = stored(train.select(*[F.col(f).cast("double") for f in features], y).mapInArrow(places, "places binary"), "binned-rows")
    n_bytes = binned.agg(F.sum(F.octet_length("places"))).first()[0] or 0
    # one plan for all rounds; a task with few rows would mostly wait for its start
    blocks = binned.coalesce(1 + n_bytes // TASK_BYTES).rdd
    votes = np.zeros(size)
    stumps: list[Stump] = []
    for _ in range(rounds):
        signed = np.concatenate([votes, -votes])

        def weigh(total: np.ndarray, block: Row) -> np.ndarray:
            at = np.frombuffer(block.places, "<i4").reshape(len(features), -1)
            weight = np.exp(signed[at].sum(axis=0))
            return total + np.bincount(at.ravel(), np.tile(weight, len(features)), 2 * size)

        table = blocks.treeAggregate(np.zeros(2 * size), weigh, np.add)
        neg, pos = table.reshape(2, len(features), width)
        best = None
        for i in range(len(features)):
            tp, tn = pos[i].sum(), neg[i].sum()
            cp, cn = np.cumsum(pos[i]), np.cumsum(neg[i])
            # the last bin that has rows can't be cut off from later ones
            for b in np.flatnonzero(pos[i] + neg[i])[:-1].tolist():
                # left predicts +1: errors are left negatives and right positives
                err_plus = float((cn[b] + (tp - cp[b])) / (tp + tn))
                for err, left in ((err_plus, 1), (1.0 - err_plus, -1)):
                    if best is None or err < best[0] - 1e-15:
                        best = (err, i, b, left)
        if best is None:
            break
        err = min(max(best[0], 1e-10), 1 - 1e-10)
        if err >= 0.5:
            break
        _, i, b, left = best
        stump = Stump(features[i], edges[features[i]][b], left, 0.5 * math.log((1 - err) / err))
        stumps.append(stump)
        votes[i * width:(i + 1) * width] += stump.alpha * np.where(np.arange(width) <= b, left, -left)
    return stumps


def adaboost_predict(df: DataFrame, stumps: list[Stump]) -> DataFrame:
    """Add ``pred`` (0/1): the sign of the weighted stump vote (batched to keep expressions small)."""
    out = df.withColumn("_vote", F.lit(0.0))
    for i in range(0, len(stumps), 25):
        out = out.withColumn("_vote", F.col("_vote") + _stump_vote(stumps[i:i + 25]))
    return out.withColumn("pred", F.when(F.col("_vote") > 0, 1).otherwise(0)).drop("_vote")


# ---------------------------------------------------------------- exact k nearest neighbours

def median_cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve the points ``depth`` times at the median of their widest feature: feature and cut of each node ``n``, whose halves are ``2n`` and ``2n + 1``."""
    feature, cut = np.zeros(1 << depth, np.int64), np.full(1 << depth, np.inf)
    parts = {1: points}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part) > 1:
            feature[node] = part.var(axis=0).argmax()
            cut[node] = np.median(part[:, feature[node]])
        above = part[:, feature[node]] > cut[node]
        parts[2 * node], parts[2 * node + 1] = part[~above], part[above]
    return feature, cut


def knn_predict(train: DataFrame, test: DataFrame, features: list[str], label: str, id_col: str, k: int = 5,
                cell_target: int = 1000) -> DataFrame:
    """Majority label of the ``k`` nearest training rows (Euclidean; ties by lower id) for each test row.

    Exact: training rows are cut into cells of about ``cell_target`` rows.  The k-th
    distance within its own cell bounds a test row's search, and every cell whose
    bounding box lies within that distance is searched too.  Only each cell's nearest
    rows leave its task.  The cuts come from a sample of at most about 100,000 rows;
    they decide how fast the search is, not what it finds.
    """
    fx = [f"_x{i}" for i in range(len(features))]
    values = [F.col(f).cast("double").alias(x) for f, x in zip(features, fx)]
    n_train = train.count()
    drawn = train.where(key_uniform(7, id_col) < min(1.0, 100_000 / max(n_train, 1))).select(*values)
    feature, cut = median_cuts(drawn.toPandas().to_numpy("float64").reshape(-1, len(fx)),
                               max(0, math.ceil(math.log2(max(n_train, 1) / cell_target))))

    @F.pandas_udf("bigint")
    def cell(*columns: pd.Series) -> pd.Series:
        x = np.column_stack(columns)
        node = np.ones(len(x), np.int64)
        for _ in range(len(cut).bit_length() - 1):
            node = 2 * node + (x[np.arange(len(x)), feature[node]] > cut[node])
        return pd.Series(node)

    # of equal training rows only the first k can be among the nearest
    copies = Window.partitionBy(*fx).orderBy("_tid")
    tr = train.select(F.col(id_col).alias("_tid"), F.col(label).cast("int").alias("_lab"), *values) \
        .withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k).drop("_copy")
    tr = cut_lineage(tr.withColumn("_cell", cell(*fx)))
    te = test.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_qid"), *values).withColumn("_cell", cell(*fx))
    boxes = tr.groupBy("_cell").agg(*[F.min(x) for x in fx], *[F.max(x) for x in fx]).toPandas().to_numpy("float64")
    cells, low, high = boxes[:, 0].astype("int64"), boxes[:, 1:len(fx) + 1], boxes[:, len(fx) + 1:]

    def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Euclidean distance of each row of ``x`` to each row of ``y``."""
        total = np.zeros((len(x), len(y)))
        for i in range(x.shape[1]):
            total += (x[:, i, None] - y[None, :, i]) ** 2
        return np.nan_to_num(np.sqrt(total), nan=np.inf, posinf=np.inf)

    def kth(d: np.ndarray) -> np.ndarray:
        return np.partition(d, k - 1, axis=1)[:, k - 1] if d.shape[1] >= k else np.full(len(d), np.inf)

    def reach(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Each test row once for every cell that may hold one of its nearest rows."""
        x, y, found = queries[fx].to_numpy(), rows[fx].to_numpy(), [queries[:0].assign(_within=0.0)]
        for at in range(0, len(x), 256):
            some = x[at:at + 256]
            within = kth(distances(some, y)) * (1 + 1e-9)
            gap = np.zeros((len(some), len(cells)))
            for i in range(len(fx)):
                gap += np.maximum(np.maximum(low[:, i] - some[:, i, None], some[:, i, None] - high[:, i]), 0) ** 2
            q, c = np.nonzero(~(np.sqrt(gap) > within[:, None]))
            found.append(queries.iloc[at + q].assign(_cell=cells[c], _within=within[q]))
        return pd.concat(found)

    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The nearest rows of one cell, and those as near as the last of them."""
        x, y, found = queries[fx].to_numpy(), rows[fx].to_numpy(), []
        for at in range(0, len(x), 256):
            d = distances(x[at:at + 256], y)
            q, t = np.nonzero(d <= np.minimum(kth(d), queries["_within"].to_numpy()[at:at + 256])[:, None])
            found.append(pd.DataFrame({"_qid": queries["_qid"].to_numpy()[at + q], "_tid": rows["_tid"].to_numpy()[t],
                                       "_lab": rows["_lab"].to_numpy()[t], "_d": d[q, t]}))
        return pd.concat(found) if found else pd.DataFrame({"_qid": [], "_tid": [], "_lab": [], "_d": []})

    kinds = {c: t for c, t in te.dtypes} | dict(tr.dtypes)
    by_cell = tr.groupBy("_cell")
    probes = te.groupBy("_cell").cogroup(by_cell).applyInPandas(
        reach, ", ".join(f"{c} {kinds[c]}" for c in te.columns) + ", _within double")
    near = probes.groupBy("_cell").cogroup(by_cell).applyInPandas(
        nearest, f"_qid {kinds['_qid']}, _tid {kinds['_tid']}, _lab int, _d double")
    rank = F.row_number().over(Window.partitionBy("_qid").orderBy("_d", "_tid"))
    return near.withColumn("_r", rank).where(F.col("_r") <= k).groupBy(F.col("_qid").alias(id_col)).agg(
        F.when(F.sum("_lab") * 2 > F.count("*"), 1).otherwise(0).alias("pred"))


# ---------------------------------------------------------------- metrics

def accuracy(pred: DataFrame, label: str, prediction: str = "pred") -> float:
    row = pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).collect()[0][0]
    return float(row) if row is not None else float("nan")


def confusion(pred: DataFrame, label: str, prediction: str = "pred", classes: tuple = (0, 1)) -> DataFrame:
    """Counts of (actual, predicted) over the listed classes, zeros included."""
    spark = pred.sparkSession
    counts = pred.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).count()
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0).cast("bigint")).alias("n"))


def report(conf: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    per = conf.groupBy(F.col("actual").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = conf.groupBy(F.col("predicted").alias("c")).agg(F.sum("n").alias("pp"))
    m = per.join(predicted, "c")
    prec = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    m = m.select(F.col("c").cast("string").alias("label"), prec.alias("precision"), rec.alias("recall"), "support")
    m = m.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                  2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                     .otherwise(0.0))
    tot = F.sum("support")
    macro = m.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                  F.avg("f1").alias("f1"), tot.alias("support"))
    weighted = m.agg(F.lit("weighted avg").alias("label"),
                     (F.sum(F.col("precision") * F.col("support")) / tot).alias("precision"),
                     (F.sum(F.col("recall") * F.col("support")) / tot).alias("recall"),
                     (F.sum(F.col("f1") * F.col("support")) / tot).alias("f1"), tot.alias("support"))
    cols = ["label", "precision", "recall", "f1", "support"]
    return m.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def fit_linear(train: DataFrame, label: str):
    return LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="normal").fit(train)


def r_squared(label: str, prediction: str = "prediction") -> Column:
    """R² of predictions against the label's own mean in the scored rows (an aggregate expression)."""
    y = F.col(label).cast("double")
    sse = F.sum(F.pow(y - F.col(prediction), 2))
    sst = F.sum(F.pow(y, 2)) - F.pow(F.sum(y), 2) / F.count(y)
    return F.when(sst > 0, 1 - sse / sst)
