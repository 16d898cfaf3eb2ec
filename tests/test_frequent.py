from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkwright.operators import frequent
from sparkwright.plans import text


def _top(values, k):
    return sorted(Counter(values).items(), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("groups", [3, 64, frequent.GROUPS])
def test_most_frequent_counts_exactly(spark, groups):
    # made-up texts: a few common ones, many that tie, and an empty one
    values = ["common"] * 50 + ["", "b", "a"] * 9 + [f"rare {i % 300}" for i in range(900)] + [f"once {i}" for i in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "t string").repartition(4)
    for k in (0, 1, 3, 10, 5000):
        got = [(r.t, r.n_occurrences) for r in frequent.most_frequent(df, k, groups).collect()]
        assert sorted(got) == sorted(_top(values, k))


def test_top_phrases_hold_only_phrases_that_can_be_frequent(spark, scratch_dir, monkeypatch):
    # made-up documents: one phrase in all of them, beside words that occur once; some have no text
    rows = [(f"the same words w{i}a w{i}b w{i}c w{i}d" if i % 10 else None,) for i in range(3000)]
    spark.createDataFrame(rows, "text string").write.parquet(f"{scratch_dir}/documents.parquet")
    kept, stored = [], frequent.stored
    monkeypatch.setattr(frequent, "stored", lambda df, purpose: kept.append(df) or stored(df, purpose))
    top = text.top_phrases(spark, scratch_dir, k=1).collect()
    assert [tuple(r) for r in top] == [(1, "the same words", 2700)]
    sizes, found = (df._jdf.queryExecution().optimizedPlan().toString() for df in kept)
    assert "Aggregate [phrase" not in sizes
    assert "Aggregate [phrase" in found and found.index("Aggregate [phrase") < found.index("Join LeftSemi")


def test_top_phrases_without_documents(spark, scratch_dir):
    spark.range(0).select(F.lit("x").alias("text")).write.parquet(f"{scratch_dir}/documents.parquet")
    assert text.top_phrases(spark, scratch_dir).collect() == []
