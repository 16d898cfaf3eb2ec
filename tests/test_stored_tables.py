"""Tables stored for later reads: yearly shards, buckets, pages and merged files."""

import math

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import campaigns, logs, orders, shards
from sparkwright.sources import catalog
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (orders.order_line_totals, orders.ORDER_LINE_TOTALS_SQL),
    (orders.part_name_words, orders.PART_NAME_WORDS_SQL),
    (campaigns.campaign_daily_budget, campaigns.CAMPAIGN_DAILY_BUDGET_SQL),
    (logs.log_file_merge, logs.LOG_FILE_MERGE_SQL),
]


@pytest.mark.parametrize("name", ["small", "odd"])
@pytest.mark.parametrize("query, sql", CASES)
def test_match_sql(spark, name, query, sql, request):
    root = request.getfixturevalue(name)
    assert_same(query(spark, root), duck(root), sql)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_chosen_shards_are_opened(spark, tiny, scratch_dir):
    for year in ("2014", "2015", "2016", "2016_late"):
        spark.createDataFrame([(int(year[:4]), year)], "n int, only_" + year[-1] + " string").write.parquet(f"{scratch_dir}/runs_{year}.parquet")
    catalog.register_folder(spark, scratch_dir, "runs_*", "shard_test")
    chosen = catalog.read_shards(spark, "shard_test", "runs_", first="2015", last="2016")
    assert sorted((r._table_suffix, r.n) for r in chosen.collect()) == [("2015", 2015), ("2016", 2016)]
    assert {f.split("/")[-2] for f in chosen.inputFiles()} == {"runs_2015.parquet", "runs_2016.parquet"}
    assert catalog.read_shards(spark, "shard_test", "runs_").count() == 4
    with pytest.raises(ValueError):
        catalog.read_shards(spark, "shard_test", "runs_", ["2017"])
    one = shards.trips_per_year(spark, tiny, [2015])
    assert all("trips_2015" in f for f in one.inputFiles()) and "trips_2016" not in plan(one)


def test_tables_by_order_join_without_a_shuffle(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        totals = orders.line_totals(*orders.store_by_order(spark, tiny, 4))
        assert "SortMergeJoin" in plan(totals) and "Exchange" not in plan(totals)
        assert totals.agg(F.sum("n_lines")).first()[0] == spark.read.parquet(f"{tiny}/lineitem.parquet").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_that_yield_nothing(spark, scratch_dir):
    spark.createDataFrame([("two  words",), ("",), (None,), (" ",), ("words",)], "p_name string").write.parquet(f"{scratch_dir}/part.parquet")
    assert {r.word: r.n for r in orders.part_name_words(spark, scratch_dir).collect()} == {"two": 1, "words": 2}
    names = ["KW_20240101_20240104_1-2_M_gbp", "KW_20240104_20240104_1-2_M_GBP", "KW_20240105_20240104_1-2_M_GBP", "KW_20240231_20240304_1-2_M_GBP", "KW"]
    spark.createDataFrame([(n, 100, 10) for n in names], "cmp_name string, cmp_bgt bigint, cmp_spent bigint").write.parquet(f"{scratch_dir}/campaigns.parquet")
    got = {r.day.day: (r.currency, r.n_campaigns, r.budget, r.spent) for r in campaigns.campaign_daily_budget(spark, scratch_dir).collect()}
    assert got == {1: ("GBP", 1, 25.0, 2.5), 2: ("GBP", 1, 25.0, 2.5), 3: ("GBP", 1, 25.0, 2.5), 4: ("GBP", 2, 125.0, 12.5)}


@pytest.mark.parametrize("name", ["small", "odd"])
def test_log_pages(spark, name, request, scratch_dir):
    root = request.getfixturevalue(name)
    assert_same(logs.log_page_index(spark, root).drop("value"), duck(root), f"SELECT * EXCLUDE (value) FROM ({logs.LOG_PAGE_INDEX_SQL})")
    lines = logs.access_lines(spark, root)
    logs.store_pages(lines, f"{scratch_dir}/pages", 70)
    n = lines.count()
    first, last = (logs.read_page(spark, f"{scratch_dir}/pages", k) for k in (1, -1))
    assert [r.position for r in first.collect()] == list(range(1, 71))
    assert [r.position for r in last.collect()] == list(range((math.ceil(n / 70) - 1) * 70 + 1, n + 1))
    assert "PushedFilters: [IsNotNull(page_no), EqualTo(page_no" in plan(last)
    assert rows_of_spark(spark.read.parquet(f"{scratch_dir}/pages").select(lines.columns)) == rows_of_spark(lines)
    assert logs.read_page(spark, f"{scratch_dir}/pages", 10**6).count() == 0


def test_merged_log_files_hold_every_line(spark, tiny, scratch_dir):
    lines = logs.access_lines(spark, tiny)
    for _ in range(2):
        path = logs.merge_files(lines, f"{scratch_dir}/merged", 30)
        merged = spark.read.parquet(path)
        assert rows_of_spark(merged.select(lines.columns)) == rows_of_spark(lines)
        sizes = merged.groupBy("day", F.col("_metadata.file_path").alias("file")).count().collect()
        assert max(r["count"] for r in sizes) <= 30
        for day in {r.day for r in sizes}:
            counts = [r["count"] for r in sizes if r.day == day]
            assert len(counts) == math.ceil(sum(counts) / 30)


def test_stored_months_are_read_alone(spark, tiny, scratch_dir):
    stored = shards.store_months(spark.read.parquet(f"{tiny}/page_views.parquet"), f"{scratch_dir}/months")
    one = shards.pageview_totals(spark, tiny, [201111], stored=stored)
    assert rows_of_spark(one) == rows_of_spark(shards.pageview_totals(spark, tiny, [201111]))
    assert "PartitionFilters: [isnotnull(month" in plan(one) and one.where("level = 'all'").first().views > 0
