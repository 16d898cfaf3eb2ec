import math

from sparkwright.plans import sales as S
from tests.oracle import assert_same, duck

CASES = [
    (S.sales_feed_etl, S.SALES_FEED_ETL_SQL, 9),
    (S.sales_by_region_rep, S.SALES_BY_REGION_REP_SQL, 9),
    (S.region_item_units, S.REGION_ITEM_UNITS_SQL, 9),
    (S.sales_monthly_totals, S.SALES_MONTHLY_TOTALS_SQL, 9),
    (S.sales_top_orders, S.SALES_TOP_ORDERS_SQL, 9),
    (S.sales_describe, S.SALES_DESCRIBE_SQL, 9),
    (S.sales_total_histogram, S.SALES_TOTAL_HISTOGRAM_SQL, 9),
    (S.sales_skew_kurtosis, S.SALES_SKEW_KURTOSIS_SQL, 7),
    (S.csv_schema_inference, S.CSV_SCHEMA_INFERENCE_SQL, 9),
]


def test_sales_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql, digits in CASES:
            assert_same(fn(spark, root), con, sql, digits)


def _feed(spark, scratch_dir, values):
    rows = [("s.csv", i + 1, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, value string").write.parquet(
        f"{scratch_dir}/sales_feed.parquet")
    spark.createDataFrame([("East", "A"), ("Central", "B"), ("Central", "C")], "region string, city string"
                          ).write.parquet(f"{scratch_dir}/region_cities.parquet")


def test_line_validity_rules(spark, scratch_dir):
    # made-up sales lines, deliberately damaged
    _feed(spark, scratch_dir, [
        "OrderDate,Region,Rep,Item,Units,UnitCost,Total",
        "3/4/21,East,Ann,Pen,10,1.50,15.00\r",
        "12/31/85,Central,Bo,Pen,+2, 2.5 ,5",
        "2/30/24,East,Ann,Pen,1,1,1",
        "1/2/24,East,Ann,Pen,ten,1,1",
        "1/2/24,East,Ann,Pen,1,$4.99,4.99",
        "1/2/24,East,Ann,Pen,1,1,99",
        "1/2/24,East,Ann",
        "",
        "1/2/24,east ,Ann,Pen,1,1,1",
    ])
    got = {r.line_no: r for r in S.orders(spark, scratch_dir).collect()}
    assert set(got) == {2, 3, 7, 10}
    assert str(got[3].order_date) == "1985-12-31" and got[3].units == 2 and got[3].unit_cost == 2.5
    etl = S.sales_feed_etl(spark, scratch_dir).collect()
    assert sorted((r.line_no, r.city) for r in etl) == [(2, "A"), (3, "B"), (3, "C"), (7, "A")]


def test_cost_impute(spark, scratch_dir):
    _feed(spark, scratch_dir, ["1/2/24,East,A,P,2,1.0,2", "1/2/24,East,A,P,4,,8", "1/2/24,East,A,P,3,3.0,9"])
    got = {r.line_no: r for r in S.sales_cost_impute(spark, scratch_dir).collect()}
    assert got[2].imputed and got[2].unit_cost == 2.0 and got[2].total == 8.0
    assert not got[1].imputed and got[1].total == 2.0


def test_samples(spark, small):
    n = S.orders(spark, small).count()
    a = S.sales_sample_fraction(spark, small, 0.1, seed=7)
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert a.select("file_name", "line_no").distinct().count() == k
    assert sorted(a.collect()) == sorted(S.sales_sample_fraction(spark, small, 0.1, seed=7).collect())
    s = S.sales_sample_n(spark, small, 500, seed=3)
    rows = s.collect()
    assert len(rows) == 500 and len({(r.file_name, r.line_no) for r in rows}) == 500
    assert S.sales_sample_n(spark, small, 10 ** 7, seed=3).count() == n


def test_histogram_known_case(spark):
    from sparkwright.operators.profile import histogram
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r.n for r in histogram(df, "x", 2).orderBy("bin").collect()] == [1, 2]
    flat = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 3).orderBy("bin").collect()
    assert [(r.n, r.lo, r.hi) for r in flat] == [(2, 3.0, 3.0), (0, 3.0, 3.0), (0, 3.0, 3.0)]


def test_column_types_of_files(spark):
    """Each file's types follow from all of its lines, whichever task reads them."""
    from sparkwright.operators.profile import infer_types
    files = {"whole": ["a,b,c", "1,2,x", " -3 ,+4.5,", "", "  ", "5"], "none": ["a,b,c", "\r"], "short": ["1.,.5,1e3", "007,1.0,١"],
             "more": [",,,9", "1,2,3,4,5\r"]}
    lines = spark.createDataFrame([(f, v) for f, rows in files.items() for v in rows], "file_name string, value string")
    got = {(r.file_name, r.column_name): (r.position, r.inferred_type, r.n_values, r.n_numeric)
           for r in infer_types(lines.repartition(7), ["a", "b", "c"]).collect()}
    assert got == {
        ("whole", "a"): (1, "int", 3, 3), ("whole", "b"): (2, "double", 2, 2), ("whole", "c"): (3, "string", 1, 0),
        ("none", "a"): (1, "string", 0, 0), ("none", "b"): (2, "string", 0, 0), ("none", "c"): (3, "string", 0, 0),
        ("short", "a"): (1, "string", 2, 1), ("short", "b"): (2, "string", 2, 1), ("short", "c"): (3, "string", 2, 0),
        ("more", "a"): (1, "int", 1, 1), ("more", "b"): (2, "int", 1, 1), ("more", "c"): (3, "int", 1, 1)}
