from sparkwright.plans import extracts as E
from sparkwright.plans import flights as FL
from sparkwright.plans import shop as SH
from tests.oracle import assert_same, duck

CASES = [
    (E.extract_reconciliation, E.EXTRACT_RECONCILIATION_SQL),
    (E.extract_line_differences, E.EXTRACT_LINE_DIFFERENCES_SQL),
    (E.rows_missing_from_secondary, E.ROWS_MISSING_FROM_SECONDARY_SQL),
    (E.extract_duplicate_rate, E.EXTRACT_DUPLICATE_RATE_SQL),
    (SH.visitors_by_channel, SH.VISITORS_BY_CHANNEL_SQL),
    (SH.top_products_by_views, SH.TOP_PRODUCTS_BY_VIEWS_SQL),
    (SH.product_order_metrics, SH.PRODUCT_ORDER_METRICS_SQL),
    (SH.session_duplicate_groups, SH.SESSION_DUPLICATE_GROUPS_SQL),
    (SH.column_codebook, SH.COLUMN_CODEBOOK_SQL),
    (SH.snapshot_monitor, SH.SNAPSHOT_MONITOR_SQL),
    (SH.lookback_window_read, SH.LOOKBACK_WINDOW_READ_SQL),
    (SH.purge_latest_days, SH.PURGE_LATEST_DAYS_SQL),
    (FL.airport_delay_counts, FL.AIRPORT_DELAY_COUNTS_SQL),
    (FL.rainy_day_delay_rate, FL.RAINY_DAY_DELAY_RATE_SQL),
    (FL.flights_airline_airport_grid, FL.FLIGHTS_AIRLINE_AIRPORT_GRID_SQL),
    (FL.flight_delay_median_fill, FL.FLIGHT_DELAY_MEDIAN_FILL_SQL),
    (FL.null_column_profile, FL.NULL_COLUMN_PROFILE_SQL),
]


def test_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql in CASES:
            try:
                assert_same(fn(spark, root), con, sql)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {root}: {e}") from None


def test_subtract_keeps_left_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "value string")
    right = spark.createDataFrame([("b",), (None,)], "value string")
    got = sorted(r.value for r in E.subtract_rows(left, right, ["value"]).collect())
    assert got == ["a", "a"]


def test_change_band_edges(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(150.0,), (100.0,), (-4.9,), (-5.0,), (-6.0,), (None,), (float("nan"),)], "x double")
    got = [r.b for r in df.select(SH.change_band(F.col("x")).alias("b")).collect()]
    assert got == ["green", "blue", "blue", "alert", "red", "alert", "alert"]


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, None, ""), (2, None, None)], "a int, b string, c string")
    from sparkwright.operators.profile import empty_columns
    assert [(r.column_name, r.kept) for r in empty_columns(df).orderBy("position").collect()] == [
        ("a", True), ("b", False), ("c", True)]
    assert all(not r.kept for r in empty_columns(df.limit(0)).collect())


def test_lookback_window_sign_ignored():
    assert SH.lookback_window("2024-03-20", -7) == SH.lookback_window("2024-03-20", 7)
    start, end = SH.lookback_window("2024-03-20", 7)
    assert str(end) == "2024-03-18" and str(start) == "2024-03-11"
