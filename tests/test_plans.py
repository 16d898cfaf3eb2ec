"""Plan checks: pushdown and pruning reach the scan, no cartesian products, no per-row Python."""

from sparkwright.plans import flights, logs, payments, sales, shop, staff, customers, prices, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    p = _plan(flights.airport_delay_counts(spark, small))
    assert "PushedFilters: [IsNotNull(departure_airport), IsNotNull(date), EqualTo(departure_airport,KVX)" in p
    assert "ReadSchema: struct<airline:string,date:string,departure_airport:string,departure_delay:double>" in p
    p = _plan(payments.first_weekend_payment_value(spark, small))
    assert "rental_id" not in p and "staff_id" not in p
    p = _plan(staff.doc_find_by_unit(spark, small))
    assert "EqualTo(unit,legal)" in p and "person_info" not in p


def test_no_cartesian_products(spark, small):
    for df in (flights.flights_airline_airport_grid(spark, small), customers.customer_one_hot(spark, small),
               sales.sales_total_histogram(spark, small), prices.return_histogram(spark, small),
               shop.snapshot_monitor(spark, small)):
        p = _plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_no_python_in_native_jobs(spark, small):
    for df in (logs.access_log_etl(spark, small), logs.daily_traffic_summary(spark, small),
               sales.sales_feed_etl(spark, small), text.top_phrases(spark, small),
               prices.crossover_backtest(spark, small), staff.salary_rank_per_unit(spark, small)):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_partial_aggregation_before_shuffle(spark, small):
    p = _plan(payments.first_weekend_payment_value(spark, small))
    assert "partial_min_by" in p or "partial_" in p
    p = _plan(text.word_count_job(spark, small))
    assert "partial_count" in p


def test_date_window_reaches_the_scan(spark, small):
    p = _plan(shop.lookback_window_read(spark, small, "2024-03-20", 7))
    assert "GreaterThanOrEqual(date,20240311)" in p and "LessThanOrEqual(date,20240318)" in p
