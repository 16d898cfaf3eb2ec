"""Jobs on small tables made up for the tests, with answers worked out by hand."""

import datetime as dt
import os

import pytest

from sparkwright.operators import ml, stats
from sparkwright.operators.quantiles import exact_quantiles
from sparkwright.plans import logs, payments, shards, staff
from sparkwright.sources import catalog


def put(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_quantiles_when_most_rows_share_a_value(spark):
    df = spark.range(200_000).selectExpr("case when id < 199000 then 5.0 else cast(id as double) end as v", "cast(null as string) as k")
    row = exact_quantiles(df, "v", [0.0, 0.5, 1.0], ["k"]).first()
    assert (row.n, row.q0, row.q1, row.q2) == (200_000, 5.0, 5.0, 199_999.0)


def test_knn_answers_every_row(spark):
    train = spark.createDataFrame([(i, float(i % 50), float(i % 50), i % 2) for i in range(2000)], "id int, a double, b double, y int")
    test = spark.createDataFrame([(1, -1e6, 1e6), (2, 3.0, 3.0), (3, 25.0, -900.0)], "id int, a double, b double")
    got = {r.id: r.pred for r in ml.knn_predict(train, test, ["a", "b"], "y", "id", k=5, cell_target=20).collect()}
    rows = train.collect()
    for t in test.collect():
        near = sorted(rows, key=lambda r: ((r.a - t.a) ** 2 + (r.b - t.b) ** 2, r.id))[:5]
        assert got[t.id] == int(sum(r.y for r in near) > 2)


def test_registering_another_folder_shows_its_rows(spark, scratch_dir):
    for n in (3, 5):
        path = os.path.join(scratch_dir, str(n))
        spark.range(n).write.parquet(path)
        assert catalog.register_external_table(spark, "known", "moved", path, spark.range(1).schema).count() == n


def test_chi_square_of_huge_counts_and_constant_feature(spark):
    row = stats.chi_square_counts(spark.createDataFrame([(4_000_000_000,), (4_000_100_000,)], "o bigint")).first()
    assert row.statistic == pytest.approx(2 * 50_000 ** 2 / 4_000_050_000)
    flat = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    assert {(r.col_a, r.col_b): r.corr for r in stats.spearman_matrix(flat, ["a", "b"]).collect()} == {
        ("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}


def test_first_weekend_payment(spark, scratch_dir):
    def at(day):
        return dt.datetime(2024, 1, day, 12)

    rows = [(1, 7, 1, 1, 60, at(6)), (2, 7, 1, 2, 50, at(8)),  # Saturday first, 110 in all
            (3, 8, 1, 3, 90, at(8)), (4, 8, 1, 4, 90, at(6)),  # lowest id on a Monday
            (5, 9, 2, 5, 5, at(7)), (6, 9, 2, 6, 99, at(8))]  # first not over 5
    put(spark, scratch_dir, "payments", rows, "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount int, payment_date timestamp_ntz")
    assert [r.customer_id for r in payments.first_weekend_payment_value(spark, scratch_dir).collect()] == [7]
    days = sorted((str(r.day), r.payment_id or 0) for r in payments.staff_payment_days(spark, scratch_dir).collect())
    assert days == [("2024-01-06", 0), ("2024-01-07", 5), ("2024-01-08", 6)]


def test_page_views_trips_and_commits(spark, scratch_dir):
    put(spark, scratch_dir, "page_views", [(201110, "Red hat", "wp", 2), (201111, "Red hat", "wp", 3), (201110, "Red hat", "WP", 4),
                                           (201110, "Blue", "wp", 5), (201110, None, None, 1)], "month int, title string, project string, views bigint")
    got = {(r.level, r.project, r.title): r.views for r in shards.pageview_totals(spark, scratch_dir).collect()}
    assert got == {("all", None, None): 15, ("project", "wp", None): 10, ("project", "WP", None): 4, ("project", None, None): 1,
                   ("title", "wp", "Red hat"): 5}
    only = shards.pageview_totals(spark, scratch_dir, months=[201111]).where("level = 'all'").first()
    assert only.views == 3
    for year, times in ((2015, ["2015-05-01", "2016-01-01", None]), (2016, ["2016-02-01"])):
        put(spark, scratch_dir, f"trips_{year}", [(t and dt.datetime.fromisoformat(t),) for t in times], "pickup_datetime timestamp_ntz")
    assert {r.trip_year: r.trip_count for r in shards.trips_per_year(spark, scratch_dir).collect()} == {2015: 1, 2016: 2, None: 1}
    saturday = dt.datetime(2016, 1, 2)
    put(spark, scratch_dir, "commits", [(1, (None, saturday), ["a.PY", "b.py", None, "c.d/e", "x.12", "no"]), (2, None, ["a.py"]),
                                        (3, ("m", dt.datetime(2015, 1, 2)), ["a.py"])],
        "commit_id bigint, author struct<email string, date timestamp_ntz>, new_paths array<string>")
    assert [tuple(r) for r in shards.commits_by_language(spark, scratch_dir, min_count=1).collect()] == [("py", False, 2)]


def test_nth_salary_and_log_searches(spark, scratch_dir, tiny):
    put(spark, scratch_dir, "staff_docs", [(1, "a", 9, "x"), (2, "b", 9, "x"), (3, "c", 7, "x"), (4, "d", None, "x"), (5, "e", 1, None)],
        "doc_id bigint, name string, salary bigint, unit string")
    assert {r.doc_id: r.nth_salary for r in staff.nth_salary_beside_staff(spark, scratch_dir).collect()} == {1: 7, 2: 7, 3: 7, 4: 7, 5: None}
    lines = spark.read.parquet(f"{tiny}/access_log.parquet")
    assert logs.log_line_search(spark, tiny, "%").count() == sum("%" in (r.value or "") for r in lines.collect())
    parsed = logs.parse_access_log(spark, tiny)
    assert logs.incomplete_log_rows(spark, tiny).count() == parsed.count() - parsed.dropna().count()
