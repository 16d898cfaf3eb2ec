"""Visits, funnels, cohorts and changed records against SQL, and cases made up to have known answers."""

import datetime as dt

import pytest

from sparkwright.plans import extracts, logs, payments, shop
from tests.oracle import assert_same, duck

CASES = [
    (logs.log_visits, logs.LOG_VISITS_SQL),
    (shop.channel_revenue, shop.CHANNEL_REVENUE_SQL),
    (shop.shop_funnel, shop.SHOP_FUNNEL_SQL),
    (shop.session_cleanup_job, shop.SESSION_CLEANUP_JOB_SQL),
    (payments.customer_retention, payments.CUSTOMER_RETENTION_SQL),
    (extracts.extract_record_changes, extracts.EXTRACT_RECORD_CHANGES_SQL),
]


@pytest.mark.parametrize("name", ["small", "odd"])
@pytest.mark.parametrize("query, sql", CASES)
def test_match_sql(spark, name, query, sql, request):
    root = request.getfixturevalue(name)
    assert_same(query(spark, root), duck(root), sql)


def test_visits_across_hours(spark):
    """A silence of exactly half an hour does not end a visit, and hours do not either."""
    def at(h, m, s=0):
        return dt.datetime(2024, 3, 1, h, m, s)
    times = {"a": [at(9, 50), at(10, 20), at(10, 50), at(11, 20, 1), at(11, 20, 1)], "b": [at(10, 0), at(23, 59)]}
    rows = [(h, t, f"/{i % 2}" if i else None, 5) for h, ts in times.items() for i, t in enumerate(ts)] + [(None, at(1, 1), "/", 5), ("a", None, "/", 5)]
    requests = spark.createDataFrame(rows, "host string, time timestamp_ntz, endpoint string, content_size bigint")
    got = sorted(tuple(r) for r in logs.visits(requests).collect())
    assert got == [("a", at(9, 50), at(10, 50), 3, 2, 15), ("a", at(11, 20, 1), at(11, 20, 1), 2, 2, 10),
                   ("b", at(10, 0), at(10, 0), 1, 0, 5), ("b", at(23, 59), at(23, 59), 1, 1, 5)]
    assert [r.n_requests for r in logs.visits(requests, 24 * 60).orderBy("host").collect()] == [5, 2]


def test_changed_fields(spark):
    lines = [("primary", "1|d|k|a|5|n|more"), ("secondary", "1|d|k|a|5.0|n"), ("primary", "2|d|k|a|5|n"), ("primary", "2|d|k|a|5|n"),
             ("secondary", "2|d|k|a|5|n"), ("secondary", "3|||||"), ("primary", "4|short"), ("primary", "5|d|k|a|5|x"), ("primary", "5|d|k|b|5|x"),
             ("secondary", "5|d|k|b|5|x")]
    got = {r.record_id: tuple(r)[1:] for r in extracts.record_changes(spark.createDataFrame(lines, "side string, value string")).collect()}
    assert got == {"1": ("changed", ["amount", "note"], 1, 1), "3": ("only_secondary", None, 0, 1), "5": ("changed", ["account"], 2, 1)}


def test_visits_deal_a_longer_log_to_more_tasks(spark, monkeypatch):
    """Requests of one host are spread by half hours, a bounded number to a task, and visits across them stay whole."""
    start = dt.datetime(2024, 3, 1, 8, 0)
    rows = [("a", start + dt.timedelta(minutes=m), f"/{m % 7}", 1) for m in [*range(0, 120, 10), 141, 171]]
    requests = spark.createDataFrame(rows, "host string, time timestamp_ntz, endpoint string, content_size bigint")
    monkeypatch.setattr(logs, "TASK_REQUESTS", 1)
    got = logs.visits(requests)
    assert [(r.visit_start, r.visit_end, r.n_requests, r.n_endpoints) for r in got.orderBy("visit_start").collect()] == [
        (start, start + dt.timedelta(minutes=110), 12, 7), (start + dt.timedelta(minutes=141), start + dt.timedelta(minutes=171), 2, 2)]
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
