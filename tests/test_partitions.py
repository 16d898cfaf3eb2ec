"""Tables partitioned by date: catalog entries, files and rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sparkwright.cli import purge
from sparkwright.plans import shards, shop
from sparkwright.sources import partitions
from tests.oracle import assert_same, duck, rows_of_spark


def folder(spark, table):
    path = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()[1]
    return path.replace("file:", "", 1)


def files(spark, table):
    """Names and change times of all data files."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder(spark, table)) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("name", ["small", "odd"])
def test_trips_by_day(spark, name, request):
    root = request.getfixturevalue(name)
    assert_same(shards.trip_partition_load(spark, root), duck(root), shards.TRIP_PARTITION_LOAD_SQL)


def test_loading_again_and_reading_a_range(spark, tiny):
    first = rows_of_spark(shards.trip_partition_load(spark, tiny, "trips_again"))
    assert rows_of_spark(shards.trip_partition_load(spark, tiny, "trips_again")) == first
    all_trips = shards.trips(spark, tiny)
    start, end = dt.date(2015, 12, 30), dt.date(2016, 1, 2)
    got = partitions.read_days(spark, "trips_again", "pickup_date", start, end)
    assert rows_of_spark(got) == rows_of_spark(all_trips.where(F.col("pickup_date").between(start, end)))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_one_day_is_replaced_alone(spark, tiny):
    shards.trip_partition_load(spark, tiny, "trips_replaced")
    rows, before = spark.table("trips_replaced"), files(spark, "trips_replaced")
    kept = rows_of_spark(rows.where("pickup_date is null or pickup_date != '2015-06-01'"))
    late = spark.createDataFrame([("late", dt.datetime(2015, 6, 1, 9), 1.0, None, dt.date(2015, 6, 1)), ("other", None, 1.0, None, None)],
                                 spark.createDataFrame([], rows.schema).schema)
    partitions.replace_day(late, "trips_replaced", "pickup_date", "2015-06-01")
    assert spark.table("trips_replaced").where("pickup_date = '2015-06-01'").first().vendor_id == "late"
    assert rows_of_spark(spark.table("trips_replaced").where("pickup_date is null or pickup_date != '2015-06-01'")) == kept
    after = files(spark, "trips_replaced")
    assert {f: t for f, t in before.items() if "2015-06-01" not in f} == {f: t for f, t in after.items() if "2015-06-01" not in f}

    partitions.replace_day(late.limit(0), "trips_replaced", "pickup_date", "2015-06-01")
    assert "pickup_date=2015-06-01" not in {r[0] for r in spark.sql("SHOW PARTITIONS trips_replaced").collect()}
    partitions.replace_day(late, "trips_replaced", "pickup_date", None)
    assert [r.vendor_id for r in spark.table("trips_replaced").where("pickup_date is null").collect()] == ["other"]
    shards.trip_partition_load(spark, tiny, "trips_replaced", day="2015-06-01")
    assert rows_of_spark(spark.table("trips_replaced").where("pickup_date = '2015-06-01'")) == \
        rows_of_spark(shards.trips(spark, tiny).where("pickup_date = '2015-06-01'"))


def test_purge_removes_exactly_the_listed_days(spark, tiny):
    feed = shop.keyed_by_date(spark, tiny)
    partitions.load_days(feed, "sessions_by_day", "key_date")
    expect = rows_of_spark(shop.purge_latest_days(spark, tiny, "2024-03-31", 3))
    before = files(spark, "sessions_by_day")
    assert expect and rows_of_spark(shop.purge_latest_days(spark, tiny, "2024-03-31", 3, table="sessions_by_day")) == expect
    assert files(spark, "sessions_by_day") == before

    assert rows_of_spark(shop.purge_latest_days(spark, tiny, "2024-03-31", 3, dry_run=False, table="sessions_by_day")) == expect
    gone = {f"key_date={day}" for day, _ in expect}
    assert not gone & {r[0] for r in spark.sql("SHOW PARTITIONS sessions_by_day").collect()}
    assert not gone & set(os.listdir(folder(spark, "sessions_by_day")))
    assert files(spark, "sessions_by_day") == {f: t for f, t in before.items() if not any(g in f for g in gone)}

    assert purge.main(["--table", "sessions_by_day", "--today", "2024-03-27", "-l", "0", "--no-dry-run"]) == 0
    assert not os.path.exists(f"{folder(spark, 'sessions_by_day')}/key_date=2024-03-27")


def test_purge_leaves_the_null_partition_and_refuses_external_tables(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (2, dt.date(2024, 3, 31)), (3, dt.date(2024, 3, 1))], "n int, key_date date")
    partitions.load_days(rows, "dated_feed", "key_date")
    assert partitions.purge_latest_days(spark, "dated_feed", "key_date", "2024-03-31", 0, dry_run=False).count() == 1
    assert sorted(r.n for r in spark.table("dated_feed").collect()) == [1, 3]
    partitions.load_days(rows, "lent_feed", "key_date", f"{scratch_dir}/lent")
    with pytest.raises(ValueError, match="external"):
        partitions.purge_latest_days(spark, "lent_feed", "key_date", "2024-03-31", 0, dry_run=False)
    assert spark.table("lent_feed").count() == 3
