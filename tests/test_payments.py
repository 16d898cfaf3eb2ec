from pyspark.sql import functions as F

from sparkwright.plans import payments as P
from tests.oracle import assert_same, duck

CASES = [
    (P.daily_payment_counts, P.DAILY_PAYMENT_COUNTS_SQL),
    (P.staff_per_customer, P.STAFF_PER_CUSTOMER_SQL),
    (P.customer_payment_ids, P.CUSTOMER_PAYMENT_IDS_SQL),
    (P.payment_share_of_customer, P.PAYMENT_SHARE_OF_CUSTOMER_SQL),
    (P.customer_first_payment, P.CUSTOMER_FIRST_PAYMENT_SQL),
]


def test_payments_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql in CASES:
            assert_same(fn(spark, root), con, sql)


def test_first_weekend_thresholds_reject(spark, small):
    all_rows = P.first_weekend_payment_value(spark, small, 0, 0).count()
    strict = P.first_weekend_payment_value(spark, small, 5, 100).count()
    none = P.first_weekend_payment_value(spark, small, 5, 10 ** 9).count()
    assert all_rows >= strict > none == 0


def test_daily_counts_zero_days_and_bounds(spark, small):
    out = P.daily_payment_counts(spark, small, "2024-02-13", "2024-02-17").orderBy("day").collect()
    assert len(out) == 5
    assert [r.n_payments for r in out][1:4] == [0, 0, 0]
    assert P.daily_payment_counts(spark, small, "2024-03-02", "2024-03-01").count() == 0


def test_staff_null_counts_as_value(spark, scratch_dir):
    rows = [(1, 10, 1), (2, 10, None), (3, 10, 1), (4, 11, 2)]
    df = spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, staff_id int")
    df = df.withColumn("rental_id", F.lit(None).cast("bigint")).withColumn(
        "amount", F.lit(1).cast("decimal(5,2)")).withColumn("payment_date", F.lit("2024-01-06").cast("timestamp_ntz"))
    df.write.parquet(f"{scratch_dir}/payments.parquet")
    got = {r.customer_id: (r.n_staff, r.n_payments) for r in P.staff_per_customer(spark, scratch_dir).collect()}
    assert got == {10: (2, 3), 11: (1, 1)}
    assert P.staff_per_customer(spark, scratch_dir, min_staff=2).count() == 1
