import datetime as dt

from pyspark.sql import functions as F

from sparkwright.functions import columns as C
from sparkwright.operators import relational as R
from sparkwright.plans import orders as O
from sparkwright.sources import files
from tests.oracle import assert_same, duck

CASES = [
    (O.lineitem_charge_totals, O.LINEITEM_CHARGE_TOTALS_SQL),
    (O.customer_order_value_fold, O.CUSTOMER_ORDER_VALUE_FOLD_SQL),
    (O.part_name_words, O.PART_NAME_WORDS_SQL),
    (O.largest_order_per_customer, O.LARGEST_ORDER_PER_CUSTOMER_SQL),
]


def test_orders_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql in CASES:
            try:
                assert_same(fn(spark, root), con, sql, 9)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {root}: {e}") from None


def test_known_fold_answer(spark):
    # (sum, count) per key: (10, 4) and (30, 5)
    rows = [("a", x) for x in (1.0, 2.0, 3.0, 4.0)] + [("b", x) for x in (2.0, 4.0, 6.0, 8.0, 10.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    from sparkwright.functions.udfs import fold_by_key
    out = fold_by_key(df, ["k"], "v", (0.0, 0.0), lambda s, x: (s[0] + x, s[1] + 1), lambda a, b: (a[0] + b[0], a[1] + b[1]),
                      lambda s: s[0] * 1000 + s[1])
    assert {r.k: r.result for r in out.collect()} == {"a": 10004.0, "b": 30005.0}


def test_arg_max_and_records(spark):
    df = spark.createDataFrame([("A", 1001, 1), ("A", 100, 2), ("A", 102, 3), ("A", 1, 4), ("B", 13, 5)],
                               "user string, amount int, id int")
    best = {r.user: r.amount for r in R.arg_max(df, ["user"], "amount", "id").collect()}
    assert best == {"A": 1001, "B": 13}
    recs = {r.user: [x.amount for x in r.records] for r in R.group_records(df, ["user"], "id").collect()}
    assert recs == {"A": [1001, 100, 102, 1], "B": [13]}


def test_column_helpers(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None), (2.0, 4.0, 4.0)], "a double, b double, c double")
    got = [r.m for r in df.select(C.row_mean(F.col("a"), F.col("b"), F.col("c")).alias("m")).collect()]
    assert got == [2.0, None, 10.0 / 3]
    h = df.select(C.harmonic_mean(F.col("a"), F.col("c")).alias("h")).collect()
    assert abs(h[0].h - 1.5) < 1e-12 and h[1].h is None
    rec = spark.createDataFrame([("Yes",), ("No",), ("x",)], "s string").select(C.recode(F.col("s"), {"No": 0, "Yes": 1}).alias("v"))
    assert [r.v for r in rec.collect()] == [1, 0, None]
    named = C.clean_column_names(spark.createDataFrame([(1,)], "` Mean of  IP ` int"))
    assert named.columns == ["Mean_of_IP"]


def test_blank_together_is_repeatable(spark, small):
    o = spark.read.parquet(f"{small}/orders.parquet")
    a = C.blank_together(o, ["o_totalprice", "o_orderdate"], 0.2, 7, ["o_orderkey"])
    b = C.blank_together(o.repartition(5), ["o_totalprice", "o_orderdate"], 0.2, 7, ["o_orderkey"])
    ka = {r.o_orderkey for r in a.where("o_totalprice is null and o_orderdate is null").collect()}
    kb = {r.o_orderkey for r in b.where("o_totalprice is null and o_orderdate is null").collect()}
    assert ka == kb and 0.15 * o.count() < len(ka) < 0.25 * o.count()


def test_readers(spark, scratch_dir):
    # made-up rows for the readers
    with open(f"{scratch_dir}/h.csv", "w") as fh:
        fh.write("a,b\n1,x\n2,y\n")
    assert files.read_csv(spark, f"{scratch_dir}/h.csv").count() == 2
    with open(f"{scratch_dir}/t.csv", "w") as fh:
        fh.write("1,2024-01-05,junk\nbad,2024-13-01,z\n")
    typed = files.read_csv_typed(spark, f"{scratch_dir}/t.csv", "id int, d date, s string", ["id", "d"]).collect()
    assert typed[0].id == 1 and typed[0].d == dt.date(2024, 1, 5) and typed[1].id is None
    with open(f"{scratch_dir}/h.txt", "w") as fh:
        fh.write("p1\x01b1\x01\\N\n")
    hive = files.read_delimited(spark, f"{scratch_dir}/h.txt", "photo_id string, business_id string, caption string").collect()
    assert hive[0].business_id == "b1" and hive[0].caption is None
    with open(f"{scratch_dir}/j.json", "w") as fh:
        fh.write('{"user_id": "u", "votes": {"funny": "1"}, "friends": ["a", "b"]}\n')
    js = files.read_json(spark, f"{scratch_dir}/j.json", "user_id string, votes map<string,string>, friends array<string>").first()
    assert js.votes["funny"] == "1" and js.friends == ["a", "b"]


def test_sql_view_binds_parameters(spark, small):
    o = spark.read.parquet(f"{small}/orders.parquet")
    n = R.sql_query(spark, {"o": o}, "SELECT COUNT(*) AS n FROM o WHERE o_totalprice > :t", {"t": 1000.0}).first().n
    assert n == o.where("o_totalprice > 1000").count()
