import dataclasses
import glob
import os

from pyspark.sql import functions as F

from sparkwright.plans import exports as X
from sparkwright.plans import text as TX
from sparkwright.streaming import jobs
from tests.oracle import rows_of_spark


def _split_table(spark, src, dst, parts, order):
    df = spark.read.parquet(src)
    os.makedirs(dst, exist_ok=True)
    bounds = df.select(F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order)).alias("_t"), *df.columns)
    for i in range(1, parts + 1):
        bounds.where(F.col("_t") == i).drop("_t").coalesce(1).write.parquet(f"{dst}/part{i}")
    return sorted(glob.glob(f"{dst}/part*/*.parquet"))


def _stage(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = f"{folder}/f{i:03d}.parquet"
        if not os.path.exists(target):
            os.link(f, target)


def test_word_stream_batches_and_restart(spark, tiny, scratch_dir):
    files = _split_table(spark, f"{tiny}/documents.parquet", f"{scratch_dir}/split", 4, "doc_id")
    src, log, ck = f"{scratch_dir}/in", f"{scratch_dir}/log", f"{scratch_dir}/ck"
    _stage(files, src, 2)
    jobs.start_word_stream(spark, src, log, ck, jobs.AVAILABLE_NOW, max_files=1).awaitTermination()
    _stage(files, src, 4)
    jobs.start_word_stream(spark, src, log, ck, jobs.AVAILABLE_NOW, max_files=1).awaitTermination()
    got = rows_of_spark(jobs.word_totals(spark, log))
    expect = rows_of_spark(TX.word_count_job(spark, tiny))
    assert got == expect
    assert jobs.word_batches(spark, log).select("batch_id").distinct().count() == 4


def test_batch_replay_is_not_counted_twice(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    batch = spark.createDataFrame([("a b a",)], "text string")
    jobs.WORDS.write(batch, 0, log)
    jobs.WORDS.write(batch, 0, log)
    assert {r.token: r.n for r in jobs.word_totals(spark, log).collect()} == {"a": 2, "b": 1}


def test_old_batches_are_merged_once(spark, scratch_dir):
    """Totals stay right and few folders are read, even if a merge or a batch was cut short."""
    log, words = f"{scratch_dir}/log", dataclasses.replace(jobs.WORDS, epoch=3)
    for n in range(11):
        batch = spark.createDataFrame([(f"all b{n}",)], "text string")
        if n in (6, 7):  # left by a run that was killed
            name = "before" if n == 6 else f"batch_id={n}"
            jobs.word_batch_counts(batch).write.parquet(f"{log}/epoch=2/{name}/attempt=0")
            os.remove(f"{log}/epoch=2/{name}/attempt=0/_SUCCESS")
            assert {r.token: r.n for r in words.merge(words.read(spark, log)).collect()}["all"] == n
        words.write(batch, n, log)
        words.write(batch, n, log)
        assert {r.token: r.n for r in words.merge(words.read(spark, log)).collect()} == {"all": n + 1, **{f"b{k}": 1 for k in range(n + 1)}}
        assert len(words.paths(spark, log)) <= 4
    assert jobs.word_batches(spark, log).where("token = 'all'").count() == 11


def test_stopped_stream_goes_on(spark, tiny, scratch_dir):
    files = _split_table(spark, f"{tiny}/documents.parquet", f"{scratch_dir}/split", 4, "doc_id")
    root, work = f"{scratch_dir}/root", f"{scratch_dir}/work"
    _stage(files, f"{root}/documents.parquet", 2)
    query = jobs.start_word_stream(spark, f"{root}/documents.parquet", f"{work}/batches", f"{work}/checkpoint", max_files=1)
    query.processAllAvailable()
    query.stop()
    seen = {r.batch_id for r in jobs.word_batches(spark, f"{work}/batches").select("batch_id").distinct().collect()}
    _stage(files, f"{root}/documents.parquet", 4)
    got = rows_of_spark(jobs.line_word_stream(spark, root, work))
    assert got == rows_of_spark(TX.word_count_job(spark, tiny)) == rows_of_spark(jobs.line_word_stream(spark, root, work))
    assert jobs.word_batches(spark, f"{work}/batches").select("batch_id").distinct().count() == len(seen) + 1


def test_payment_stream_equals_batch(spark, tiny, scratch_dir):
    files = _split_table(spark, f"{tiny}/payments.parquet", f"{scratch_dir}/split", 3, "payment_id")
    src = f"{scratch_dir}/in"
    _stage(files, src, 3)
    jobs.start_payment_stream(spark, src, f"{scratch_dir}/log", f"{scratch_dir}/ck", jobs.AVAILABLE_NOW,
                              max_files=1).awaitTermination()
    got = rows_of_spark(jobs.payment_totals(spark, f"{scratch_dir}/log"))
    p = spark.read.parquet(f"{tiny}/payments.parquet")
    expect = rows_of_spark(p.groupBy(F.to_date("payment_date").alias("day")).agg(
        F.count("*").alias("n_payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"),
        F.count_distinct("customer_id").alias("n_customers")))
    assert got == expect


def test_status_stream_equals_batch(spark, tiny, scratch_dir):
    from sparkwright.plans import logs
    files = _split_table(spark, f"{tiny}/access_log.parquet", f"{scratch_dir}/split", 2, "line_no")
    src = f"{scratch_dir}/in"
    _stage(files, src, 2)
    jobs.start_status_stream(spark, src, f"{scratch_dir}/log", f"{scratch_dir}/ck", jobs.AVAILABLE_NOW,
                             max_files=1).awaitTermination()
    got = rows_of_spark(jobs.status_totals(spark, f"{scratch_dir}/log"))
    c = logs.access_log_etl(spark, tiny).where("time is not null")
    expect = rows_of_spark(c.groupBy(F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"), "status").agg(
        F.count("*").alias("n_requests"), F.sum("content_size").alias("bytes")))
    assert got == expect


def test_export_round_trips(spark, tiny, scratch_dir):
    from sparkwright.sources import sinks
    p = spark.read.parquet(f"{tiny}/payments.parquet")
    out = X.export_table(spark, p, scratch_dir, "payments_copy")
    base = rows_of_spark(p)
    assert rows_of_spark(spark.table("payments_copy")) == base
    assert rows_of_spark(spark.read.schema(p.schema).json(out["json"])) == base
    assert rows_of_spark(spark.read.parquet(out["parquet"])) == base
    # a second export publishes a new run; readers of the latest run see no doubled rows
    X.export_table(spark, p, scratch_dir, "payments_copy")
    assert rows_of_spark(spark.read.parquet(sinks.latest_run(spark, f"{scratch_dir}/parquet"))) == base
    assert spark.table("payments_copy").count() == p.count()


def test_external_registration_twice(spark, tiny):
    a = X.external_table_registration(spark, tiny, "staff_store_t", "docs")
    b = X.external_table_registration(spark, tiny, "staff_store_t", "docs")
    assert a.count() == b.count() == spark.read.parquet(f"{tiny}/staff_docs.parquet").count()
    assert os.path.exists(f"{tiny}/staff_docs.parquet")
    assert a.columns == ["doc_id", "name", "salary", "unit", "ages", "person_info"]


def test_word_count_cli_lines(spark, tiny, scratch_dir):
    from sparkwright.cli import word_count
    from sparkwright.sources import sinks
    assert word_count.main(["local[2]", f"{tiny}/documents.parquet", f"{scratch_dir}/wc"]) == 0
    lines = spark.read.text(sinks.latest_run(spark, f"{scratch_dir}/wc")).collect()
    counts = {r.token: r.n for r in TX.word_count_job(spark, tiny).collect()}
    assert len(lines) == len(counts)
    for r in lines[:50]:
        token, n = r.value.rsplit(" \t", 1)
        assert counts[token] == int(n)


def test_reconcile_cli(spark, scratch_dir):
    import json
    from sparkwright.plans.extracts import run_reconciliation
    # made-up extract lines, with repeats and a trailing space
    with open(f"{scratch_dir}/p.txt", "w") as fh:
        fh.write("a\na\nb\nb\nc \n")
    with open(f"{scratch_dir}/s.txt", "w") as fh:
        fh.write("b\nc\nd\n")
    out = run_reconciliation(spark, f"{scratch_dir}/p.txt", f"{scratch_dir}/s.txt", "2024-03-31", f"{scratch_dir}/out")
    s = out["summary"]
    assert (s["primary_count"], s["secondary_count"], s["missing_from_secondary"], s["missing_from_primary"]) == (5, 3, 3, 2)
    report = sorted(r.value for r in spark.read.text(out["report"]).collect())
    assert report == ["a", "a", "c "]
    man = spark.read.option("header", "true").csv(out["manifest"]).collect()
    assert sorted(int(r.n_lines) for r in man) == [3, 5]
    json.dumps(s, default=str)


def _write_text_files(spark, table, folder):
    rows = spark.read.parquet(table).orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.value)
    for name, values in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(values) + "\n")


def test_sales_feed_job_from_files(spark, tiny, scratch_dir):
    from sparkwright.plans import sales
    from sparkwright.sources import sinks
    _write_text_files(spark, f"{tiny}/sales_feed.parquet", f"{scratch_dir}/in")
    out = sales.run_sales_feed_etl(spark, f"{scratch_dir}/in", f"{tiny}/region_cities.parquet", f"{scratch_dir}/out")
    expect = rows_of_spark(sales.sales_feed_etl(spark, tiny).drop("file_name"))
    got = spark.read.parquet(out["parquet"]).drop("order_month", "file_name")
    assert rows_of_spark(got.select(*[c for c in got.columns])) == expect
    js = spark.read.json(out["json"]).first()
    assert len(js.order_date) == 10
    assert spark.read.csv(out["csv"]).count() == len(expect)
    assert os.path.isdir(sinks.latest_run(spark, f"{scratch_dir}/out/parquet"))
    assert glob.glob(f"{out['parquet']}/order_month=*")


def test_access_log_job_from_files(spark, tiny, scratch_dir):
    from sparkwright.plans import logs
    _write_text_files(spark, f"{tiny}/access_log.parquet", f"{scratch_dir}/in")
    out = logs.run_access_log_etl(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    expect = rows_of_spark(logs.access_log_etl(spark, tiny))
    got = spark.read.parquet(out["requests"])
    assert rows_of_spark(got) == expect
    assert out["nulls_after"]["status"] == 0
    assert out["nulls_before"]["status"] >= out["nulls_after"]["status"]
