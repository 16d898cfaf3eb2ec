"""Commit order, file names and null partitions of sources and sinks."""

from sparkwright.sources import catalog, files, partitions, sinks


def test_latest_run_after_old_markers_are_pruned(spark, tmp_path):
    root = str(tmp_path / "out")
    runs = [sinks.write_parquet(spark.range(n), root, run_id=name) for n, name in ((1, "z"), (2, "y"))]
    (tmp_path / "out" / sinks.COMMITS / "0000000000-run=z").unlink()
    last = sinks.write_parquet(spark.range(3), root, run_id="a")
    assert sinks.latest_run(spark, root) == last and last not in runs


def test_file_names_are_not_encoded(spark, tmp_path):
    for name in ("a b.log", "c+d%20.log"):
        (tmp_path / name).write_text("one\ntwo\n")
    lines = files.read_lines(spark, str(tmp_path), str(tmp_path)).collect()
    assert {(r.file_name, r.line_no) for r in lines} == {(n, k) for n in ("a b.log", "c+d%20.log") for k in (1, 2)}


def test_manifest_lists_empty_files(spark, tmp_path):
    for name, text in (("a b.txt", "one\ntwo\n"), ("none.txt", "")):
        (tmp_path / name).write_text(text)
    got = {r.file_path.rsplit("/", 1)[1]: (r.n_bytes, r.n_lines) for r in files.file_manifest(spark, str(tmp_path)).collect()}
    assert got == {"a b.txt": (8, 2), "none.txt": (0, 0)}


def test_purge_leaves_the_null_partition(spark):
    rows = spark.createDataFrame([(1, "2024-03-30"), (2, "2024-03-31"), (3, None)], "id int, key_date string")
    partitions.load_days(rows, "text_dated_feed", "key_date")
    listed = partitions.purge_latest_days(spark, "text_dated_feed", "key_date", "2024-03-31", 0, dry_run=False)
    assert [r.n_rows for r in listed.collect()] == [1]
    left = catalog.partition_values(spark, "text_dated_feed", "key_date")
    assert len(left) == 2 and "2024-03-31" not in left and set(left) == {None, "2024-03-30"}
    spark.sql("DROP TABLE text_dated_feed")
