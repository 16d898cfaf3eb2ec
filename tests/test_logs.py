import itertools
import math
import re

from pyspark.sql import functions as F

from sparkwright.plans import logs as G
from tests.oracle import assert_same, duck

CASES = [
    (G.parse_access_log, G.PARSE_ACCESS_LOG_SQL),
    (G.access_log_etl, G.ACCESS_LOG_ETL_SQL),
    (G.malformed_log_lines, G.MALFORMED_LOG_LINES_SQL),
    (G.log_null_audit, G.LOG_NULL_AUDIT_SQL),
    (G.log_file_manifest, G.LOG_FILE_MANIFEST_SQL),
    (G.top_endpoints, G.TOP_ENDPOINTS_SQL),
    (G.daily_traffic_summary, G.DAILY_TRAFFIC_SUMMARY_SQL),
]


def test_log_queries_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql in CASES:
            assert_same(fn(spark, root), con, sql)


def _lines(spark, values):
    rows = [("f.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_damaged_lines_never_fail(spark):
    # made-up log lines covering damaged shapes
    values = [
        'edge7 - - [05/Mar/2024:10:11:12 +0200] "GET /a HTTP/1.0" 200 -',
        '10.0.0.1 - - [31/Feb/2024:10:11:12 -0400] "GET /b" 404 12',
        'h.x - - [05/mar/2024:10:11:12 -0400] "POST /c HTTP/1.1" 500 7',
        'truncated line [05/Mar/2024:10:1',
        '',
        'junk',
    ]
    parsed = G.parse_lines(_lines(spark, values)).orderBy("line_no").collect()
    assert parsed[0].host == "edge7" and parsed[0].content_size is None and parsed[0].status == 200
    assert parsed[1].protocol is None and parsed[1].endpoint == "/b"
    assert parsed[4].host is None and parsed[4].status is None
    cleaned = {r.line_no: r for r in G.clean(G.parse_lines(_lines(spark, values))).collect()}
    assert set(cleaned) == {1, 2, 3}
    assert cleaned[1].content_size == 0 and str(cleaned[1].time) == "2024-03-05 10:11:12"
    assert cleaned[2].time is None  # 31 February does not exist
    assert cleaned[3].time is None  # month abbreviation is case-sensitive
    bad = {r.line_no: (r.no_status, r.no_size) for r in G.malformed(_lines(spark, values)).collect()}
    assert bad == {1: (False, True), 4: (True, True), 5: (True, True), 6: (True, True)}


def test_request_parts_are_the_groups_of_the_quoted_request(spark):
    # made-up lines: every text of up to seven quotes, spaces and letters, and some longer ones
    values = ["".join(c) for n in range(8) for c in itertools.product('" a', repeat=n)]
    values += ['x "GET /a"b HTTP/1.0" 200 1', 'x "GET /a\t \tHTTP/1.0"" 200 1', 'x "GET /a" "b c d"', '"GET /' + "a" * 3000 + " HTTP/1.0", None]
    quoted = re.compile(r'"(\S+)\s(\S+)\s*(\S*)"', re.ASCII)
    for r in G.parse_lines(_lines(spark, values)).collect():
        found = quoted.search(values[r.line_no - 1] or "")
        assert (r.method, r.endpoint, r.protocol) == (tuple(g or None for g in found.groups()) if found else (None,) * 3)


def test_each_field_is_searched_for_once(spark):
    plan = G.parse_lines(_lines(spark, ["junk"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract(") == 7


def test_incomplete_rows_are_those_with_a_missing_field(spark, scratch_dir):
    # made-up log lines: a complete one, and the same with one part changed at a time
    parts = ["h.x", " ", "-", " ", "-", " ", "[05/Mar/2024:10:11:12 -0400]", " ", '"GET /a HTTP/1.0"', " ", "200", " ", "12"]
    swaps = ["", " ", "  ", "\t", "\n", '"', 'a"b', "-", "007", '"a b c"', '"GET /a"', '"GET /a "', '"GET /a "x"', '"GET /a b c"', "9" * 18, "9" * 19, "٣٣٣"]
    values = ["".join(parts), None] + ["".join([*parts[:i], x, *parts[i + 1:]]) for i in range(len(parts)) for x in swaps]
    _lines(spark, values).write.parquet(f"{scratch_dir}/access_log.parquet")
    parsed = {r.line_no: r for r in G.parse_access_log(spark, scratch_dir).collect()}
    missing = {n: [c for c in G.L.FIELDS if r[c] is None] for n, r in parsed.items()}
    rows = G.incomplete_log_rows(spark, scratch_dir).collect()
    assert {r.line_no: r.missing_fields for r in rows} == {n: m for n, m in missing.items() if m}
    assert all(tuple(r)[:-1] == tuple(parsed[r.line_no]) for r in rows)


def test_complete_lines_are_left_out_before_parsing(spark, small):
    plan = G.incomplete_log_rows(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    condition = next(x for x in plan.splitlines() if "Filter" in x and "regexp_extract(" in x)
    assert "RLIKE" in condition and condition.index("RLIKE") < condition.index("regexp_extract(")


def test_approx_hosts_within_bounds(spark, small):
    exact = {r.day: r.n_hosts for r in G.daily_traffic_summary(spark, small).collect()}
    for r in G.approx_distinct_hosts(spark, small).collect():
        assert abs(r.approx_hosts - exact[r.day]) <= 0.15 * exact[r.day]


def test_approx_line_count_interval(spark, small):
    n = spark.read.parquet(f"{small}/access_log.parquet").count()
    covered = 0
    for seed in range(10):
        r = G.approx_line_count(spark, small, fraction=0.05, seed=seed).collect()[0]
        assert abs(r.estimate - n) <= max(0.1 * n, 4 * math.sqrt(n * 0.95 / 0.05))
        covered += r.low <= n <= r.high
    assert covered >= 8
    again = G.approx_line_count(spark, small, fraction=0.05, seed=3).collect()[0]
    assert again.sampled_rows == G.approx_line_count(spark, small, fraction=0.05, seed=3).collect()[0].sampled_rows


def test_response_size_quantiles_rank_error(spark, small):
    parsed = G.parse_access_log(spark, small).where("status is not null and content_size is not null")
    sizes = {}
    for r in parsed.select("status", "content_size").collect():
        sizes.setdefault(r.status, []).append(r.content_size)
    for r in G.response_size_quantiles(spark, small).collect():
        xs = sorted(sizes[r.status])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_read_lines_numbers_lines(spark, scratch_dir):
    import os
    os.makedirs(f"{scratch_dir}/logs/a")
    with open(f"{scratch_dir}/logs/a/x.log", "w") as fh:
        fh.write("\n".join(f"line {i}" for i in range(1, 5001)) + "\n")
    with open(f"{scratch_dir}/logs/y.log", "w") as fh:
        fh.write("only\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        from sparkwright.sources.files import read_lines
        rows = read_lines(spark, f"{scratch_dir}/logs/*", relative_to=f"{scratch_dir}/logs")
        got = rows.where(F.col("file_name").endswith("x.log")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5000
    assert all(r.value == f"line {r.line_no}" for r in got)
