from pyspark.sql import functions as F

from sparkwright.operators import documents as D
from sparkwright.plans import staff as ST
from tests.oracle import assert_same, duck

CASES = [
    (ST.staff_salary_by_unit, ST.STAFF_SALARY_BY_UNIT_SQL),
    (ST.salary_rank_per_unit, ST.SALARY_RANK_PER_UNIT_SQL),
    (ST.nth_salary_per_unit, ST.NTH_SALARY_PER_UNIT_SQL),
    (ST.doc_find_by_unit, ST.DOC_FIND_BY_UNIT_SQL),
    (ST.doc_path_filter, ST.DOC_PATH_FILTER_SQL),
    (ST.doc_array_any, ST.DOC_ARRAY_ANY_SQL),
    (ST.doc_elem_match, ST.DOC_ELEM_MATCH_SQL),
    (ST.doc_array_index, ST.DOC_ARRAY_INDEX_SQL),
    (ST.doc_field_exists, ST.DOC_FIELD_EXISTS_SQL),
    (ST.doc_set_first_match, ST.DOC_SET_FIRST_MATCH_SQL),
    (ST.doc_unset_first_match, ST.DOC_UNSET_FIRST_MATCH_SQL),
    (ST.doc_increment_rename, ST.DOC_INCREMENT_RENAME_SQL),
]


def test_staff_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql in CASES:
            try:
                assert_same(fn(spark, root), con, sql)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {root}: {e}") from None


def test_ranks_known_case(spark, scratch_dir):
    rows = [(1, "a", 9), (2, "a", 9), (3, "a", 7), (4, "a", None), (5, None, 1)]
    spark.createDataFrame(rows, "doc_id bigint, unit string, salary bigint").write.parquet(
        f"{scratch_dir}/staff_docs.parquet")
    got = {r.doc_id: (r.row_num, r.rnk, r.dense_rnk) for r in ST.salary_rank_per_unit(spark, scratch_dir).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 1, 1), 3: (3, 3, 2), 4: (4, 4, 3), 5: (1, 1, 1)}
    nth = {r.unit: tuple(r)[1:] for r in ST.nth_salary_per_unit(spark, scratch_dir, 3).collect()}
    assert nth == {"a": (3, 7, None), None: (None, None, None)}


def test_array_predicates(spark):
    df = spark.createDataFrame([(1, [1, 9]), (2, [1, 4]), (3, []), (4, None), (5, [None, 4])], "id int, a array<int>")
    anyp = D.any_element(F.col("a"), lambda x: x > 3, lambda x: x < 6)
    one = D.elem_match(F.col("a"), lambda x: x > 3, lambda x: x < 6)
    assert sorted(r.id for r in df.where(anyp).collect()) == [1, 2, 5]
    assert sorted(r.id for r in df.where(one).collect()) == [2, 5]


def test_insert_varied(spark, small):
    out = ST.doc_insert_varied(spark, small)
    assert out.columns[:6] == ST.FIELDS and "title" in out.columns and "remote" in out.columns
    base = spark.read.parquet(f"{small}/staff_docs.parquet").count()
    assert out.count() == base + 3
    assert out.where("doc_id = 900000003").collect()[0].person_info.age == 41
