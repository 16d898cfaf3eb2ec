"""Staff documents: salary reports, salary ranks within units, and document-style queries and updates.

Ranks are computed without a window over the whole unit: salaries are first
reduced to ``(unit, salary, count)`` with partial aggregation, ranks come
from running counts on that small table, and ties are numbered by id with
range-partitioned row numbering.  A unit (or a tie) holding most documents
therefore never lands in a single sort task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators import documents as D
from sparkwright.operators.ranking import group_row_number
from sparkwright.session import read_table

FIELDS = ["doc_id", "name", "salary", "unit", "ages", "person_info"]


def staff(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_docs")


def staff_salary_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Documents, salaried documents, mean and total salary per unit as written."""
    return staff(spark, root).groupBy("unit").agg(
        F.count("*").alias("n_docs"), F.count("salary").alias("n_salaried"),
        F.avg("salary").alias("avg_salary"), F.sum("salary").alias("total_salary"))


def salary_rank_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Row number, rank and dense rank by salary (descending, nulls last) within each unit."""
    s = staff(spark, root).select("doc_id", "unit", "salary")
    levels = s.groupBy("unit", "salary").agg(F.count("*").alias("n"))
    by_salary = Window.partitionBy("unit").orderBy(F.col("salary").desc_nulls_last())
    before = by_salary.rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "unit", "salary",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).cast("int").alias("rnk"),
        F.row_number().over(by_salary).cast("int").alias("dense_rnk"))
    levels = levels.withColumnRenamed("unit", "_u").withColumnRenamed("salary", "_s")
    # position within a tie (same unit and salary) by id, numbered across many tasks
    tied = group_row_number(s, ["unit", "salary"], ["doc_id"], name="_tie")
    joined = tied.join(levels, tied.unit.eqNullSafe(levels._u) & tied.salary.eqNullSafe(levels._s))
    return joined.select("doc_id", "unit", "salary", (F.col("rnk") + F.col("_tie") - 1).cast("int").alias("row_num"),
                         "rnk", "dense_rnk")


def nth_salary_per_unit(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n-th document by salary (then id) and the n-th distinct salary in each unit.

    Both filters on a row number let Spark apply a per-group top-n before the
    shuffle, so at most n rows per unit and partition move.
    """
    s = staff(spark, root).where(F.col("salary").isNotNull()).select("doc_id", "unit", "salary")
    units = s.select("unit").distinct()
    by_row = Window.partitionBy("unit").orderBy(F.col("salary").desc(), F.col("doc_id").asc())
    nth_row = s.withColumn("_rn", F.row_number().over(by_row)).where(F.col("_rn") == n).select(
        "unit", F.col("doc_id").alias("nth_row_doc_id"), F.col("salary").alias("nth_row_salary"))
    distinct_salaries = s.select("unit", "salary").distinct()
    by_value = Window.partitionBy("unit").orderBy(F.col("salary").desc())
    nth_value = distinct_salaries.withColumn("_rn", F.row_number().over(by_value)).where(F.col("_rn") == n).select(
        "unit", F.col("salary").alias("nth_distinct_salary"))
    nth_row = nth_row.withColumnRenamed("unit", "_u1")
    nth_value = nth_value.withColumnRenamed("unit", "_u2")
    out = units.join(nth_row, units.unit.eqNullSafe(nth_row._u1), "left")
    out = out.join(nth_value, out.unit.eqNullSafe(nth_value._u2), "left")
    return out.select("unit", "nth_row_doc_id", "nth_row_salary", "nth_distinct_salary")


def nth_salary_beside_staff(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Every document with the ``n``-th highest salary of its unit, tied salaries each taking a place.

    Salaries are counted per level first; the level whose running count reaches
    ``n`` is joined back, so no window holds a whole unit.
    """
    s = staff(spark, root).select("doc_id", "name", "unit", "salary")
    levels = s.where("salary is not null").groupBy("unit", "salary").agg(F.count("*").alias("c"))
    upto = F.sum("c").over(Window.partitionBy("unit").orderBy(F.col("salary").desc()))
    nth = levels.withColumn("upto", upto).where(f"upto >= {int(n)}").groupBy(F.col("unit").alias("_u")) \
        .agg(F.max("salary").alias("nth_salary"))
    return s.join(nth, s["unit"].eqNullSafe(nth["_u"]), "left").select("doc_id", "name", "unit", "salary", "nth_salary")


def doc_find_by_unit(spark: SparkSession, root: str, unit: str = "legal") -> DataFrame:
    """Documents whose unit equals ``unit`` exactly, projected to id, name and salary."""
    return D.find(staff(spark, root), F.col("unit") == unit, ["doc_id", "name", "salary"])


def doc_path_filter(spark: SparkSession, root: str, x: int = 40) -> DataFrame:
    """Whole documents whose person_info.age exceeds ``x``."""
    return D.find(staff(spark, root), D.path_value("person_info.age") > x)


def doc_array_any(spark: SparkSession, root: str, lo: int = 3, hi: int = 6) -> DataFrame:
    """Documents with some age above ``lo`` and some (possibly other) age below ``hi``."""
    pred = D.any_element(F.col("ages"), lambda a: a > lo, lambda a: a < hi)
    return D.find(staff(spark, root), pred, ["doc_id", "ages"])


def doc_elem_match(spark: SparkSession, root: str, lo: int = 3, hi: int = 6) -> DataFrame:
    """Documents with one single age strictly between ``lo`` and ``hi``."""
    pred = D.elem_match(F.col("ages"), lambda a: a > lo, lambda a: a < hi)
    return D.find(staff(spark, root), pred, ["doc_id", "ages"])


def doc_array_index(spark: SparkSession, root: str, i: int = 1, x: int = 50) -> DataFrame:
    """Documents whose zero-based ``i``-th age exists and exceeds ``x``, with that element."""
    s = staff(spark, root).select("doc_id", D.element_at_index(F.col("ages"), i).alias("element"))
    return s.where(F.col("element") > x)


def doc_field_exists(spark: SparkSession, root: str, field: str = "person_info") -> DataFrame:
    """Ids of documents in which ``field`` is present (not null)."""
    if field not in FIELDS[1:]:
        raise ValueError(f"unknown field {field!r}")
    return staff(spark, root).where(F.col(field).isNotNull()).select("doc_id")


def doc_set_first_match(spark: SparkSession, root: str, unit: str = "marketing", salary: int = 40000) -> DataFrame:
    """The collection with salary set on the lowest-id document of ``unit``."""
    s = staff(spark, root)
    return D.set_field_first(s, F.col("unit") == unit, "salary", salary)


def doc_unset_first_match(spark: SparkSession, root: str, name: str = "Yasqu") -> DataFrame:
    """The collection with salary removed from the lowest-id document named ``name``."""
    s = staff(spark, root)
    return D.unset_field_first(s, F.col("name") == name, "salary")


def doc_increment_rename(spark: SparkSession, root: str, unit: str = "legal", amount: int = 1000) -> DataFrame:
    """Raise salaries in ``unit`` by ``amount`` (absent becomes ``amount``) and rename unit to department."""
    s = staff(spark, root)
    return D.rename_field(D.increment(s, F.col("unit") == unit, "salary", amount), "unit", "department")


# A small batch of made-up documents with fields the collection lacks.
DEFAULT_BATCH = [
    {"doc_id": 900000001, "name": "Orvane", "salary": 55000, "unit": "research", "title": "analyst"},
    {"doc_id": 900000002, "name": "Telmar", "ages": [4, 7], "remote": True},
    {"doc_id": 900000003, "unit": "finance", "person_info": {"name": "Brisk", "age": 41}},
]


def doc_insert_varied(spark: SparkSession, root: str, batch: list[dict] | None = None) -> DataFrame:
    """The collection with a batch of differently-shaped documents appended by field name."""
    return D.insert_documents(spark, staff(spark, root), DEFAULT_BATCH if batch is None else batch)


STAFF_SALARY_BY_UNIT_SQL = """
SELECT unit, COUNT(*) AS n_docs, COUNT(salary) AS n_salaried, AVG(salary) AS avg_salary,
       CAST(SUM(salary) AS BIGINT) AS total_salary
FROM staff_docs GROUP BY unit
"""

SALARY_RANK_PER_UNIT_SQL = """
SELECT doc_id, unit, salary,
  CAST(ROW_NUMBER() OVER (PARTITION BY unit ORDER BY salary DESC NULLS LAST, doc_id) AS INTEGER) AS row_num,
  CAST(RANK() OVER (PARTITION BY unit ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rnk,
  CAST(DENSE_RANK() OVER (PARTITION BY unit ORDER BY salary DESC NULLS LAST) AS INTEGER) AS dense_rnk
FROM staff_docs
"""

NTH_SALARY_PER_UNIT_SQL = """
WITH s AS (SELECT * FROM staff_docs WHERE salary IS NOT NULL),
u AS (SELECT DISTINCT unit FROM s),
r AS (SELECT unit, doc_id, salary FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY salary DESC, doc_id) rn FROM s) WHERE rn = 3),
d AS (SELECT unit, salary FROM (SELECT unit, salary, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY salary DESC) rn
                                FROM (SELECT DISTINCT unit, salary FROM s)) WHERE rn = 3)
SELECT u.unit, r.doc_id AS nth_row_doc_id, r.salary AS nth_row_salary, d.salary AS nth_distinct_salary
FROM u LEFT JOIN r ON r.unit IS NOT DISTINCT FROM u.unit LEFT JOIN d ON d.unit IS NOT DISTINCT FROM u.unit
"""

DOC_FIND_BY_UNIT_SQL = "SELECT doc_id, name, salary FROM staff_docs WHERE unit = 'legal'"

DOC_PATH_FILTER_SQL = "SELECT * FROM staff_docs WHERE person_info.age > 40"

DOC_ARRAY_ANY_SQL = """
SELECT doc_id, ages FROM staff_docs
WHERE len(list_filter(ages, lambda a: a > 3)) > 0 AND len(list_filter(ages, lambda a: a < 6)) > 0
"""

DOC_ELEM_MATCH_SQL = "SELECT doc_id, ages FROM staff_docs WHERE len(list_filter(ages, lambda a: a > 3 AND a < 6)) > 0"

DOC_ARRAY_INDEX_SQL = "SELECT doc_id, ages[2] AS element FROM staff_docs WHERE len(ages) >= 2 AND ages[2] > 50"

DOC_FIELD_EXISTS_SQL = "SELECT doc_id FROM staff_docs WHERE person_info IS NOT NULL"

DOC_SET_FIRST_MATCH_SQL = """
SELECT doc_id, name,
  CASE WHEN doc_id = (SELECT MIN(doc_id) FROM staff_docs WHERE unit = 'marketing') THEN 40000 ELSE salary END AS salary,
  unit, ages, person_info
FROM staff_docs
"""

DOC_UNSET_FIRST_MATCH_SQL = """
SELECT doc_id, name,
  CASE WHEN doc_id = (SELECT MIN(doc_id) FROM staff_docs WHERE name = 'Yasqu') THEN NULL ELSE salary END AS salary,
  unit, ages, person_info
FROM staff_docs
"""

DOC_INCREMENT_RENAME_SQL = """
SELECT doc_id, name, CASE WHEN unit = 'legal' THEN COALESCE(salary, 0) + 1000 ELSE salary END AS salary,
       unit AS department, ages, person_info
FROM staff_docs
"""
