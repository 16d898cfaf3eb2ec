"""Document-collection operations on nested columns.

A collection is a DataFrame with one row per document, a unique id column,
struct and array fields.  A null field stands for an absent one.  Queries are
Column predicates; updates return a new DataFrame (the input is never
modified).  "First match" means the matching document with the lowest id,
found with one aggregate and attached as a scalar subquery.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def find(df: DataFrame, predicate: Column, fields: list[str] | None = None) -> DataFrame:
    """Documents matching ``predicate``, projected to ``fields`` when given."""
    out = df.where(predicate)
    return out.select(*fields) if fields else out


def find_one(df: DataFrame, predicate: Column, id_col: str = "doc_id", fields: list[str] | None = None) -> DataFrame:
    """The matching document with the lowest id (at most one row)."""
    return find(df, predicate, fields).orderBy(id_col).limit(1)


def path_value(path: str) -> Column:
    """Value at a dotted path such as ``person_info.age`` (null when any step is null)."""
    head, *rest = path.split(".")
    c = F.col(f"`{head}`")
    for step in rest:
        c = c.getField(step)
    return c


def any_element(array: Column, *conditions) -> Column:
    """Each condition is met by some element; different elements may meet different conditions."""
    out = F.lit(True)
    for cond in conditions:
        out = out & F.coalesce(F.exists(array, cond), F.lit(False))
    return out & F.coalesce(F.size(array) > 0, F.lit(False))


def elem_match(array: Column, *conditions) -> Column:
    """One single element meets every condition at once."""
    def all_of(x):
        out = F.lit(True)
        for cond in conditions:
            out = out & cond(x)
        return out
    return F.coalesce(F.exists(array, all_of), F.lit(False))


def element_at_index(array: Column, i: int) -> Column:
    """Zero-based element, null when the array is null or too short."""
    return F.get(array, i)


def first_match_id(df: DataFrame, predicate: Column, id_col: str = "doc_id") -> Column:
    """Scalar subquery: lowest id among documents matching ``predicate`` (null when none)."""
    return df.where(predicate).agg(F.min(id_col)).scalar()


def set_field_first(df: DataFrame, predicate: Column, field: str, value: Any, id_col: str = "doc_id") -> DataFrame:
    """Set ``field`` to ``value`` on the first matching document; everything else unchanged."""
    target = first_match_id(df, predicate, id_col)
    dtype = df.schema[field].dataType
    new = F.when(F.col(id_col) == target, F.lit(value).cast(dtype)).otherwise(F.col(field))
    return df.withColumn(field, new)


def unset_field_first(df: DataFrame, predicate: Column, field: str, id_col: str = "doc_id") -> DataFrame:
    """Remove (null) ``field`` on the first matching document."""
    target = first_match_id(df, predicate, id_col)
    dtype = df.schema[field].dataType
    return df.withColumn(field, F.when(F.col(id_col) == target, F.lit(None).cast(dtype)).otherwise(F.col(field)))


def increment(df: DataFrame, predicate: Column, field: str, amount: int | float) -> DataFrame:
    """Add ``amount`` to ``field`` on matching documents; an absent field becomes ``amount``."""
    dtype = df.schema[field].dataType
    bumped = (F.coalesce(F.col(field), F.lit(0)) + F.lit(amount)).cast(dtype)
    return df.withColumn(field, F.when(F.coalesce(predicate, F.lit(False)), bumped).otherwise(F.col(field)))


def rename_field(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a top-level field across the collection, keeping its position."""
    return df.withColumnRenamed(old, new)


def _python_type(value: Any) -> T.DataType:
    if isinstance(value, bool):
        return T.BooleanType()
    if isinstance(value, int):
        return T.LongType()
    if isinstance(value, float):
        return T.DoubleType()
    if isinstance(value, (list, tuple)):
        inner = next((v for v in value if v is not None), "")
        return T.ArrayType(_python_type(inner))
    if isinstance(value, dict):
        return T.StructType([T.StructField(k, _python_type(v)) for k, v in value.items()])
    return T.StringType()


def insert_documents(spark: SparkSession, df: DataFrame, batch: list[dict]) -> DataFrame:
    """Append documents whose fields differ: absent fields are null, new fields become columns.

    Known fields keep the collection's types; new fields take types from the
    batch values and follow the collection's own columns.
    """
    known = {f.name: f.dataType for f in df.schema.fields}
    extra: dict[str, T.DataType] = {}
    for doc in batch:
        for k, v in doc.items():
            if k not in known and k not in extra and v is not None:
                extra[k] = _python_type(v)
    schema = T.StructType([T.StructField(k, t) for k, t in {**known, **extra}.items()])
    rows = [tuple(doc.get(f.name) for f in schema.fields) for doc in batch]
    added = spark.createDataFrame(rows, schema)
    return df.unionByName(added, allowMissingColumns=True)
