"""Small helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def with_columns(df: DataFrame, compute: Callable[[list[bytes]], list], added: str, source: str = "text") -> DataFrame:
    """Append columns computed from a text column, batch by batch.

    ``compute`` maps the texts of a batch to one list of values for each field
    of the DDL schema ``added``.  Columns of ``df`` with those names are replaced.
    """
    fields = StructType.fromDDL(added).fields
    names = {f.name.lower() for f in fields}
    kept = df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in names])
    schema = StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            values = compute(utf8(batch.column(source)))
            extra = [pa.array(v, type=target.field(f.name).type) for v, f in zip(values, fields)]
            arrays = [c.cast(t.type) for c, t in zip(batch.columns, target)]
            yield pa.RecordBatch.from_arrays([*arrays, *extra], schema=target)

    return kept.mapInArrow(run, schema)


def keep_where(df: DataFrame, test: Callable[[list[bytes]], list[bool]], source: str = "text") -> DataFrame:
    """Rows whose text passes ``test``, which judges the texts of a batch; every column stays as it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(test(utf8(batch.column(source))), pa.bool_()))

    return df.mapInArrow(run, df.schema)
