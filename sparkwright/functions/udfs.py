"""The user-defined function surface: vectorised Python UDFs, SQL temporary functions,
SQL table functions and mergeable user folds.

Library operators use native expressions; these helpers are for callers who
bring their own logic.  Python runs on Arrow batches, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series -> Series function as a pandas UDF (Arrow batches)."""
    return F.pandas_udf(fn, return_type)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Create a SQL temporary function, e.g. ``add_charges(a DOUBLE, b DOUBLE) RETURNS DOUBLE RETURN a + b``.

    The body is a SQL expression, so calls stay inside generated code.  With a
    query as its body and ``TABLE (...)`` as what it returns, a function gives any
    number of rows for each row that it is joined to with ``LATERAL``.
    """
    if not name.replace("_", "").isalnum():
        raise ValueError(f"bad function name {name!r}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def fold_by_key(df: DataFrame, keys: list[str], value: str, zero: tuple[float, ...],
                seq: Callable[[tuple, float], tuple], comb: Callable[[tuple, tuple], tuple],
                finish: Callable[[tuple], float]) -> DataFrame:
    """A caller-defined mergeable aggregate per key.

    Each input partition folds its rows into one state per key with ``seq``
    (``mapInPandas``); states are then shuffled by key and merged with
    ``comb`` (``applyInPandas``) and finished.  Only one small state per key
    and partition crosses the shuffle, as with a built-in partial aggregate.
    """
    width = len(zero)
    key_types = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    state_schema = key_types + ", " + ", ".join(f"s{i} double" for i in range(width))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for b in batches:
            for row in b.itertuples(index=False):
                k = tuple(getattr(row, c) for c in keys)
                states[k] = seq(states.get(k, zero), getattr(row, value))
        yield pd.DataFrame([(*k, *s) for k, s in states.items()], columns=[*keys, *[f"s{i}" for i in range(width)]])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        state = zero
        for row in pdf.itertuples(index=False):
            state = comb(state, tuple(getattr(row, f"s{i}") for i in range(width)))
        return pd.DataFrame([(*[pdf[c].iloc[0] for c in keys], finish(state))], columns=[*keys, "result"])

    out_schema = key_types + ", result double"
    parts = df.select(*keys, value).mapInPandas(partial, state_schema)
    return parts.groupBy(*keys).applyInPandas(merge, out_schema)
