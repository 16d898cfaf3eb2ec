"""Repeatable pseudo-random numbers derived from row keys.

``rand(seed)`` depends on how rows fall into partitions.  Hashing the seed with
the row's key instead gives every row the same draw regardless of partitioning,
retries or executor loss, which makes samples and splits reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def key_uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(2 ** 53).cast("bigint")).cast("double") / F.lit(_TWO_53)
