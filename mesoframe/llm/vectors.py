"""Which embedding vectors can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and hold finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def blocks(rows: DataFrame, size: int) -> int:
    """Number of blocks of about ``size`` rows, at least one."""
    return max(1, -(-rows.count() // size))
