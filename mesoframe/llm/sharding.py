"""Reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered 0 to n-1 in the order of their id and content. A Feistel
network permutes the numbers; results of n or more are permuted again until they
fall below n (cycle walking), so the permutation is exact for any n. The new
place p lies in shard ``p mod shards`` at slot ``p div shards``: where a row goes
can be computed from its number alone, without the other rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.operators.stage import stage

ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Places of row ``numbers`` in a keyed permutation of 0..n-1."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    places = once(numbers.astype(np.uint64))
    while (outside := places >= n).any():
        places[outside] = once(places[outside])
    return places.astype(np.int64)


def permutation(number: Column, n: int, seed: int) -> Column:
    """The permuted place of a column of row numbers."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    return place(number)


def numbered(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``rows`` with global numbers from 0 in the order of ``order``.

    Rows are sorted by range, so no task holds more than its part. Rows that
    are equal in all of ``order`` are told apart by where they were read, and
    so spread over tasks as well. The order is written out before it is counted.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, "_read"]
    ranged = rows.withColumn("_read", F.monotonically_increasing_id()).repartitionByRange(parts, *keys)
    placed = stage(
        ranged.sortWithinPartitions(*keys).drop("_read").withColumn("_place", F.monotonically_increasing_id()),
        "numbered",
    )
    # The number within a task fills the low 33 bits, the task's number the rest.
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(
        placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")),
        "offsets",
    )
    low = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_part", part).join(offsets, "_part")
        .withColumn(name, F.col("_before") + low).drop("_part", "_place", "_before")
    )


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Shard and slot of every row; shard sizes differ by one row at most.

    Slots run from 0 without gaps in each shard. Null ids and texts sort first
    and take part like any row; repeated rows get places of their own; an empty
    table gives no rows. The result depends on the rows alone, not on how they
    are partitioned.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = numbered(rows, ["doc_id", "size", "text_crc32"])
    n = rows.count()
    place = permutation(F.col("row_number"), n, seed)
    return rows.withColumn("_at", place).select(
        "doc_id", "size", "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("_at") % shards).cast("int").alias("shard"),
        F.floor(F.col("_at") / shards).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
