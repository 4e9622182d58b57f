"""Connected components of a graph held as a table of links.

Each round reattaches every node to the least node it knows: first the larger
neighbours of each node (large star), then the smaller ones (small star). The
number of rounds grows with the logarithm of the longest path. A node with very
many links is one row of an aggregate and one side of a join, never a group in
one task. Every round is written to the shared folder, so lost executors cost
only their running tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.operators.stage import stage


def forest(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 and links between them, the least node of each part."""
    roots = np.arange(count)
    while len(left):
        low, high = np.minimum(roots[left], roots[right]), np.maximum(roots[left], roots[right])
        apart = low != high
        left, right = left[apart], right[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Attach neighbours to the least node around each node."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), F.least("u", "m").alias("m"))
    joined = both.join(least, F.col("u") == F.col("_u"))
    moved = joined.filter(F.col("v") > F.col("u")) if larger else joined.filter(F.col("v") != F.col("m"))
    moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select(F.col("_u").alias("a"), F.col("m").alias("b")))
    return moved.distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (its least node) for every node with a link.

    ``links`` has two columns of one ordered type, in either direction and with
    repeats; links of a node to itself and null ends are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.lit(1).alias("_ok"))
    current = stage(links.filter("a > b").select("a", "b").distinct(), name)
    state = None
    while True:
        current = stage(_star(_star(current, True), False), name)
        summary = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
    root = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(root)
