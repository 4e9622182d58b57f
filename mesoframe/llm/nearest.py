"""Nearest vectors by inner product, from an index of a few projected dimensions.

With one more coordinate that gives all vectors the same length, the largest
inner product is the smallest distance. Projections on Gaussian directions are
stable: a squared projected distance over the squared true one follows a
chi-square distribution. The few projected dimensions are held in a kd-tree.
A query takes the tree's leaves in the order of their projected distance,
compares their vectors in full, and stops once a chi-square test says that a
better vector would almost surely have come up by now.

Vectors and queries are cut into blocks; each pair of blocks is a task, and the
best of each block are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.llm.vectors import blocks, usable
from mesoframe.operators.stage import stage

#: Projected dimensions (even), and vectors of one leaf.
DIMENSIONS, LEAF = 8, 256
#: The share of true neighbours that the stopping test is meant to find.
CONFIDENCE = 0.98
#: Vectors and queries of one task.
BLOCK, QUERIES = 20_000, 2_000


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable of even ``degrees`` stays below."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))
        low, high = (2 * half, high) if 1 - above < share else (low, 2 * half)
    return high


def leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """The leaves of a kd-tree: halves along the widest side, down to ``size``."""
    waiting, found = [np.arange(len(points))], []
    while waiting:
        members = waiting.pop()
        if len(members) <= size:
            found.append(members)
            continue
        side = np.ptp(points[members], axis=0).argmax()
        order = np.argpartition(points[members, side], len(members) // 2)
        waiting += [members[order[: len(members) // 2]], members[order[len(members) // 2 :]]]
    return found


class ProjectedIndex:
    """The vectors of one block, found by their projections."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 17):
        self.longest = max(longest, float(np.einsum("ij,ij->i", vectors, vectors).max()))
        rest = np.sqrt(np.maximum(0, self.longest - np.einsum("ij,ij->i", vectors, vectors)))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
        projected = np.column_stack([vectors, rest]) @ self.directions
        self.vectors, self.leaves = vectors, leaves(projected, LEAF)
        self.low = np.stack([projected[m].min(axis=0) for m in self.leaves])
        self.high = np.stack([projected[m].max(axis=0) for m in self.leaves])
        self.limit = chi_square_quantile(CONFIDENCE, DIMENSIONS)

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Positions of the ``k`` best vectors found for each query; -1 where there are fewer."""
        projected = queries @ self.directions[:-1]
        away = np.zeros((len(queries), len(self.leaves)))
        for d in range(DIMENSIONS):
            x = projected[:, d, None]
            away += np.maximum(0, np.maximum(self.low[:, d] - x, x - self.high[:, d])) ** 2
        order = np.argsort(away, axis=1, kind="stable")
        away = np.take_along_axis(away, order, axis=1)
        lengths = np.einsum("ij,ij->i", queries, queries)
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            # The squared distance of the k-th best so far; infinite until there are k.
            reach = lengths[active] + self.longest - 2 * best[active].min(axis=1)
            active = active[away[active, turn] < self.limit * reach]
            for leaf in np.unique(order[active, turn]):
                rows = active[order[active, turn] == leaf]
                members = self.leaves[leaf]
                scores = np.hstack([best[rows], queries[rows] @ self.vectors[members].T])
                places = np.hstack([found[rows], np.broadcast_to(members, (len(rows), len(members)))])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                best[rows] = np.take_along_axis(scores, top, axis=1)
                found[rows] = np.take_along_axis(places, top, axis=1)
        return found


def best_of_block(data: pd.DataFrame, queries: pd.DataFrame, k: int, longest: float) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query; ties go to smaller ids."""
    data = data.sort_values("vec_id", ignore_index=True)
    every, sought = (np.stack(x["embedding"].to_list()).astype(np.float64) for x in (data, queries))
    # Equal vectors are searched as one; a query needs at most k of them besides itself.
    vectors, group = np.unique(every, axis=0, return_inverse=True)
    group = group.reshape(-1)
    members = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
    ids = data["vec_id"].to_numpy()
    out = []
    # Some more than k, so that rounding of the scores can't decide ties, nor the query's own row.
    found = ProjectedIndex(vectors, longest).search(sought, k + 8)
    for query, vector, places in zip(queries.itertuples(), sought, found):
        rows = np.concatenate([members[p][: k + 1] for p in places if p >= 0])
        rows = rows[ids[rows] != query.vec_id]
        scores = (every[rows] * vector).sum(axis=1)
        top = np.lexsort((ids[rows], -scores))[:k]
        out.append(pd.DataFrame({
            "query": query.query, "query_id": query.vec_id, "vec_id": ids[rows[top]], "score": scores[top]}))
    return pd.concat(out, ignore_index=True)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, best first.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A
    row is never its own neighbour. Ties go to the smaller id; rows that repeat
    count as often as they come. Null ids, and vectors that are null, zero, not
    finite or of another length than the query, take no part.
    """
    can = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    length = F.size("embedding").alias("length")
    rows = rows.filter(can).select("vec_id", "embedding", length)
    queries = stage(
        queries.filter(can).select("vec_id", "embedding", length).distinct()
        .withColumn("query", F.monotonically_increasing_id()),
        "queries",
    )
    squared = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = rows.agg(F.max(squared)).first()[0] or 0.0
    parts, query_parts = blocks(rows, BLOCK), blocks(queries, QUERIES)
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Repeated ids are told apart by the row's place, so no block outgrows the others.
    data = rows.withColumn("part", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(parts)))
    data = data.withColumn("part", F.col("part").cast("int")).withColumn("queries", each(query_parts))
    asked = queries.withColumn("queries", F.pmod(F.xxhash64("query"), F.lit(query_parts)).cast("int"))
    asked = asked.withColumn("part", each(parts))

    def searched(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if data.empty or asked.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})
        return best_of_block(data, asked, k, longest)

    keys = ["part", "queries", "length"]
    kind = rows.schema["vec_id"].dataType.simpleString()
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        searched, f"query long, query_id {kind}, vec_id {kind}, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
