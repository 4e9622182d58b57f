"""Near-duplicate vectors of one label, by a dual traversal of cover trees.

On the unit sphere a cosine threshold is a distance threshold. Vectors are
arranged in nested levels whose radii halve; each node keeps the radius that its
vectors really need. Two trees are walked together: a pair of nodes whose centres
lie further apart than both radii and the threshold allow is dropped with all
vectors below it, and what remains are exactly the pairs to confirm.

Equal vectors are folded into one class first. A label with many classes is cut
into blocks, each pair of which is a task. A task returns one row per class: how
many vectors it links to, and one link that keeps its group connected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.operators.components import components, forest
from mesoframe.llm.vectors import usable
from mesoframe.operators.stage import stage

#: Classes of one block. A task compares two blocks.
BLOCK = 3000
#: Node pairs examined at once.
FRONTIER = 1 << 15
#: Distances in single precision are off by less than this.
ROUNDING = 1e-3


class CoverTree:
    """Nested levels over unit vectors; level k has centres 2**(1-k) apart.

    ``centre``, ``radius``, and the range ``first`` to ``last`` of a node's
    children, which lie together; a leaf is a single vector and has none.
    """

    def __init__(self, points: np.ndarray):
        #: Single precision is enough to tell which pairs to confirm.
        self.small = points.astype(np.float32)
        # The root may have to reach across the whole sphere.
        self.centre, self.radius, self.first, self.last = [0], [2.0], [0], [0]
        waiting = [(0, np.arange(len(points)), 1.0)]
        while waiting:
            node, members, spacing = waiting.pop()
            if len(members) == 1:
                continue
            self.first[node] = len(self.centre)
            if spacing < ROUNDING:
                # No distance tells these apart, as with multiples of one vector.
                self.centre += members.tolist()
                for values in (self.radius, self.first, self.last):
                    values += [0] * len(members)
                self.last[node] = len(self.centre)
                continue
            while len(members):
                away = np.sqrt(np.maximum(0, 2 - 2 * (self.small[members] @ self.small[members[0]])))
                near = away <= spacing
                near[0] = True
                waiting.append((len(self.centre), members[near], spacing / 2))
                self.centre.append(members[0])
                self.radius.append(float(away[near].max()) + ROUNDING if near.sum() > 1 else 0.0)
                self.first.append(0)
                self.last.append(0)
                members = members[~near]
            self.last[node] = len(self.centre)
        self.centre, self.first, self.last = map(np.array, (self.centre, self.first, self.last))
        self.radius = np.array(self.radius)

    def expanded(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``nodes``, and the children of those nodes in turn."""
        counts = self.last[nodes] - self.first[nodes]
        at = np.repeat(np.arange(len(nodes)), counts)
        ends = np.cumsum(counts)
        return at, np.arange(len(at)) - np.repeat(ends - counts, counts) + self.first[nodes][at]


def close_pairs(left: CoverTree, right: CoverTree, reach: float):
    """Yields arrays of the point pairs no further apart than ``reach``.

    Over one tree with itself, a pair is found in both directions, and each
    point with itself. A node's first child has the same centre, so its distance
    is handed down instead of being computed again.
    """
    waiting = [(np.zeros(1, int), np.zeros(1, int), np.full(1, np.nan, np.float32))]
    while waiting:
        a, b, apart = waiting.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            waiting += [(a[:half], b[:half], apart[:half]), (a[half:], b[half:], apart[half:])]
            continue
        new = np.flatnonzero(np.isnan(apart))
        dots = np.einsum("ij,ij->i", left.small[left.centre[a[new]]], right.small[right.centre[b[new]]])
        apart[new] = np.sqrt(np.maximum(0, 2 - 2 * dots))
        near = apart <= left.radius[a] + right.radius[b] + reach
        a, b, apart = a[near], b[near], apart[near]
        inner_a, inner_b = left.last[a] > 0, right.last[b] > 0
        done = ~inner_a & ~inner_b
        if done.any():
            yield left.centre[a[done]], right.centre[b[done]]
        # The wider node of a pair is opened.
        open_a = inner_a & (~inner_b | (left.radius[a] >= right.radius[b]))
        open_b = inner_b & ~open_a
        if open_a.any():
            at, children = left.expanded(a[open_a])
            known = np.where(children == left.first[a[open_a]][at], apart[open_a][at], np.float32(np.nan))
            waiting.append((children, b[open_a][at], known))
        if open_b.any():
            at, children = right.expanded(b[open_b])
            known = np.where(children == right.first[b[open_b]][at], apart[open_b][at], np.float32(np.nan))
            waiting.append((a[open_b][at], children, known))


def linked_within(vectors: np.ndarray, copies: np.ndarray, split: int | None, least: float):
    """Linked vectors of each row, and the least row its links reach.

    ``copies`` says how many vectors a row stands for. With ``split``, only
    pairs across that position count.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    units = vectors / norms[:, None]
    # A little more than the exact distance; the cosine decides in the end.
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + ROUNDING
    counts, lows, highs = np.zeros(len(vectors), np.int64), [], []
    if split is None:
        trees, offset = (CoverTree(units),) * 2, 0
    else:
        trees, offset = (CoverTree(units[:split]), CoverTree(units[split:])), split
    for a, b in close_pairs(*trees, reach):
        b = b + offset
        a, b = a[a < b], b[a < b]
        cosine = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
        a, b = a[cosine >= least], b[cosine >= least]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        # Only a spanning forest is kept of the links so far.
        roots = forest(len(vectors), np.concatenate([*lows, a]), np.concatenate([*highs, b]))
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        lows, highs = [roots[moved]], [moved]
    return counts, forest(len(vectors), np.concatenate(lows or [np.empty(0, int)]), np.concatenate(highs or [np.empty(0, int)]))


def linked_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per vector: its links, its group, and whether it is kept.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Two vectors are linked if their labels are equal and their cosine
    is ``least`` or more. Vectors that are null, zero or not finite, and those
    without a label, have no links. Vectors of different lengths are never
    compared. Repeated rows count as separate vectors.
    """
    rows = rows.select("vec_id", "embedding", "label")
    can = usable(F.col("embedding")) & F.col("label").isNotNull()
    classes = stage(
        rows.filter(can).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-classes",
    )
    classes_of = classes.withColumn("length", F.size("embedding"))
    sized = classes_of.groupBy("label", "length").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pairs = (
        classes_of.join(sized, ["label", "length"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .select("label", "length", "low", "high", "block", "node", "copies", "embedding")
    )

    def compared(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        low, high = key[2:]
        group = group.sort_values(["block", "node"], ignore_index=True)
        vectors = np.stack(group["embedding"].to_list()).astype(np.float64)
        split = None if low == high else int((group["block"] == low).sum())
        if split in (0, len(group)):
            return pd.DataFrame({"node": [], "links": [], "root": []})
        counts, roots = linked_within(vectors, group["copies"].to_numpy(), split, least)
        found = counts > 0
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes[found], "links": counts[found], "root": nodes[roots[found]]})

    found = stage(
        pairs.groupBy("label", "length", "low", "high").applyInPandas(compared, "node long, links long, root long"),
        "vector-links",
    )
    parts = components(found.select("node", "root"), "vector-groups")
    firsts = classes.select("node", "first_id").join(parts, "node").groupBy("component").agg(
        F.min("first_id").alias("component_id"))
    groups = parts.join(firsts, "component").select("node", "component_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    described = classes.join(links, "node", "left").join(groups, "node", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return rows.join(described, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
