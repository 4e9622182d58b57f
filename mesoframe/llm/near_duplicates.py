"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

Two texts are linked if their sets of word shingles are similar enough. Each set
gets a signature of small numbers, which differ in few places if the sets are
similar. The signature is cut into chunks. By the pigeonhole principle, two
signatures that differ in at most ``CHUNKS * (ERRORS + 1) - 1`` places agree up
to ERRORS places in some chunk, so every chunk is indexed once for each place
that may be wrong, and all those pairs meet under one of the keys.

Copies are folded into one class first. Classes that meet under a key form a
cluster. Within it, pairs are confirmed on their full shingle sets, in blocks of
bounded size, and only the links that connect new parts are passed on. A large
group of copies or variants therefore costs neither a row for each pair nor a
task for the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from mesoframe.operators.components import components
from mesoframe.llm.shingles import scrambled, shingle_set, signature
from mesoframe.operators.stage import stage

CHUNKS, CHUNK_LENGTH, ERRORS = 8, 6, 1
LENGTH = CHUNKS * CHUNK_LENGTH
#: Pairs of a cluster that differ in more places are not compared in full. The
#: index promises all pairs up to 15; this catches most of those beyond as well.
MOST_DIFFERENT = 21
#: Classes of one block, and about how much text they may hold together. A task
#: compares two blocks.
BLOCK, BLOCK_BYTES = 1000, 32_000_000


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null without words) and ``signature``."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text)
                if len(found):
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found, LENGTH).tobytes()))
                else:
                    rows.append((0, None, None))
            sizes, sets, signatures = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": np.array(sizes, "int64"),
                "set_id": list(sets), "signature": list(signatures),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        described, f"doc_id {kind}, n_shingles long, set_id binary, signature binary"
    )


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature: one per chunk and place that may be wrong."""
    factors = np.random.default_rng(5).integers(1 << 62, size=LENGTH, dtype=np.uint64) | np.uint64(1)
    parts = scrambled((signatures.astype(np.uint64) + np.uint64(1)) * factors)
    parts = parts.reshape(-1, CHUNKS, CHUNK_LENGTH)
    without = parts.sum(axis=2, keepdims=True) - parts
    return scrambled(without.reshape(-1, LENGTH) + np.arange(LENGTH, dtype=np.uint64)).astype(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def _keys(signatures: pd.Series) -> pd.Series:
    if not len(signatures):
        return pd.Series([], dtype=object)
    return pd.Series(list(index_keys(np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, LENGTH))))


def clusters(classes: DataFrame) -> DataFrame:
    """``set_id`` and ``cluster`` of the classes that meet another under a key."""
    keyed = classes.select("set_id", F.explode(_keys("signature")).alias("key"))
    # One row per key goes through the shuffle for each task, however many classes share it.
    firsts = keyed.groupBy("key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
    firsts = firsts.filter("least < most").select("key", "least")
    links = keyed.join(firsts, "key").filter("set_id > least").select("set_id", "least")
    return components(links, "clusters").select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def confirmed(sets: list[np.ndarray], signatures: np.ndarray, percent: int, split: int | None) -> list[tuple[int, int]]:
    """Links that connect all of ``sets`` with 100 * common >= percent * union.

    With ``split``, only pairs across that position are compared. Pairs of which
    both sides are connected already are skipped; the nearest come first.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    roots, links = list(range(count)), []

    def root(i: int) -> int:
        while roots[i] != i:
            roots[i] = i = roots[roots[i]]
        return i

    near = []
    for i in range(count if split is None else split):
        others = slice(i + 1 if split is None else split, count)
        apart = (signatures[others] != signatures[i]).sum(axis=1)
        fits = np.minimum(sizes[others], sizes[i]) * 100 >= np.maximum(sizes[others], sizes[i]) * percent
        found = np.flatnonzero((apart <= MOST_DIFFERENT) & fits)
        near.append(np.column_stack([apart[found], np.full(len(found), i), found + others.start]))
    near = np.concatenate(near) if near else np.empty((0, 3), int)
    for _, i, j in near[np.argsort(near[:, 0], kind="stable")].tolist():
        a, b = root(i), root(j)
        if a == b:
            continue
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * common >= percent * (sizes[i] + sizes[j] - common):
            roots[max(a, b)] = min(a, b)
            links.append((i, j))
    return links


def links_within(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) within clusters.

    ``members`` has ``cluster``, ``set_id`` and ``text``. A cluster too
    large for one block is cut into blocks by hash, and each pair of blocks is a
    task of its own.
    """
    needed = F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES)
    sized = members.groupBy("cluster").agg(F.ceil(needed).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (
        members.join(sized, "cluster").withColumn("block", block).withColumn("other", other)
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .select("cluster", "low", "high", "block", "set_id", "text")
    )

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        group = group.sort_values(["block", "set_id"], ignore_index=True)
        sets = [shingle_set(t) for t in group.pop("text")]
        signatures = np.stack([signature(s, LENGTH) for s in sets])
        split = None if low == high else int((group["block"] == low).sum())
        found = confirmed(sets, signatures, percent, split)
        ids = group["set_id"]
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype=object)

    return pairs.groupBy("cluster", "low", "high").applyInPandas(linked, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with its group of near-duplicates.

    ``n_shingles`` is the size of the shingle set; ``component_id`` is the least
    ``doc_id`` that links reach; ``kept`` marks the document that stays. Texts
    without words, null ones included, are linked with nothing. Null ids count
    only where a group has no other. Rows with one id and different texts are
    compared like any others. Other columns are ignored.
    """
    rows = stage(fingerprints(docs), "fingerprints")
    classes = rows.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    classes = stage(classes, "classes")
    grouped = stage(clusters(classes), "clustered")
    wanted = grouped.join(classes.select("set_id", "first_id"), "set_id")
    texts = docs.select(F.col("doc_id").alias("first_id"), "text")
    members = _with_texts(wanted, texts)
    parts = components(links_within(members, percent), "near-links")
    labels = classes.join(parts.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "component", "first_id")
    least = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labels.join(least, "component").select("set_id", "component_id")
    firsts = classes.join(labels, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(firsts, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


@F.pandas_udf(BinaryType())
def _set_id(texts: pd.Series) -> pd.Series:
    return pd.Series([xxhash.xxh3_128_digest(shingle_set(t).tobytes()) for t in texts], dtype=object)


def _with_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """One text for each wanted class; an id may belong to several texts."""
    found = texts.join(wanted, texts["first_id"].eqNullSafe(wanted["first_id"])).select("cluster", "set_id", "text")
    matching = found.withColumn("_set", _set_id("text")).filter("_set = set_id")
    return stage(matching.groupBy("cluster", "set_id").agg(F.first("text").alias("text")), "cluster-texts")


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group. Rows equal in id and text
    become one. Rows that share an id go only if none of them is kept; rows
    without an id stay."""
    removed = near_duplicates(docs, percent).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    removed = stage(removed.filter("NOT kept").select("doc_id"), "removed")
    return docs.join(removed, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
