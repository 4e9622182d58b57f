"""Pack documents into training sequences of several permitted lengths.

Longer documents are cut at the largest length. Pieces are placed from the
longest down, each into the open sequence that it fills best. If none has room,
a new one is opened at the length that costs least for what it will hold, and in
the end every sequence is cut down to the smallest length that holds its pieces.

Documents are numbered and packed in groups of equal size, so a task needs little
memory whatever the lengths, and no group waits for another.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.llm.sharding import numbered
from mesoframe.operators.stage import stage

LENGTHS = (2048, 4096, 8192)
#: Documents packed together.
GROUP = 50_000


def training_cost(length: int) -> float:
    """Relative cost of one sequence: linear layers, and attention, which grows
    with the square and is as expensive at 32,768 tokens."""
    return length * (1 + length / 32_768)


def pieces(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, start and length of the pieces; an empty item is one empty piece."""
    counts = np.maximum(1, -(-sizes // most))
    item = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)) * most
    return item, start, np.minimum(sizes[item] - start, most)


def best_fit(sizes: np.ndarray, lengths=LENGTHS, cost: Callable[[int], float] = training_cost):
    """Bin and offset of each piece, and the final length of each bin.

    ``sizes`` holds piece lengths up to the largest of ``lengths``.
    """
    order = np.argsort(-sizes, kind="stable")
    smallest = int(sizes.min()) if len(sizes) else 0
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    opened: list[int] = []
    room: dict[int, list[int]] = {}
    free = 0  # bit r is set if some bin has room for exactly r more
    for piece in order.tolist():
        size = int(sizes[piece])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            # What stays free counts as used only if some piece could fill it.
            def price(length: int) -> float:
                return cost(length) / max(1, length if length - size >= smallest else size)

            left = min((x for x in lengths if x >= size), key=price)
            chosen = len(filled)
            filled.append(0)
            opened.append(left)
        bins[piece], offsets[piece] = chosen, filled[chosen]
        filled[chosen] += size
        left -= size
        room.setdefault(left, []).append(chosen)
        free |= 1 << left
    permitted = np.sort(np.array(lengths))
    return bins, offsets, permitted[np.searchsorted(permitted, np.array(filled, np.int64))]


def pack(docs: DataFrame, size: str = "n_tokens", lengths=LENGTHS) -> DataFrame:
    """One row per piece of a document, and where it goes.

    ``docs`` has ``doc_id`` and a column of token counts; other columns are
    ignored. A piece is the tokens ``start`` to ``start + length`` of its
    document and lies at ``offset`` of the sequence ``bin``, which is
    ``bin_length`` long. A null size counts as 0, and such documents take up no
    room but keep a row. Repeated rows are packed one by one.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    # Sizes may be costly, and sorting reads them twice.
    rows = numbered(stage(rows, "sizes"), ["doc_id", "size"]).withColumn("group", F.floor(F.col("row_number") / GROUP))

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row_number", ignore_index=True)
        item, start, length = pieces(group["size"].to_numpy(), max(lengths))
        bins, offsets, final = best_fit(length, lengths)
        return pd.DataFrame({
            "doc_id": group["doc_id"].to_numpy()[item], "start": start, "length": length,
            "bin": (key[0] << 32) + bins, "offset": offsets, "bin_length": final[bins]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("group").applyInPandas(
        packed, f"doc_id {kind}, start long, length long, bin long, offset long, bin_length long")
