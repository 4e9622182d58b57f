"""Remove long byte strings that occur earlier in the corpus.

A string of 100 bytes counts as repeated if it starts anywhere earlier: in a
document with a smaller id, or before in the same one. Comparing all strings
with a suffix array of the whole corpus would need one machine that holds it, so
strings meet by their content first. The anchor of a 100-byte string is its
32-byte part with the least hash: equal strings have equal anchors. Neighbouring
strings mostly share one anchor; together they are a segment of at most 168
bytes, and documents are dealt out as a few numbers per segment.

Segments that occur again as a whole are settled by those numbers alone. Where
several different segments have one anchor, as at the edges of copied passages,
their texts are fetched and sorted with a suffix array, in which equal strings
are neighbours. Anchors with very many different segments are settled string by
string instead, so that none of them fills a task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.llm.shingles import scrambled
from mesoframe.llm.suffixes import suffix_array
from mesoframe.operators.stage import stage

LENGTH, ANCHOR = 100, 32
#: Bytes of a text that are hashed at once.
SLICE = 1 << 20
#: Bytes of segments sorted together.
SORTED = 200_000
#: Segments with one anchor that are sorted in one task.
CROWD = 5_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(SLICE - 1)


class Place:
    """Where strings start, packed in one number that sorts by the start.

    Besides the start it holds a checksum of the text, which tells rows with one
    id apart, how far behind the start the anchor lies, and how many strings
    follow one another.
    """

    @staticmethod
    def pack(start, version, anchor, count):
        return (start << 32) | ((version & 0x3FFFF) << 14) | (anchor << 7) | count

    @staticmethod
    def unpack(place):
        return place >> 32, (place >> 14) & 0x3FFFF, (place >> 7) & 127, place & 127

    @staticmethod
    def single(place: int, further: int) -> int:
        """The place of one string, so many bytes further on."""
        start, version, _, _ = Place.unpack(place)
        return Place.pack(start + further, version, 0, 1)


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, digest, first start, its distance from the anchor, and number of
    starts of each segment.

    ``data`` is at most SLICE bytes long.
    """
    strings = len(data) - LENGTH + 1
    hashes, width = scrambled(data.astype(np.uint64) + np.uint64(1)), 1
    while width < ANCHOR:
        hashes = scrambled(hashes[:-width] * _STEP + hashes[width:])
        width *= 2
    # The least hash among the parts of each string; the first one, if equal.
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    parts, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= parts:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: strings], least[parts - width :])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, strings))
    last = counts + (LENGTH - 1 - ANCHOR)
    digests = counts.astype(np.uint64)
    for offset in range(0, LENGTH + parts - ANCHOR, ANCHOR):
        digests = scrambled(digests * _STEP + hashes[starts + np.minimum(offset, last)])
    digests = scrambled(digests * _STEP + hashes[starts + last])
    at = (least[starts] & _LOW).astype(np.int64)
    return hashes[at].view(np.int64), digests.view(np.int64), starts, at - starts, counts


def text_segments(data: bytes) -> tuple[np.ndarray, ...]:
    """Anchors, digests and places of all segments of a text."""
    version, found = zlib.crc32(data), []
    array = np.frombuffer(data, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, SLICE - LENGTH + 1):
        anchors, digests, starts, behind, counts = segments(array[at : at + SLICE])
        found.append((anchors, digests, Place.pack(starts + at, version, behind, counts)))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(map(np.concatenate, zip(*found)))


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of texts. Those that a batch holds before are marked as
    repeated at once and dealt out anywhere, so no common passage piles up."""
    for batch in batches:
        found = [text_segments(t.encode()) for t in batch["text"]]
        if not found:
            continue
        doc = np.repeat(batch["doc"].to_numpy(), [len(f[0]) for f in found])
        anchor, digest, place = map(np.concatenate, zip(*found))
        order = np.lexsort((place, doc, digest, anchor))
        doc, anchor, digest, place = doc[order], anchor[order], digest[order], place[order]
        if len(doc):
            # Rows equal in id and text give equal segments, which count once.
            new = np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
                                  | (digest[1:] != digest[:-1]) | (anchor[1:] != anchor[:-1])])
            doc, anchor, digest, place = doc[new], anchor[new], digest[new], place[new]
        same = (anchor[1:] == anchor[:-1]) & (digest[1:] == digest[:-1])
        later = np.concatenate([[False], same]) if len(doc) else np.empty(0, bool)
        spread = scrambled((place ^ (doc << 20)).view(np.uint64)).view(np.int64)
        yield pd.DataFrame({
            "anchor": np.where(later, spread, anchor), "digest": digest, "doc": doc, "place": place, "repeated": later})


def _fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of the segments listed with each document."""
    for batch in batches:
        rows = []
        for doc, text, listed in zip(batch["doc"], batch["text"], batch["listed"]):
            data = text.encode()
            version = zlib.crc32(data) & 0x3FFFF
            for item in listed:
                start, own, _, count = Place.unpack(item["place"])
                if own == version:
                    rows.append((item["anchor"], doc, item["place"], data[start : start + count + LENGTH - 1]))
        yield pd.DataFrame(rows, columns=["anchor", "doc", "place", "segment"])


def shared_parts(group: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int, bytes]]:
    """The parts of segments with one anchor that another segment may share.

    ``group`` holds (document, place, segment). Strings are classed by how much
    of them lies before the anchor. All strings of one class have a middle part
    in common, so a class whose middle part no other segment has can't hold a
    repeated string. Returns document, place, offset in the segment, and bytes.
    """
    step = 18
    middles, classes = Counter(), []
    for _, place, segment in group:
        _, _, anchor, count = Place.unpack(place)
        own = [
            (c, segment[anchor - step * c : anchor + max(LENGTH - step * (c + 1) + 1, ANCHOR)])
            for c in range(max(0, anchor - count + 1) // step, anchor // step + 1)
        ]
        classes.append(own)
        middles.update(own)
    found = []
    for (doc, place, segment), own in zip(group, classes):
        shared = [c for c, middle in own if middles[c, middle] > 1]
        if shared:
            _, _, anchor, count = Place.unpack(place)
            first = max(0, anchor - step * (shared[-1] + 1) + 1)
            last = min(count - 1, anchor - step * shared[0])
            found.append((doc, place, first, segment[first : last + LENGTH]))
    return found


def repeated_strings(parts: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
    """Which strings of the ``parts`` occur before, as (part, start in it).

    A part is its bytes and where its anchor lies. Each string holds the anchor
    whole, so one symbol stands for it in the text that is sorted.
    """
    text, numbers, owner, first = [], [], [], []
    for index, (anchor, part) in enumerate(parts):
        strings = len(part) - LENGTH + 1
        first.append(len(owner))
        numbers += range(len(owner), len(owner) + strings)
        numbers += [-1] * (LENGTH - ANCHOR + 1)
        owner += [index] * strings
        text += part[:anchor]
        text.append(256)
        text += part[anchor + ANCHOR :]
        text.append(257)
    found, before, earliest = [], b"", 0
    for at in suffix_array(text):
        number = numbers[at]
        if number < 0:
            continue
        index = owner[number]
        start = number - first[index]
        string = parts[index][1][start : start + LENGTH]
        if string != before:
            before, earliest = string, number
        else:
            found.append(max(number, earliest))
            earliest = min(number, earliest)
    return [(owner[n], n - first[owner[n]]) for n in found]


def _sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places of repeated strings in segments, which arrive in order of anchor."""

    def settled(parts: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        parts.sort()
        texts = [(Place.unpack(place)[2] - first, part) for _, place, first, part in parts]
        out = [(parts[i][0], Place.single(parts[i][1], parts[i][2] + start)) for i, start in repeated_strings(texts)]
        return pd.DataFrame(out, columns=["doc", "place"], dtype="int64")

    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    waiting, size = [], 0
    for _, group in groupby(rows, key=itemgetter(0)):
        # Equal rows of the input give equal segments, which count once.
        parts = shared_parts(list({row[1:] for row in group}))
        waiting += parts
        size += sum(len(part[3]) for part in parts)
        if size > SORTED:
            yield settled(waiting)
            waiting, size = [], 0
    if waiting:
        yield settled(waiting)


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the segments with its digest."""
    for batch in batches:
        rows = []
        for place, doc, segment in zip(batch["place"], batch["doc"], batch["segment"]):
            for i in range(len(segment) - LENGTH + 1):
                rows.append((xxhash.xxh3_128_digest(segment[i : i + LENGTH]), doc, Place.single(place, i)))
        yield pd.DataFrame(rows, columns=["string", "doc", "place"])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans to remove from each text, and what is left of it."""
    for batch in batches:
        spans, kept = [], []
        for text, places in zip(batch["text"], batch["places"]):
            data = np.frombuffer(text.encode(), np.uint8)
            if places is None or not len(places):
                spans.append([])
                kept.append(data.tobytes())
                continue
            starts, versions, _, counts = Place.unpack(np.asarray(places, np.int64))
            own = versions == (zlib.crc32(data) & 0x3FFFF)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, starts[own], 1)
            np.add.at(depth, starts[own] + counts[own] + LENGTH - 1, -1)
            removed = np.cumsum(depth) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], removed[:-1], [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            kept.append(data[~removed[:-1]].tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode()) for t in batch["text"]],
                            "spans": spans, "kept": kept})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes per row.

    Texts are compared as UTF-8 bytes, and strings never cross documents. All
    strings are judged on the texts as given. A null text is empty; a null id
    sorts first. Rows that share an id are ordered by where a string starts;
    rows equal in id and text count as one and get equal results. Other columns
    are ignored. ``doc_id`` is an integer.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    marks = rows.select("doc", "text").mapInPandas(
        _marks, "anchor long, digest long, doc long, place long, repeated boolean")
    # Both windows below use this one exchange and order.
    marks = marks.repartition("anchor").sortWithinPartitions("anchor", "digest")
    anchor, segment = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    place = F.struct("doc", "place")
    found = stage(
        marks.withColumn("several", F.min("digest").over(anchor) < F.max("digest").over(anchor))
        .withColumn("crowded", F.count("*").over(anchor) > CROWD)
        .withColumn("repeated", F.col("repeated") | (place > F.min(place).over(segment)))
        .filter("repeated OR several").select("doc", "place", "anchor", "repeated", "crowded"),
        "segments",
    )

    listed = found.filter("NOT repeated").groupBy("doc", "crowded").agg(
        F.collect_list(F.struct("place", "anchor")).alias("listed"))
    fetched = rows.join(listed, "doc").select("doc", "text", "listed", "crowded")
    kind = "anchor long, doc long, place long, segment binary"
    few = fetched.filter("NOT crowded").select("doc", "text", "listed").mapInPandas(_fetched, kind)
    many = fetched.filter("crowded").select("doc", "text", "listed").mapInPandas(_fetched, kind)
    settled = few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sorted, "doc long, place long")

    strings = many.mapInPandas(_strings, "string binary, doc long, place long")
    firsts = strings.groupBy("string").agg(F.min(F.struct("doc", "place")).alias("first"))
    others = strings.join(firsts, "string").filter(F.struct("doc", "place") > F.col("first")).select("doc", "place")

    places = found.filter("repeated").select("doc", "place").unionByName(settled).unionByName(others)
    places = places.groupBy("doc").agg(F.collect_list("place").alias("places"))
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(places, "doc", "left").select("doc_id", "text", "places").mapInPandas(
        _cut, f"doc_id {id_kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
