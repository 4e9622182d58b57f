"""Group spelling variants: words that differ by one letter from a far more common word.

The vocabulary is an acceptor, a machine whose paths are the words. Composed with a
transducer that makes one edit, and with the acceptor again, it accepts the pairs of
words that are one edit apart. That machine is never built as a whole: it falls into
partitions that can be enumerated on their own. Words are cut into stretches of three
letters; all words that reach one state before a stretch, and go on alike after it, form
a partition. A pair differs in one stretch only, so it lies in the partition of that
stretch. What is left of each word there has at most three letters, so a partition has a
fixed bound, however large and uneven the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mesoframe.operators.stage import stage

#: A word is a run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters of a word that one partition leaves open.
STRETCH = 3


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (A-Z in lower case) and ``n``, how often it occurs in all texts."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    # Counted as written first, so that only distinct words are folded.
    spelled = runs.groupBy("run").agg(F.count("*").alias("n"))
    return spelled.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n"))


def partitions(words: DataFrame) -> DataFrame:
    """The partitions with several words: ``at`` and ``end`` of the open stretch in the
    longest words, whether more letters follow, and ``words`` (word, n)."""
    n_chars = F.length("word")

    def places(longest: Column) -> Column:
        # Where the stretches of a pair begin whose longer word has so many letters.
        return F.transform(F.sequence(F.lit(0), longest - 1, F.lit(STRETCH)), lambda at: F.struct(
            longest.alias("longest"), at.alias("at"), F.least(at + STRETCH, longest).alias("end")))

    placed = words.select("word", "n", F.inline(F.concat(places(n_chars), places(n_chars + 1))))
    # A shorter word lacks one letter of the stretch.
    open_end = F.col("end") - F.col("longest") + n_chars
    fixed = F.concat(F.substring("word", F.lit(1), F.col("at")), F.substring(F.col("word"), open_end + 1, n_chars))
    return (
        placed.groupBy("longest", "at", "end", fixed.alias("fixed"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"), F.max(n_chars).alias("most"))
        .filter((F.size("words") > 1) & (F.col("most") == F.col("longest")))
        .select("longest", "at", "end", "words")
    )


def acceptor(words: list[str]) -> tuple:
    """The smallest acceptor of ``words``: its first state.

    A state is (whether a word may end, next state by letter). States with the same
    futures are one object.
    """
    known: dict = {}

    def state(rest: list[str]) -> tuple:
        following: dict[str, list[str]] = {}
        for word in rest:
            if word:
                following.setdefault(word[0], []).append(word[1:])
        arcs = {letter: state(following[letter]) for letter in sorted(following)}
        name = ("" in rest, tuple((letter, id(target)) for letter, target in arcs.items()))
        return known.setdefault(name, (name[0], arcs))

    return state(words)


def one_edit_pairs(start: tuple) -> set[tuple[str, str]]:
    """Pairs of accepted words of which the second is the first with one letter
    replaced or left out: what acceptor, edit and acceptor accept together."""
    found = set()
    # States of both acceptors, whether the edit is made, and the letters so far.
    todo = [(start, start, False, "", "")]
    while todo:
        (ends, arcs), (other_ends, other_arcs), edited, left, right = todo.pop()
        if edited and ends and other_ends:
            found.add((left, right))
        for letter, target in arcs.items():
            if letter in other_arcs:
                todo.append((target, other_arcs[letter], edited, left + letter, right + letter))
            if not edited:
                todo.append((target, (other_ends, other_arcs), True, left + letter, right))
                todo.extend(
                    (target, other, True, left + letter, right + changed)
                    for changed, other in other_arcs.items() if changed != letter
                )
    return found


def near_in_partition(longest: int, at: int, end: int, words: list[dict]) -> dict[str, list]:
    """For each word with near words in the partition: their number, and the count
    (negative) and spelling of the most common one."""
    by_rest = {w["word"][at : end - longest + len(w["word"])]: w for w in words}
    near: dict[str, list] = {}
    for left, right in one_edit_pairs(acceptor(list(by_rest))):
        a, b = by_rest[left], by_rest[right]
        # Two of the shorter words meet in a partition of their own length.
        if len(a["word"]) < longest:
            continue
        # A letter left out of a run of equal ones may be any of them. The last one counts,
        # and if that lies behind the stretch, so does the pair.
        if len(left) > len(right) and a["word"][:end] == b["word"][:end]:
            continue
        # A replaced letter is found from both sides, a missing one only from the longer word.
        for word, other in [(a, b)] if len(left) == len(right) else [(a, b), (b, a)]:
            best = (-other["n"], other["word"])
            known = near.setdefault(word["word"], [0, best])
            known[0] += 1
            known[1] = min(known[1], best)
    return near


def _near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (word, n_near, *best)
            for part in batch.to_pylist() for word, (n_near, best) in near_in_partition(**part).items()
        ]
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "less", "near"])


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, reached by following ``form`` to the end.

    Every round doubles how far a word has come; counts grow along the way, so it ends.
    """
    current = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = current.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = current.join(ahead, F.col("root") == F.col("_word"), "left")
        if moved.filter("_root IS NOT NULL").isEmpty():
            return current
        current = stage(moved.select("word", F.coalesce("_root", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_chars: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts with the more common form of each.

    One row per word of ``least_chars`` letters or more that occurs ``least_count`` times
    or more: ``word``, ``form`` (the most common word one edit away, if it occurs
    ``ratio`` times as often; ties: the first in code-point order), ``root`` (the last
    form that is reached from word to form; the word itself if it has none), ``n``,
    ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts have no words. Repeated rows count each. Other columns are
    ignored. An empty table has no words.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = stage(
        word_counts(docs).filter((F.length("word") >= least_chars) & (F.col("n") >= least_count)), "words")
    near = partitions(words).mapInArrow(_near_batches, "word string, n_near long, less long, near string")
    most = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    common = -F.col("best.less") >= F.col("n") * ratio
    found = stage(words.join(most, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n"),
    ), "near-words")
    return found.join(roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
