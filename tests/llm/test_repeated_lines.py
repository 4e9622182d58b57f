"""Repeated lines on small made-up texts, against a plain computation."""

from __future__ import annotations

import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from mesoframe.llm import repeated_lines

DOCS = "doc_id long, text string, lines string, kept string"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _keys(text):
    return [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (text or "").split("\n")]


def _expected(rows, least_chars, least_docs):
    """For each row: lines, dropped lines, and what is left."""
    holders = defaultdict(list)
    for i, text in rows:
        for key in {k for k in _keys(text) if len(k) >= least_chars}:
            holders[key].append(i)
    out = []
    for i, text in rows:
        kept = [
            line for line, key in zip((text or "").split("\n"), _keys(text))
            if len(key) < least_chars or len(holders[key]) < least_docs
            or i == max((h for h in holders[key] if h is not None), default=None)
        ]
        n = len(_keys(text))
        out.append((n, n - len(kept), "\n".join(kept)))
    return out


def _found(frame, **options):
    rows = repeated_lines.without_repeated_lines(frame, name="out", **options)
    return rows.select("doc_id", "text", "out.*")


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_lines_equal_a_plain_computation(spark, batches):
    rng = random.Random(batches)
    lines = ["short", "", "a line", "A LINE ", "\tÉcole ÉCOLE", "école école", "x" * 400, " \x0b b line\r", "B LINE"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 6)))) for i in range(40)]
    frame = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], DOCS).repartition(3)
    found = _found(frame, least_chars=6, least_docs=3, batches=batches).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in found] == _expected(rows, 6, 3)


def test_odd_rows(spark):
    shared = "one line that all of them share"
    rows = [
        (None, f"{shared}\nrest"), (None, f"{shared}\nrest"), (1, None), (2, ""), (3, "\n\n"), (3, f"{shared}\n{shared}"),
        (4, shared), (4, shared), (5, f"{'long ' * 50_000}\n{shared.upper()} "), (5, f"x\n{shared}"),
    ]
    frame = spark.createDataFrame([(i, t, None, "own") for i, t in rows], DOCS)
    found = [tuple(r)[2:] for r in _found(frame).collect()]
    assert sorted(found) == sorted(_expected(rows, 20, 3))
    # Only rows without an id: nothing has a largest one, and nothing goes.
    nameless = spark.createDataFrame([(None, shared, None, None)] * 4, DOCS)
    assert {r["kept"] for r in _found(nameless).collect()} == {shared}
    assert _found(frame.limit(0)).count() == 0
    assert repeated_lines.without_repeated_lines(frame).columns == ["doc_id", "text", "kept", "lines"]


def test_stored_runs_are_not_shuffled(spark):
    from mesoframe.operators.stage import StagingArea

    rows = [(i, i, 1 + i % 4, i) for i in range(50)]
    batch = spark.createDataFrame(rows, "a long, b long, n_docs long, last_doc long")
    with StagingArea(spark, "runs") as area:
        runs = repeated_lines.LineRuns(spark, area, least_docs=3)
        for _ in range(5):
            runs.add(batch)
        # Five runs: one on the lowest level, none on the second, one of four on the third.
        assert [len(level) for level in runs.levels] == [1, 0, 1]
        # The others add up until a merge shows that they are repeated too.
        totals = {r["a"]: r["n_docs"] for r in runs.merged([n for level in runs.levels for n in level]).collect()}
        assert totals == {i: (4, 4, 3, 4)[i % 4] for i in range(50)}
        stored = spark.table(runs.levels[0][0])
        plan = batch.join(stored.hint("merge"), ["a", "b"], "left_anti")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        runs.forget()
