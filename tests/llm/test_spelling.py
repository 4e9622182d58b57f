"""Spelling variants on small made-up words, against a plain search."""

from __future__ import annotations

import itertools
import random

import pytest

from mesoframe.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    """Whether one letter replaced, or left out of the longer, makes them equal."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected(words: dict[str, int], ratio: int):
    out = {}
    for word, n in words.items():
        near = [o for o in words if _one_edit(word, o)]
        best = min(near, key=lambda o: (-words[o], o), default=None)
        form = best if best is not None and words[best] >= ratio * n else None
        out[word] = [form, word, n, len(near), words.get(form)]
    for word, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(r) for w, r in out.items()}


def _found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs, **options).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_variants_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    # Few letters, so that runs of one letter and words with many neighbours are common.
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))): rng.choice([1, 2, 5, 11, 60, 130]) for _ in range(200)}
    text = " ".join(w for w, n in words.items() for _ in range(n))
    assert _found(spark, [text], least_chars=1, least_count=1, ratio=2) == _expected(words, 2)


def test_long_chains_lead_to_the_last_form(spark):
    words = {"aaaaaa"[:i] + "bbbbbb"[i:]: 2**i for i in range(7)}
    found = _found(spark, [" ".join(w for w, n in words.items() for _ in range(n))], least_count=1, ratio=2)
    assert {r[1] for r in found.values()} == {"aaaaaa"} and found == _expected(words, 2)


def test_odd_texts(spark):
    texts = [None, "", " 12 ", "Letter LETTER letter ÉLETTER élETTER", "l" * 30_000, "letter_letter"]
    assert _found(spark, texts, least_count=1) == _expected({"letter": 5, "Életter": 1, "életter": 1, "l" * 30_000: 1}, 5)
    assert _found(spark, texts[:3]) == {}
    with pytest.raises(ValueError):
        _found(spark, texts, ratio=1)


def test_acceptors_are_minimal_and_accept_their_words():
    words = ["".join(w) for n in range(4) for w in itertools.product("ab", repeat=n)]
    start = spelling.acceptor(words)
    states, todo = {}, [start]
    while todo:
        state = todo.pop()
        states[id(state)] = state
        todo.extend(state[1].values())
    assert len(states) == 4  # one for each number of letters that may still follow
    pairs = {(a, b) for a in words for b in words if len(a) >= len(b) and _one_edit(a, b)}
    assert spelling.one_edit_pairs(start) == pairs
