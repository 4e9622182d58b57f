"""Conversation tries on small made-up chats, against a plain trie."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from mesoframe.llm import jobs, prefix_trie
from mesoframe.llm.radix_tree import Node, insert, shared_bytes

CHATS = "conv_id long, turns array<struct<role:string,text:string>>"


def _expected(chats):
    """(conv_id, depth) -> parent, conversations, children, leaves, saved characters, digest."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in chats:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    below = {node: [n for n in members if n[: len(node)] == node] for node in members}
    children = {node: sum(len(n) == len(node) + 1 for n in below[node]) for node in members}
    gain = {node: (len(m) - 1) * len(node[-1][1]) if node else 0 for node, m in members.items()}
    return sorted(
        (
            min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), children[node],
            sum(not children[n] for n in below[node]), sum(gain[n] for n in below[node]),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node in members
    )


def _found(spark, chats):
    rows = jobs.conversation_trie(spark.createDataFrame(chats, CHATS)).fillna({"parent_conv_id": -1}).collect()
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("part_bytes", [16, 200, 1 << 20])
def test_trie_equals_a_plain_one(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(prefix_trie, "PART_BYTES", part_bytes)
    rng = random.Random(part_bytes)
    # Made-up turns; many chats are equal or begin alike, so nodes lie in several parts.
    turns = [("user", "a"), ("user", "bb"), ("bot", "a"), ("", "ccc"), ("user", "")]
    chats = [(i, rng.choices(turns, weights=[9, 1, 1, 1, 1], k=rng.randint(0, 5))) for i in range(90)]
    chats += [(i, turns[:3]) for i in range(100, 140)]
    assert _found(spark, chats) == _expected(chats)


def test_odd_chats(spark):
    chats = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (4, [("", "")]), (5, [("u", "x" * 100_000)] * 300)]
    assert _found(spark, chats) == _expected(chats)
    assert _found(spark, [(None, [("u", "a")])]) == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "u", "c"), (1, None, None, "a"), (1, 1, "u", None), (1, 1, "b", "x"), (2, 0, "u", "z")]
    found = prefix_trie.gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    chats = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()}
    assert chats == {1: [("", "a"), ("b", "x"), ("u", ""), ("u", "c")], 2: [("u", "z")]}


def test_radix_tree_holds_every_key():
    rng = random.Random(1)
    keys = [bytes(rng.choices(range(256), k=rng.randint(0, 3))) for _ in range(3000)]
    keys += [b"\0" * n for n in range(40)] + [bytes([7, n]) for n in range(30)]
    root = Node(b"", 0)
    for i, key in enumerate(keys):
        insert(root, key, i)
    nodes = [root]
    for node in nodes:
        below = list(node.below())
        assert len(below) == node.size and all(node.child(c.key[node.depth]) is c for c in below)
        assert all(keys[i] == node.key[: node.depth] for i in node.rows)
        nodes.extend(below)
    assert sorted(i for node in nodes for i in node.rows) == list(range(len(keys)))
    assert {(node.size > 16) + (node.size > 48) for node in nodes} == {0, 1, 2}
    assert shared_bytes(b"abcde", b"abxde", 1) == 2 and shared_bytes(b"ab", b"abc") == 2
