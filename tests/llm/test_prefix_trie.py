"""The conversation trie against a plain-Python version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from roadwatch.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key1 string"
# Invented chat turns: shared beginnings, a copy, null and repeated values, a row without conversation.
TURNS = [(c, t, "user" if t % 2 == 0 else "assistant", text, 1, "x") for c, texts in {
    3: ["hi", "hello", "how?", "so"], 1: ["hi", "hello", "why?"], 2: ["hi", "hello", "how?", "so"],
    7: ["hi"], 9: ["other", "", "é😀"], 11: ["hi", "hello", "how?", "no"], 12: ["a" * 5000],
}.items() for t, text in enumerate(texts)] + [
    (20, None, "user", "hi", 1, "x"), (20, 5, None, None, 1, "x"), (20, 5, None, None, 1, "x"),
    (None, 0, "user", "hi", 1, "x")]


def expected(turns, silent=()):
    paths = defaultdict(list)
    for c, t, role, text, *_ in sorted((r for r in turns if r[0] is not None),
                                       key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths[c].append((role or "", text or ""))
    members = defaultdict(set)
    for c in [*paths, *silent]:
        for d in range(len(paths[c]) + 1):
            members[tuple(paths[c][:d])].add(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if len(paths[c]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n and m for m in members) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 6, 1000])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "BLOCK", 2)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 2)
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in TURNS} | {30, 31}], "conv_id long")
    found = prefix_trie.build(turns, ids, shard_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(TURNS, (30, 31))


def test_empty_table_has_no_nodes(spark):
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_spills_and_keeps_order(scratch):
    queue = prefix_trie.MessageQueue(scratch, held=3)
    sent = [((k * 7 % 5, 0, 0), (k,)) for k in range(40)]
    for address, message in sent:
        queue.send(address, message)
    for address in sorted({a for a, _ in sent}):
        assert sorted(queue.receive(address)) == [m for a, m in sent if a == address]
    assert not queue.heap and not queue.runs
