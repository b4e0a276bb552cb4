"""The trie of conversations against one built turn by turn from made-up chats."""

import hashlib
import random
from collections import defaultdict

import pytest

from foreman.llm import prefix_trie


def _chats():
    draw, chats = random.Random(8), {}
    for k in range(150):
        chats[3 * k] = [(draw.choice(["user", None]), draw.choice(["é", "b b", None])) for _ in range(draw.randint(0, 5))]
    chats |= {1_000 + k: [("user", "hello")] for k in range(40)}
    chats[7] = [("user", f"turn {k}") for k in range(300)]
    chats[8] = chats[7][:200]
    return chats


def _expected(chats):
    members, bytes_of = defaultdict(list), {}
    for conv_id in sorted(chats):
        path = tuple((role or "", text or "") for role, text in chats[conv_id])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, depth == len(path)))
            bytes_of[path[:depth]] = len(path[depth - 1][1].encode()) if depth else 0
    below, leaves, saved = defaultdict(set), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            below[path[:-1]].add(path)
    for path in members:
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(members[path]) - 1) * bytes_of[path]
            leaves[path[:depth]] += not below[path]
    digest = lambda path: hashlib.sha256(",".join(str(c) for c, ends in members[path] if ends).encode()).hexdigest()
    return {(members[p][0][0], len(p), members[p[:-1]][0][0] if p else None, len(members[p]), len(below[p]), leaves[p],
             saved[p], digest(p)) for p in list(members)}


@pytest.mark.parametrize("shard_turns", [1_000_000, 40, 7])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, shard_turns):
    """Small shards share most of their beginnings with their neighbours."""
    chats = _chats()
    rows = [(c, None if k == 0 else k, role, text, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string")
    conversations = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    trie = prefix_trie.prefix_trie
    monkeypatch.setattr(prefix_trie, "prefix_trie", lambda *tables: trie(*tables, shard_turns=shard_turns))
    found = [tuple(r) for r in prefix_trie.prefix_report(turns, conversations).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(chats)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_report(turns).collect() == []
