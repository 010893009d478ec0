"""The conversation trie against one built from whole turn lists."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerscope.llm.prefix_trie import prefix_trie


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up chats over few texts, so that many beginnings are equal."""
    draw = random.Random(5)
    texts = ["hi", "hello  there", "", None, "one two three", "word " * 3000]
    rows = [(c * 3, t if t or c % 4 else None, draw.choice(["user", "assistant", None]) if c % 9 == 0 else "user", draw.choice(texts[:2 + c % 5]), "x")
            for c in range(-20, 200) for t in range(c % 6)]
    rows += [(900, t, "user", f"turn {t}", "x") for t in range(300)] + [(901, t, "user", f"turn {t}", "x") for t in range(200)]
    rows += [(None, 0, "user", "hi", "x")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, shard string")


def plain_trie(rows, more_ids):
    chats = {i: [] for i in more_ids}
    for r in sorted((r for r in rows if r["conv_id"] is not None), key=lambda r: -1 if r["turn"] is None else r["turn"]):
        chats.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(chats):
        for depth in range(len(chats[i]) + 1):
            members[tuple(chats[i][:depth])].append(i)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]].append(path)
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(chats[i]) == len(path))
        yield (ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children[path]), leaves[path], saved[path],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard_ids", [1, 50, 5000])
def test_trie_equals_plain_one(spark, turns, shard_ids):
    more_ids = [0, 3, 7, 100000]
    got = prefix_trie(turns, spark.createDataFrame([(i,) for i in more_ids], "conv_id long"), shard_ids).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(turns.collect(), more_ids), key=str)


def test_without_conversations(turns):
    assert prefix_trie(turns.where("false")).count() == 0
