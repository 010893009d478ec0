"""Even shards: nothing lost, numbers balanced, few documents moved."""

import zlib
from collections import Counter, defaultdict

import pytest

from ledgerscope.llm.sharding import fill_shards, shard_documents


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_all_rows_in_even_shards(odd_docs, shards):
    rows = shard_documents(odd_docs, shards).collect()
    text = lambda r: (r["text"] or "").encode()
    want = Counter((r["doc_id"], len(text(r)) + 1, zlib.crc32(text(r))) for r in odd_docs.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    numbers = [len(slots[s]) for s in range(shards)]
    assert max(numbers) - min(numbers) <= 1


def test_no_documents(no_docs):
    assert shard_documents(no_docs, 16).count() == 0


def test_many_equal_rows(spark):
    rows = spark.range(300_000).selectExpr("if(id % 3 = 0, id, -1) AS doc_id", "'the same' AS text")
    numbers = shard_documents(rows, 7).groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert sorted(r["count(1)"] for r in numbers) == [42857] * 6 + [42858]
    assert all(r["max(slot)"] == r["count(1)"] - 1 for r in numbers)


def test_few_documents_move_to_an_added_shard(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    for slack, most in ((0.0, 0.16), (0.25, 0.12)):
        before, after = ({r["doc_id"]: r["shard"] for r in shard_documents(docs, n, slack).collect()} for n in (10, 11))
        # A tenth or so has to move; dealing out by remainder would move nine tenths.
        assert sum(before[i] != after[i] for i in before) < most * len(before)


def test_full_shards_pass_on_what_they_cannot_hold():
    pieces = fill_shards({0: 10, 5: 1}, 2)
    rooms = Counter()
    for _, _, rows, shard, _ in pieces:
        rooms[shard] += rows
    assert sorted(rooms.values()) == [5, 6]
    assert max(Counter(shard for *_, shard, _ in fill_shards({c: 1 for c in range(1000)}, 4, slack=0.1)).values()) <= 275
