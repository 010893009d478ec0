"""What conversations share: a trie of their first turns.

A node stands for a sequence of turns that at least one conversation starts with.
Training on the trie instead of on each conversation computes shared turns once.

Conversations are split into shards by id. Each shard keeps vertical bitmaps: for
every position and turn, the set of conversations that have this turn there. The
children of a node are found depth first, by intersecting its own set with those of
the next position; bit counts give their sizes. Nodes of different shards that stand
for the same turns then meet by a digest of these turns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import store, text_of, words_of

SHARD_IDS = 1024
NODES = ("shard long, node int, parent int, next int, depth int, prefix binary, words long, "
         "first_id long, n_convs long, n_ends long, ends string")
SUMS = "prefix binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_ids: int = SHARD_IDS) -> DataFrame:
    """One row for each node, the root without turns included.

    ``turns`` has ``conv_id``, ``turn`` (missing ones first; ties in the order
    of a digest), ``role`` and ``text``; missing roles and texts count as empty.
    ``conversations`` may name further ``conv_id``s, which have no turns. Turns
    without a ``conv_id`` belong to no conversation and are left out. Without
    conversations the result is empty.

    Returns ``conv_id`` (the smallest of the node's conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree), ``saved_tokens`` (words of the subtree's turns that
    sharing saves) and ``ends_sha256`` (digest of the ids that end here, in
    order, joined by commas).

    A shard holds ``shard_ids`` consecutive ids at most, so no task depends on
    how many conversations share their turns. It keeps a digest of each of its
    turns, never their texts, and takes about 300 bytes a turn.
    """
    text, role = text_of("text"), text_of("role")
    steps = turns.select(
        "conv_id", "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.size(words_of(text)).alias("words"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    shard = F.floor(F.col("conv_id") / F.lit(shard_ids)).alias("shard")
    nodes = store(steps.where("conv_id IS NOT NULL").select(shard, "*").groupBy("shard").applyInArrow(_shard_nodes, NODES), "prefix_nodes")

    merged = nodes.groupBy("prefix").agg(
        F.min("first_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
    # Each node counts once: in the shard that holds its smallest conversation.
    known = merged.select("prefix", "conv_id", (F.col("n_ends") == F.col("n_convs")).alias("is_leaf"))
    sums = (nodes.drop("ends", "n_ends").join(known, "prefix").groupBy("shard").applyInArrow(_subtree_sums, SUMS)
            .groupBy("prefix").agg(F.first("parent_conv_id").alias("parent_conv_id"),
                                   *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens"))))
    ends = (nodes.where("n_ends > 0").select("prefix", "shard", "ends")
            .repartition("prefix").sortWithinPartitions("prefix", "shard").mapInArrow(_end_digests, "prefix binary, ends_sha256 string"))
    return merged.join(sums, "prefix").join(ends, "prefix", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The trie of one shard's conversations, parents before their children.

    ``next`` is the number of the first node after the subtree.
    """
    order = pc.sort_indices(rows, [("conv_id", "ascending"), ("turn", "ascending"), ("digest", "ascending")], null_placement="at_start")
    rows = rows.take(order)
    shard, conv_ids = rows["shard"][0].as_py(), rows["conv_id"].to_numpy()
    ids, member = np.unique(conv_ids, return_inverse=True)
    has_turn = rows["digest"].is_valid().to_numpy()
    digests, words = rows["digest"].to_pylist(), rows["words"].to_pylist()

    # Where each conversation's turns start, and who has which turn at which position.
    starts, lengths = [0] * len(ids), [0] * len(ids)
    postings = defaultdict(int)
    for row in np.flatnonzero(has_turn).tolist():
        who = int(member[row])
        if not lengths[who]:
            starts[who] = row
        postings[lengths[who], digests[row]] |= 1 << who
        lengths[who] += 1
    ended = defaultdict(int)
    for who, length in enumerate(lengths):
        ended[length] |= 1 << who

    columns = {name: [] for name in ("parent", "depth", "prefix", "words", "first_id", "n_convs", "n_ends", "ends")}
    waiting = [(-1, 0, b"", 0, (1 << len(ids)) - 1)]
    while waiting:
        parent, depth, prefix, n_words, members = waiting.pop()
        node = len(columns["parent"])
        ends = members & ended[depth]
        values = (parent, depth, prefix, n_words, int(ids[_lowest(members)]), members.bit_count(), ends.bit_count(),
                  ",".join(str(ids[who]) for who in _bits(ends)) if ends else None)
        for column, value in zip(columns.values(), values):
            column.append(value)
        rest = members ^ ends
        while rest:
            row = starts[_lowest(rest)] + depth
            child = rest & postings[depth, digests[row]]
            rest ^= child
            waiting.append((node, depth + 1, hashlib.md5(prefix + digests[row].encode()).digest(), words[row], child))

    parents = columns["parent"]
    sizes = [1] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        sizes[parents[node]] += sizes[node]
    numbers = np.arange(len(parents))
    columns |= {"shard": np.full(len(parents), shard), "node": numbers, "next": numbers + sizes}
    types = {"shard": pa.int64(), "node": pa.int32(), "parent": pa.int32(), "next": pa.int32(), "depth": pa.int32(), "prefix": pa.binary(),
             "words": pa.int64(), "first_id": pa.int64(), "n_convs": pa.int64(), "n_ends": pa.int64(), "ends": pa.string()}
    return pa.table({name: pa.array(columns[name], kind) for name, kind in types.items()})


def _lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def _bits(members: int):
    while members:
        yield _lowest(members)
        members &= members - 1


def _subtree_sums(rows: pa.Table) -> pa.Table:
    """What one shard adds to the sums of each of its nodes."""
    rows = rows.sort_by("node")
    column = lambda name: rows[name].to_numpy()
    conv_ids, parents, after = column("conv_id"), column("parent"), column("next")
    own = column("first_id") == conv_ids
    children = np.bincount(parents[1:], weights=own[1:], minlength=len(own)).astype(np.int64)

    def subtree(values):
        total = np.concatenate([[0], np.cumsum(values)])
        return total[after] - total[:-1]

    return pa.table({
        "prefix": rows["prefix"], "parent_conv_id": pa.array(conv_ids[parents], pa.int64(), mask=parents < 0),
        "n_children": children, "n_leaves": subtree((own & column("is_leaf")).astype(np.int64)),
        "saved_tokens": subtree((column("n_convs") - own) * column("words"))})


def _end_digests(batches):
    """One digest for each prefix, whose rows follow each other."""
    prefix = digest = None
    for batch in batches:
        done = []
        for key, ends in zip(batch["prefix"].to_pylist(), batch["ends"].to_pylist()):
            if key == prefix:
                digest.update(b",")
            else:
                if digest:
                    done.append((prefix, digest.hexdigest()))
                prefix, digest = key, hashlib.sha256()
            digest.update(ends.encode())
        yield _digest_batch(done)
    if digest:
        yield _digest_batch([(prefix, digest.hexdigest())])


def _digest_batch(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["prefix", "ends_sha256"])
