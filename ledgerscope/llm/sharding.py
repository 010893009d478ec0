"""Even shards by consistent hashing with bounded loads.

Documents and shards have places on a ring, a shard many of them. A document
belongs to the next shard clockwise. A shard takes no more than its capacity:
what overflows continues clockwise to the next shard with room. So shards are
balanced whatever the hash does, and when a shard is added, most documents stay.

Documents move through the ring in cells of equal width. Their numbers are all
that the driver needs to fill the shards, and every document finds its place
from its rank within its cell. This runs on Spark's own functions throughout.
"""

from __future__ import annotations

import bisect
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.rows import store, text_of

CELLS = 1 << 14
PLACES = 1 << 10
STEP = 1 << 16


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """The shard of every document and its place there.

    A shard holds up to ``1 + slack`` times an equal share of the documents.
    Without slack their numbers differ by one at most; with slack, fewer
    documents move when ``shards`` changes. Returns ``doc_id``, ``size`` (bytes
    of the text in UTF-8, plus one), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (from 0 without gaps in each shard), one row for each row of
    ``docs``.

    A document's place on the ring depends on its id and text alone. Missing
    texts count as empty, and missing ids as an id of their own. Equal rows
    share a place and are counted, not gathered, so they can be any share of
    the table. Without documents the result is empty.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be at least 1 and slack at least 0")
    text = text_of("text")
    digests = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    distinct = store(
        digests.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
        .withColumn("place", F.xxhash64("doc_id", "size", "text_crc32"))
        .withColumn("cell", F.shiftrightunsigned("place", 64 - CELLS.bit_length() + 1).cast("int")), "ring_places")
    counts = {r["cell"]: r["n"] for r in distinct.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    pieces = _pieces_table(docs.sparkSession, fill_shards(counts, shards, slack))

    earlier = Window.partitionBy("cell").orderBy("place", "doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.withColumn("first_rank", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    # Equal rows have ranks in a row, and a piece may end between them.
    first = F.greatest("first_rank", "piece_start")
    end = F.least(F.col("first_rank") + F.col("copies"), F.col("piece_start") + F.col("piece_rows"))
    to_slot = F.col("piece_slot") - F.col("piece_start")
    met = ranked.join(F.broadcast(pieces), "cell").where(first < end).select(
        "doc_id", "size", "text_crc32", "shard", (first + to_slot).alias("first"), (end + to_slot - 1).alias("last"))
    # In steps, so that any number of equal rows passes through.
    step = F.explode(F.sequence("first", "last", F.lit(STEP))).alias("step")
    return met.select("*", step).select(
        "doc_id", "size", "text_crc32", "shard",
        F.explode(F.sequence("step", F.least(F.col("step") + STEP - 1, "last"))).alias("slot"))


def fill_shards(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Deal out the ring's cells, given their numbers of documents.

    Returns pieces ``(cell, start, rows, shard, slot)``: so many of the cell's
    documents, from rank ``start`` on, go to the shard's slots from ``slot`` on.
    Cells arrive in a fixed mixed order, so that no stretch of the ring is
    always the one to overflow.
    """
    total = sum(counts.values())
    share, rest = divmod(total, shards)
    room = [max(int((1 + slack) * total / shards), share + (shard < rest)) if slack else share + (shard < rest) for shard in range(shards)]
    ring = sorted((_mixed(f"{shard}/{place}") % CELLS, shard) for shard in range(shards) for place in range(PLACES))
    used, pieces = [0] * shards, []
    for cell in sorted(counts, key=lambda cell: (_mixed(str(cell)), cell)):
        start, at = 0, bisect.bisect_left(ring, (cell, -1))
        while start < counts[cell]:
            shard = ring[at % len(ring)][1]
            if rows := min(counts[cell] - start, room[shard] - used[shard]):
                pieces.append((cell, start, rows, shard, used[shard]))
                used[shard] += rows
                start += rows
            at += 1
    return pieces


def _mixed(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def _pieces_table(spark: SparkSession, pieces: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """The pieces as a table: one for each cell and one more each time a shard fills up."""
    rows = F.from_json(F.lit(json.dumps(pieces)), "array<array<bigint>>")
    names = ("cell", "piece_start", "piece_rows", "shard", "piece_slot")
    return spark.range(1).select(F.explode(rows).alias("piece")).select(
        *(F.col("piece")[i].cast("int" if name in ("cell", "shard") else "long").alias(name) for i, name in enumerate(names)))
