"""Mixing sources to target weights.

Sources share a budget of words in proportion to their weights. No source is
repeated more than a given number of times; what its cap turns away goes to the
others. Each source then gives every document a whole number of repetitions and
some documents, chosen by a seeded hash, one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.rows import number_rows, store_numbered, text_of, words_of
from ledgerscope.session import materialize
from ledgerscope.tables import bounded_broadcast

# A source's documents are dealt into so many hash ranges; only one of them is
# ordered row by row to meet the target.
HASH_RANGES = 4096


def measured(numbered: DataFrame, seed: int) -> DataFrame:
    """``row_id``, ``doc_id``, ``source``, ``size`` in words and a seeded ``draw``."""
    return materialize(numbered.select(
        "row_id", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"),
        F.size(words_of(text_of("row.text"))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("draw")))


def cycled_weights(sources: DataFrame, cycle: list[float]) -> DataFrame:
    """Give the sources, in code point order with a missing one last, the
    weights of ``cycle`` in turn. The ordering handles one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)).cast("double"))


def fill_to_caps(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` in words (capped water-filling).

    ``sources`` has one row per source with ``source_size`` and ``weight``
    (above 0). The targets add up to ``share`` of all sizes, unless all caps
    (``max_epochs`` times the size) together are less. Taken in the order of
    cap over weight, a source is capped as long as its part of what is still
    to be given out reaches its cap; those after it share the rest by weight.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    whole = Window.partitionBy()
    order = whole.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sources = sources.withColumn("cap", cap)
    sources = sources.withColumn("left", left).withColumn("weights_left", F.sum("weight").over(onwards))
    sources = sources.withColumn("capped", F.col("cap") * F.col("weights_left") <= F.col("weight") * F.col("left"))
    # What the first source that isn't capped finds left is shared by it and all after it.
    level = F.max(F.when(~F.col("capped"), F.col("left") / F.col("weights_left"))).over(whole)
    return sources.withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * level)).drop(
        "cap", "left", "weights_left", "capped")


def repetitions(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document.

    Every document of a source is taken as often as the target holds the whole
    source. The rest of the target is met by the documents with the lowest
    draws: whole hash ranges first, then single documents of the next range,
    up to the one that comes nearest. A source's words therefore miss its
    target by at most half a document. No group larger than a hash range of a
    source is ordered, and equal inputs give equal mixes.
    """
    span = F.floor(F.shiftrightunsigned("draw", 1) / F.lit(float(1 << 63)) * HASH_RANGES)
    dealt = rows.withColumn("span", F.least(span, F.lit(HASH_RANGES - 1)))
    sums = dealt.groupBy("source", "span").agg(F.sum("size").alias("size"))
    sums = sums.withColumn("before", F.sum("size").over(Window.partitionBy("source").orderBy("span")) - F.col("size"))
    plan = sources.select(F.col("source").alias("of"), "source_size", "target").withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    started = sums.join(plan, _same("source", "of")).where("before < rest").groupBy("of", "source_size", "target", "whole", "rest").agg(
        F.max_by("span", "span").alias("last_span"), F.max("before").alias("before"))
    plan = materialize(plan.join(started.select(F.col("of").alias("started"), "last_span", "before"),
                                 _same("of", "started"), "left").drop("started"))
    dealt = dealt.join(bounded_broadcast(plan), _same("source", "of"))
    running = F.sum("size").over(Window.partitionBy("source", "span").orderBy("draw", "row_id"))
    nearest = F.col("before") + running - F.col("size") / 2 <= F.col("rest")
    extra = (F.col("span") < F.col("last_span")) | ((F.col("span") == F.col("last_span")) & nearest)
    return dealt.withColumn("copies", (F.col("whole") + F.when(extra, 1).otherwise(0)).cast("int"))


def mix(docs: DataFrame, cycle: list[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """What the mix takes of each document.

    Returns ``row_id``, ``doc_id``, ``size``, ``source_size``, ``target`` (of
    the document's source), ``copies`` and ``taken`` (words, repetitions
    counted). A missing source is a source of its own, a missing text has no
    words, and a document without words is taken with its source's others.
    """
    return _mix(number_rows(docs), cycle, share, max_epochs, seed)


def _mix(numbered: DataFrame, cycle: list[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    rows = measured(numbered, seed)
    sources = materialize(fill_to_caps(cycled_weights(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), cycle), share, max_epochs))
    return repetitions(rows, sources).select(
        "row_id", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, cycle: list[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    numbered = store_numbered(docs)
    taken = _mix(numbered, cycle, share, max_epochs, seed).where("copies > 0").select("row_id", "copies")
    return (numbered.join(taken, "row_id")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))
