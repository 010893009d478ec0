"""Groups of equal texts, found by progressive refinement.

Documents are grouped by text length, then by a hash of the text's start, and
only those that still share a group have their whole text hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import join_groups, store, store_numbered, text_of, without_rows
from ledgerscope.session import materialize

PREFIX_CHARS = 64
BITMAP_WORDS = 1 << 20


def copies(numbered: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row for each document whose text occurs more than once.

    ``numbered`` comes from ``store_numbered``, as it is read several times.
    Returns its ``row_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size`` and ``kept``, true for one row of
    each group: the last in scan order among those with the largest id.
    Missing texts equal empty ones; a missing ``doc_id`` ranks below all
    others.

    Each step marks the groups with at least two texts in a bitmap of fixed size,
    which is sent to where the texts are. Two groups may share a bit. That lets a
    text through that has no copy, and costs one more hash of it.
    """
    texts = numbered.select("row_id", F.col("row.doc_id").alias("doc_id"), text_of("row.text").alias("text"))
    # The length is read from storage at first, then the text's start, and the whole text last.
    same_length = _in_shared_groups(texts, F.xxhash64(F.octet_length("text")))
    same_start = _in_shared_groups(same_length, F.xxhash64(F.octet_length("text"), F.substring("text", 1, prefix_chars)))
    hashed = store(same_start.select("row_id", "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "text_digests")
    groups = (hashed.groupBy("digest")
              .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row_id")).alias("last"))
              .where("group_size > 1").withColumn("n_rows", F.col("group_size")))
    return join_groups(hashed, groups, "digest").select(
        "row_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("last.row_id")).alias("kept"))


def exact_groups(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per document, single ones included.

    Returns ``doc_id``, ``keep_id`` (the ``doc_id`` of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the text in
    UTF-8).
    """
    numbered = store_numbered(docs.select("doc_id", "text"))
    digests = numbered.select(
        "row_id", F.col("row.doc_id").alias("doc_id"), F.sha2(text_of("row.text"), 256).alias("text_sha256"))
    return digests.join(copies(numbered, prefix_chars), "row_id", "left").select(
        "doc_id", F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    numbered = store_numbered(docs)
    return without_rows(numbered, copies(numbered, prefix_chars).where("not kept"))


def _in_shared_groups(texts: DataFrame, group: Column) -> DataFrame:
    """The rows of ``texts`` whose group, a hash, has at least two rows.

    The bitmap has ``BITMAP_WORDS`` words of 64 bits.
    """
    word = lambda key: F.pmod(F.shiftright(key, 6), F.lit(BITMAP_WORDS)).cast("int")
    bit = lambda key: F.pmod(key, F.lit(64)).cast("int")
    shared = texts.select(group.alias("group")).groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("group")))).alias("bits")
    bitmap = F.broadcast(materialize(shared.groupBy(word(F.col("group")).alias("word")).agg(bits)))
    found = texts.withColumn("group", group).withColumn("word", word(F.col("group"))).join(bitmap, "word")
    return found.where(F.getbit("bits", bit(F.col("group"))) == 1).select(*texts.columns)
