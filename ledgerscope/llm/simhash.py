"""Near-duplicate groups by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; texts that share
most shingles get fingerprints with few differing bits. Fingerprints within a
bit distance are linked through an inverted index over their bytes, and linked
fingerprints form groups.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import number_rows, store_numbered, text_of, without_rows
from ledgerscope.operators.components import connected_components
from ledgerscope.session import materialize

SEED = 42
BYTES = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    ASCII letters are lower-cased and words split at ASCII white space. Each
    shingle, repeats included, is hashed with XXH64; a bit is set if it is set
    in over half of the hashes. Fewer words than a shingle holds form one
    shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)]
    if len(words) > shingle_words:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    # A very long text is counted in pieces, as each hash takes 64 bytes here.
    counts = sum(np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
                 for part in np.split(hashes, range(1 << 20, len(hashes), 1 << 20)))
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``row_id``, ``doc_id`` and ``fingerprint`` of every document."""
    return _fingerprints(number_rows(docs), shingle_words)


def _fingerprints(numbered: DataFrame, shingle_words: int) -> DataFrame:
    def batches(frames):
        for batch in frames:
            prints = (fingerprint(text.as_py(), shingle_words) for text in batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], batch["doc_id"], pa.array(prints, pa.int64())], ["row_id", "doc_id", "fingerprint"])

    texts = numbered.select("row_id", "row.doc_id", text_of("row.text").alias("text"))
    return texts.mapInArrow(batches, f"row_id long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of fingerprints that differ in at most ``max_bits`` bits.

    At most ``max_bits`` of the eight bytes can differ, so a linked pair shares
    at least ``8 - max_bits`` bytes in their positions. Index entries hold that
    guaranteed minimum at once, one for each choice of positions: lists for a
    single byte value would pair each document with a 256th of all others.
    With up to three differing bytes left open, a list holds few fingerprints
    besides true partners, however many copies share one fingerprint. The
    shared bytes of each pair are then tallied and its bit distance verified.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(BYTES), BYTES - max_bits)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))
    entries = distinct.select("fingerprint", F.posexplode(masks).alias("positions", "mask")).select(
        "positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint")
    left, right = entries.withColumnRenamed("fingerprint", "a"), entries.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    return (left.join(right, ["positions", "shared"])
            .where((F.col("a") < F.col("b")) & (_equal_bytes(differing) >= BYTES - max_bits)
                   & (F.bit_count(differing) <= max_bits))
            .select("a", "b"))


def near_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per document with the group it belongs to.

    Returns ``row_id``, ``doc_id``, ``fingerprint`` (long), ``component_id``
    (the smallest ``doc_id`` that can be reached over links) and ``kept``, true
    for one row of each group: the first in scan order among those with the
    smallest id. Equal fingerprints are linked, those of empty and missing
    texts included; a missing ``doc_id`` ranks above all others. Documents
    meet only through distinct fingerprints, so a large group of copies costs
    one index entry.
    """
    return _near_groups(number_rows(docs), shingle_words, max_bits)


def _near_groups(numbered: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    prints = materialize(_fingerprints(numbered, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
    distinct = materialize(prints.groupBy("fingerprint").agg(first.alias("first")))
    groups = connected_components(links(distinct.select("fingerprint"), max_bits))
    named = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    named = named.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")
    return prints.join(named, "fingerprint").select(
        "row_id", "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("row_id") == F.col("first.row_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns unchanged."""
    numbered = store_numbered(docs)
    return without_rows(numbered, _near_groups(numbered, shingle_words, max_bits).where("not kept"))


def _equal_bytes(differing: Column) -> Column:
    """In how many byte positions a XOR of two fingerprints is zero."""
    same = [F.when(differing.bitwiseAND(F.lit((0xFF << 8 * i) - ((1 << 64) if i == BYTES - 1 else 0))) == 0, 1)
            .otherwise(0) for i in range(BYTES)]
    return reduce(Column.__add__, same)
