"""The text operators over a folder of tables.

Each job takes ``(spark, folder)``, reads ``<table>.parquet`` whole and returns
a lazy DataFrame with one row per document. Texts are told by their digests, so
that results stay small beside their input.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import (
    bpe,
    conversations,
    credentials,
    exact_dedup,
    line_quality,
    mixing,
    pseudonyms,
    quality_rules,
    sharding,
    simhash,
    toxicity,
    vector_codes,
)
from ledgerscope.tables import read_table

SHINGLE_WORDS, MAX_BITS = 3, 2
SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS = [3.0, 1.0, 2.0], 1.5, 2.0
SHARDS = 16
# The pseudonym key comes from the session setting of this name.
KEY_SETTING = "ledgerscope.pseudonym.key"


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chat_digests(log: DataFrame) -> DataFrame:
    """Fold and render an event log, then read every conversation back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text
    and line break of each turn), ``loss_chars`` and ``loss_sha256`` (all text
    under the loss mask) and ``formatted_chars``. Turns pass in order, one by
    one, so that a conversation takes no more memory than its longest turn.
    """
    rendered = conversations.render(conversations.fold_events(log))
    turns = (rendered.select("conv_id", "seq", "role", "text", "message_id", "formatted", "loss_start", "loss_end")
             .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text", "message_id")
             .select("conv_id", "formatted", "loss_start", "loss_end"))
    return turns.mapInPandas(_digest_turns, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                            "loss_sha256 string, formatted_chars long")


def _digest_turns(frames):
    current, done = None, []

    def closed():
        conv_id, n, turns, loss_chars, loss, chars = current
        return conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    for frame in frames:
        starts = frame["loss_start"].astype("Int64")
        ends = frame["loss_end"].astype("Int64")
        for conv_id, formatted, start, end in zip(frame["conv_id"].astype("Int64"), frame["formatted"], starts, ends):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if current is None or current[0] != conv_id:
                if current:
                    done.append(closed())
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = conversations.read_turn(formatted)
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            if not pd.isna(start):
                masked = conversations.unescape(formatted[start:end])
                current[3] += len(masked)
                current[4].update(masked.encode())
            current[5] += len(formatted)
        yield _digest_frame(done)
        done = []
    if current:
        yield _digest_frame([closed()])


def _digest_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return frame.astype({"conv_id": "Int64"})


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Returns ``doc_id``, ``held_out`` (never learned from), ``score`` and
    ``predicted``.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return _judged(toxicity.score_toxicity(docs, model), held_out)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels.

    Returns the columns of ``score_toxic_documents``.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = line_quality.fit_line_quality(docs, labels.where(~held_out))
    return _judged(line_quality.score_line_quality(docs, field), held_out)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    commas) and ``decoded_sha256``.
    """
    encoded = bpe.encode(read_table(spark, folder, "documents"), tokenizer_file())
    return bpe.decode(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced.

    The key is read from the session setting ``ledgerscope.pseudonym.key``.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {KEY_SETTING} to a secret key")
    return pseudonyms.pseudonymize_texts(read_table(spark, folder, "documents"), key)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document.

    Returns ``doc_id``, the numbers ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (digest of the spans of these three kinds) and ``spans``
    (all spans as ``kind:start:end``, joined by commas).
    """
    found = credentials.secrets(read_table(spark, folder, "documents"))
    base = ("assign", "access", "hex")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))


def _of_kind(kind: str) -> Column:
    return F.filter("found", lambda span: span["kind"] == kind)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``.
    """
    groups = simhash.near_groups(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document; see ``exact_groups``."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    """
    return mixing.mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", "taken")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the learned rules keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``rejected_by`` (the rule that applies).
    """
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, folder, "labels"))
    failed = quality_rules.base_failed()
    return quality_rules.with_counts(docs).select(
        "row.doc_id", *(f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & rules.rejected_by().isNull()).alias("kept"), rules.rejected_by().alias("rejected_by"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding; see ``vector_codes.compress``."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in shards of equal numbers of rows.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (what the shards
    have in common, here their number of rows), ``shard``, ``slot`` and
    ``grown_shard``, which is NULL, as equal numbers leave no document's shard
    to its id alone.
    """
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
