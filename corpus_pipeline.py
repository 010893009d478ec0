"""From raw documents to training tokens, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. Stages are written to storage in
between, so a lost executor or a stopped run repeats one stage at most.

All stages take a missing text as an empty one, leave further columns as they are
and turn an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.llm import bpe, exact_dedup, jobs, mixing, quality_rules, simhash
from ledgerscope.session import job_folder
from ledgerscope.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the base limits or the learned quality rules reject.

    A text is judged by itself, so equal rows stay or go together. Documents
    without text have too few words to stay.
    """
    return quality_rules.quality_filter(docs, read_table(spark, sf_dir, "labels"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest
    id, and one row of those that share it."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest
    id, and one row of those that share it."""
    return simhash.drop_near_copies(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights.

    Documents without a source form a source of their own. What is taken hangs
    on a document's id and text, so that a rerun takes the same.
    """
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MAX_EPOCHS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ids of every document, as often as the mix takes it.

    An empty text has no ids.
    """
    return bpe.encode(docs, jobs.tokenizer_file()).select("doc_id", "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_equal_texts),
    ("near-duplicate dedup", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored in the shared checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_folder(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
