"""Streaming ingest of fetched workbook rows into the ledger.

Sheet rows land as Parquet files, in any split: a workbook may span several
files and micro-batches. Each row carries the version of its workbook, a number
that grows with every fetch, and how many rows that version has. Rows wait in a
staging table until their version is complete. Its payments then replace those
of the version before, and until then the old ones stay.

Staged rows are overwritten by workbook and batch, and the ledger changes through
a warehouse. So a replayed batch replaces what an earlier attempt wrote, and a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.loads import now_utc
from ..sources.payments import build_ledger
from ..warehouse import Change, Warehouse

WORKBOOK_ROWS_SCHEMA = ("source_id string, file_seq bigint, sheet_idx int, row_idx int, "
                        "cells array<struct<text:string,num:double>>, version bigint, n_rows bigint")
STAGED_SCHEMA = f"{WORKBOOK_ROWS_SCHEMA}, workbook string, ingest_batch bigint"


def with_row_counts(rows: DataFrame) -> DataFrame:
    """Sheet rows of whole workbooks with ``n_rows``, as the stream expects them."""
    return rows.join(rows.groupBy("source_id").agg(F.count("*").alias("n_rows")), "source_id")


def complete_versions(staged: DataFrame) -> DataFrame:
    """``workbook`` and ``version`` of the newest version whose rows have all
    arrived; workbooks without one are left out."""
    place = F.struct("sheet_idx", "row_idx")
    versions = staged.groupBy("workbook", "version").agg(F.count_distinct(place).alias("n_arrived"), F.max("n_rows").alias("n_rows"))
    return versions.where("n_arrived >= n_rows").groupBy("workbook").agg(F.max("version").alias("version"))


def batch_writer(source_files: DataFrame, ledger_path: str, salt: str):
    """The micro-batch function. Staged rows lie beside the ledger, in
    ``<ledger_path>_rows``; of a sheet row that lands again in the same version
    of its workbook the latest counts."""
    manifest = source_files.select("source_id", "source_kind", "label", "parent_id", "url",
                                   "last_modified", "fetched_at")
    staging = f"{ledger_path.rstrip('/')}_rows"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The prefix keeps numbers from being read back as such.
        landed = batch.withColumns({"workbook": F.concat(F.lit("w"), "source_id"), "ingest_batch": F.lit(int(batch_id))})
        landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("workbook", "ingest_batch").parquet(staging)
        # As literals, so that only these workbooks' folders are read. A trigger's files bound their number.
        names = [r["workbook"] for r in landed.select("workbook").distinct().collect()]
        staged = spark.read.schema(STAGED_SCHEMA).parquet(staging).where(
            F.col("workbook").isin(names) & (F.col("ingest_batch") <= int(batch_id)))
        arrived = staged.where(F.col("ingest_batch") == int(batch_id)).select("workbook", "version").distinct()
        finished = complete_versions(staged).join(arrived, ["workbook", "version"], "left_semi").collect()
        if not finished:
            return
        chosen = spark.createDataFrame(finished, "workbook string, version bigint")
        rows = (staged.join(F.broadcast(chosen), ["workbook", "version"], "left_semi")
                .groupBy("source_id", "sheet_idx", "row_idx")
                .agg(F.max_by(F.struct("file_seq", "cells"), "ingest_batch").alias("latest"))
                .select("source_id", "latest.file_seq", "sheet_idx", "row_idx", "latest.cells"))
        ledger = build_ledger(rows, manifest, salt, now_utc())
        replaced = [r["workbook"].removeprefix("w") for r in finished]
        Warehouse(spark, ledger_path).commit({"payments": Change(ledger, "source_id", replaced)})

    return write_batch


def start_workbook_ingest(spark: SparkSession, landing: str, source_files: DataFrame, ledger_path: str,
                          checkpoint: str, salt: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the ingest stream from ``landing`` into the ledger at ``ledger_path``.

    ``source_files`` is the manifest the batch load uses to pick payment
    files and their years. ``checkpoint`` must be a folder every executor
    and the driver can reach. With ``available_now`` the stream processes
    what has landed and stops; otherwise it keeps running, one micro-batch
    every ``interval``.
    """
    reader = spark.readStream.schema(WORKBOOK_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(landing)
    write_batch = batch_writer(source_files, ledger_path, salt)
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_streamed_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The payments of every workbook's newest complete version."""
    return Warehouse(spark, ledger_path).read("payments")
