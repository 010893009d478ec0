"""Payments in the downloaded files themselves, version by version.

A yearly file is downloaded again and again. Each download is read as a file of
its own, with the same rules as a load, so that versions of one file never mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import pseudonym
from ..session import materialize
from ..tables import LEDGER_COLUMNS, broadcast_if_bounded
from .manifest import select_data_files
from .payments import accepted_rows
from .xlsx import is_workbook, parse_workbooks

PAYMENT = ["payee_id", "case_id", "pay_month", "gross"]


def payment_downloads(fetched: DataFrame, source_files: DataFrame) -> DataFrame:
    """The downloads that are workbooks of selected payment files."""
    files = broadcast_if_bounded(select_data_files(source_files).select("source_id"), source_files.count())
    return fetched.where(is_workbook(F.col("content"))).join(files, "source_id", "left_semi")


def latest_downloads(downloads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """For each source the newest download not after ``as_of`` (UTC)."""
    until = downloads.where(F.col("fetched_at") <= F.lit(as_of.replace(tzinfo=dt.timezone.utc)))
    newest = until.groupBy("source_id").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest"))
    return downloads.join(newest.select(F.col("newest.fetch_id").alias("fetch_id")), "fetch_id", "left_semi")


def accepted_downloads(downloads: DataFrame, source_files: DataFrame) -> DataFrame:
    """The rows a load takes from every download, with ``fetch_id`` and ``fetched_at``.

    The columns are those of ``accepted_rows``. The load's rules tell files by
    ``source_id``, so each download passes through them under its own number.
    """
    fetches = downloads.select("fetch_id", "source_id", "fetched_at").withColumn("download", F.col("fetch_id").cast("string"))
    manifest = fetches.select("download", "source_id").join(source_files, "source_id").drop("source_id").withColumnRenamed("download", "source_id")
    rows = parse_workbooks(downloads.select(F.col("fetch_id").cast("string").alias("source_id"), "content"))
    fetches = broadcast_if_bounded(fetches, fetches.count())
    return accepted_rows(rows, manifest).withColumnRenamed("source_id", "download").join(fetches, "download").drop("download")


def ledger_as_of(fetched: DataFrame, source_files: DataFrame, as_of: dt.datetime, salt: str) -> DataFrame:
    """The ledger of every year as the files stood at ``as_of`` (UTC).

    Each source counts with its newest download until then, or not at all;
    ``imported_at`` is when that download was made.
    """
    chosen = latest_downloads(payment_downloads(fetched, source_files), as_of)
    return (accepted_downloads(chosen, source_files).withColumn("payee_id", pseudonym(F.col("name_norm"), salt))
            .withColumnRenamed("fetched_at", "imported_at").select(*LEDGER_COLUMNS))


def restated_payments(fetched: DataFrame, source_files: DataFrame, salt: str) -> DataFrame:
    """Payments that a later download of a file added, withdrew or changed in
    months that the download before it had already covered.

    Payments are the same when payee, case, month and amount agree; a changed
    amount gives two rows. ``n_before`` and ``n_after`` count them in the
    previous workbook and in the one of ``fetch_id``. How a file was saved, its
    order of rows and the spelling of names make no difference.
    """
    downloads = payment_downloads(fetched, source_files)
    # Kept, as it is read from both sides of the comparison.
    counts = materialize(accepted_downloads(downloads, source_files).withColumn("payee_id", pseudonym(F.col("name_norm"), salt))
                         .groupBy("fetch_id", "pay_year", *PAYMENT).agg(F.count("*").alias("n")))
    order = Window.partitionBy("source_id").orderBy("fetched_at", "fetch_id")
    # One row for each download, as many as the files fetched.
    neighbours = downloads.select("source_id", "fetch_id", "fetched_at").select(
        "source_id", "fetch_id", F.lead("fetch_id").over(order).alias("next_id"), F.lag("fetch_id").over(order).alias("previous_id"))
    neighbours = broadcast_if_bounded(neighbours, neighbours.count())
    both = counts.join(neighbours, "fetch_id")
    after = both.where("previous_id IS NOT NULL").select(
        "source_id", "fetch_id", "pay_year", *PAYMENT, F.lit(0).cast("long").alias("n_before"), F.col("n").alias("n_after"))
    before = both.where("next_id IS NOT NULL").select(
        "source_id", F.col("next_id").alias("fetch_id"), "pay_year", *PAYMENT, F.col("n").alias("n_before"), F.lit(0).cast("long").alias("n_after"))
    covered = before.groupBy("fetch_id").agg(F.max("pay_month").alias("last_month"))
    return (after.unionByName(before).groupBy("source_id", "fetch_id", "pay_year", *PAYMENT)
            .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")).where("n_before <> n_after")
            .join(F.broadcast(covered), "fetch_id").where("pay_month <= last_month")
            .select("source_id", "fetch_id", "payee_id", "case_id", "pay_year", "pay_month", "gross", "n_before", "n_after"))
