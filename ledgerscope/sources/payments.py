"""From unified workbook rows to ledger rows and the private identity table.

Every step is a column expression over the unified rows, evaluated in the
scan's own task; only the identity table groups rows (by normalized name,
with map-side partial aggregation, so a payee holding a large share of the
rows costs one partial row per task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import case_year, month_number, month_of_folded
from ..functions.hashing import pseudonym
from ..functions.money import payment_amount
from ..functions.text import cell_text, name_and_header_keys
from ..tables import LEDGER_COLUMNS, broadcast_if_bounded
from .manifest import payment_files, select_data_files
from .workbooks import detect_headers, unify_layouts

AMOUNTS = ("gross", "net", "income_tax", "social_security")
TEXT_FIELDS = ("name", "tax_mask", "case_id", "district", "court_no", "court", "judicial_account")


def clean_amounts(unified: DataFrame) -> DataFrame:
    """The four amount cells of each unified row as ``decimal(18,2)``."""
    return unified.select("source_id", "sheet_idx", "row_idx",
                          *[payment_amount(F.col(a)).alias(a) for a in AMOUNTS])


def derive_case_year(unified: DataFrame) -> DataFrame:
    """Filing year read from the case-number cell's text (number cells give NULL)."""
    return unified.select("source_id", "sheet_idx", "row_idx",
                          case_year(F.col("case_id.text")).alias("case_year"))


def _selected(rows: DataFrame, source_files: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Rows of the selected payment files, the selected files, and the
    manifest's row count, which bounds every per-file table."""
    n_files = source_files.count()
    files = broadcast_if_bounded(select_data_files(source_files).select("source_id", "pay_year", "file_seq"),
                                 n_files)
    return rows.join(files.select("source_id"), "source_id", "left_semi"), files, n_files


def _period(year: Column, month: Column) -> Column:
    return F.when(month.isNotNull(), F.make_date(year, month, F.lit(1)))


def derive_periods(rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Pay month read from each unified row of a selected file, the file's
    year, and the first day of that month."""
    picked, files, n_files = _selected(rows, source_files)
    u = unify_layouts(picked, max_files=n_files).join(files, "source_id", "inner")
    month = month_number(F.col("pay_month.text"))
    return u.select("source_id", "sheet_idx", "row_idx", F.col("pay_year").cast("int"),
                    month.cast("int").alias("pay_month")) \
        .withColumn("period", _period(F.col("pay_year"), F.col("pay_month")))


def judged_rows(rows: DataFrame, source_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unified rows of the selected files with their parsed fields, name, tax
    mask, normalized name, place in load order and ``reason``: the first rule
    that keeps the row out of the ledger, or NULL when a load takes it.

    The rules ask for a name, a case number, a gross amount other than zero
    and a pay month. Negative amounts are fine. ``keep`` names further columns
    of ``rows`` to pass on.
    """
    picked, files, n_files = _selected(rows, source_files)
    u = unify_layouts(picked, max_files=n_files, keep=keep).join(files, "source_id", "inner")
    # Name key and month folding share one Arrow round trip per batch.
    keys = name_and_header_keys(cell_text(F.col("name")), F.col("pay_month.text"))
    out = u.withColumn("_k", keys).select(
        "source_id", "file_seq", "sheet_idx", "row_idx", *keep,
        *[cell_text(F.col(f)).alias(f) for f in TEXT_FIELDS],
        case_year(F.col("case_id.text")).alias("case_year"),
        *[payment_amount(F.col(a)).alias(a) for a in AMOUNTS],
        F.col("pay_year").cast("int").alias("pay_year"),
        month_of_folded(F.col("_k.header")).cast("int").alias("pay_month"),
        F.col("_k.name").alias("name_norm"),
    )
    reason = (F.when(F.col("name").isNull(), "no name").when(F.col("case_id").isNull(), "no case")
              .when(F.col("gross").isNull(), "no gross").when(F.col("gross") == 0, "zero gross")
              .when(F.col("pay_month").isNull(), "no month"))
    return out.withColumns({"period": _period(F.col("pay_year"), F.col("pay_month")), "reason": reason})


def accepted_rows(rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """The ``judged_rows`` that a load takes; identical rows all stay."""
    return judged_rows(rows, source_files).where(F.col("reason").isNull()).drop("reason")


def rejected_rows(rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Every sheet row of a payment file that a load leaves out, as read, with
    its ``reason``.

    Whole files are left out when their label names no year ('no year'), no
    header is found ('no header') or the header has no gross amount ('no gross
    column', rows below the header). Other rows have the reason that
    ``judged_rows`` gives, blank and total rows included.
    """
    place = ["source_id", "sheet_idx", "row_idx", "cells", "reason"]
    n_files = source_files.count()
    undated = payment_files(source_files).where(F.col("pay_year").isNull()).select("source_id")
    no_year = rows.join(broadcast_if_bounded(undated, n_files), "source_id", "left_semi").withColumn("reason", F.lit("no year"))

    picked, _, _ = _selected(rows, source_files)
    headers = detect_headers(picked).select("source_id", F.array_contains(F.array_compact("fields"), "gross").alias("has_gross"))
    headers = broadcast_if_bounded(headers, n_files)
    no_header = picked.join(headers, "source_id", "left_anti").withColumn("reason", F.lit("no header"))
    reason = F.when(F.col("has_gross"), F.col("reason")).otherwise("no gross column")
    below = (judged_rows(rows, source_files, ("cells",)).join(headers, "source_id")
             .withColumn("reason", reason).where(F.col("reason").isNotNull()))
    return no_year.select(place).unionByName(no_header.select(place)).unionByName(below.select(place))


def ledger_from_accepted(accepted: DataFrame, salt: str, imported_at: dt.datetime) -> DataFrame:
    """Pseudonymized ledger rows: name and tax mask are dropped."""
    return accepted.withColumn("payee_id", pseudonym(F.col("name_norm"), salt)) \
        .withColumn("imported_at", F.lit(imported_at).cast("timestamp")) \
        .select(*LEDGER_COLUMNS)


def build_ledger(rows: DataFrame, source_files: DataFrame, salt: str,
                 imported_at: dt.datetime) -> DataFrame:
    """Ledger rows of every selected payment file, stamped with the run instant."""
    return ledger_from_accepted(accepted_rows(rows, source_files), salt, imported_at)


def payees_from_accepted(accepted: DataFrame, salt: str) -> DataFrame:
    """One identity per normalized name: its pseudonym, the first spelling in
    load order and the sorted distinct tax masks seen with it."""
    order = F.struct("file_seq", "sheet_idx", "row_idx")
    return accepted.groupBy("name_norm").agg(
        F.min_by("name", order).alias("name"),
        F.array_sort(F.collect_set("tax_mask")).alias("tax_masks"),
    ).select("name_norm", pseudonym(F.col("name_norm"), salt).alias("payee_id"), "name", "tax_masks")


def build_payees(rows: DataFrame, source_files: DataFrame, salt: str) -> DataFrame:
    """The private identity dimension from the rows a load accepts."""
    return payees_from_accepted(accepted_rows(rows, source_files), salt)
