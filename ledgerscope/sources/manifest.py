"""The file manifest: which fetched files a load reads, in what order, and
which years an incremental load must reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A file label names its year as a whole word 20YY.
LABEL_YEAR = r"\b(20\d{2})\b"


def payment_files(source_files: DataFrame) -> DataFrame:
    """The manifest's cumulative payment files with ``pay_year``, the first
    whole-word 20YY of the label, or NULL when it names none.

    A label must contain 'Acumulado' (case matters) and not start with
    'decreto' in any case.
    """
    year = F.regexp_extract(F.col("label"), LABEL_YEAR, 1)
    return source_files.where(
        (F.col("source_kind") == "payments")
        & F.col("label").contains("Acumulado")
        & ~F.lower(F.col("label")).startswith("decreto")
    ).withColumn("pay_year", F.when(year != "", year).try_cast("int"))


def select_data_files(source_files: DataFrame) -> DataFrame:
    """Yearly cumulative payment files with their year and load order.

    These are the ``payment_files`` whose label names a year. ``file_seq``
    numbers them from 1 by year, then source_id.

    The manifest has one row per fetched file, so the numbering window runs
    over a table whose size is the number of files, not of payments.
    """
    picked = payment_files(source_files).where(F.col("pay_year").isNotNull())
    order = Window.orderBy(F.col("pay_year"), F.col("source_id").cast("string"))
    return picked.select(
        "source_id", "label", "parent_id", "url", "pay_year",
        F.row_number().over(order).cast("long").alias("file_seq"),
    )


def refresh_years(source_files: DataFrame, payments: DataFrame, current_year: int,
                  force: bool = False) -> DataFrame:
    """Selected payment files an incremental load must reload, with the reason.

    'current' for files of ``current_year``; else 'forced' when ``force``;
    else 'missing' when the ledger holds no row of the file's year. The
    reason depends on the year only, so all files of a listed year are listed.
    """
    files = select_data_files(source_files)
    held = payments.select(F.col("pay_year").cast("int").alias("pay_year")).distinct() \
        .withColumn("_held", F.lit(True))
    reason = (F.when(F.col("pay_year") == F.lit(current_year), F.lit("current"))
              .when(F.lit(bool(force)), F.lit("forced"))
              .when(F.col("_held").isNull(), F.lit("missing")))
    return files.join(held, "pay_year", "left").select(
        "source_id", "pay_year", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL of the file selection and of the reload plan (current year
# 2026, not forced).

SELECT_DATA_FILES_SQL = r"""
WITH picked AS (
  SELECT source_id, label, parent_id, url,
         CAST(regexp_extract(label, '\b(20\d{2})\b', 1) AS INTEGER) AS pay_year
  FROM source_files
  WHERE source_kind = 'payments' AND contains(label, 'Acumulado')
    AND NOT starts_with(lower(label), 'decreto') AND regexp_matches(label, '\b20\d{2}\b'))
SELECT source_id, label, parent_id, url, pay_year,
       CAST(row_number() OVER (ORDER BY pay_year, source_id) AS BIGINT) AS file_seq
FROM picked
"""

REFRESH_YEARS_SQL = "WITH files AS (" + SELECT_DATA_FILES_SQL + """),
held AS (SELECT DISTINCT pay_year FROM payments)
SELECT source_id, pay_year,
       CASE WHEN pay_year = 2026 THEN 'current'
            WHEN pay_year NOT IN (SELECT pay_year FROM held) THEN 'missing' END AS reason
FROM files
WHERE pay_year = 2026 OR pay_year NOT IN (SELECT pay_year FROM held)
"""


def file_versions(fetched: DataFrame) -> DataFrame:
    """The checksum of every download and how it compares with the previous
    download of the same source: ``first``, ``same`` or ``changed``.

    Files are hashed where they are read; only checksums are shuffled.
    """
    hashed = fetched.select("fetch_id", "source_id", "fetched_at", F.sha2("content", 256).alias("file_sha256"))
    before = F.lag("file_sha256").over(Window.partitionBy("source_id").orderBy("fetched_at", "fetch_id"))
    return hashed.withColumn("status", F.when(before.isNull(), "first").when(before == F.col("file_sha256"), "same")
                             .otherwise("changed"))


# Reference SQL of the downloads and their changes.
FILE_VERSIONS_SQL = """
SELECT fetch_id, source_id, fetched_at, file_sha256,
       CASE WHEN before IS NULL THEN 'first' WHEN before = file_sha256 THEN 'same' ELSE 'changed' END AS status
FROM (SELECT *, lag(file_sha256) OVER (PARTITION BY source_id ORDER BY fetched_at, fetch_id) AS before
      FROM (SELECT fetch_id, source_id, fetched_at, sha256(content) AS file_sha256 FROM fetched_files))
"""
