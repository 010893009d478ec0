"""Official per-period totals: period labels, sheet extraction and the latest
snapshot per period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import clean_label, period_bounds
from ..functions.money import official_amount, official_count
from ..tables import OFFICIAL_COLUMNS, broadcast_if_bounded


def latest_snapshot(df: DataFrame) -> DataFrame:
    """One row per (period_start, period_end): the greatest ``source_modified``
    as text (NULL as ''); ties to the smallest source_id, then earliest
    imported_at, then smallest gross, n_requests, n_reviews, period_label."""
    order = [F.coalesce(F.col("source_modified"), F.lit("")).desc(), F.col("source_id"),
             F.col("imported_at"), F.col("gross"), F.col("n_requests"), F.col("n_reviews"),
             F.col("period_label")]
    w = Window.partitionBy("period_start", "period_end").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select(*OFFICIAL_COLUMNS)


def totals_rows(rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Sheet rows of the files whose kind is 'totals', with the file's
    catalog modification time."""
    files = broadcast_if_bounded(source_files.where(F.col("source_kind") == "totals")
                                 .select("source_id", F.col("last_modified").alias("source_modified")),
                                 source_files.count())
    return rows.join(files, "source_id", "inner")


def _period_columns(text: Column) -> list[Column]:
    start, end = period_bounds(text)
    return [start.alias("period_start"), end.alias("period_end"),
            F.date_format(end, "yyyy-MM").alias("ref_month"), clean_label(text).alias("period_label")]


def parse_period_labels(rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Start and end dates, reference month (the end's) and clean label of
    the first cell of every totals-file row; rows without a valid period
    are dropped."""
    t = totals_rows(rows, source_files)
    out = t.select("source_id", "sheet_idx", "row_idx", *_period_columns(F.get(F.col("cells"), 0)["text"]))
    return out.where(F.col("period_start").isNotNull() & F.col("period_end").isNotNull())


def build_official_totals(rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per-period requests, reviews and gross from every sheet of the totals
    files. A row needs at least four cells, a period in the first and
    parseable numbers in the next three; zero values stay."""
    t = totals_rows(rows, source_files).where(F.size("cells") >= 4)
    c = F.col("cells")
    out = t.select(
        "source_id", F.col("file_seq").cast("long"), F.col("sheet_idx").cast("int"),
        F.col("row_idx").cast("int"),
        *_period_columns(F.get(c, 0)["text"]),
        official_count(F.get(c, 1)).alias("n_requests"),
        official_count(F.get(c, 2)).alias("n_reviews"),
        official_amount(F.get(c, 3)).alias("gross"),
        "source_modified",
    )
    return out.dropna(subset=["period_start", "period_end", "n_requests", "n_reviews", "gross"])


def official_totals_table(parsed: DataFrame, imported_at: dt.datetime) -> DataFrame:
    """Parsed totals rows shaped as stored official rows, stamped with the run instant."""
    return parsed.withColumn("imported_at", F.lit(imported_at).cast("timestamp")).select(*OFFICIAL_COLUMNS)


def official_overlaps(official_latest: DataFrame) -> DataFrame:
    """Kept official periods whose dates overlap an earlier-starting kept
    period (periods that differ in either date are both kept, so their
    overlap is counted twice by the yearly reconciliation).

    ``overlap_days`` counts the days shared with the union of the earlier
    periods. The official table has one row per period, so the running
    window over it stays small.
    """
    earlier = Window.orderBy("period_start", "period_end", "source_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("period_end").over(earlier)
    shared = F.datediff(F.least(F.col("_prev_end"), F.col("period_end")), F.col("period_start")) + 1
    return official_latest.withColumn("_prev_end", prev_end) \
        .where(F.col("period_start") <= F.col("_prev_end")) \
        .select("period_start", "period_end", "ref_month", "gross", "source_id",
                shared.cast("int").alias("overlap_days")) \
        .orderBy("period_start", "period_end")


# Reference SQL of the latest row per period.
LATEST_SNAPSHOT_SQL = """
SELECT period_start, period_end, ref_month, period_label, n_requests, n_reviews, gross, source_id,
       source_modified, imported_at
FROM (SELECT *, row_number() OVER (PARTITION BY period_start, period_end
          ORDER BY coalesce(source_modified, '') DESC, source_id, imported_at, gross, n_requests,
                   n_reviews, period_label) AS rn
      FROM official_snapshots)
WHERE rn = 1
"""

# Reference SQL of the overlapping kept periods.
OFFICIAL_OVERLAPS_SQL = """
WITH latest AS (""" + LATEST_SNAPSHOT_SQL + """),
w AS (SELECT *, max(period_end) OVER (ORDER BY period_start, period_end, source_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM latest)
SELECT period_start, period_end, ref_month, gross, source_id,
       CAST(date_diff('day', period_start, least(prev_end, period_end)) + 1 AS INTEGER) AS overlap_days
FROM w WHERE period_start <= prev_end ORDER BY period_start, period_end
"""
