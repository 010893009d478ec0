"""Ledger summaries: extent, headline figures, series, drill-downs, comparisons
and reconciliation with official totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import TOTAL
from .scope import scope_payments, ticket


def ledger_extent(p: DataFrame) -> DataFrame:
    """Distinct pay years with the overall first/last year and latest load time."""
    years = p.groupBy("pay_year").agg(F.max("imported_at").alias("_last"))
    everything = Window.partitionBy()
    return years.select(
        F.col("pay_year").cast("int").alias("pay_year"),
        F.min("pay_year").over(everything).cast("int").alias("first_year"),
        F.max("pay_year").over(everything).cast("int").alias("last_year"),
        F.max("_last").over(everything).alias("last_import"),
    )


def overview_kpis(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """One row: payments, total paid, distinct payees, cases, districts, ticket."""
    s = scope_payments(p, year, payee)
    return s.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast(TOTAL).alias("total"),
        F.countDistinct("payee_id").alias("n_payees"),
        F.countDistinct("case_id").alias("n_cases"),
        F.countDistinct("district").alias("n_districts"),
    ).withColumn("ticket", ticket())


def monthly_series(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """Total and count per active month; months without payments are absent."""
    s = scope_payments(p, year, payee)
    return s.groupBy("period").agg(F.sum("gross").cast(TOTAL).alias("total"),
                                   F.count(F.lit(1)).alias("n")).orderBy("period")


def year_month_matrix(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """Total paid per (pay_year, pay_month) present, in long form."""
    s = scope_payments(p, year, payee)
    return s.groupBy("pay_year", "pay_month").agg(F.sum("gross").cast(TOTAL).alias("total")) \
        .orderBy("pay_year", "pay_month")


def district_summary(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """Payments, total and distinct payees per non-NULL district, by total."""
    s = scope_payments(p, year, payee).where(F.col("district").isNotNull())
    return s.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast(TOTAL).alias("total"),
        F.countDistinct("payee_id").alias("n_payees"),
    ).orderBy(F.col("total").desc(), F.col("district"))


def busiest_payee(p: DataFrame) -> DataFrame:
    """One-row frame: the payee with the most payments, ties to the smallest id."""
    return p.groupBy("payee_id").agg(F.count(F.lit(1)).alias("_n")) \
        .orderBy(F.col("_n").desc(), F.col("payee_id")).limit(1).select("payee_id")


def _restrict(p: DataFrame, ids: DataFrame | str) -> DataFrame:
    if isinstance(ids, str):
        return p.where(F.col("payee_id") == F.lit(ids))
    return p.join(ids.select("payee_id").distinct(), "payee_id", "left_semi")


def payee_statement(p: DataFrame, payee: DataFrame | str) -> DataFrame:
    """Every payment of one payee (an id, or a one-row frame of it), by period
    then district with NULLs last."""
    return _restrict(p, payee).select(
        "period", "case_id", "case_year", "gross", "district", "court", "court_no"
    ).orderBy(F.col("period"), F.col("district").asc_nulls_last())


def payee_kpis(p: DataFrame, payee: DataFrame | str) -> DataFrame:
    """One row: payments, total, ticket, active years and districts of one payee."""
    return _restrict(p, payee).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast(TOTAL).alias("total"),
        F.countDistinct("pay_year").alias("n_years"),
        F.countDistinct("district").alias("n_districts"),
    ).select("n", "total", ticket().alias("ticket"), "n_years", "n_districts")


def compare_by_pay_year(p: DataFrame, ids: DataFrame) -> DataFrame:
    """Total and count per (payee, pay year) for the chosen payees."""
    return _restrict(p, ids).groupBy("payee_id", "pay_year").agg(
        F.sum("gross").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("n"))


def compare_by_case_year(p: DataFrame, ids: DataFrame) -> DataFrame:
    """Total and count per (payee, filing year), rows without a filing year left out."""
    return _restrict(p, ids).where(F.col("case_year").isNotNull()) \
        .groupBy("payee_id", "case_year").agg(
            F.sum("gross").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("n"))


def profile_columns(with_case_years: bool = True) -> list:
    """Aggregates of one payee's profile."""
    lag = (F.col("pay_year") - F.col("case_year")).cast("double")
    cols = [
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast(TOTAL).alias("total"),
        F.countDistinct("case_id").alias("n_cases"),
        F.countDistinct("district").alias("n_districts"),
        F.min("pay_year").cast("int").alias("first_pay_year"),
        F.max("pay_year").cast("int").alias("last_pay_year"),
    ]
    if with_case_years:
        cols += [F.min("case_year").cast("int").alias("first_case_year"),
                 F.max("case_year").cast("int").alias("last_case_year")]
    cols.append(F.avg(lag).alias("avg_lag"))
    return cols


def compare_profiles(p: DataFrame, ids: DataFrame) -> DataFrame:
    """Side-by-side profile of the chosen payees."""
    prof = _restrict(p, ids).groupBy("payee_id").agg(*profile_columns())
    return prof.select("payee_id", "n", "total", ticket().alias("ticket"), "n_cases", "n_districts",
                       "first_pay_year", "last_pay_year", "first_case_year", "last_case_year", "avg_lag")


def reconcile_totals(p: DataFrame, official_latest: DataFrame) -> DataFrame:
    """Yearly ledger gross against official gross (by the year a period starts).

    ``official_latest`` holds one row per period (see ``latest_snapshot``).
    A missing side is 0; ``diff_pct = (ledger - official) / ledger``, NULL when
    the ledger total is 0. No rows when there are no official rows at all.
    """
    ledger = p.groupBy(F.col("pay_year").cast("int").alias("year")) \
        .agg(F.sum("gross").cast(TOTAL).alias("ledger_total"))
    official = official_latest.groupBy(F.year("period_start").cast("int").alias("year")) \
        .agg(F.sum("gross").cast(TOTAL).alias("official_total"))
    zero = F.lit(0).cast(TOTAL)
    both = ledger.join(official, "year", "full").select(
        "year",
        F.coalesce("ledger_total", zero).alias("ledger_total"),
        F.coalesce("official_total", zero).alias("official_total"),
    ).withColumn("diff_pct", F.try_divide(
        (F.col("ledger_total") - F.col("official_total")).cast("double"),
        F.when(F.col("ledger_total") != 0, F.col("ledger_total").cast("double"))))
    has_official = official.select(F.lit(1).alias("_o")).limit(1)
    return both.join(F.broadcast(has_official), how="left_semi").orderBy("year")


def late_loads(p: DataFrame, year: int | None = None, payee: str | None = None,
               min_days: int = 60) -> DataFrame:
    """Per pay month: rows, rows loaded more than ``min_days`` days after
    their pay year ended, their share and amount, and the latest load time.

    Payment files are yearly and cumulative, so a year's rows are normally
    loaded during the year or shortly after it closes; rows stamped by a load
    long after that were restated or booked late. Months are in order; all
    active months appear.
    """
    s = scope_payments(p, year, payee)
    year_end = F.make_date(F.col("pay_year"), F.lit(12), F.lit(31))
    late = F.datediff(F.to_date("imported_at"), year_end) > F.lit(min_days)
    zero = F.lit(0).cast("decimal(18,2)")
    out = s.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(late).alias("n_late"),
        F.sum(F.when(late, F.col("gross")).otherwise(zero)).cast(TOTAL).alias("late_total"),
        F.max("imported_at").alias("last_import"),
    )
    return out.select("period", "n", "n_late", F.try_divide(F.col("n_late").cast("double"),
                                                            F.col("n").cast("double")).alias("late_share"),
                      "late_total", "last_import").orderBy("period")


# Reference SQL of the reports above, over tables registered under their
# names, with the reports' default parameters.

LEDGER_EXTENT_SQL = """
SELECT y.pay_year, a.first_year, a.last_year, a.last_import
FROM (SELECT DISTINCT CAST(pay_year AS INTEGER) AS pay_year FROM payments) y,
     (SELECT CAST(min(pay_year) AS INTEGER) AS first_year, CAST(max(pay_year) AS INTEGER) AS last_year,
             max(imported_at) AS last_import FROM payments) a
"""

OVERVIEW_KPIS_SQL = """
SELECT count(*) AS n, sum(gross) AS total, count(DISTINCT payee_id) AS n_payees,
       count(DISTINCT case_id) AS n_cases, count(DISTINCT district) AS n_districts,
       CAST(sum(gross) AS DOUBLE) / NULLIF(count(*), 0) AS ticket
FROM payments
"""

MONTHLY_SERIES_SQL = """
SELECT period, sum(gross) AS total, count(*) AS n FROM payments GROUP BY period ORDER BY period
"""

YEAR_MONTH_MATRIX_SQL = """
SELECT CAST(pay_year AS INTEGER) AS pay_year, CAST(pay_month AS INTEGER) AS pay_month, sum(gross) AS total
FROM payments GROUP BY 1, 2 ORDER BY 1, 2
"""

DISTRICT_SUMMARY_SQL = """
SELECT district, count(*) AS n, sum(gross) AS total, count(DISTINCT payee_id) AS n_payees
FROM payments WHERE district IS NOT NULL GROUP BY district ORDER BY total DESC, district
"""

_BUSIEST_PAYEE = """
WITH busiest AS (SELECT payee_id FROM payments GROUP BY payee_id ORDER BY count(*) DESC, payee_id LIMIT 1)
"""

PAYEE_STATEMENT_SQL = _BUSIEST_PAYEE + """
SELECT period, case_id, case_year, gross, district, court, court_no
FROM payments WHERE payee_id = (SELECT payee_id FROM busiest)
ORDER BY period, district NULLS LAST
"""

PAYEE_KPIS_SQL = _BUSIEST_PAYEE + """
SELECT count(*) AS n, sum(gross) AS total, CAST(sum(gross) AS DOUBLE) / NULLIF(count(*), 0) AS ticket,
       count(DISTINCT pay_year) AS n_years, count(DISTINCT district) AS n_districts
FROM payments WHERE payee_id = (SELECT payee_id FROM busiest)
"""

COMPARE_BY_PAY_YEAR_SQL = """
SELECT payee_id, CAST(pay_year AS INTEGER) AS pay_year, sum(gross) AS total, count(*) AS n
FROM payments WHERE payee_id IN (SELECT payee_id FROM cohort) GROUP BY 1, 2
"""

COMPARE_BY_CASE_YEAR_SQL = """
SELECT payee_id, CAST(case_year AS INTEGER) AS case_year, sum(gross) AS total, count(*) AS n
FROM payments WHERE payee_id IN (SELECT payee_id FROM cohort) AND case_year IS NOT NULL GROUP BY 1, 2
"""

COMPARE_PROFILES_SQL = """
SELECT payee_id, count(*) AS n, sum(gross) AS total, CAST(sum(gross) AS DOUBLE) / count(*) AS ticket,
       count(DISTINCT case_id) AS n_cases, count(DISTINCT district) AS n_districts,
       CAST(min(pay_year) AS INTEGER) AS first_pay_year, CAST(max(pay_year) AS INTEGER) AS last_pay_year,
       CAST(min(case_year) AS INTEGER) AS first_case_year, CAST(max(case_year) AS INTEGER) AS last_case_year,
       avg(CAST(pay_year - case_year AS DOUBLE)) AS avg_lag
FROM payments WHERE payee_id IN (SELECT payee_id FROM cohort) GROUP BY payee_id
"""

LATEST_OFFICIAL_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY period_start, period_end
        ORDER BY coalesce(source_modified, '') DESC, source_id, imported_at, gross, n_requests,
                 n_reviews, period_label) AS rn
    FROM official_snapshots) WHERE rn = 1)
"""

RECONCILE_TOTALS_SQL = "WITH " + LATEST_OFFICIAL_CTE + """,
ledger AS (SELECT CAST(pay_year AS INTEGER) AS year, sum(gross) AS t FROM payments GROUP BY 1),
official AS (SELECT CAST(year(period_start) AS INTEGER) AS year, sum(gross) AS t FROM latest GROUP BY 1)
SELECT coalesce(l.year, o.year) AS year,
       CAST(coalesce(l.t, 0) AS DECIMAL(38, 2)) AS ledger_total,
       CAST(coalesce(o.t, 0) AS DECIMAL(38, 2)) AS official_total,
       CASE WHEN coalesce(l.t, 0) = 0 THEN NULL
            ELSE CAST(coalesce(l.t, 0) - coalesce(o.t, 0) AS DOUBLE) / CAST(l.t AS DOUBLE) END AS diff_pct
FROM ledger l FULL JOIN official o ON l.year = o.year
WHERE EXISTS (SELECT 1 FROM official_snapshots)
ORDER BY year
"""

LATE_LOADS_SQL = """
SELECT period, count(*) AS n,
       count(*) FILTER (WHERE date_diff('day', make_date(pay_year, 12, 31), CAST(imported_at AS DATE)) > 60) AS n_late,
       CAST(count(*) FILTER (WHERE date_diff('day', make_date(pay_year, 12, 31), CAST(imported_at AS DATE)) > 60) AS DOUBLE)
           / count(*) AS late_share,
       CAST(coalesce(sum(gross) FILTER (WHERE date_diff('day', make_date(pay_year, 12, 31), CAST(imported_at AS DATE)) > 60), 0)
            AS DECIMAL(38, 2)) AS late_total,
       max(imported_at) AS last_import
FROM payments GROUP BY period ORDER BY period
"""
