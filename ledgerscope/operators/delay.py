"""Payment delay: whole years between a case's filing and its payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import TOTAL
from .scope import scope_payments

def _lag():
    """Whole years from filing to payment; may be negative."""
    return (F.col("pay_year") - F.col("case_year")).cast("int")


def _with_year(p: DataFrame) -> DataFrame:
    return p.where(F.col("case_year").isNotNull())


def lag_coverage(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """Share of payments whose case number yields a filing year."""
    s = scope_payments(p, year, payee)
    return s.agg(F.count("case_year").alias("n_with_year"), F.count(F.lit(1)).alias("n")) \
        .withColumn("coverage", F.try_divide(F.col("n_with_year").cast("double"),
                                             F.when(F.col("n") > 0, F.col("n").cast("double"))))


def lag_histogram(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """Payments and amount per lag, ascending; lags may be negative."""
    s = _with_year(scope_payments(p, year, payee))
    return s.groupBy(_lag().alias("lag")).agg(F.count(F.lit(1)).alias("n"),
                                           F.sum("gross").cast(TOTAL).alias("total")).orderBy("lag")


def lag_histogram_capped(p: DataFrame, year: int | None = None, payee: str | None = None,
                         cap: int = 15) -> DataFrame:
    """The lag histogram with lags of ``cap`` and more merged; no lower cap."""
    s = _with_year(scope_payments(p, year, payee))
    bucket = F.least(_lag(), F.lit(cap)).cast("int")
    return s.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("gross").cast(TOTAL).alias("total")).orderBy("bucket")


def lag_summary(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """Median (middle-two mean) and mean lag over payments with a filing year.

    Computed from the lag histogram, weighting each lag by its count, so the
    statistic never holds more than one entry per distinct lag.
    """
    hist = lag_histogram(p, year, payee)
    return hist.agg(
        F.expr("percentile(lag, 0.5, n)").cast("double").alias("median_lag"),
        (F.sum(F.col("lag") * F.col("n")).cast("double") / F.sum("n")).alias("avg_lag"),
    )


def _lag_stats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_lag().cast("double")).alias("avg_lag"),
        F.median(_lag()).cast("double").alias("median_lag"),
        F.sum("gross").cast(TOTAL).alias("total"),
    )


def fastest_payees(p: DataFrame, year: int | None = None, limit: int = 50,
                   min_payments: int = 20) -> DataFrame:
    """Payees with at least ``min_payments`` dated payments, smallest mean lag first."""
    s = _with_year(scope_payments(p, year, None))
    return _lag_stats(s, "payee_id").where(F.col("n") >= min_payments) \
        .orderBy(F.col("avg_lag"), F.col("payee_id")).limit(limit)


def lag_by_district(p: DataFrame, year: int | None = None, payee: str | None = None,
                    min_payments: int = 100) -> DataFrame:
    """Lag per non-NULL district with at least ``min_payments`` dated payments."""
    s = _with_year(scope_payments(p, year, payee)).where(F.col("district").isNotNull())
    return _lag_stats(s, "district").where(F.col("n") >= min_payments) \
        .orderBy(F.col("median_lag").desc(), F.col("district"))


# Reference SQL of the delay reports above, with their default parameters.

LAG_COVERAGE_SQL = """
SELECT count(case_year) AS n_with_year, count(*) AS n,
       CAST(count(case_year) AS DOUBLE) / NULLIF(count(*), 0) AS coverage
FROM payments
"""

LAG_HISTOGRAM_SQL = """
SELECT CAST(pay_year - case_year AS INTEGER) AS lag, count(*) AS n, sum(gross) AS total
FROM payments WHERE case_year IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LAG_HISTOGRAM_CAPPED_SQL = """
SELECT CAST(least(pay_year - case_year, 15) AS INTEGER) AS bucket, count(*) AS n, sum(gross) AS total
FROM payments WHERE case_year IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LAG_SUMMARY_SQL = """
SELECT median(CAST(pay_year - case_year AS DOUBLE)) AS median_lag,
       avg(CAST(pay_year - case_year AS DOUBLE)) AS avg_lag
FROM payments WHERE case_year IS NOT NULL
"""

FASTEST_PAYEES_SQL = """
SELECT payee_id, count(*) AS n, avg(CAST(pay_year - case_year AS DOUBLE)) AS avg_lag,
       median(CAST(pay_year - case_year AS DOUBLE)) AS median_lag, sum(gross) AS total
FROM payments WHERE case_year IS NOT NULL GROUP BY payee_id HAVING count(*) >= 20
ORDER BY avg_lag, payee_id LIMIT 50
"""

LAG_BY_DISTRICT_SQL = """
SELECT district, count(*) AS n, avg(CAST(pay_year - case_year AS DOUBLE)) AS avg_lag,
       median(CAST(pay_year - case_year AS DOUBLE)) AS median_lag, sum(gross) AS total
FROM payments WHERE case_year IS NOT NULL AND district IS NOT NULL GROUP BY district
HAVING count(*) >= 100 ORDER BY median_lag DESC, district
"""
