"""Anomaly leads: geographic spread, monthly spikes, year-over-year jumps,
dominant payees per court, unusual tickets and repeatedly paid cases.

These are leads for review, not findings of wrongdoing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import TOTAL
from .ordered import exact_quantiles
from .scope import scope_payments


def geographic_spread(p: DataFrame, year: int | None = None, payee: str | None = None,
                      min_districts: int = 5) -> DataFrame:
    """Payees paid in at least ``min_districts`` distinct districts.

    NULL-district rows are left out of every column.
    """
    s = scope_payments(p, year, payee).where(F.col("district").isNotNull())
    return s.groupBy("payee_id").agg(
        F.countDistinct("district").alias("n_districts"),
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast(TOTAL).alias("total"),
    ).where(F.col("n_districts") >= min_districts) \
        .orderBy(F.col("n_districts").desc(), F.col("total").desc(), F.col("payee_id"))


def _first(findings: DataFrame, limit: int | None, *order) -> DataFrame:
    """The first ``limit`` findings in order, or all of them in no order."""
    return findings if limit is None else findings.orderBy(*order).limit(limit)


def monthly_spikes(p: DataFrame, year: int | None = None, payee: str | None = None,
                   k: float = 4.0, min_months: int = 6, limit: int | None = 500) -> DataFrame:
    """Months whose total is at least ``k`` times the payee's median month.

    The median is over active months only, the spike included; payees need
    ``min_months`` active months and a positive median.
    """
    s = scope_payments(p, year, payee)
    monthly = s.groupBy("payee_id", "period").agg(F.sum("gross").cast(TOTAL).alias("month_total"))
    # A payee has at most one row per month, so its window stays small even
    # for the payee with the most payments.
    per_payee = Window.partitionBy("payee_id")
    typical = monthly.withColumn("_months", F.count(F.lit(1)).over(per_payee)) \
        .withColumn("median", F.median(F.col("month_total").cast("double")).over(per_payee)) \
        .where((F.col("_months") >= min_months) & (F.col("median") > 0))
    ratio = F.col("month_total").cast("double") / F.col("median")
    spikes = typical.where(F.col("month_total").cast("double") >= F.lit(k) * F.col("median")).select(
        "payee_id", "period", "month_total", "median", ratio.alias("ratio"))
    return _first(spikes, limit, F.desc("ratio"), "payee_id", "period")


def yoy_jumps(p: DataFrame, payee: str | None = None, min_prev: float = 5000,
              factor: float = 4.0, limit: int | None = 500) -> DataFrame:
    """Years whose total is at least ``factor`` times the previous calendar year's.

    The previous year must be exactly Y - 1 (a gap year gives no pair) with a
    total of at least ``min_prev``.
    """
    s = scope_payments(p, None, payee)
    yearly = s.groupBy("payee_id", "pay_year").agg(F.sum("gross").cast(TOTAL).alias("total"))
    prev_year = Window.partitionBy("payee_id").orderBy("pay_year").rangeBetween(-1, -1)
    with_prev = yearly.withColumn("prev_total", F.sum("total").over(prev_year).cast(TOTAL))
    f = F.col("total").cast("double") / F.col("prev_total").cast("double")
    jumps = with_prev.where(F.col("prev_total") >= F.lit(min_prev)).withColumn("factor", f) \
        .where(F.col("factor") >= F.lit(factor)) \
        .select(F.col("payee_id"), F.col("pay_year").cast("int"), "prev_total", "total", "factor")
    return _first(jumps, limit, F.desc("factor"), "payee_id", "pay_year")


def court_dominance(p: DataFrame, year: int | None = None, payee: str | None = None,
                    min_total: float = 50000, limit: int | None = 500) -> DataFrame:
    """Share of the top payee in each (district, court) with a total of at least
    ``min_total``; ties for the top go to the smallest payee_id."""
    s = scope_payments(p, year, payee).where(F.col("district").isNotNull() & F.col("court").isNotNull())
    per_payee = s.groupBy("district", "court", "payee_id").agg(F.sum("gross").alias("_t"))
    per_court = per_payee.groupBy("district", "court").agg(
        F.min_by("payee_id", F.struct((-F.col("_t")).alias("neg"), F.col("payee_id"))).alias("top_payee"),
        F.max("_t").cast(TOTAL).alias("top_total"),
        F.sum("_t").cast(TOTAL).alias("court_total"),
    ).where(F.col("court_total") >= F.lit(min_total))
    share = F.try_divide(F.col("top_total").cast("double"), F.col("court_total").cast("double"))
    return _first(per_court.withColumn("top_share", share), limit, F.desc("top_share"), "district", "court")


def ticket_outliers(p: DataFrame, year: int | None = None, payee: str | None = None,
                    min_payments: int = 10, min_peers: int = 5, q: float = 0.95,
                    limit: int | None = 500) -> DataFrame:
    """(payee, court) pairs whose ticket is strictly above the court's
    interpolated ``q`` quantile of peer tickets (own ticket included).

    Pairs need ``min_payments`` rows; courts need ``min_peers`` such pairs.
    Peers share the court text across all districts.
    """
    s = scope_payments(p, year, payee).where(F.col("court").isNotNull())
    pairs = s.groupBy("payee_id", "court").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross").alias("_t")
    ).where(F.col("n") >= min_payments) \
        .withColumn("ticket", F.col("_t").cast("double") / F.col("n")).drop("_t")
    # The quantile is read off value counts, so that no task gathers a court's payees.
    courts = exact_quantiles(pairs, "ticket", {"p95": q}, groups=["court"]).where(F.col("n") >= min_peers).drop("n")
    unusual = pairs.join(courts, "court").where(F.col("ticket") > F.col("p95")) \
        .withColumn("ratio", F.try_divide(F.col("ticket"), F.col("p95"))) \
        .select("payee_id", "court", "n", "ticket", "p95", "ratio")
    return _first(unusual, limit, F.desc("ratio"), "payee_id", "court")


def repeated_case_pairs(p: DataFrame, year: int | None = None, payee: str | None = None,
                        min_payments: int = 5) -> DataFrame:
    """Every (payee, case) paid at least ``min_payments`` times."""
    s = scope_payments(p, year, payee)
    return s.groupBy("payee_id", "case_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast(TOTAL).alias("total"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    ).where(F.col("n") >= min_payments)


def repeated_cases(p: DataFrame, year: int | None = None, payee: str | None = None,
                   min_payments: int = 5, limit: int | None = 500) -> DataFrame:
    """The first ``limit`` repeated (payee, case) pairs by count, then total."""
    return _first(repeated_case_pairs(p, year, payee, min_payments), limit, F.desc("n"), F.desc("total"), "payee_id", "case_id")


def finding_histogram(findings: DataFrame, col: str, width: float,
                      name: str = "n_findings") -> DataFrame:
    """Number of findings per bin ``floor(col / width) * width``."""
    w = F.lit(width)
    start = F.floor(F.col(col) / w) * w
    if float(width).is_integer():
        start = start.cast("long")
    return findings.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias(name)) \
        .orderBy("bin_start")


# Reference SQL of the detectors above, with their default parameters.

GEOGRAPHIC_SPREAD_SQL = """
SELECT payee_id, count(DISTINCT district) AS n_districts, count(*) AS n, sum(gross) AS total
FROM payments WHERE district IS NOT NULL GROUP BY payee_id HAVING count(DISTINCT district) >= 5
ORDER BY n_districts DESC, total DESC, payee_id
"""

MONTHLY_SPIKES_SQL = """
WITH m AS (SELECT payee_id, period, sum(gross) AS month_total FROM payments GROUP BY 1, 2),
typ AS (SELECT payee_id, count(*) AS months, median(CAST(month_total AS DOUBLE)) AS median FROM m GROUP BY 1)
SELECT m.payee_id, m.period, m.month_total, typ.median, CAST(m.month_total AS DOUBLE) / typ.median AS ratio
FROM m JOIN typ USING (payee_id)
WHERE typ.months >= 6 AND typ.median > 0 AND CAST(m.month_total AS DOUBLE) >= 4.0 * typ.median
ORDER BY ratio DESC, payee_id, period LIMIT 500
"""

YOY_JUMPS_SQL = """
WITH y AS (SELECT payee_id, CAST(pay_year AS INTEGER) AS pay_year, sum(gross) AS total FROM payments GROUP BY 1, 2)
SELECT c.payee_id, c.pay_year, p.total AS prev_total, c.total,
       CAST(c.total AS DOUBLE) / CAST(p.total AS DOUBLE) AS factor
FROM y c JOIN y p ON p.payee_id = c.payee_id AND p.pay_year = c.pay_year - 1
WHERE p.total >= 5000 AND CAST(c.total AS DOUBLE) / CAST(p.total AS DOUBLE) >= 4.0
ORDER BY factor DESC, payee_id, pay_year LIMIT 500
"""

COURT_DOMINANCE_SQL = """
WITH pp AS (SELECT district, court, payee_id, sum(gross) AS t FROM payments
            WHERE district IS NOT NULL AND court IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY district, court ORDER BY t DESC, payee_id) AS rk,
                  sum(t) OVER (PARTITION BY district, court) AS court_total FROM pp)
SELECT district, court, payee_id AS top_payee, CAST(t AS DECIMAL(38, 2)) AS top_total,
       CAST(court_total AS DECIMAL(38, 2)) AS court_total, CAST(t AS DOUBLE) / CAST(court_total AS DOUBLE) AS top_share
FROM ranked WHERE rk = 1 AND court_total >= 50000
ORDER BY top_share DESC, district, court LIMIT 500
"""

TICKET_OUTLIERS_SQL = """
WITH pairs AS (SELECT payee_id, court, count(*) AS n, CAST(sum(gross) AS DOUBLE) / count(*) AS ticket
               FROM payments WHERE court IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10),
courts AS (SELECT court, quantile_cont(ticket, 0.95) AS p95 FROM pairs GROUP BY court HAVING count(*) >= 5)
SELECT payee_id, court, n, ticket, p95, ticket / p95 AS ratio
FROM pairs JOIN courts USING (court) WHERE ticket > p95
ORDER BY ratio DESC, payee_id, court LIMIT 500
"""

_REPEATED_PAIRS = """
SELECT payee_id, case_id, count(*) AS n, sum(gross) AS total, min(period) AS first_period,
       max(period) AS last_period
FROM payments GROUP BY payee_id, case_id HAVING count(*) >= 5
"""

REPEATED_CASES_SQL = _REPEATED_PAIRS + " ORDER BY n DESC, total DESC, payee_id, case_id LIMIT 500"

FINDING_HISTOGRAM_SQL = """
SELECT CAST(floor(n / 5) * 5 AS BIGINT) AS bin_start, count(*) AS n_findings
FROM (""" + _REPEATED_PAIRS + """) GROUP BY 1 ORDER BY 1
"""
