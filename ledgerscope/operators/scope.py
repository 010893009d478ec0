"""Optional pay-year and payee restriction applied before any aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import TOTAL


def scope_payments(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """Rows of ``p`` with ``pay_year == year`` and ``payee_id == payee``.

    A missing year or an empty payee means no filter on that column. The
    filter is a plain predicate, so it reaches the Parquet scan.
    """
    if year is not None:
        p = p.where(F.col("pay_year") == F.lit(int(year)))
    if payee:
        p = p.where(F.col("payee_id") == F.lit(payee))
    return p


def payee_totals(p: DataFrame) -> DataFrame:
    """One row per payee: ``total`` (sum of gross) and ``n`` (rows)."""
    return p.groupBy("payee_id").agg(F.sum("gross").cast(TOTAL).alias("total"),
                                     F.count(F.lit(1)).alias("n"))


def ticket(total: str = "total", n: str = "n"):
    """Average payment ``total / n`` as a double; NULL when ``n`` is 0."""
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


# Reference SQL of the scoped ledger with year 2024 and no payee filter.
SCOPE_PAYMENTS_SQL = "SELECT * FROM payments WHERE pay_year = 2024"
