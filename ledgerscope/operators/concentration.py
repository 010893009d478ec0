"""Rankings and concentration: top payees, top-N shares, Pareto and Lorenz
curves and the Gini coefficient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import TOTAL, broadcast_if_bounded
from .ordered import ordered_scan
from .scope import payee_totals, scope_payments, ticket

TOP_BUCKETS = (1, 5, 10, 25, 50, 100, 500, 1000)


# Top lists up to this size are gathered to the driver and filter the ledger
# by literal ids, which the Parquet scan can use; longer ones are broadcast.
LITERAL_TOP_LIMIT = 10_000


def top_payees(p: DataFrame, year: int | None = None, payee: str | None = None,
               limit: int = 50) -> DataFrame:
    """The ``limit`` largest payees by total, ties by payee_id, with rows,
    ticket, distinct cases and distinct non-NULL districts.

    Payees are ranked on their totals first (a map-side combined sum per
    payee); distinct cases and districts are then counted only for the
    ``limit`` winners, so the distinct (payee, case) pairs of everyone else
    are never shuffled.
    """
    s = scope_payments(p, year, payee)
    top = s.groupBy("payee_id").agg(F.count(F.lit(1)).alias("n"), F.sum("gross").cast(TOTAL).alias("total")) \
        .orderBy(F.col("total").desc(), F.col("payee_id")).limit(limit)
    if limit <= LITERAL_TOP_LIMIT:
        rows = top.collect()
        top = p.sparkSession.createDataFrame(rows, top.schema)
        winners = s.where(F.col("payee_id").isin([r["payee_id"] for r in rows]))
    else:
        winners = s.join(F.broadcast(top.select("payee_id")), "payee_id", "left_semi")
    spread = winners.groupBy("payee_id").agg(
        F.countDistinct("case_id").alias("n_cases"),
        F.countDistinct("district").alias("n_districts"),
    )
    return top.join(spread, "payee_id", "left").select(
        "payee_id", "n", "total", ticket().alias("ticket"), "n_cases", "n_districts",
    ).orderBy(F.col("total").desc(), F.col("payee_id"))


def cohort_roles(cohort: DataFrame) -> DataFrame:
    """One role per cohort payee: the most senior (lowest precedence)."""
    return cohort.groupBy("payee_id").agg(
        F.min_by("role", F.struct("precedence", "role")).alias("role"))


def top_payees_flagged(p: DataFrame, cohort: DataFrame, year: int | None = None,
                       payee: str | None = None, limit: int = 500,
                       cohort_only: bool = False) -> DataFrame:
    """Top payees with the committee role marked ('' for non-members).

    The member filter, when asked, applies after the limit.
    """
    top = top_payees(p, year, payee, limit)
    roles = broadcast_if_bounded(cohort_roles(cohort), cohort.count())
    out = top.join(roles, "payee_id", "left") \
        .withColumn("role", F.coalesce(F.col("role"), F.lit("")))
    if cohort_only:
        out = out.where(F.col("role") != "")
    return out.select("payee_id", "n", "total", "ticket", "n_cases", "n_districts", "role") \
        .orderBy(F.col("total").desc(), F.col("payee_id"))


def top_n_shares(p: DataFrame, year: int | None = None, payee: str | None = None,
                 buckets: Sequence[int] = TOP_BUCKETS) -> DataFrame:
    """Sum and share of the top-b payees for each b; all payees when b > N."""
    v = payee_totals(scope_payments(p, year, payee))
    largest = max(buckets)
    top = v.orderBy(F.col("total").desc(), F.col("payee_id")).limit(largest) \
        .withColumn("_rn", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("payee_id"))))
    sums = top.agg(*[F.sum(F.when(F.col("_rn") <= b, F.col("total"))).cast(TOTAL).alias(f"b{b}")
                     for b in buckets])
    grand = v.agg(F.sum("total").cast(TOTAL).alias("_s"), F.count(F.lit(1)).alias("_n"))
    stacked = sums.crossJoin(grand).where(F.col("_n") > 0).select(
        "_s", F.explode(F.array(*[F.struct(F.lit(b).cast("int").alias("bucket"),
                                          F.col(f"b{b}").alias("total")) for b in buckets])).alias("r"))
    return stacked.select(
        "r.bucket", "r.total",
        F.try_divide(F.col("r.total").cast("double"),
                     F.when(F.col("_s") != 0, F.col("_s").cast("double"))).alias("share"),
    ).orderBy("bucket")


def pareto_curve(p: DataFrame, year: int | None = None, payee: str | None = None,
                 max_points: int | None = 500) -> DataFrame:
    """Descending running share of money against payee rank.

    With more than ``max_points`` payees, ranks 1-100 and every ``step``-th
    later rank are kept for plotting, ``step = max(1, (N - 100) div
    (max_points - 100))``. ``None`` keeps every rank.
    """
    if max_points is not None and max_points <= 100:
        raise ValueError("max_points must exceed 100")
    v = payee_totals(scope_payments(p, year, payee)).select("payee_id", "total")
    s = ordered_scan(v, "total", ["payee_id"], descending=True, value="total")
    out = s.select(
        F.col("pos").cast("long").alias("rank"),
        (F.col("pos") / F.col("group_n")).alias("rank_pct"),
        F.col("total").cast(TOTAL).alias("v"),
        F.col("run_sum").cast(TOTAL).alias("cum_total"),
        F.try_divide(F.col("run_sum").cast("double"),
                     F.when(F.col("group_sum") != 0, F.col("group_sum").cast("double"))).alias("cum_share"),
        F.col("group_n").alias("_n"),
    )
    if max_points is not None:
        step = F.greatest(F.lit(1), F.floor((F.col("_n") - 100) / (max_points - 100)))
        keep = (F.col("_n") <= max_points) | (F.col("rank") <= 100) | \
               (((F.col("rank") - 101) % step) == 0)
        out = out.where(keep)
    return out.drop("_n").orderBy("rank")


def lorenz_curve(p: DataFrame, year: int | None = None, payee: str | None = None,
                 max_points: int | None = 500) -> DataFrame:
    """Population share against money share, smallest payees first, from (0, 0).

    With more than ``max_points`` payees only positions i with
    ``(i - 1) mod (N div max_points) == 0`` are kept.
    """
    v = payee_totals(scope_payments(p, year, payee)).select("payee_id", "total")
    s = ordered_scan(v, "total", ["payee_id"], value="total")
    out = s.select(
        F.col("total").cast(TOTAL).alias("v"),
        (F.col("pos") / F.col("group_n")).alias("pop_share"),
        F.try_divide(F.col("run_sum").cast("double"),
                     F.when(F.col("group_sum") != 0, F.col("group_sum").cast("double"))).alias("value_share"),
        F.col("pos").alias("_i"), F.col("group_n").alias("_n"),
    )
    if max_points is not None:
        stride = F.floor(F.col("_n") / max_points)
        out = out.where((F.col("_n") <= max_points) | (((F.col("_i") - 1) % stride) == 0))
    # The origin row exists when any payee does; it is read off the scanned
    # (checkpointed) totals, so the ledger is not scanned again for it.
    origin = s.limit(1).select(F.lit(0).cast(TOTAL).alias("v"), F.lit(0.0).alias("pop_share"),
                               F.lit(0.0).alias("value_share"))
    return origin.unionByName(out.drop("_i", "_n")).orderBy("pop_share")


def gini_by(values: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Gini of ``value`` per group: ``2 sum(i v_i) / (N S) - (N + 1) / N``.

    Equal values are collapsed first (ties do not change the result), so a
    very common value costs one row. 0 when N or S is 0.
    """
    groups = list(groups)
    dv = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    s = ordered_scan(dv, value, groups=groups, value="_c")
    c = F.col("_c").cast("double")
    below = (F.col("run_sum") - F.col("_c")).cast("double")
    contrib = F.col(value).cast("double") * (c * below + c * (c + 1) / 2)
    agg = s.groupBy(*groups).agg(F.sum(contrib).alias("_a"), F.sum(c).alias("_n"),
                                 F.sum(F.col(value).cast("double") * c).alias("_s"))
    empty = (F.coalesce(F.col("_n"), F.lit(0.0)) == 0) | (F.coalesce(F.col("_s"), F.lit(0.0)) == 0)
    g = F.when(empty, F.lit(0.0)).otherwise(
        2 * F.col("_a") / (F.col("_n") * F.col("_s")) - (F.col("_n") + 1) / F.col("_n"))
    return agg.select(*groups, g.alias("gini"))


def gini(p: DataFrame, year: int | None = None, payee: str | None = None) -> DataFrame:
    """One row: Gini coefficient of payee totals (0 for no payees)."""
    return gini_by(payee_totals(scope_payments(p, year, payee)), "total")


# Reference SQL of the rankings above, with their default parameters.

_PAYEE_RANKING = """
SELECT payee_id, count(*) AS n, sum(gross) AS total, CAST(sum(gross) AS DOUBLE) / count(*) AS ticket,
       count(DISTINCT case_id) AS n_cases, count(DISTINCT district) AS n_districts
FROM payments GROUP BY payee_id
"""

TOP_PAYEES_SQL = _PAYEE_RANKING + " ORDER BY total DESC, payee_id LIMIT 50"

TOP_PAYEES_FLAGGED_SQL = """
WITH top AS (""" + _PAYEE_RANKING + """ ORDER BY total DESC, payee_id LIMIT 500)
SELECT t.*, coalesce(c.role, '') AS role
FROM top t LEFT JOIN (SELECT DISTINCT payee_id, role FROM cohort) c USING (payee_id)
ORDER BY total DESC, payee_id
"""

_PAYEE_TOTALS = "v AS (SELECT payee_id, sum(gross) AS t FROM payments GROUP BY payee_id)"

TOP_N_SHARES_SQL = "WITH " + _PAYEE_TOTALS + """,
r AS (SELECT t, row_number() OVER (ORDER BY t DESC, payee_id) AS rn FROM v),
s AS (SELECT sum(t) AS s, count(*) AS n FROM v),
b AS (SELECT unnest([1, 5, 10, 25, 50, 100, 500, 1000]) AS bucket),
sums AS (SELECT bucket, sum(t) FILTER (WHERE rn <= bucket) AS total FROM b CROSS JOIN r GROUP BY bucket)
SELECT CAST(bucket AS INTEGER) AS bucket, CAST(total AS DECIMAL(38, 2)) AS total,
       CASE WHEN s.s = 0 THEN NULL ELSE CAST(total AS DOUBLE) / CAST(s.s AS DOUBLE) END AS share
FROM sums, s WHERE s.n > 0 ORDER BY bucket
"""

PARETO_CURVE_SQL = "WITH " + _PAYEE_TOTALS + """,
r AS (SELECT t, row_number() OVER w AS rnk, sum(t) OVER (w ROWS UNBOUNDED PRECEDING) AS cum,
             count(*) OVER () AS n, sum(t) OVER () AS s
      FROM v WINDOW w AS (ORDER BY t DESC, payee_id))
SELECT CAST(rnk AS BIGINT) AS rank, CAST(rnk AS DOUBLE) / n AS rank_pct, t AS v, cum AS cum_total,
       CASE WHEN s = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(s AS DOUBLE) END AS cum_share
FROM r WHERE n <= 500 OR rnk <= 100 OR (rnk - 101) % greatest(1, (n - 100) // 400) = 0
ORDER BY rank
"""

LORENZ_CURVE_SQL = "WITH " + _PAYEE_TOTALS + """,
r AS (SELECT t, row_number() OVER w AS i, sum(t) OVER (w ROWS UNBOUNDED PRECEDING) AS cum,
             count(*) OVER () AS n, sum(t) OVER () AS s
      FROM v WINDOW w AS (ORDER BY t, payee_id))
SELECT CAST(0 AS DECIMAL(38, 2)) AS v, 0.0::DOUBLE AS pop_share, 0.0::DOUBLE AS value_share
WHERE EXISTS (SELECT 1 FROM v)
UNION ALL
SELECT t, CAST(i AS DOUBLE) / n, CASE WHEN s = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(s AS DOUBLE) END
FROM r WHERE n <= 500 OR (i - 1) % (n // 500) = 0
"""

GINI_SQL = "WITH " + _PAYEE_TOTALS + """,
r AS (SELECT CAST(t AS DOUBLE) AS t, row_number() OVER (ORDER BY t, payee_id) AS i FROM v),
a AS (SELECT count(*) AS n, sum(t) AS s, sum(i * t) AS w FROM r)
SELECT CASE WHEN n = 0 OR coalesce(s, 0) = 0 THEN 0.0 ELSE 2 * w / (n * s) - (n + 1.0) / n END AS gini FROM a
"""
