"""Before and after a cutoff year: summary, continuity of the top earners and
concentration per phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import TOTAL
from .concentration import gini_by
from .scope import scope_payments, ticket

PHASES = ("pre", "post")


def phase_of(cutoff: int):
    """'pre' for pay years before ``cutoff``, 'post' for the rest."""
    return F.when(F.col("pay_year") < F.lit(cutoff), F.lit("pre")).otherwise(F.lit("post"))


def period_summary(p: DataFrame, cutoff: int = 2020, payee: str | None = None) -> DataFrame:
    """One row per phase with data, 'pre' first."""
    s = scope_payments(p, None, payee)
    return s.groupBy(phase_of(cutoff).alias("phase")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast(TOTAL).alias("total"),
        F.countDistinct("payee_id").alias("n_payees"),
        F.min("pay_year").cast("int").alias("first_year"),
        F.max("pay_year").cast("int").alias("last_year"),
    ).select("phase", "n", "total", "n_payees", ticket().alias("ticket"), "first_year", "last_year") \
        .orderBy(F.col("phase") == "post")


def phase_totals(p: DataFrame, cutoff: int) -> DataFrame:
    """Per (phase, payee): total of gross."""
    return p.groupBy(phase_of(cutoff).alias("phase"), "payee_id") \
        .agg(F.sum("gross").cast(TOTAL).alias("total"))


def top_continuity(p: DataFrame, cutoff: int = 2020, top: int = 50) -> DataFrame:
    """Payees in the top ``top`` of either phase with their full rank in each.

    ``in_both``: paid in both phases at any rank; ``top_in_both``: within the
    top in both.
    """
    totals = materialize(phase_totals(p, cutoff))
    best = [totals.where(F.col("phase") == phase).orderBy(F.desc("total"), "payee_id").limit(top) for phase in PHASES]
    leaders = totals.join(F.broadcast(best[0].union(best[1]).select("payee_id").distinct()), "payee_id", "left_semi")
    # At most 2 x top payees; one pass counts who stands above each of them.
    rivals = F.broadcast(leaders.select("phase", "payee_id", "total"))
    other = totals.select("phase", F.col("payee_id").alias("_id"), F.col("total").alias("_total"))
    above = (F.col("_total") > F.col("total")) | ((F.col("_total") == F.col("total")) & (F.col("_id") <= F.col("payee_id")))
    ranked = other.join(rivals, "phase").where(above).groupBy("phase", "payee_id", "total").agg(F.count("*").alias("pos"))
    pre = ranked.where(F.col("phase") == "pre").select(
        "payee_id", F.col("pos").cast("long").alias("rank_pre"), F.col("total").alias("total_pre"))
    post = ranked.where(F.col("phase") == "post").select(
        "payee_id", F.col("pos").cast("long").alias("rank_post"), F.col("total").alias("total_post"))
    both = pre.join(post, "payee_id", "full")
    zero = F.lit(0).cast(TOTAL)
    return both.select(
        "payee_id", "rank_pre", "total_pre", "rank_post", "total_post",
        (F.col("rank_pre").isNotNull() & F.col("rank_post").isNotNull()).alias("in_both"),
        F.coalesce((F.col("rank_pre") <= top) & (F.col("rank_post") <= top), F.lit(False)).alias("top_in_both"),
    ).orderBy((F.coalesce("total_pre", zero) + F.coalesce("total_post", zero)).desc(), F.col("payee_id"))


def period_concentration(p: DataFrame, cutoff: int = 2020) -> DataFrame:
    """Two rows, 'pre' then 'post': payees, total, Gini and top-10/50/100 shares.

    A phase without payees, or with a zero total, is all zeros.
    """
    # Payee totals feed three branches (top shares, sizes, Gini); checkpoint
    # them once so the ledger is scanned once.
    v = materialize(phase_totals(p, cutoff))
    rank = Window.partitionBy("phase").orderBy(F.col("total").desc(), F.col("payee_id"))
    tops = v.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") <= 100) \
        .groupBy("phase").agg(*[F.sum(F.when(F.col("_rn") <= k, F.col("total"))).alias(f"_t{k}")
                                for k in (10, 50, 100)])
    sizes = v.groupBy("phase").agg(F.count(F.lit(1)).alias("n_payees"),
                                   F.sum("total").cast(TOTAL).alias("total"))
    g = gini_by(v, "total", ["phase"])
    stats = sizes.join(tops, "phase", "left").join(g, "phase", "left")
    frame = v.sparkSession.createDataFrame([(i, ph) for i, ph in enumerate(PHASES)], "_o int, phase string")
    live = F.coalesce(F.col("total"), F.lit(0)) != 0

    def share(k):
        return F.when(live, F.col(f"_t{k}").cast("double") / F.col("total").cast("double")) \
            .otherwise(F.lit(0.0)).alias(f"top{k}")

    return F.broadcast(frame).join(stats, "phase", "left").select(
        "phase",
        F.when(live, F.col("n_payees")).otherwise(F.lit(0)).cast("long").alias("n_payees"),
        F.when(live, F.col("total")).otherwise(F.lit(0)).cast(TOTAL).alias("total"),
        F.when(live, F.col("gini")).otherwise(F.lit(0.0)).alias("gini"),
        share(10), share(50), share(100), "_o",
    ).orderBy("_o").drop("_o")


# Reference SQL of the phase reports above, cutoff 2020.

_PHASE = "CASE WHEN pay_year < 2020 THEN 'pre' ELSE 'post' END"

PERIOD_SUMMARY_SQL = """
SELECT """ + _PHASE + """ AS phase, count(*) AS n, sum(gross) AS total, count(DISTINCT payee_id) AS n_payees,
       CAST(sum(gross) AS DOUBLE) / count(*) AS ticket, CAST(min(pay_year) AS INTEGER) AS first_year,
       CAST(max(pay_year) AS INTEGER) AS last_year
FROM payments GROUP BY 1 ORDER BY phase = 'post'
"""

_PHASE_TOTALS = "v AS (SELECT " + _PHASE + " AS phase, payee_id, sum(gross) AS t FROM payments GROUP BY 1, 2)"

TOP_CONTINUITY_SQL = "WITH " + _PHASE_TOTALS + """,
r AS (SELECT phase, payee_id, t, row_number() OVER (PARTITION BY phase ORDER BY t DESC, payee_id) AS rk FROM v),
pre AS (SELECT payee_id, rk AS rank_pre, t AS total_pre FROM r WHERE phase = 'pre'),
post AS (SELECT payee_id, rk AS rank_post, t AS total_post FROM r WHERE phase = 'post')
SELECT payee_id, CAST(rank_pre AS BIGINT) AS rank_pre, CAST(total_pre AS DECIMAL(38, 2)) AS total_pre,
       CAST(rank_post AS BIGINT) AS rank_post, CAST(total_post AS DECIMAL(38, 2)) AS total_post,
       (rank_pre IS NOT NULL AND rank_post IS NOT NULL) AS in_both,
       coalesce(rank_pre <= 50 AND rank_post <= 50, false) AS top_in_both
FROM pre FULL JOIN post USING (payee_id)
WHERE rank_pre <= 50 OR rank_post <= 50
ORDER BY coalesce(total_pre, 0) + coalesce(total_post, 0) DESC, payee_id
"""

PERIOD_CONCENTRATION_SQL = "WITH " + _PHASE_TOTALS + """,
r AS (SELECT phase, t, CAST(t AS DOUBLE) AS td,
             row_number() OVER (PARTITION BY phase ORDER BY t, payee_id) AS i,
             row_number() OVER (PARTITION BY phase ORDER BY t DESC, payee_id) AS d FROM v),
a AS (SELECT phase, count(*) AS n, sum(t) AS total, sum(td) AS s, sum(i * td) AS w,
             sum(t) FILTER (WHERE d <= 10) AS t10, sum(t) FILTER (WHERE d <= 50) AS t50,
             sum(t) FILTER (WHERE d <= 100) AS t100 FROM r GROUP BY phase),
ph AS (SELECT * FROM (VALUES ('pre', 0), ('post', 1)) x(phase, o))
SELECT ph.phase,
       CAST(CASE WHEN coalesce(total, 0) != 0 THEN n ELSE 0 END AS BIGINT) AS n_payees,
       CAST(CASE WHEN coalesce(total, 0) != 0 THEN total ELSE 0 END AS DECIMAL(38, 2)) AS total,
       CASE WHEN coalesce(total, 0) != 0 THEN 2 * w / (n * s) - (n + 1.0) / n ELSE 0.0 END AS gini,
       CASE WHEN coalesce(total, 0) != 0 THEN CAST(t10 AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS top10,
       CASE WHEN coalesce(total, 0) != 0 THEN CAST(t50 AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS top50,
       CASE WHEN coalesce(total, 0) != 0 THEN CAST(t100 AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS top100
FROM ph LEFT JOIN a USING (phase) ORDER BY ph.o
"""
