"""Committee members ("cohort") against every other payee ("rest").

The unit of observation is the payee; totals are lifetime unless a year is
given. Every statistic over the rest uses the distributed ordered scan, so
no task holds all payees.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import erfc
from ..session import materialize
from ..tables import TOTAL, broadcast_if_bounded
from .ordered import exact_quantiles, ordered_scan
from .scope import payee_totals, scope_payments, ticket
from .summaries import compare_by_pay_year, profile_columns

GROUPS = ("cohort", "rest")
# Left-closed lifetime-total bands; the last one is open.
HISTOGRAM_EDGES = (0, 1_000, 5_000, 10_000, 25_000, 50_000, 100_000, 200_000, 500_000, 1_000_000)
METRICS = ("total", "n", "ticket", "n_cases", "n_districts", "avg_lag")
DESCRIBE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.90, "p95": 0.95, "p99": 0.99}


def member_ids(cohort: DataFrame) -> DataFrame:
    """Distinct cohort ids, broadcast when the cohort's row count (a bound on
    its distinct ids) allows."""
    return broadcast_if_bounded(cohort.select("payee_id").distinct(), cohort.count())

def _label(df: DataFrame, cohort: DataFrame) -> DataFrame:
    ids = member_ids(cohort).withColumn("_m", F.lit(True))
    return df.join(ids, "payee_id", "left").withColumn(
        "grp", F.when(F.col("_m"), F.lit("cohort")).otherwise(F.lit("rest"))).drop("_m")


def _two_groups(df: DataFrame) -> DataFrame:
    frame = df.sparkSession.createDataFrame([(i, g) for i, g in enumerate(GROUPS)], "_o int, grp string")
    return F.broadcast(frame).join(df, "grp", "left").orderBy("_o").drop("_o")


def cohort_totals(p: DataFrame, cohort: DataFrame, year: int | None = None) -> DataFrame:
    """Every paid payee with total, count, group and ``log10(max(total, 1))``."""
    v = payee_totals(scope_payments(p, year, None))
    return _label(v, cohort).select(
        "payee_id", "total", "n", "grp",
        F.log10(F.greatest(F.col("total").cast("double"), F.lit(1.0))).alias("total_log"))


def cohort_metrics(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """Profile of each paid member plus the members' combined total."""
    members = p.join(member_ids(cohort), "payee_id", "left_semi")
    prof = members.groupBy("payee_id").agg(*profile_columns(with_case_years=False))
    combined = prof.agg(F.sum("total").cast(TOTAL).alias("cohort_total"))
    return prof.crossJoin(F.broadcast(combined)).select(
        "payee_id", "n", "total", ticket().alias("ticket"), "n_cases", "n_districts",
        "first_pay_year", "last_pay_year", "avg_lag", "cohort_total",
    ).orderBy(F.col("total").desc(), F.col("payee_id"))


def payee_metrics(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """The six compared metrics of every paid payee, as doubles, with its group."""
    prof = p.groupBy("payee_id").agg(*profile_columns(with_case_years=False))
    prof = prof.withColumn("ticket", ticket())
    return _label(prof, cohort).select(
        "payee_id", "grp", *[F.col(m).cast("double").alias(m) for m in METRICS])


def cohort_vs_rest(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """Median and mean of six payee metrics per group, ratio of medians and level."""
    m = payee_metrics(p, cohort)
    long = m.unpivot(["payee_id", "grp"], list(METRICS), "metric", "value")
    stats = exact_quantiles(long, "value", {"median": 0.5}, groups=["metric", "grp"], extra={"mean": F.avg})
    wide = stats.groupBy("metric").agg(
        F.max(F.when(F.col("grp") == "cohort", F.col("median"))).alias("cohort_median"),
        F.max(F.when(F.col("grp") == "cohort", F.col("mean"))).alias("cohort_mean"),
        F.max(F.when(F.col("grp") == "rest", F.col("median"))).alias("rest_median"),
        F.max(F.when(F.col("grp") == "rest", F.col("mean"))).alias("rest_mean"),
    )
    frame = p.sparkSession.createDataFrame([(i, x) for i, x in enumerate(METRICS)], "_o int, metric string")
    r = F.try_divide(F.col("cohort_median"), F.when(F.col("rest_median") != 0, F.col("rest_median")))
    level = F.when(F.col("ratio") >= 3, "high").when(F.col("ratio") >= 2, "elevated").otherwise("normal")
    return F.broadcast(frame).join(wide, "metric", "left") \
        .select("_o", "metric", "cohort_median", "cohort_mean", "rest_median", "rest_mean", r.alias("ratio")) \
        .withColumn("level", level).orderBy("_o").drop("_o")


def cohort_ranks(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each paid member's rank among all paid payees by lifetime total."""
    v = payee_totals(p).select("payee_id", "total")
    ranked = ordered_scan(v, "total", ["payee_id"], descending=True)
    top = (F.col("pos") / F.col("group_n"))
    return ranked.join(member_ids(cohort), "payee_id", "left_semi").select(
        "payee_id", "total", F.col("pos").cast("long").alias("rank"),
        F.col("group_n").cast("long").alias("n_payees"),
        top.alias("top_pct"), (1 - top).alias("percentile"),
    ).orderBy("rank")


def cohort_before_after(p: DataFrame, cohort: DataFrame, cutoff: int = 2020) -> DataFrame:
    """Members' totals and counts before and after ``cutoff`` and ``post / pre``."""
    members = p.join(member_ids(cohort), "payee_id", "left_semi")
    pre = F.col("pay_year") < F.lit(cutoff)
    zero = F.lit(0).cast("decimal(18,2)")
    out = members.groupBy("payee_id").agg(
        F.sum(F.when(pre, F.col("gross")).otherwise(zero)).cast(TOTAL).alias("pre"),
        F.sum(F.when(~pre, F.col("gross")).otherwise(zero)).cast(TOTAL).alias("post"),
        F.count_if(pre).alias("n_pre"),
        F.count_if(~pre).alias("n_post"),
    )
    factor = F.when(F.col("pre") > 0, F.col("post").cast("double") / F.col("pre").cast("double"))
    return out.withColumn("factor", factor).orderBy(
        F.col("factor").desc_nulls_last(), F.col("post").desc(), F.col("payee_id"))


def cohort_yearly(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """Yearly totals of each member, by year then id."""
    return compare_by_pay_year(p, member_ids(cohort)).orderBy("pay_year", "payee_id")


def cohort_describe(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """Descriptive statistics of payee totals per group; always two rows."""
    t = cohort_totals(p, cohort).withColumn("value", F.col("total").cast("double"))
    stats = exact_quantiles(t, "value", DESCRIBE_QUANTILES, groups=["grp"],
                            extra={"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max})
    out = _two_groups(stats)
    return out.select("grp", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "stddev",
                      "min", *DESCRIBE_QUANTILES, "max")


def mann_whitney(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rank-sum test of the cohort's totals against the rest's (midranks for
    ties, no tie or continuity correction)."""
    t = cohort_totals(p, cohort)
    dv = t.groupBy("total").agg(F.count(F.lit(1)).alias("_c"),
                                F.count_if(F.col("grp") == "cohort").alias("_c1"))
    s = ordered_scan(dv, "total", value="_c")
    midrank = (F.col("run_sum") - F.col("_c")).cast("double") + (F.col("_c") + 1) / 2.0
    agg = s.agg(F.sum(F.col("_c1") * midrank).alias("_w"),
                F.sum("_c1").alias("_n1"), F.sum("_c").alias("_nall"))
    n1 = F.coalesce(F.col("_n1"), F.lit(0)).cast("double")
    n2 = (F.coalesce(F.col("_nall"), F.lit(0)) - F.coalesce(F.col("_n1"), F.lit(0))).cast("double")
    empty = (n1 == 0) | (n2 == 0)
    u = F.col("_w") - n1 * (n1 + 1) / 2
    z = (u - n1 * n2 / 2) / F.sqrt(n1 * n2 * (n1 + n2 + 1) / 12)
    stats = agg.select(
        F.when(empty, 0.0).otherwise(u).alias("u"),
        F.when(empty, 0.0).otherwise(z).alias("z"),
        F.when(empty, 0.5).otherwise(u / (n1 * n2)).alias("prob_superiority"),
        n1.cast("long").alias("n_cohort"), n2.cast("long").alias("n_rest"), empty.alias("_empty"))
    p_value = F.when(F.col("_empty"), F.lit(1.0)).otherwise(erfc(F.abs(F.col("z")) / math.sqrt(2)))
    stats = stats.withColumn("p_value", p_value)
    level = F.when(F.col("p_value") < 0.001, "p<0.001").when(F.col("p_value") < 0.01, "p<0.01") \
        .when(F.col("p_value") < 0.05, "p<0.05").otherwise("ns")
    return stats.select("u", "z", "p_value", "prob_superiority", "n_cohort", "n_rest", level.alias("level"))


def cohort_percentiles(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each paid member's share of rest payees strictly below it, and a robust
    z-score of its log total against the rest (median and MAD)."""
    # Payee totals feed the rank scan, the deviation scan and the members;
    # checkpoint them once so the ledger is scanned once.
    t = materialize(cohort_totals(p, cohort))
    rest = t.where(F.col("grp") == "rest")
    members = t.where(F.col("grp") == "cohort")
    values = rest.groupBy("total").agg(F.count(F.lit(1)).alias("_c")).unionByName(
        members.select("total", F.lit(0).cast("long").alias("_c")))
    dv = values.groupBy("total").agg(F.sum("_c").alias("_c"))
    s = ordered_scan(dv, "total", value="_c")
    below = s.select("total", (F.col("run_sum") - F.col("_c")).alias("_below"),
                     F.col("group_sum").alias("_n_rest"))
    m = _rest_log_median(s)
    dev = rest.crossJoin(F.broadcast(m)).select(F.abs(F.col("total_log") - F.col("_m")).alias("_d"))
    mad = exact_quantiles(dev, "_d", {"_mad": 0.5}).select("_mad")
    rest_empty = F.coalesce(F.col("_n_rest"), F.lit(0)) == 0
    pct = F.when(rest_empty, 0.0).otherwise(F.col("_below") / F.col("_n_rest"))
    zlog = F.when(rest_empty | (F.coalesce(F.col("_mad"), F.lit(0.0)) == 0), 0.0) \
        .otherwise((F.col("total_log") - F.col("_m")) / (1.4826 * F.col("_mad")))
    out = F.broadcast(members).join(below, "total", "left").crossJoin(F.broadcast(m)).crossJoin(F.broadcast(mad)) \
        .select("payee_id", "total", "n", pct.alias("percentile"), zlog.alias("z_log"))
    level = F.when(F.col("percentile") >= 0.99, "p99").when(F.col("percentile") >= 0.95, "p95").otherwise("")
    return out.withColumn("level", level).orderBy(F.col("percentile").desc(), F.col("payee_id"))


def _rest_log_median(scan: DataFrame) -> DataFrame:
    """Median of the rest's ``log10(max(total, 1))``, read off the ordered
    scan of distinct totals: the log is monotone in the total, so the middle
    order statistics of the logs are the logs of the middle totals. One row,
    ``_m`` (NULL without rest payees)."""
    n = F.col("group_sum")
    h = F.lit(1.0) + (n - 1) * F.lit(0.5)
    lo, hi = F.floor(h), F.ceil(h)
    start = F.col("run_sum") - F.col("_c")
    log_total = F.log10(F.greatest(F.col("total").cast("double"), F.lit(1.0)))
    picked = scan.agg(
        F.max(F.when((start < lo) & (lo <= F.col("run_sum")), log_total)).alias("_lo"),
        F.max(F.when((start < hi) & (hi <= F.col("run_sum")), log_total)).alias("_hi"),
        F.max(h - lo).alias("_f"))
    return picked.select((F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo"))).alias("_m"))


def cohort_histogram(p: DataFrame, cohort: DataFrame, edges=HISTOGRAM_EDGES) -> DataFrame:
    """Payees and share of each group in left-closed bands of lifetime total.

    Totals below the first edge fall in no band but count in the group size.
    Every band appears for each group that has payees.
    """
    t = cohort_totals(p, cohort)
    v = F.col("total")
    bucket = None
    for k, lo in enumerate(edges, 1):
        band = (v >= F.lit(lo)) if k == len(edges) else (v >= F.lit(lo)) & (v < F.lit(edges[k]))
        bucket = F.when(band, F.lit(k)) if bucket is None else bucket.when(band, F.lit(k))
    counts = t.groupBy("grp", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy("grp").agg(F.sum("_n").alias("_size"))
    grid = sizes.select("grp", "_size", F.explode(F.sequence(F.lit(1), F.lit(len(edges)))).alias("bucket"))
    out = grid.join(counts.where(F.col("bucket").isNotNull()), ["grp", "bucket"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select("grp", F.col("bucket").cast("int"), n.alias("n"),
                      (n / F.col("_size")).alias("share")).orderBy("grp", "bucket")


def cohort_ecdf(p: DataFrame, cohort: DataFrame) -> DataFrame:
    """``i / group size`` per payee within its group, ascending by total then id."""
    t = cohort_totals(p, cohort).select("payee_id", "grp", "total")
    s = ordered_scan(t, "total", ["payee_id"], groups=["grp"])
    return s.select("payee_id", "grp", "total", (F.col("pos") / F.col("group_n")).alias("cdf")) \
        .orderBy("grp", "cdf")


def cohort_sample(p: DataFrame, cohort: DataFrame, year: int | None = None,
                  size: int = 1500, seed: int = 42) -> DataFrame:
    """Every paid member plus up to ``size`` rest payees picked by a seeded hash.

    The pick is a top-k by ``sha2(payee_id | seed)``: the same on every run,
    without replacement. Empty when no member was paid.
    """
    t = cohort_totals(p, cohort, year)
    members = t.where(F.col("grp") == "cohort")
    pick = F.sha2(F.concat(F.col("payee_id"), F.lit("|"), F.lit(str(seed))), 256)
    rest = t.where(F.col("grp") == "rest").orderBy(pick).limit(size)
    any_member = members.select(F.lit(1).alias("_k")).limit(1)
    return members.unionByName(rest.join(F.broadcast(any_member), how="left_semi"))



# Reference SQL of the cohort reports above: lifetime totals, cutoff 2020.

_COHORT_TOTALS = """
t AS (SELECT payee_id, sum(gross) AS total, count(*) AS n,
             CASE WHEN payee_id IN (SELECT payee_id FROM cohort) THEN 'cohort' ELSE 'rest' END AS grp,
             log10(greatest(CAST(sum(gross) AS DOUBLE), 1.0)) AS total_log
      FROM payments GROUP BY payee_id)
"""

COHORT_TOTALS_SQL = "WITH " + _COHORT_TOTALS + " SELECT payee_id, total, n, grp, total_log FROM t"

COHORT_METRICS_SQL = """
WITH m AS (
  SELECT payee_id, count(*) AS n, sum(gross) AS total, CAST(sum(gross) AS DOUBLE) / count(*) AS ticket,
         count(DISTINCT case_id) AS n_cases, count(DISTINCT district) AS n_districts,
         CAST(min(pay_year) AS INTEGER) AS first_pay_year, CAST(max(pay_year) AS INTEGER) AS last_pay_year,
         avg(CAST(pay_year - case_year AS DOUBLE)) AS avg_lag
  FROM payments WHERE payee_id IN (SELECT payee_id FROM cohort) GROUP BY payee_id)
SELECT *, CAST(sum(total) OVER () AS DECIMAL(38, 2)) AS cohort_total FROM m ORDER BY total DESC, payee_id
"""

COHORT_VS_REST_SQL = """
WITH m AS (
  SELECT payee_id, CASE WHEN payee_id IN (SELECT payee_id FROM cohort) THEN 'cohort' ELSE 'rest' END AS grp,
         CAST(sum(gross) AS DOUBLE) AS total, CAST(count(*) AS DOUBLE) AS n,
         CAST(sum(gross) AS DOUBLE) / count(*) AS ticket, CAST(count(DISTINCT case_id) AS DOUBLE) AS n_cases,
         CAST(count(DISTINCT district) AS DOUBLE) AS n_districts,
         avg(CAST(pay_year - case_year AS DOUBLE)) AS avg_lag
  FROM payments GROUP BY payee_id),
l AS (UNPIVOT m ON total, n, ticket, n_cases, n_districts, avg_lag INTO NAME metric VALUE value),
s AS (SELECT metric,
             median(value) FILTER (WHERE grp = 'cohort') AS cohort_median,
             avg(value) FILTER (WHERE grp = 'cohort') AS cohort_mean,
             median(value) FILTER (WHERE grp = 'rest') AS rest_median,
             avg(value) FILTER (WHERE grp = 'rest') AS rest_mean
      FROM l WHERE value IS NOT NULL GROUP BY metric),
names AS (SELECT * FROM (VALUES ('total', 0), ('n', 1), ('ticket', 2), ('n_cases', 3), ('n_districts', 4),
                                ('avg_lag', 5)) x(metric, o)),
j AS (SELECT names.o, names.metric, cohort_median, cohort_mean, rest_median, rest_mean,
             CASE WHEN rest_median = 0 THEN NULL ELSE cohort_median / rest_median END AS ratio
      FROM names LEFT JOIN s USING (metric))
SELECT metric, cohort_median, cohort_mean, rest_median, rest_mean, ratio,
       CASE WHEN ratio >= 3 THEN 'high' WHEN ratio >= 2 THEN 'elevated' ELSE 'normal' END AS level
FROM j ORDER BY o
"""

COHORT_RANKS_SQL = """
WITH v AS (SELECT payee_id, sum(gross) AS total FROM payments GROUP BY payee_id),
r AS (SELECT payee_id, total, row_number() OVER (ORDER BY total DESC, payee_id) AS rk, count(*) OVER () AS n FROM v)
SELECT payee_id, total, CAST(rk AS BIGINT) AS rank, CAST(n AS BIGINT) AS n_payees,
       CAST(rk AS DOUBLE) / n AS top_pct, 1 - CAST(rk AS DOUBLE) / n AS percentile
FROM r WHERE payee_id IN (SELECT payee_id FROM cohort) ORDER BY rank
"""

COHORT_BEFORE_AFTER_SQL = """
WITH s AS (
  SELECT payee_id,
         CAST(coalesce(sum(gross) FILTER (WHERE pay_year < 2020), 0) AS DECIMAL(38, 2)) AS pre,
         CAST(coalesce(sum(gross) FILTER (WHERE pay_year >= 2020), 0) AS DECIMAL(38, 2)) AS post,
         count(*) FILTER (WHERE pay_year < 2020) AS n_pre, count(*) FILTER (WHERE pay_year >= 2020) AS n_post
  FROM payments WHERE payee_id IN (SELECT payee_id FROM cohort) GROUP BY payee_id)
SELECT *, CASE WHEN pre > 0 THEN CAST(post AS DOUBLE) / CAST(pre AS DOUBLE) END AS factor
FROM s ORDER BY factor DESC NULLS LAST, post DESC, payee_id
"""

COHORT_YEARLY_SQL = """
SELECT payee_id, CAST(pay_year AS INTEGER) AS pay_year, sum(gross) AS total, count(*) AS n
FROM payments WHERE payee_id IN (SELECT payee_id FROM cohort) GROUP BY 1, 2 ORDER BY pay_year, payee_id
"""

COHORT_DESCRIBE_SQL = "WITH " + _COHORT_TOTALS + """,
g AS (SELECT grp, count(*) AS n, avg(CAST(total AS DOUBLE)) AS mean, stddev_samp(CAST(total AS DOUBLE)) AS stddev,
             min(CAST(total AS DOUBLE)) AS min,
             quantile_cont(CAST(total AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total AS DOUBLE), 0.5) AS p50,
             quantile_cont(CAST(total AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(total AS DOUBLE), 0.9) AS p90,
             quantile_cont(CAST(total AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(total AS DOUBLE), 0.99) AS p99,
             max(CAST(total AS DOUBLE)) AS max
      FROM t GROUP BY grp),
k AS (SELECT * FROM (VALUES ('cohort', 0), ('rest', 1)) x(grp, o))
SELECT k.grp, CAST(coalesce(g.n, 0) AS BIGINT) AS n, mean, stddev, min, p25, p50, p75, p90, p95, p99, max
FROM k LEFT JOIN g USING (grp) ORDER BY k.o
"""

COHORT_PERCENTILES_SQL = "WITH " + _COHORT_TOTALS + """,
rest AS (SELECT * FROM t WHERE grp = 'rest'),
m AS (SELECT median(total_log) AS m, count(*) AS nr FROM rest),
mad AS (SELECT median(abs(total_log - m.m)) AS mad FROM rest, m),
c AS (SELECT t.payee_id, t.total, t.n, t.total_log,
             CASE WHEN m.nr = 0 THEN 0.0
                  ELSE CAST((SELECT count(*) FROM rest r WHERE r.total < t.total) AS DOUBLE) / m.nr END AS percentile,
             CASE WHEN m.nr = 0 OR coalesce(mad.mad, 0) = 0 THEN 0.0
                  ELSE (t.total_log - m.m) / (1.4826 * mad.mad) END AS z_log
      FROM t, m, mad WHERE t.grp = 'cohort')
SELECT payee_id, total, n, percentile, z_log,
       CASE WHEN percentile >= 0.99 THEN 'p99' WHEN percentile >= 0.95 THEN 'p95' ELSE '' END AS level
FROM c ORDER BY percentile DESC, payee_id
"""

COHORT_HISTOGRAM_SQL = "WITH " + _COHORT_TOTALS + """,
b AS (SELECT grp, CASE WHEN total >= 1000000 THEN 10 WHEN total >= 500000 THEN 9 WHEN total >= 200000 THEN 8
                       WHEN total >= 100000 THEN 7 WHEN total >= 50000 THEN 6 WHEN total >= 25000 THEN 5
                       WHEN total >= 10000 THEN 4 WHEN total >= 5000 THEN 3 WHEN total >= 1000 THEN 2
                       WHEN total >= 0 THEN 1 END AS bucket FROM t),
sizes AS (SELECT grp, count(*) AS size FROM t GROUP BY grp),
grid AS (SELECT grp, size, unnest(range(1, 11)) AS bucket FROM sizes),
c AS (SELECT grp, bucket, count(*) AS n FROM b WHERE bucket IS NOT NULL GROUP BY 1, 2)
SELECT grid.grp, CAST(grid.bucket AS INTEGER) AS bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / size AS share
FROM grid LEFT JOIN c USING (grp, bucket) ORDER BY grp, bucket
"""

COHORT_ECDF_SQL = "WITH " + _COHORT_TOTALS + """
SELECT payee_id, grp, total,
       CAST(row_number() OVER (PARTITION BY grp ORDER BY total, payee_id) AS DOUBLE) / count(*) OVER (PARTITION BY grp) AS cdf
FROM t ORDER BY grp, cdf
"""
