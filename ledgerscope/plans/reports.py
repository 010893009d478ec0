"""Dashboard reports over a folder of stored tables, with default parameters.

Each function takes ``(spark, folder)``, reads ``payments`` (and ``cohort``
or ``official_snapshots`` where needed) from ``folder`` and returns the lazy
report. Defaults: no scope, cutoff 2020, limits and thresholds as in the
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audits as U
from ..operators import cohort as K
from ..operators import concentration as R
from ..operators import delay as L
from ..operators import detectors as D
from ..operators import phases as B
from ..operators import scope as C
from ..operators import summaries as A
from ..sources.official import latest_snapshot
from ..tables import read_table

CUTOFF = 2020


def _p(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def _c(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cohort")


def scope_payments(spark, folder, year: int | None = 2024, payee: str | None = "") -> DataFrame:
    return C.scope_payments(_p(spark, folder), year, payee)


def ledger_extent(spark, folder):
    return A.ledger_extent(_p(spark, folder))


def overview_kpis(spark, folder):
    return A.overview_kpis(_p(spark, folder))


def monthly_series(spark, folder):
    return A.monthly_series(_p(spark, folder))


def year_month_matrix(spark, folder):
    return A.year_month_matrix(_p(spark, folder))


def late_loads(spark, folder):
    return A.late_loads(_p(spark, folder))


def district_summary(spark, folder):
    return A.district_summary(_p(spark, folder))


def payee_statement(spark, folder):
    p = _p(spark, folder)
    return A.payee_statement(p, A.busiest_payee(p))


def payee_kpis(spark, folder):
    p = _p(spark, folder)
    return A.payee_kpis(p, A.busiest_payee(p))


def compare_by_pay_year(spark, folder):
    return A.compare_by_pay_year(_p(spark, folder), K.member_ids(_c(spark, folder)))


def compare_by_case_year(spark, folder):
    return A.compare_by_case_year(_p(spark, folder), K.member_ids(_c(spark, folder)))


def compare_profiles(spark, folder):
    return A.compare_profiles(_p(spark, folder), K.member_ids(_c(spark, folder)))


def reconcile_totals(spark, folder):
    official = latest_snapshot(read_table(spark, folder, "official_snapshots"))
    return A.reconcile_totals(_p(spark, folder), official)


def audit_reidentification(spark, folder):
    """How many payees each combination of published facts singles out."""
    return U.exposed_payees(_p(spark, folder))


def top_payees(spark, folder):
    return R.top_payees(_p(spark, folder))


def top_payees_flagged(spark, folder):
    return R.top_payees_flagged(_p(spark, folder), _c(spark, folder))


def top_n_shares(spark, folder):
    return R.top_n_shares(_p(spark, folder))


def pareto_curve(spark, folder):
    return R.pareto_curve(_p(spark, folder))


def lorenz_curve(spark, folder):
    return R.lorenz_curve(_p(spark, folder))


def gini(spark, folder):
    return R.gini(_p(spark, folder))


def geographic_spread(spark, folder):
    return D.geographic_spread(_p(spark, folder))


def monthly_spikes(spark, folder):
    return D.monthly_spikes(_p(spark, folder))


def yoy_jumps(spark, folder):
    return D.yoy_jumps(_p(spark, folder))


def court_dominance(spark, folder):
    return D.court_dominance(_p(spark, folder))


def ticket_outliers(spark, folder):
    return D.ticket_outliers(_p(spark, folder))


def repeated_cases(spark, folder):
    return D.repeated_cases(_p(spark, folder))


def finding_histogram(spark, folder):
    return D.finding_histogram(D.repeated_case_pairs(_p(spark, folder)), "n", 5)


def lag_coverage(spark, folder):
    return L.lag_coverage(_p(spark, folder))


def lag_histogram(spark, folder):
    return L.lag_histogram(_p(spark, folder))


def lag_histogram_capped(spark, folder):
    return L.lag_histogram_capped(_p(spark, folder))


def lag_summary(spark, folder):
    return L.lag_summary(_p(spark, folder))


def fastest_payees(spark, folder):
    return L.fastest_payees(_p(spark, folder))


def lag_by_district(spark, folder):
    return L.lag_by_district(_p(spark, folder))


def period_summary(spark, folder):
    return B.period_summary(_p(spark, folder), CUTOFF)


def top_continuity(spark, folder):
    return B.top_continuity(_p(spark, folder), CUTOFF)


def period_concentration(spark, folder):
    return B.period_concentration(_p(spark, folder), CUTOFF)


def cohort_totals(spark, folder):
    return K.cohort_totals(_p(spark, folder), _c(spark, folder))


def cohort_metrics(spark, folder):
    return K.cohort_metrics(_p(spark, folder), _c(spark, folder))


def cohort_vs_rest(spark, folder):
    return K.cohort_vs_rest(_p(spark, folder), _c(spark, folder))


def cohort_ranks(spark, folder):
    return K.cohort_ranks(_p(spark, folder), _c(spark, folder))


def cohort_before_after(spark, folder):
    return K.cohort_before_after(_p(spark, folder), _c(spark, folder), CUTOFF)


def cohort_yearly(spark, folder):
    return K.cohort_yearly(_p(spark, folder), _c(spark, folder))


def cohort_describe(spark, folder):
    return K.cohort_describe(_p(spark, folder), _c(spark, folder))


def mann_whitney(spark, folder):
    return K.mann_whitney(_p(spark, folder), _c(spark, folder))


def cohort_percentiles(spark, folder):
    return K.cohort_percentiles(_p(spark, folder), _c(spark, folder))


def cohort_histogram(spark, folder):
    return K.cohort_histogram(_p(spark, folder), _c(spark, folder))


def cohort_ecdf(spark, folder):
    return K.cohort_ecdf(_p(spark, folder), _c(spark, folder))


def cohort_sample(spark, folder):
    return K.cohort_sample(_p(spark, folder), _c(spark, folder))
