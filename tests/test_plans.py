"""Plan shape: filters reach the Parquet scan, only needed columns are read,
and no row-at-a-time Python runs in the reports."""

import re

from helpers import DATA_DIR
from ledgerscope.operators import concentration as R
from ledgerscope.operators import detectors as D
from ledgerscope.operators import summaries as A


def scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan, [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line]


def test_year_filter_and_columns_reach_the_scan(spark):
    p = spark.read.parquet(f"{DATA_DIR}/sf0.01/payments.parquet")
    _, lines = scans(D.monthly_spikes(p, year=2024))
    assert lines
    for line in lines:
        assert "EqualTo(pay_year,2024)" in line
        schema = re.search(r"ReadSchema: struct<(.*)>", line).group(1)
        assert sorted(re.findall(r"(\w+):", schema)) == ["gross", "pay_year", "payee_id", "period"]


def test_payee_filter_reaches_the_scan(spark):
    p = spark.read.parquet(f"{DATA_DIR}/sf0.01/payments.parquet")
    _, lines = scans(A.overview_kpis(p, year=2023, payee="ADV_x"))
    assert lines and all("EqualTo(payee_id,ADV_x)" in line for line in lines)


def test_reports_run_no_row_at_a_time_python(spark):
    p = spark.read.parquet(f"{DATA_DIR}/sf0.01/payments.parquet")
    for df in (R.top_payees(p), D.court_dominance(p), D.ticket_outliers(p), A.district_summary(p)):
        plan, _ = scans(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


ANALYTICS = ["ledger_extent", "overview_kpis", "monthly_series", "year_month_matrix", "district_summary",
             "payee_statement", "payee_kpis", "compare_profiles", "reconcile_totals", "top_payees", "top_n_shares",
             "pareto_curve", "lorenz_curve", "gini", "geographic_spread", "monthly_spikes", "yoy_jumps",
             "court_dominance", "ticket_outliers", "repeated_cases", "finding_histogram", "lag_coverage",
             "lag_histogram", "lag_histogram_capped", "lag_summary", "fastest_payees", "lag_by_district",
             "period_summary", "top_continuity", "period_concentration", "late_loads"]


def test_ledger_analytics_stay_in_the_jvm(spark):
    from ledgerscope.plans import reports
    for name in ANALYTICS:
        plan, _ = scans(getattr(reports, name)(spark, f"{DATA_DIR}/sf0.01"))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_ledger_build_folds_each_row_once(spark):
    import datetime as dt

    from ledgerscope.sources.payments import build_ledger
    folder = f"{DATA_DIR}/sf0.01"
    df = build_ledger(spark.read.parquet(f"{folder}/workbook_rows.parquet"),
                      spark.read.parquet(f"{folder}/source_files.parquet"), "salt", dt.datetime(2026, 1, 1))
    plan, _ = scans(df)
    # Header detection folds the top rows once; the body folds names and months once.
    assert plan.count("ArrowEvalPython") == 2
