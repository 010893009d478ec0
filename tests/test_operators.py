"""Hand-worked cases for thresholds, ties, empty input and laws."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledger_rows import cohort, ledger
from ledgerscope.operators import cohort as K
from ledgerscope.operators import concentration as R
from ledgerscope.operators import detectors as D
from ledgerscope.operators import delay as L
from ledgerscope.operators import phases as B
from ledgerscope.operators import ordered
from ledgerscope.operators.ordered import exact_quantiles, ordered_scan
from ledgerscope.session import materialize

FOUR = [("a", 10), ("b", 20), ("c", 30), ("d", 40)]


def test_gini_example_and_scale_law(spark):
    assert R.gini(ledger(spark, FOUR)).first()[0] == pytest.approx(0.25)
    scaled = ledger(spark, [(p, g * 7) for p, g in FOUR])
    assert R.gini(scaled).first()[0] == pytest.approx(0.25)


def test_gini_ties_and_empty(spark):
    assert R.gini(ledger(spark, [("a", 5), ("b", 5)])).first()[0] == pytest.approx(0.0)
    assert R.gini(ledger(spark, [])).first()[0] == 0.0


def test_pareto_and_lorenz_examples(spark):
    p = ledger(spark, FOUR)
    assert [r["cum_share"] for r in R.pareto_curve(p).collect()] == pytest.approx([0.4, 0.7, 0.9, 1.0])
    assert [r["value_share"] for r in R.lorenz_curve(p).collect()] == pytest.approx([0, 0.1, 0.3, 0.6, 1.0])
    assert R.lorenz_curve(ledger(spark, [])).count() == 0


def test_pareto_thinning(spark):
    p = ledger(spark, [(f"p{i:04d}", 1000 + i) for i in range(899)])
    ranks = [r["rank"] for r in R.pareto_curve(p).collect()]
    step = max(1, (899 - 100) // 400)
    assert ranks == list(range(1, 101)) + [r for r in range(101, 900) if (r - 101) % step == 0]
    with pytest.raises(ValueError):
        R.pareto_curve(p, max_points=100)


def test_top_n_shares_more_buckets_than_payees(spark):
    out = {r["bucket"]: r for r in R.top_n_shares(ledger(spark, FOUR)).collect()}
    assert out[1]["total"] == Decimal("40.00") and out[1]["share"] == pytest.approx(0.4)
    assert out[1000]["share"] == pytest.approx(1.0)
    assert R.top_n_shares(ledger(spark, [])).count() == 0


def test_monthly_spikes_boundary(spark):
    rows = [("a", 100, 2021, m) for m in range(1, 7)] + [("a", 400, 2021, 7)]
    out = D.monthly_spikes(ledger(spark, rows)).collect()
    assert [(r["period"].month, r["ratio"]) for r in out] == [(7, pytest.approx(4.0))]
    few = [("b", 100, 2021, m) for m in range(1, 5)] + [("b", 1000, 2021, 5)]
    assert D.monthly_spikes(ledger(spark, few)).count() == 0


def test_yoy_jumps_needs_adjacent_year(spark):
    p = ledger(spark, [("a", 5000, 2020), ("a", 20000, 2021), ("b", 5000, 2019), ("b", 50000, 2021)])
    out = D.yoy_jumps(p).collect()
    assert [(r["payee_id"], r["pay_year"], r["factor"]) for r in out] == [("a", 2021, pytest.approx(4.0))]


def test_court_dominance_share(spark):
    p = ledger(spark, [("a", 30000), ("b", 20000), ("c", 100, 2021, 1, "x", 2015, "Norte", "Vara Única")])
    out = D.court_dominance(p).collect()
    assert [(r["top_payee"], r["top_share"]) for r in out] == [("a", pytest.approx(0.6))]


def test_court_dominance_tie_goes_to_smallest_id(spark):
    p = ledger(spark, [("b", 30000), ("a", 30000)])
    assert D.court_dominance(p).first()["top_payee"] == "a"


def test_ticket_outliers_example(spark):
    rows = []
    for payee, ticket in [("a", 100), ("b", 110), ("c", 120), ("d", 130), ("e", 500)]:
        rows += [(payee, ticket)] * 10
    out = D.ticket_outliers(ledger(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["payee_id"] == "e" and out[0]["p95"] == pytest.approx(426.0)
    assert out[0]["ratio"] == pytest.approx(1.173709, rel=1e-6)


def test_repeated_cases_counts_identical_rows(spark):
    p = ledger(spark, [("a", 10)] * 5 + [("b", 10)] * 4)
    out = D.repeated_cases(p).collect()
    assert [(r["payee_id"], r["n"]) for r in out] == [("a", 5)]


def test_lag_summary_even_count_median(spark):
    p = ledger(spark, [("a", 10, 2021, 1, "x", 2020), ("a", 10, 2021, 1, "x", 2018),
                       ("a", 10, 2021, 1, "x", None)])
    r = L.lag_summary(p).first()
    assert r["median_lag"] == pytest.approx(2.0) and r["avg_lag"] == pytest.approx(2.0)
    assert L.lag_summary(ledger(spark, [])).first()["median_lag"] is None


def test_period_concentration_empty_phase_is_zero(spark):
    out = B.period_concentration(ledger(spark, FOUR)).collect()
    assert [r["phase"] for r in out] == ["pre", "post"]
    assert out[0]["n_payees"] == 0 and out[0]["gini"] == 0.0 and out[0]["top10"] == 0.0
    assert out[1]["n_payees"] == 4 and out[1]["gini"] == pytest.approx(0.25)


def test_top_continuity_in_both(spark):
    p = ledger(spark, [("a", 10, 2019), ("a", 10, 2021), ("b", 5, 2021)])
    out = {r["payee_id"]: r for r in B.top_continuity(p, top=1).collect()}
    assert out["a"]["in_both"] and out["a"]["top_in_both"]
    assert "b" not in out


def test_mann_whitney_example(spark):
    p = ledger(spark, [("c1", 20), ("c2", 40), ("r1", 10), ("r2", 20), ("r3", 30)])
    r = K.mann_whitney(p, cohort(spark, ["c1", "c2"])).first()
    assert r["u"] == pytest.approx(4.5) and r["z"] == pytest.approx(0.866025, rel=1e-5)
    assert r["p_value"] == pytest.approx(0.386476, rel=1e-5) and r["prob_superiority"] == pytest.approx(0.75)
    assert r["level"] == "ns"


def test_mann_whitney_empty_group(spark):
    r = K.mann_whitney(ledger(spark, FOUR), cohort(spark, ["zz"])).first()
    assert (r["u"], r["z"], r["p_value"], r["prob_superiority"]) == (0.0, 0.0, 1.0, 0.5)


def test_mann_whitney_u_values_sum_to_n1_n2(spark):
    p = ledger(spark, [("a", 5), ("b", 5), ("c", 7), ("d", 1), ("e", 7), ("f", 3)])
    u1 = K.mann_whitney(p, cohort(spark, ["a", "c"])).first()["u"]
    u2 = K.mann_whitney(p, cohort(spark, ["b", "d", "e", "f"])).first()["u"]
    assert u1 + u2 == pytest.approx(2 * 4)


def test_cohort_ecdf_ties_get_distinct_values(spark):
    p = ledger(spark, [("a", 10), ("b", 10), ("c", 30)])
    out = K.cohort_ecdf(p, cohort(spark, ["zz"])).collect()
    assert [r["cdf"] for r in out] == pytest.approx([1 / 3, 2 / 3, 1.0])


def test_cohort_histogram_edges(spark):
    p = ledger(spark, [("a", 1000000), ("b", -5), ("c", 0), ("d", 999.99)])
    out = {(r["grp"], r["bucket"]): r for r in K.cohort_histogram(p, cohort(spark, ["a"])).collect()}
    assert out[("cohort", 10)]["n"] == 1
    assert out[("rest", 1)]["n"] == 2 and out[("rest", 1)]["share"] == pytest.approx(2 / 3)
    assert len(out) == 20


def test_cohort_describe_absent_group(spark):
    out = K.cohort_describe(ledger(spark, FOUR), cohort(spark, ["zz"])).collect()
    assert [r["grp"] for r in out] == ["cohort", "rest"]
    assert out[0]["n"] == 0 and out[0]["mean"] is None
    assert out[1]["p50"] == pytest.approx(25.0) and out[1]["stddev"] == pytest.approx(12.909944, rel=1e-6)


def test_cohort_percentiles_zero_mad(spark):
    p = ledger(spark, [("m", 500), ("r1", 100), ("r2", 100), ("r3", 100)])
    r = K.cohort_percentiles(p, cohort(spark, ["m"])).first()
    assert r["percentile"] == pytest.approx(1.0) and r["z_log"] == 0.0 and r["level"] == "p99"


def test_cohort_sample_is_stable_and_sized(spark):
    p = ledger(spark, [(f"r{i}", i + 1) for i in range(40)] + [("m", 5)])
    a = {r["payee_id"] for r in K.cohort_sample(p, cohort(spark, ["m"]), size=10).collect()}
    b = {r["payee_id"] for r in K.cohort_sample(p, cohort(spark, ["m"]), size=10).collect()}
    assert a == b and len(a) == 11 and "m" in a
    assert K.cohort_sample(p, cohort(spark, ["zz"])).count() == 0


@pytest.fixture()
def many_stretches(spark, monkeypatch):
    """Small rows stay in as many stretches as there are shuffle partitions; their sizes are recorded."""
    setting, sizes = "spark.sql.adaptive.coalescePartitions.enabled", []

    def stored(df):
        kept = materialize(df)
        if "_stretch" in kept.columns:
            sizes.append(sorted(r["count"] for r in kept.groupBy("_stretch").count().collect()))
        return kept

    monkeypatch.setattr(ordered, "materialize", stored)
    spark.conf.set(setting, "false")
    yield sizes
    spark.conf.unset(setting)


def scanned_and_windowed(v, descending=False, groups=()):
    got = {(r["payee_id"], *(r[g] for g in groups)): (r["pos"], r["run_sum"], r["group_n"]) for r in
           ordered_scan(v, "total", ["payee_id"], descending=descending, value="total", groups=groups).collect()}
    w = Window.partitionBy(*groups).orderBy(F.desc("total") if descending else F.asc("total"), "payee_id")
    want = {(r["payee_id"], *(r[g] for g in groups)): (r["pos"], r["run_sum"], r["n"]) for r in v.select(
        "payee_id", *groups, F.row_number().over(w).alias("pos"), F.count("*").over(Window.partitionBy(*groups)).alias("n"),
        F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_sum")).collect()}
    return got, want


@pytest.mark.parametrize("descending", [True, False])
def test_ordered_scan_equals_plain_window(spark, many_stretches, descending):
    p = ledger(spark, [(f"p{i % 900:03d}", (i * 37) % 211 + 1) for i in range(3000)])
    got, want = scanned_and_windowed(p.groupBy("payee_id").agg(F.sum("gross").alias("total")).repartition(7), descending)
    assert got == want and len(many_stretches[0]) > 4


def test_ordered_scan_of_groups(spark, many_stretches):
    v = spark.createDataFrame([(f"p{i}", "abcd"[min(3, i % 17)], float(i % 50)) for i in range(900)], "payee_id string, g string, total double")
    got, want = scanned_and_windowed(v, groups=["g"])
    assert got == want


def test_value_that_most_rows_share_is_spread(spark, many_stretches):
    rows = [(f"h{i:04d}", 500) for i in range(1600)] + [(f"p{i:04d}", i + 1) for i in range(400)]
    v = ledger(spark, rows).groupBy("payee_id").agg(F.sum("gross").alias("total"))
    got, want = scanned_and_windowed(v)
    assert got == want
    assert max(many_stretches[0]) < 0.3 * len(rows)


def test_ordered_scan_of_nothing(spark):
    assert ordered_scan(ledger(spark, []), "gross", ["payee_id"], value="gross").count() == 0


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 10)], "v double")
    r = exact_quantiles(df, "v", {"p95": 0.95, "p50": 0.5}).first()
    assert r["p95"] == pytest.approx(8.95) and r["p50"] == pytest.approx(2.5)


def test_results_do_not_depend_on_partitioning(spark):
    p = ledger(spark, [(f"p{i % 50}", (i * 13) % 97 + 1, 2018 + i % 8, 1 + i % 12) for i in range(2000)])
    for fn in (R.gini, lambda d: R.top_n_shares(d).select("total"), lambda d: B.period_concentration(d)):
        a = [tuple(r) for r in fn(p.repartition(1)).collect()]
        b = [tuple(r) for r in fn(p.repartition(13)).collect()]
        assert [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in a] == \
               [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in b]


def test_quantiles_of_a_common_value(spark, many_stretches):
    values = sorted([7.0] * 300 + [float(i) for i in range(100)])
    df = spark.createDataFrame([(v, "g") for v in values], "v double, g string")
    r = exact_quantiles(df, "v", {"p50": 0.5, "p99": 0.99}, ["g"], {"mean": F.avg}).first()
    place = 399 * 0.99
    low = int(place)
    assert (r["n"], r["p50"], r["mean"]) == (400, 7.0, pytest.approx(sum(values) / 400))
    assert r["p99"] == pytest.approx(values[low] + (place - low) * (values[low + 1] - values[low]))


def test_late_loads_counts_rows_loaded_long_after_their_year(spark):
    from ledgerscope.operators.summaries import late_loads
    p = ledger(spark, [("a", 10, 2025, 3), ("a", 20, 2021, 3), ("b", 5, 2021, 3)])
    out = {r["period"].year: r for r in late_loads(p).collect()}
    assert (out[2025]["n"], out[2025]["n_late"], out[2025]["late_share"]) == (1, 0, 0.0)
    assert (out[2021]["n"], out[2021]["n_late"], out[2021]["late_total"]) == (2, 2, Decimal("25.00"))


def test_top_payees_broadcast_path_matches_literal_path(spark, monkeypatch):
    import ledgerscope.operators.concentration as C
    p = ledger(spark, [(f"p{i % 40}", (i * 7) % 50 + 1, 2020 + i % 3, 1, f"case{i % 9}", 2015,
                        None if i % 5 == 0 else f"d{i % 4}") for i in range(400)])
    literal = [tuple(r) for r in C.top_payees(p, limit=10).collect()]
    monkeypatch.setattr(C, "LITERAL_TOP_LIMIT", 0)
    broadcast = [tuple(r) for r in C.top_payees(p, limit=10).collect()]
    assert literal == broadcast and len(literal) == 10
