"""Audits of the ledger and of identities, against plain restatements."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from helpers import DATA_DIR, shuffled_rows
from ledger_rows import ledger
from ledgerscope.operators import audits, detectors, identity, identity_faults
from ledgerscope.plans import jobs
from ledgerscope.tables import read_table


def test_merged_namesakes(spark):
    # Made-up tax masks.
    masks = {"a": ["***42351***", "***423517**", "***90000***"], "b": ["***42351***", "***423517**", "***.423.5**"],
             "c": ["x", ""], "d": [], "e": ["***1***", "***2***", "***1***"], "f": None}
    for order in (1, -1):
        payees = spark.createDataFrame([(k, k, m and m[::order]) for k, m in masks.items()], "payee_id string, name string, tax_masks array<string>")
        got = identity_faults.merged_namesakes(payees, ledger(spark, [("a", 10), ("a", 10), ("b", 5)])).collect()
        assert {tuple(r) for r in got} == {("a", 2, 2, Decimal("20.00")), ("e", 2, 0, Decimal("0.00"))}


def test_few_pairs_are_scored(spark):
    folder = f"{DATA_DIR}/sf0.01"
    names = identity.normalize_names(read_table(spark, folder, "payees")).select(F.col("name_norm").alias("cand")).distinct()
    roster = identity.normalize_names(read_table(spark, folder, "roster").withColumn("payee_id", F.lit(""))).where("name_norm <> ''")
    roster = roster.withColumn("roster_seq", F.monotonically_increasing_id())
    scored = identity.similar_pairs(roster, names, 0.85, 100).count()
    assert scored < 0.01 * roster.count() * names.count()


def test_exposure_of_an_empty_ledger(spark):
    rows = audits.exposed_payees(ledger(spark, [])).collect()
    assert len(rows) == 31 and not any(r["n_payments"] or r["n_payees"] for r in rows)


def test_combinations_are_compared_without_shuffling_each(spark):
    # Made-up payments: every case is paid once or twice, and the other facts have few values.
    payments = spark.range(20_000).selectExpr(
        "concat('P', id % 500) AS payee_id", "concat('C', id div 2) AS case_id", "concat('D', id % 7) AS district",
        "concat('V', id % 3) AS court", "id % 12 AS period", "id % 9000 AS gross")
    assert shuffled_rows(audits.exposed_payees(payments)) < 5 * 20_000


def test_findings_register(spark):
    folder = f"{DATA_DIR}/sf0.01"
    payments = read_table(spark, folder, "payments")
    found = {name: Counter(r["top_payee" if name == "court_dominance" else "payee_id"] for r in getattr(detectors, name)(payments, **more).collect())
             for name in audits.DETECTORS for more in [{} if name == "geographic_spread" else {"limit": 50_000}]}
    totals = {r["payee_id"]: r["t"] for r in payments.groupBy("payee_id").agg(F.sum("gross").alias("t")).collect()}
    want = {(p, sum(found[d][p] > 0 for d in found), *(found[d][p] for d in audits.DETECTORS), totals[p]) for p in set().union(*found.values())}
    assert {tuple(r) for r in jobs.build_findings_register(spark, folder).collect()} == want
