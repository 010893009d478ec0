"""Table jobs without reference SQL, against row-by-row Python statements of
the same rules over the sample tables and the odd tables."""

import difflib
import math
from decimal import Decimal

import pytest
from helpers import DATA_DIR
from ledgerscope.plans import jobs, reports

FOLDERS = ["sf0.01", "odd"]


def fold(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def same(got, want):
    g = sorted((tuple(fold(x) for x in r) for r in got), key=repr)
    w = sorted((tuple(fold(x) for x in r) for r in want), key=repr)
    assert g == w


def midrank_test(cohort_totals, rest_totals):
    n1, n2 = len(cohort_totals), len(rest_totals)
    if n1 == 0 or n2 == 0:
        return 0.0, 0.0, 1.0, 0.5
    values = sorted(cohort_totals + rest_totals)
    first = {}
    count = {}
    for i, v in enumerate(values, 1):
        first.setdefault(v, i)
        count[v] = count.get(v, 0) + 1
    w = sum(first[v] + (count[v] - 1) / 2 for v in cohort_totals)
    u = w - n1 * (n1 + 1) / 2
    z = (u - n1 * n2 / 2) / math.sqrt(n1 * n2 * (n1 + n2 + 1) / 12)
    return u, z, math.erfc(abs(z) / math.sqrt(2)), u / (n1 * n2)


@pytest.mark.parametrize("name", FOLDERS)
def test_cohort_sample(spark, name):
    folder = f"{DATA_DIR}/{name}"
    totals = {r["payee_id"]: r for r in reports.cohort_totals(spark, folder).collect()}
    got = [r for r in reports.cohort_sample(spark, folder).collect()]
    ids = [r["payee_id"] for r in got]
    assert len(ids) == len(set(ids))
    members = [k for k, r in totals.items() if r["grp"] == "cohort"]
    rest = [k for k, r in totals.items() if r["grp"] == "rest"]
    assert set(members) <= set(ids)
    assert len(ids) == (len(members) + min(1500, len(rest)) if members else 0)
    assert all(tuple(r) == tuple(totals[r["payee_id"]]) for r in got)
