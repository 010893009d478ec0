"""Roster linkage, cohort resolution and the public views of identities.

All names below are made up for the tests.
"""

import difflib

import pytest

from ledgerscope.functions.text import fold_name_text
from ledgerscope.operators import identity as I

PAYEES = [
    ("ADV_000000000001", "Ana Beatriz Souza", []),
    ("ADV_000000000002", "ANA BEATRIZ SOUZA", ["***12345***"]),
    ("ADV_000000000003", "Carlos Eduardo Lima", ["***.123.4**", "***123456**"]),
    ("ADV_000000000004", "Fernanda Rocha Alves", []),
    ("ADV_000000000005", "Fernando Rocha Alves", []),
]
ROSTER = [
    (1, "Presidente", "Ana  Beatriz Souza"),
    (2, "Membro", "Carlos Eduardo Lina"),
    (3, "Membro", "   "),
    (4, "Membro", "Zé Ninguém"),
    (5, "Vice-Presidente", "carlos eduardo lima"),
    (6, "Membro", "Fernandx Rocha Alves"),
]


@pytest.fixture()
def payees(spark):
    return spark.createDataFrame(PAYEES, "payee_id string, name string, tax_masks array<string>")


@pytest.fixture()
def roster(spark):
    return spark.createDataFrame(ROSTER, "roster_seq bigint, role string, name string")


def brute_force(roster_name, names, cutoff=0.85):
    """Best candidate as a plain scan over all names would pick it."""
    q = fold_name_text(roster_name)
    keys = sorted({fold_name_text(n) for n in names})
    if q in keys:
        return q, "exact"
    best = difflib.get_close_matches(q, keys, n=1, cutoff=cutoff)
    return (best[0], "fuzzy") if best else (None, "not_found")


def test_match_roster(spark, payees, roster):
    out = {r["roster_seq"]: r for r in I.match_roster(roster, payees).collect()}
    assert 3 not in out
    assert out[1]["method"] == "exact" and out[1]["payee_id"] == "ADV_000000000001"
    assert out[2]["method"] == "fuzzy" and out[2]["matched_name"] == "Carlos Eduardo Lima"
    assert out[4]["method"] == "not_found" and out[4]["payee_id"] is None
    assert out[1]["input_name"] == "Ana  Beatriz Souza"


def test_match_roster_agrees_with_brute_force(spark, payees, roster):
    out = {r["roster_seq"]: r for r in I.match_roster(roster, payees).collect()}
    names = [p[1] for p in PAYEES]
    for seq, _, name in ROSTER:
        if not name.strip():
            continue
        key, method = brute_force(name, names)
        assert out[seq]["method"] == method
        if key is not None:
            assert fold_name_text(out[seq]["matched_name"]) == key


def test_fuzzy_tie_goes_to_greatest_name(spark, payees, roster):
    out = {r["roster_seq"]: r for r in I.match_roster(roster, payees).collect()}
    # 'fernandx' is equally close to 'fernanda' and 'fernando'.
    assert out[6]["matched_name"] == "Fernando Rocha Alves"


def test_match_summary_and_cohort(spark, payees, roster):
    m = I.match_roster(roster, payees)
    s = I.match_summary(m).first()
    assert (s["n"], s["n_exact"], s["n_fuzzy"], s["n_not_found"]) == (5, 2, 2, 1)
    cohort = {r["payee_id"]: (r["role"], r["precedence"]) for r in I.resolve_cohort(m).collect()}
    assert cohort["ADV_000000000003"] == ("Vice-Presidente", 2)
    assert cohort["ADV_000000000001"] == ("Presidente", 1)


def test_unknown_role_ranks_last(spark):
    df = spark.createDataFrame([("Conselheira",), ("Membro",), ("Secretário Geral",)], "role string")
    assert [r[0] for r in df.select(I.role_precedence(df["role"])).collect()] == [9, 5, 3]


def test_identity_audit(spark, payees):
    r = I.identity_audit(payees).first()
    assert (r["n_payees"], r["n_multi_mask"]) == (5, 1)


def test_attach_names_and_mask_roles(spark, payees):
    cohort = spark.createDataFrame([("ADV_000000000003", "Membro", 5), ("ADV_x", "Presidente", 1)],
                                   "payee_id string, role string, precedence int")
    named = {r["payee_id"]: r["name"] for r in I.attach_names(cohort, payees).collect()}
    assert named == {"ADV_000000000003": "Carlos Eduardo Lima", "ADV_x": None}
    masked = [(r["payee_id"], r["role"], r["seq"]) for r in I.mask_roles(cohort).orderBy("seq").collect()]
    assert masked == [("ADV_x", "Membro", 1), ("ADV_000000000003", "Membro", 2)]


def test_public_edition_cannot_link(spark, roster):
    public = spark.createDataFrame([("ADV_1", 1)], "payee_id string, n_tax_masks int")
    stored = spark.createDataFrame([("ADV_1", "Membro", 5)], "payee_id string, role string, precedence int")
    cohort, _ = I.link_committee_roster(roster, public, stored)
    assert [r["payee_id"] for r in cohort.collect()] == ["ADV_1"]


def test_salted_join_for_large_rosters_gives_same_matches(spark, payees, roster, monkeypatch):
    small = sorted(tuple(r) for r in I.match_roster(roster, payees).collect())
    monkeypatch.setattr(I, "ROSTER_BROADCAST_LIMIT", 0)
    salted = sorted(tuple(r) for r in I.match_roster(roster, payees).collect())
    assert salted == small


def test_attach_names_on_public_edition_is_unchanged(spark):
    public = spark.createDataFrame([("ADV_1", 1)], "payee_id string, n_tax_masks int")
    cohort = spark.createDataFrame([("ADV_1", "Membro", 5)], "payee_id string, role string, precedence int")
    assert I.attach_names(cohort, public).columns == cohort.columns


def test_match_roster_on_public_edition_is_empty(spark, roster):
    public = spark.createDataFrame([("ADV_1", 1)], "payee_id string, n_tax_masks int")
    out = I.match_roster(roster, public)
    assert out.count() == 0
    assert out.columns == ["roster_seq", "role", "input_name", "payee_id", "matched_name", "method"]
