"""Landed sources: listing pages, catalog answers, manifests, workbook rows,
the ledger and identity builds, and official totals. All inputs are made up."""

import datetime as dt
import json
from decimal import Decimal


from ledgerscope.sources import catalog, listing, manifest, official, payments, workbooks
from workbook_rows import FILES_SCHEMA, ROWS_SCHEMA, files, n, sample_workbooks, t

SALT = "test-salt"


def test_extract_download_links(spark):
    html = ('<ul><li><A HREF="/Comum/Pagamentos/Download/123" class="x">  2024 &amp; Acumulado </A>'
            '<a href="/comum/pagamentos/download/123">2024 &amp; Acumulado</a>'
            '<a href="/Comum/Outros/Download/9">other</a><a href="/Comum/Pagamentos/Download/77">  </a>'
            '<a href="/Comum/Pagamentos/Download/5">Rel&#225;t&oacute;rio</a></ul>')
    pages = spark.createDataFrame([(10, html), (11, "<p>nothing</p>")], "parent_id bigint, html string")
    got = [tuple(r) for r in listing.extract_download_links(pages).collect()]
    assert got == [("123", "2024 & Acumulado", 10, "/Comum/Pagamentos/Download/123"),
                   ("123", "2024 & Acumulado", 10, "/comum/pagamentos/download/123"),
                   ("5", "Relátório", 10, "/Comum/Pagamentos/Download/5")]


def test_flatten_catalog(spark):
    ok = {"success": True, "result": {"results": [
        {"id": "p1", "title": "Pacote", "resources": [
            {"id": "r1", "name": "Planilha", "format": "xlsx", "url": "u1", "last_modified": None,
             "created": "2024-01-01"},
            {"id": "r2", "format": "CSV", "url": "u2", "created": "2024-01-02"}]},
        {"id": "p2", "resources": [{"id": "r3", "format": "XLSX", "url": "u3", "last_modified": "2025-01-01",
                                    "created": "2024-01-03"}]}]}}
    bad = {"success": False, "error": {"message": "made-up failure"}}
    responses = spark.createDataFrame([(1, json.dumps(ok)), (2, json.dumps(bad))], "response_id bigint, body string")
    got = [tuple(r) for r in catalog.flatten_catalog(responses).collect()]
    assert got == [("p1", "Pacote", "r1", "Planilha", "u1", None, "2024-01-01"),
                   ("p2", "", "r3", "", "u3", "2025-01-01", "2024-01-03")]
    assert [r["response_id"] for r in catalog.catalog_errors(responses).collect()] == [2]


def test_select_data_files(spark):
    sf = spark.createDataFrame(files([
        ("3", "payments", "2024 - Acumulado", None), ("1", "payments", "2024 - Acumulado (retificado)", None),
        ("2", "payments", "DECRETO 1 de 2019 - Acumulado", None), ("4", "payments", "Acumulado geral", None),
        ("5", "payments", "2019 acumulado", None), ("6", "totals", "2020 Acumulado", None),
        ("7", "payments", "Pagamentos 2018 Acumulado", None)]), FILES_SCHEMA)
    got = [(r["source_id"], r["pay_year"], r["file_seq"]) for r in manifest.select_data_files(sf).collect()]
    assert sorted(got, key=lambda x: x[2]) == [("7", 2018, 1), ("1", 2024, 2), ("3", 2024, 3)]


def test_detect_headers_and_unify(spark):
    wr, _ = sample_workbooks(spark)
    h = {r["source_id"]: r for r in workbooks.detect_headers(wr).collect()}
    assert (h["A"]["sheet_idx"], h["A"]["header_row"]) == (1, 7)
    assert h["A"]["fields"][0] is None and h["A"]["fields"][1] == "name"
    assert h["B"]["fields"][4] == "social_security"
    u = {(r["source_id"], r["row_idx"]): r for r in workbooks.unify_layouts(wr).collect()}
    assert u[("A", 8)]["gross"]["text"] == "R$ 1.234,56"
    assert u[("A", 13)]["pay_month"] is None
    assert u[("A", 15)]["name"] is None and u[("A", 15)]["gross"] is None
    assert u[("A", 16)]["name"] is None and u[("A", 16)]["gross"]["num"] == 1324.56
    assert u[("B", 7)]["judicial_account"] is None and u[("B", 7)]["court"]["text"] == "Vara Única"


def test_rightmost_duplicate_position_wins(spark):
    header = [t("Beneficiário"), t("CPF"), t("Processo Judicial"), t("Valor Bruto"), t("Valor Bruto")]
    rows = [("Z", 1, 0, 0, header), ("Z", 1, 0, 1, [t("a"), t("b"), t("c"), t("1"), t("2")]),
            ("Z", 1, 0, 2, [t("a"), t("b"), t("c"), t("1")])]
    u = {r["row_idx"]: r for r in workbooks.unify_layouts(spark.createDataFrame(rows, ROWS_SCHEMA)).collect()}
    assert u[1]["gross"]["text"] == "2" and u[2]["gross"]["text"] == "1"


def test_build_ledger_and_payees(spark):
    wr, sf = sample_workbooks(spark)
    at = dt.datetime(2026, 5, 1)
    led = payments.build_ledger(wr, sf, SALT, at).collect()
    assert len(led) == 4
    by_case = {(r["case_id"], r["pay_month"]): r for r in led}
    first = by_case[("0000001-00.2015.8.08.0001", 3)]
    assert first["gross"] == Decimal("1234.56") and first["case_year"] == 2015 and first["court_no"] == "2"
    assert first["period"] == dt.date(2025, 3, 1) and first["imported_at"] == at
    assert by_case[("0000002-00.2016.8.08.0001", 4)]["district"] == "Norte"
    assert by_case[("proc 9", 6)]["gross"] == Decimal("-10.00")
    assert by_case[("0000005-00.2010.8.08.0001", 12)]["social_security"] == Decimal("1.00")
    assert first["payee_id"] == by_case[("0000002-00.2016.8.08.0001", 4)]["payee_id"]
    ids = {r["name_norm"]: r for r in payments.build_payees(wr, sf, SALT).collect()}
    assert set(ids) == {"ana beatriz souza", "carlos lima"}
    assert ids["carlos lima"]["name"] == "Carlos Lima"
    assert ids["carlos lima"]["tax_masks"] == ["***999999**"]
    assert ids["ana beatriz souza"]["tax_masks"] == ["***.123.4**", "***12345***"]
    assert ids["ana beatriz souza"]["payee_id"] == first["payee_id"]


def test_payees_first_spelling_follows_load_order(spark):
    wr, sf = sample_workbooks(spark)
    ids = {r["name_norm"]: r["name"] for r in payments.build_payees(wr, sf, SALT).collect()}
    assert ids["ana beatriz souza"] == "Ana Beatriz Souza"


def test_official_totals(spark):
    rows = [("T", 9, 0, 0, [t("Quantitativo")]), ("T", 9, 0, 1, [t("Período"), t("Pedidos")]),
            ("T", 9, 0, 2, [t("16 de abril de 2024 a 15 de maio de 2024:"), n(10.0), t("1.234"), t("1.234,56")]),
            ("T", 9, 0, 3, [t("16 de maio de 2024 a 15 de junho de 2024"), n(12.7), n(0.0), n(0.0)]),
            ("T", 9, 1, 0, [t("31 de fevereiro de 2024 a 15 de março de 2024"), n(1.0), n(1.0), n(1.0)]),
            ("T", 9, 1, 1, [t("Total geral"), n(1.0), n(1.0), n(1.0)]),
            ("T", 9, 1, 2, [t("16 de junho de 2024 a 15 de julho de 2024"), t("x"), n(1.0), n(1.0)]),
            ("T", 9, 1, 3, [t("16 de julho de 2024 a 15 de agosto de 2024"), n(1.0)])]
    wr = spark.createDataFrame(rows, ROWS_SCHEMA)
    sf = spark.createDataFrame(files([("T", "totals", "Quantitativo", "2026-01-01T00:00:00")]), FILES_SCHEMA)
    got = [(r["period_start"], r["ref_month"], r["period_label"], r["n_requests"], r["n_reviews"], r["gross"],
            r["source_modified"]) for r in official.build_official_totals(wr, sf).orderBy("row_idx").collect()]
    assert got == [
        (dt.date(2024, 4, 16), "2024-05", "16 de abril de 2024 a 15 de maio de 2024", 10, 1234, Decimal("1234.56"),
         "2026-01-01T00:00:00"),
        (dt.date(2024, 5, 16), "2024-06", "16 de maio de 2024 a 15 de junho de 2024", 12, 0, Decimal("0.00"),
         "2026-01-01T00:00:00")]
    labels = official.parse_period_labels(wr, sf).count()
    assert labels == 4


def test_latest_snapshot_ties(spark):
    cols = ("period_start date, period_end date, ref_month string, period_label string, n_requests int, "
            "n_reviews int, gross decimal(18,2), source_id string, source_modified string, imported_at timestamp")
    a, b = dt.date(2024, 4, 16), dt.date(2024, 5, 15)
    when = dt.datetime(2026, 1, 1)
    rows = [(a, b, "2024-05", "x", 1, 1, Decimal("1"), "s2", "2025-01-01", when),
            (a, b, "2024-05", "x", 2, 2, Decimal("2"), "s1", "2025-01-01", when),
            (a, b, "2024-05", "x", 3, 3, Decimal("3"), "s0", None, when)]
    out = official.latest_snapshot(spark.createDataFrame(rows, cols)).collect()
    assert [(r["source_id"], r["n_requests"]) for r in out] == [("s1", 2)]


def test_official_overlaps(spark):
    cols = ("period_start date, period_end date, ref_month string, period_label string, n_requests int, "
            "n_reviews int, gross decimal(18,2), source_id string, source_modified string, imported_at timestamp")
    when = dt.datetime(2026, 1, 1)
    rows = [(dt.date(2024, 4, 16), dt.date(2024, 5, 15), "2024-05", "a", 1, 1, Decimal("1"), "s", None, when),
            (dt.date(2024, 5, 1), dt.date(2024, 5, 31), "2024-05", "b", 1, 1, Decimal("2"), "s", None, when),
            (dt.date(2024, 5, 16), dt.date(2024, 6, 15), "2024-06", "c", 1, 1, Decimal("3"), "s", None, when)]
    out = [(r["period_start"], r["overlap_days"])
           for r in official.official_overlaps(spark.createDataFrame(rows, cols)).collect()]
    assert out == [(dt.date(2024, 5, 1), 15), (dt.date(2024, 5, 16), 16)]
