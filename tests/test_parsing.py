"""Cell-level parsing rules as table tests: period labels, header and name
folding, pseudonyms, case-number years, amounts, months and counts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerscope.functions.dates import case_year, clean_label, month_number, period_bounds
from ledgerscope.functions.hashing import pseudonym
from ledgerscope.functions.money import official_amount, official_count, payment_amount
from ledgerscope.functions.text import cell_text, header_key, name_key, number_text

CELL = "struct<text:string,num:double>"


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


PERIODS = [
    ("16 de abril de 2024 a 15 de maio de 2024", dt.date(2024, 4, 16), dt.date(2024, 5, 15)),
    ("16 de abril de 2024 a 15 de maio de 2024: ", dt.date(2024, 4, 16), dt.date(2024, 5, 15)),
    ("16 de setembro de 2023 a 15 outubro de 2023", dt.date(2023, 9, 16), dt.date(2023, 10, 15)),
    ("16 de março de 2023 a 15 de abril de 2023:", dt.date(2023, 3, 16), dt.date(2023, 4, 15)),
    ("16 de dezembro de 2023 a 15 de janeiro de 2024", dt.date(2023, 12, 16), dt.date(2024, 1, 15)),
    ("", None, None),
    ("Total geral", None, None),
    (None, None, None),
    ("16 de xyz de 2024 a 15 de maio de 2024", None, None),
    ("31 de fevereiro de 2024 a 15 de março de 2024", None, None),
    ("16 DE ABRIL DE 2024  a 15 de MAIO de 2024", dt.date(2024, 4, 16), dt.date(2024, 5, 15)),
]


def test_period_labels(spark):
    df = one_col(spark, [p[0] for p in PERIODS])
    start, end = period_bounds(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(start, end).collect()]
    assert got == [(p[1], p[2]) for p in PERIODS]


def test_clean_label(spark):
    df = one_col(spark, ["  16 de abril de 2024 a 15 de maio de 2024:: ", "x"])
    assert [r[0] for r in df.select(clean_label(F.col("v"))).collect()] == [
        "16 de abril de 2024 a 15 de maio de 2024", "x"]


def test_header_folding(spark):
    df = one_col(spark, ["Nome do Beneficiário", "Vara/Nome", "CPF", "  Mês do  Pagamento ", "Valor - Bruto"])
    got = [r[0] for r in df.select(header_key(F.col("v"))).collect()]
    assert got == ["nome do beneficiario", "vara/nome", "cpf", "mes do pagamento", "valor  bruto"]


def test_name_key(spark):
    # Made-up names for the test.
    df = one_col(spark, ["José  da  Silva ", "MARIA OLIVEIRA", "Ana Lúcia\tSouza", "d'Ávila-Néto"])
    got = [r[0] for r in df.select(name_key(F.col("v"))).collect()]
    assert got == ["jose da silva", "maria oliveira", "ana lucia souza", "d'avila-neto"]


def test_name_key_idempotent(spark):
    df = one_col(spark, ["Ébano  Ça Ñu"]).select(name_key(F.col("v")).alias("v"))
    assert df.select(name_key(F.col("v"))).first()[0] == df.first()[0]


def test_pseudonym(spark):
    # Made-up name and salts for the test.
    df = one_col(spark, ["João Silva", "JOAO  SILVA", "João Silva"]).select(name_key(F.col("v")).alias("k"))
    fixed = [r[0] for r in df.select(pseudonym(F.col("k"), "fixed-salt")).collect()]
    assert fixed == ["ADV_63520586c1e4"] * 3
    other = df.select(pseudonym(F.col("k"), "other-salt")).first()[0]
    assert other != fixed[0] and other.startswith("ADV_") and len(other) == 16


CASE_YEARS = [
    ("0000001-00.2011.8.08.0001", 2011), ("5000002-00.2024.8.08.0002", 2024), (None, None), ("", None),
    ("processo antigo 12345/2010", None), ("garbage", None), ("0000001-00.1850.8.08.0001", None),
    ("0000001-00.2300.8.08.0001", None), ("0000001-00.1980.8.08.0001", 1980),
    ("Proc 0000001-00.2015.8.08.0001 (extra)", 2015),
]


def test_case_year(spark):
    df = one_col(spark, [c[0] for c in CASE_YEARS])
    assert [r[0] for r in df.select(case_year(F.col("v"))).collect()] == [c[1] for c in CASE_YEARS]


AMOUNTS = [
    (("R$ 1.234,56", None), Decimal("1234.56")), (("1234.56", None), Decimal("1234.56")),
    (("12,5", None), Decimal("12.50")), (("1.234", None), Decimal("1.23")), (("-", None), None),
    (("n/d", None), None), (("nan", None), None), (("", None), None), ((None, None), None),
    ((None, 927.81), Decimal("927.81")), ((None, 0.0), Decimal("0.00")), (("R$ -10,00", None), Decimal("-10.00")),
    ((None, 2.005), Decimal("2.01")), (("12d", None), None),
]


def test_payment_amounts(spark):
    df = spark.createDataFrame([(a[0],) for a in AMOUNTS], f"c {CELL}")
    assert [r[0] for r in df.select(payment_amount(F.col("c"))).collect()] == [a[1] for a in AMOUNTS]


def test_official_numbers(spark):
    cells = [("1.234,56", None), ("1234.56", None), ("1.234", None), (None, 12.5), ("1.234.567,89", None), ("x", None)]
    df = spark.createDataFrame([(c,) for c in cells], f"c {CELL}")
    got = [(r[0], r[1]) for r in df.select(official_amount(F.col("c")), official_count(F.col("c"))).collect()]
    assert got == [(Decimal("1234.56"), 123456), (Decimal("123456.00"), 123456), (Decimal("1234.00"), 1234),
                   (Decimal("12.50"), 12), (Decimal("1234567.89"), 123456789), (None, None)]


@pytest.mark.parametrize("text,month", [("MARÇO", 3), ("Março", 3), ("DEZEMBRO/2024", 12), ("JAN", None),
                                        ("", None), ("  abril ", 4), ("outubro de 2025", 10)])
def test_month_number(spark, text, month):
    assert one_col(spark, [text]).select(month_number(F.col("v"))).first()[0] == month


def test_cell_text(spark):
    cells = [(None, 1.0), (None, 20.48), ("  x ", None), ("   ", None), (None, None), (None, -3.5),
             (None, 64757962920198080038.0), (None, 1e-7), (None, 1e25)]
    df = spark.createDataFrame([(c,) for c in cells], f"c {CELL}")
    assert [r[0] for r in df.select(cell_text(F.col("c"))).collect()] == [
        "1", "20.48", "x", None, None, "-3.5", "64757962920198080000", "0.0000001", "10000000000000000000000000"]


@pytest.mark.parametrize("text, start, end", [
    ("16abrilde 2024a15 de maio2024", "2024-04-16", "2024-05-15"),
    ("12 de xyz de 2020 a 1 de maio de 2021 a 3 de junho de 2021", "2021-05-01", "2021-06-03"),
    ("1 de março de 2022 a 31 de fevereiro de 2022", None, None),
])
def test_period_labels_with_missing_spaces_or_false_starts(spark, text, start, end):
    found = spark.createDataFrame([(text,)], "v string").select(*period_bounds(F.col("v"))).first()
    assert [d and d.isoformat() for d in found] == [start, end]


def test_number_text_is_plain_in_both_ansi_modes(spark):
    numbers = {0.0: "0", -2.5: "-2.5", 100.0: "100", 0.0000001: "0.0000001", 1234567.89: "1234567.89", 1e21: "1" + "0" * 21}
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            rows = spark.createDataFrame([(n,) for n in numbers], "num double").select("num", number_text(F.col("num")).alias("text"))
            assert {r["num"]: r["text"] for r in rows.collect()} == numbers
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
