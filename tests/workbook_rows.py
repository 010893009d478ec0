"""Hand-made sheet rows and manifests for source tests (all values made up)."""

import datetime as dt

ROWS_SCHEMA = ("source_id string, file_seq bigint, sheet_idx int, row_idx int, "
               "cells array<struct<text:string,num:double>>")
FILES_SCHEMA = ("source_id string, source_kind string, label string, parent_id bigint, url string, "
                "last_modified string, fetched_at timestamp")


def t(x):
    return (x, None)


def n(x):
    return (None, x)


NEW_HEADER = ["Item", "Beneficiário", "CPF", "Processo Judicial", "Valor Líquido", "Retenção IRRF", "Valor Bruto",
              "Comarca", "Vara", "Nome da Vara", "Conta Judicial", "Mês do Pagamento"]
OLD_HEADER = ["NOME DO BENEFICIÁRIO", "cpf", "Processo Judicial", "Valor Líquido", "Valor INSS", "Valor IRRF",
              "Valor Bruto", "Comarca", "Vara", "Vara/Nome", "Mês do Pagamento"]


def payment_sheet(source_id, file_seq, sheet_idx, header, body, header_row=6):
    out = [(source_id, file_seq, sheet_idx, i, [t(f"Cabeçalho {i}")]) for i in range(header_row)]
    out.append((source_id, file_seq, sheet_idx, header_row, [t(h) for h in header]))
    for k, cells in enumerate(body, header_row + 1):
        out.append((source_id, file_seq, sheet_idx, k, cells))
    return out


def files(rows):
    return [(sid, kind, label, 1, f"/Comum/Pagamentos/Download/{sid}", modified, dt.datetime(2026, 1, 1))
            for sid, kind, label, modified in rows]


def sample_workbooks(spark):
    """Two payment files: a 2025 file with a cover sheet and an old-layout 2019 file."""
    body_new = [
        [n(1.0), t("Ana Beatriz Souza "), t("***12345***"), t("0000001-00.2015.8.08.0001"), n(90.0), n(0.0),
         t("R$ 1.234,56"), t("Centro"), n(2.0), t("Vara Cível"), t("0001/1"), t("MARÇO")],
        [n(2.0), t("ANA BEATRIZ  SOUZA"), t("***.123.4**"), t("0000002-00.2016.8.08.0001"), None, None,
         n(100.0), t(" Norte "), t("1ª"), t("Vara Criminal"), None, t("abril/2025")],
        [n(3.0), t("   "), t("x"), t("0000003-00.2016.8.08.0001"), None, None, n(5.0), None, None, None, None,
         t("Maio")],
        [n(4.0), t("Carlos Lima"), None, t("proc 9"), None, None, t("0"), None, None, None, None, t("Maio")],
        [n(5.0), t("Carlos Lima"), None, t("proc 9"), None, None, t("-10,00"), None, None, None, None, t("JAN")],
        [n(6.0), t("Carlos Lima"), None, t("proc 9"), None, None, t("-10,00")],
        [n(7.0), t("Carlos Lima"), None, t("proc 9"), None, None, t("-10,00"), None, None, None, None,
         t("junho")],
        [],
        [t("TOTAL"), None, None, None, None, None, n(1324.56)],
    ]
    body_old = [[t("Carlos Lima"), t("***999999**"), t("0000005-00.2010.8.08.0001"), n(50.0), n(1.0), n(2.0),
                 n(60.0), t("Sul"), n(3.0), t("Vara Única"), t("Dezembro")]]
    rows = ([("A", 1, 0, 0, [t("Capa")])]
            + payment_sheet("A", 1, 1, NEW_HEADER, body_new, header_row=7)
            + payment_sheet("B", 2, 0, OLD_HEADER, body_old))
    wr = spark.createDataFrame(rows, ROWS_SCHEMA)
    sf = spark.createDataFrame(files([("A", "payments", "2025 - Acumulado", None),
                                      ("B", "payments", "2019 - Acumulado", None)]), FILES_SCHEMA)
    return wr, sf
