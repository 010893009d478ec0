"""Small hand-made ledgers for operator tests (all values made up)."""

import datetime as dt
from decimal import Decimal

SCHEMA = ("payee_id string, case_id string, case_year int, gross decimal(18,2), net decimal(18,2), "
          "income_tax decimal(18,2), social_security decimal(18,2), district string, court_no string, "
          "court string, judicial_account string, pay_year int, pay_month int, period date, "
          "source_id string, imported_at timestamp")


def payment(payee, gross, year=2021, month=1, case="0000001-00.2015.8.08.0001", case_year=2015,
            district="Centro", court="Vara Cível"):
    return (payee, case, case_year, Decimal(str(gross)), None, None, None, district, "1", court, None,
            year, month, dt.date(year, month, 1), "s1", dt.datetime(2026, 1, 1))


def ledger(spark, items):
    return spark.createDataFrame([payment(*i) if isinstance(i, tuple) else i for i in items], SCHEMA)


def cohort(spark, ids):
    return spark.createDataFrame([(i, "Membro", 5) for i in ids], "payee_id string, role string, precedence int")
