"""The command-line runner lists jobs and writes a job's result."""

from helpers import DATA_DIR
from ledgerscope.__main__ import available, main


def test_lists_every_table_job():
    names = available()
    assert {"gini", "top_payees", "build_ledger", "match_roster", "late_loads"} <= set(names)


def test_writes_a_result(spark, scratch):
    main(["top_payees", f"{DATA_DIR}/sf0.01", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 50
