"""Streaming ingest: the stream's ledger equals the batch build, a restart
resumes without repeating rows, and a replayed micro-batch replaces itself."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerscope.sources.payments import build_ledger
from ledgerscope.streaming.ingest import batch_writer, read_streamed_ledger, start_workbook_ingest, with_row_counts
from ledgerscope.tables import LEDGER_COLUMNS
from workbook_rows import sample_workbooks

SALT = "test-salt"
KEYS = [c for c in LEDGER_COLUMNS if c != "imported_at"]


def version_of(rows, version=1):
    return with_row_counts(rows).withColumn("version", F.lit(version).cast("long"))


def rows_of(df):
    return sorted(tuple(r) for r in df.select(KEYS).collect())


def test_stream_with_restart_equals_batch_build(spark, scratch):
    wr, sf = sample_workbooks(spark)
    landing, ledger, ckpt = f"{scratch}/landing", f"{scratch}/ledger", f"{scratch}/ckpt"
    version_of(wr.where(F.col("source_id") == "A")).coalesce(1).write.mode("append").parquet(landing)
    start_workbook_ingest(spark, landing, sf, ledger, ckpt, SALT).awaitTermination()
    first = read_streamed_ledger(spark, ledger).count()
    start_workbook_ingest(spark, landing, sf, ledger, ckpt, SALT).awaitTermination()
    assert read_streamed_ledger(spark, ledger).count() == first
    version_of(wr.where(F.col("source_id") == "B")).coalesce(1).write.mode("append").parquet(landing)
    start_workbook_ingest(spark, landing, sf, ledger, ckpt, SALT).awaitTermination()
    want = build_ledger(wr, sf, SALT, dt.datetime(2026, 1, 1))
    assert rows_of(read_streamed_ledger(spark, ledger)) == rows_of(want)


def test_replayed_batch_replaces_itself(spark, scratch):
    wr, sf = sample_workbooks(spark)
    write = batch_writer(sf, f"{scratch}/ledger", SALT)
    write(version_of(wr), 0)
    write(version_of(wr), 0)
    got = read_streamed_ledger(spark, f"{scratch}/ledger")
    assert rows_of(got) == rows_of(build_ledger(wr, sf, SALT, dt.datetime(2026, 1, 1)))


def test_workbook_split_over_two_batches_keeps_all_rows(spark, scratch):
    wr, sf = sample_workbooks(spark)
    landing, ledger, ckpt = f"{scratch}/landing", f"{scratch}/ledger", f"{scratch}/ckpt"
    last = wr.agg(F.max("row_idx")).first()[0]
    for part in (F.col("row_idx") < last // 2 + 1, F.col("row_idx") >= last // 2 + 1):
        version_of(wr).where(part).coalesce(1).write.mode("append").parquet(landing)
        start_workbook_ingest(spark, landing, sf, ledger, ckpt, SALT).awaitTermination()
    assert rows_of(read_streamed_ledger(spark, ledger)) == rows_of(build_ledger(wr, sf, SALT, dt.datetime(2026, 1, 1)))


def test_new_version_replaces_the_whole_workbook(spark, scratch):
    wr, sf = sample_workbooks(spark)
    landing, ledger, ckpt = f"{scratch}/landing", f"{scratch}/ledger", f"{scratch}/ckpt"
    last = wr.where("source_id = 'A'").agg(F.max("row_idx")).first()[0]
    shorter = wr.where((F.col("source_id") == "B") | (F.col("row_idx") < last - 6))
    only_cover = wr.where((F.col("source_id") == "B") | (F.col("sheet_idx") == 0))
    counts = []
    for version, rows in enumerate((wr, shorter, only_cover), 1):
        version_of(rows, version).coalesce(1).write.mode("append").parquet(landing)
        start_workbook_ingest(spark, landing, sf, ledger, ckpt, SALT).awaitTermination()
        got = rows_of(read_streamed_ledger(spark, ledger))
        assert got == rows_of(build_ledger(rows, sf, SALT, dt.datetime(2026, 1, 1)))
        counts.append(len(got))
    assert counts[0] > counts[1] > counts[2] > 0


def test_old_version_stays_until_the_new_one_is_complete(spark, scratch):
    wr, sf = sample_workbooks(spark)
    write = batch_writer(sf, f"{scratch}/ledger", SALT)
    write(version_of(wr), 0)
    before = read_streamed_ledger(spark, f"{scratch}/ledger").collect()
    # A corrected workbook without its last payment arrives in two parts.
    corrected = wr.where("source_id = 'A' AND NOT (sheet_idx = 1 AND row_idx = 14)")
    newer = version_of(corrected, 2)
    write(newer.where("row_idx < 9"), 1)
    assert sorted(read_streamed_ledger(spark, f"{scratch}/ledger").collect()) == sorted(before)
    write(newer.where("row_idx >= 9"), 2)
    want = build_ledger(corrected.union(wr.where("source_id = 'B'")), sf, SALT, dt.datetime(2026, 1, 1))
    after = rows_of(read_streamed_ledger(spark, f"{scratch}/ledger"))
    assert after == rows_of(want) and len(after) == len(before) - 1
