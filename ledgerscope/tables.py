"""Table names, reading helpers and stored schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"

LEDGER_COLUMNS = [
    "payee_id", "case_id", "case_year", "gross", "net", "income_tax",
    "social_security", "district", "court_no", "court", "judicial_account",
    "pay_year", "pay_month", "period", "source_id", "imported_at",
]

OFFICIAL_COLUMNS = [
    "period_start", "period_end", "ref_month", "period_label", "n_requests",
    "n_reviews", "gross", "source_id", "source_modified", "imported_at",
]

CELL = "struct<text:string,num:double>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def total_of(col) -> "F.Column":
    """Sum of a money column as ``decimal(38,2)``."""
    return F.sum(col).cast(TOTAL)


def ratio(num, den) -> "F.Column":
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(F.col(num).cast("double") if isinstance(num, str) else num.cast("double"),
                        F.col(den).cast("double") if isinstance(den, str) else den.cast("double"))


# Row bound below which a dimension-sized frame is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it holds at most ``max_rows``
    rows; beyond that the join shuffles both sides instead."""
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_if_bounded(df: DataFrame, bound: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when ``bound``, a proven upper limit of its rows (such
    as the row count of the manifest it derives from), is within ``max_rows``."""
    return F.broadcast(df) if bound <= max_rows else df
