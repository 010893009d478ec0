"""What the text operators share: words, missing texts and row numbers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.session import job_folder, materialize

SPACES = "\t\n\x0b\f\r"


def text_of(column: str | Column) -> Column:
    """The text, empty where it is missing."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order: runs of anything but ASCII white space.

    Splitting at a single character takes half the time of a pattern.
    """
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " ", -1), "")


def number_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole in ``row``, with a unique ``row_id``.

    Decisions refer to rows by this number, so that repeated or missing
    document ids cannot mix rows up and no column name can clash. The numbers
    hold for one reading of ``docs`` only: how a table is split among tasks
    depends on the cores at hand, so another reading may number it otherwise.
    What joins rows by number starts from ``store_numbered``.
    """
    return docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id"))


def map_texts(docs: DataFrame, values: Callable[[list[str]], pa.Array], column: str) -> DataFrame:
    """``row_id``, ``doc_id`` in its own type and what ``values`` finds in each whole text.

    ``values`` takes a batch of texts, missing ones as empty, and returns one
    entry for each. ``column`` is the name and type of the result.
    """
    texts = number_rows(docs).select("row_id", "row.doc_id", text_of("row.text").alias("text"))

    def batches(tables):
        for batch in tables:
            found = values(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), found], ["row_id", "doc_id", column.split()[0]])

    return texts.mapInArrow(batches, f"row_id long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, {column}")


def collect_sample(found: DataFrame, max_bytes: int) -> pd.DataFrame:
    """Rows of ``found`` that together hold at most ``max_bytes`` in binary columns.

    One row for each ``doc_id`` counts. Rows are taken in the order of a hash
    of the id, so that the sample leans to no kind. Single rows above a
    hundredth of ``max_bytes`` are left out. ``found`` must have a bounded
    number of ids.
    """
    values = [f for f in found.schema.fields if f.name != "doc_id"]
    size = reduce(Column.__add__, (F.octet_length(f.name).cast("long") for f in values if f.dataType.simpleString() == "binary"))
    rows = materialize(found.where(size * 100 <= max_bytes)
                       .groupBy("doc_id").agg(F.min(F.struct(*(f.name for f in values))).alias("kept"))
                       .select("doc_id", F.xxhash64("doc_id").alias("draw"), "kept.*"))
    sizes = rows.select("draw", size.alias("size")).toPandas().groupby("draw")["size"].sum()
    fits = sizes.index[sizes.cumsum() <= max_bytes]
    chosen = rows.where(F.col("draw") <= int(fits[-1])) if len(fits) else rows.where("false")
    return chosen.toArrow().to_pandas().sort_values("draw", ignore_index=True)


def store(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once to the shared checkpoint folder and read from there."""
    path = job_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def store_numbered(docs: DataFrame) -> DataFrame:
    """``number_rows``, written once to the shared checkpoint folder.

    Every reading of the result finds the same number at the same row. Being
    stored by column, it lets each reader skip the columns it doesn't use.
    """
    return store(number_rows(docs), "numbered_rows")


def without_rows(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose ``row_id`` is not in ``dropped``, with their own columns."""
    return numbered.join(dropped.select("row_id"), "row_id", "left_anti").select("row.*")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, largest_share: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group, however large a group is.

    ``groups`` has one row for each value of ``key``, missing ones together,
    and ``n_rows``, its number of rows. Fewer than ``largest_share`` groups can
    hold more than that share of all rows each. Those are sent to where the
    rows are, and only the rows of smaller groups move. ``rows`` is read twice
    and so has to be stored.
    """
    groups = materialize(groups.withColumnRenamed(key, "group_key"))
    total = groups.agg(F.sum("n_rows")).first()[0] or 0
    is_large = F.col("n_rows") * largest_share > total
    same = F.col(key).eqNullSafe(F.col("group_key"))
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    moved = rows.join(large, same, "left_anti").join(small, same)
    return rows.join(large, same).unionByName(moved).drop("group_key", "n_rows")
