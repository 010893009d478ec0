"""Stored tables that change all at once or not at all.

A warehouse is a folder. Every write of a table goes to a new version folder, and
nothing that exists is touched. A snapshot then names the folders that make up each
table; it is written last, and readers follow the newest finished one. A job that
stops before its snapshot leaves all tables as they were, and running it again is
always safe.

    <root>/<table>/version=<id>/...                 a whole table
    <root>/<table>/version=<id>/<column>=<value>/   one part of a divided table
    <root>/snapshots/<number>/                      one row for each table

Parts can be replaced on their own, so a refreshed year of a ledger costs as much
as that year. Older versions stay for readers that still use them; remove them by
the age of their folders when they are no longer needed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT = "table string, schema string, parts map<string,string>"
WHOLE = ""
# Files that a task writes at the same time; Spark sorts the rows of any further parts.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 50


@dataclass
class Change:
    """New content of a table.

    ``divided_by`` names the column whose values are stored apart. ``replaced``
    lists the values to replace; all others stay. Without it, the whole table
    is replaced.
    """

    rows: DataFrame
    divided_by: str | None = None
    replaced: list | None = None


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def tables(self) -> set[str]:
        """The names of all tables."""
        return set(self._snapshot())

    def read(self, table: str) -> DataFrame:
        """The table as of now; later changes don't affect what is returned."""
        snapshot = self._snapshot()
        if table not in snapshot:
            raise KeyError(f"{self.root} has no table {table}")
        schema, parts = T.StructType.fromJson(json.loads(snapshot[table]["schema"])), snapshot[table]["parts"]
        if not parts:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{folder}" for folder in parts.values()))
        return rows.select(*schema.names)

    def commit(self, changes: dict[str, Change]) -> None:
        """Store new content of one or more tables, visible together once all is written."""
        snapshot = self._snapshot()
        for table, change in changes.items():
            version = f"version={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            self._store(change.rows, f"{self.root}/{table}/{version}", change.divided_by)
            parts = {WHOLE: version}
            if change.divided_by:
                names = [name for name in self._folders(f"{self.root}/{table}/{version}") if "=" in name]
                parts = {unquote(name.split("=", 1)[1]): f"{version}/{name}" for name in names}
            if change.replaced is not None and table in snapshot:
                gone = set(map(str, change.replaced))
                parts = {value: folder for value, folder in snapshot[table]["parts"].items() if value not in gone} | parts
            snapshot[table] = {"schema": change.rows.schema.json(), "parts": parts}
        rows = [(table, entry["schema"], entry["parts"]) for table, entry in sorted(snapshot.items())]
        number = max(map(int, self._folders(f"{self.root}/snapshots")), default=0) + 1
        # Two jobs that commit at the same time meet here: the later one fails.
        self._store(self.spark.createDataFrame(rows, SNAPSHOT).coalesce(1), f"{self.root}/snapshots/{number:010d}")

    def _store(self, rows: DataFrame, folder: str, divided_by: str | None = None) -> None:
        writer = rows.write.mode("errorifexists")
        if not divided_by:
            writer.parquet(folder)
            return
        # With a file open for each part, a task needn't sort its rows by part, which would hold all of them in memory.
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, MOST_OPEN_FILES)
        try:
            writer.partitionBy(divided_by).parquet(folder)
        finally:
            self.spark.conf.set(OPEN_FILES, before)

    def _snapshot(self) -> dict[str, dict]:
        """Each table's schema and parts in the newest finished snapshot."""
        for name in sorted(self._folders(f"{self.root}/snapshots"), reverse=True):
            folder = f"{self.root}/snapshots/{name}"
            # Spark adds this file when all others are in place.
            if self._exists(f"{folder}/_SUCCESS"):
                rows = self.spark.read.schema(SNAPSHOT).parquet(folder).collect()
                return {r["table"]: {"schema": r["schema"], "parts": r["parts"]} for r in rows}
        return {}

    def _path(self, path: str):
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        found, files = self._path(path)
        return files.exists(found)

    def _folders(self, path: str) -> list[str]:
        found, files = self._path(path)
        return [s.getPath().getName() for s in files.listStatus(found) if s.isDirectory()] if files.exists(found) else []
