"""Saved answers of the open-data catalog: spreadsheet resources per package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_SCHEMA = (
    "success boolean, result struct<results: array<struct<id: string, title: string, "
    "resources: array<struct<id: string, name: string, format: string, url: string, "
    "last_modified: string, created: string>>>>>"
)


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.select("response_id", F.from_json("body", CATALOG_SCHEMA).alias("j"))


def flatten_catalog(responses: DataFrame) -> DataFrame:
    """One row per XLSX resource (format compared upper-cased) of each package
    of each successful response; a missing title or name reads ''."""
    ok = _parsed(responses).where(F.col("j.success") == F.lit(True))
    packages = ok.select(F.explode("j.result.results").alias("pk"))
    resources = packages.select("pk", F.explode("pk.resources").alias("r"))
    return resources.where(F.upper(F.col("r.format")) == "XLSX").select(
        F.col("pk.id").alias("package_id"),
        F.coalesce(F.col("pk.title"), F.lit("")).alias("package_title"),
        F.col("r.id").alias("resource_id"),
        F.coalesce(F.col("r.name"), F.lit("")).alias("resource_name"),
        F.col("r.url").alias("url"),
        F.col("r.last_modified").alias("last_modified"),
        F.col("r.created").alias("created"),
    )


def catalog_errors(responses: DataFrame) -> DataFrame:
    """Responses that are not successful (or not JSON), with a message."""
    bad = _parsed(responses).where(~F.coalesce(F.col("j.success"), F.lit(False)))
    return bad.select("response_id", F.lit("catalog response was not successful").alias("error"))
