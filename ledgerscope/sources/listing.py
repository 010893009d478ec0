"""Download links found in saved listing pages."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import trim_unicode

# An anchor to a payment download: the quoted path, other attributes up to
# '>', then the link text up to the next '<'. Matched in any case.
DOWNLOAD_LINK = r'(?i)href="(/comum/pagamentos/download/(\d+))"[^>]*>([^<]*)<'


@F.pandas_udf(T.StringType())
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(html.unescape, na_action="ignore")


def extract_download_links(pages: DataFrame) -> DataFrame:
    """One row per download anchor of every page, repeats kept.

    ``source_id`` is the file number, ``url`` the path as written, ``label``
    the link text trimmed (it must be non-empty) and then entity-decoded.
    """
    found = pages.select("parent_id", F.explode(F.regexp_extract_all("html", F.lit(DOWNLOAD_LINK), 0))
                         .alias("_a"))
    label = trim_unicode(F.regexp_extract("_a", DOWNLOAD_LINK, 3))
    return found.select(
        F.regexp_extract("_a", DOWNLOAD_LINK, 2).alias("source_id"),
        label.alias("_label"),
        F.col("parent_id").cast("long").alias("parent_id"),
        F.regexp_extract("_a", DOWNLOAD_LINK, 1).alias("url"),
    ).where(F.col("_label") != "").select(
        "source_id", _unescape(F.col("_label")).alias("label"), "parent_id", "url")
