"""Unicode folding of names, headers and free text.

Spark has no Unicode normalization function, so compatibility decomposition
(NFKD) runs in small Arrow-batched pandas UDFs; everything after it stays in
JVM expressions.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OUTSIDE_HEADER_CHARS = re.compile(r"[^a-z0-9 /]")


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def fold_name_text(text: str | None) -> str | None:
    """NFKD, drop combining marks, lower-case, single-space on any white space."""
    if text is None:
        return None
    return " ".join(_strip_marks(text).lower().split())


def fold_header_text(text: str | None) -> str | None:
    """``fold_name_text``, then keep only a-z, 0-9, space and '/', and trim."""
    folded = fold_name_text(text)
    if folded is None:
        return None
    return _OUTSIDE_HEADER_CHARS.sub("", folded).strip()


def fold_plain_text(text: str | None) -> str | None:
    """NFKD, drop combining marks, lower-case; white space kept as is."""
    if text is None:
        return None
    return _strip_marks(text).lower()


def _fold_distinct(texts: pd.Series, fold: Callable[[str], str]) -> pd.Series:
    """Fold every distinct text of a batch once: names and months repeat a lot."""
    folded = {text: fold(text) for text in texts.dropna().unique()}
    return texts.map(folded).astype(object)


def _fold_name(s: pd.Series) -> pd.Series:
    return _fold_distinct(s, fold_name_text)


def _fold_header(s: pd.Series) -> pd.Series:
    return _fold_distinct(s, fold_header_text)


def _fold_plain(s: pd.Series) -> pd.Series:
    return _fold_distinct(s, fold_plain_text)


def _fold_name_and_header(names: pd.Series, headers: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"name": _fold_name(names), "header": _fold_header(headers)})


# The folds are pure functions, but they are declared non-deterministic so
# that the optimizer never copies a Python call into a pushed-down filter:
# each row is folded once, where the projection computes it.
_fold_name_udf = F.pandas_udf(_fold_name, T.StringType()).asNondeterministic()
_fold_header_udf = F.pandas_udf(_fold_header, T.StringType()).asNondeterministic()
_fold_plain_udf = F.pandas_udf(_fold_plain, T.StringType()).asNondeterministic()
_fold_name_and_header_udf = F.pandas_udf(
    _fold_name_and_header,
    T.StructType([T.StructField("name", T.StringType()), T.StructField("header", T.StringType())]),
).asNondeterministic()


def name_and_header_keys(name: Column, header: Column) -> Column:
    """``struct(name, header)``: the name's linkage key and the header folding
    of a second text, in one Arrow round trip."""
    return _fold_name_and_header_udf(name, header)


def name_key(col: Column | str) -> Column:
    """The linkage key of a person's name (accent-free, lower-case, single-spaced)."""
    return _fold_name_udf(F.col(col) if isinstance(col, str) else col)


def header_key(col: Column | str) -> Column:
    """Folded header or month text compared against alias and month lists."""
    return _fold_header_udf(F.col(col) if isinstance(col, str) else col)


def folded(col: Column | str) -> Column:
    """Accent-free lower-case text, white space untouched."""
    return _fold_plain_udf(F.col(col) if isinstance(col, str) else col)


# Every character Python treats as white space (tabs, no-break and other
# Unicode spaces, line and paragraph separators), derived by rule.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def trim_unicode(col: Column | str) -> Column:
    """Trim any Unicode white space (no-break space and tabs included), as a
    plain character-set trim rather than a regular expression."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def drop_whitespace(col: Column) -> Column:
    """Delete every white-space character, wherever it stands."""
    return F.translate(col, WHITESPACE, "")


def blank_to_null(col: Column) -> Column:
    """NULL for empty text."""
    return F.when(col != "", col)


def number_text(num: Column) -> Column:
    """Shortest plain decimal text of a number: 1.0 gives '1', 20.48 '20.48'.

    Values outside the plain range fall back to Spark's own double text.
    """
    plain = F.call_function("format_number", num.try_cast("decimal(38,18)"), F.lit("0." + "#" * 18))
    large = num.try_cast("decimal(38,0)").cast("string")
    return F.coalesce(plain, large, num.cast("string"))


def cell_text(cell: Column) -> Column:
    """A sheet cell read as text: trimmed text, or the number's shortest text;
    blank or empty cells give NULL."""
    raw = F.coalesce(cell["text"], number_text(cell["num"]))
    return blank_to_null(trim_unicode(raw))
