"""Money and count parsing for the two number dialects of the sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..tables import MONEY
from .text import drop_whitespace, trim_unicode


def _cell(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _strip_currency(text: Column) -> Column:
    """Remove 'R$' and every white-space character."""
    return drop_whitespace(F.replace(text, F.lit("R$"), F.lit("")))


def payment_amount(cell) -> Column:
    """Amount of a payment-sheet cell as ``decimal(18,2)``.

    A number cell gives its value. Text loses 'R$' and white space; when it
    holds a comma, dots are thousands marks and the comma is the decimal
    point, otherwise it is read as written. Anything that is not a finite
    decimal number gives NULL. Rounded to cents, halves away from zero.
    """
    c = _cell(cell)
    text = _strip_currency(c["text"])
    dotted = F.when(F.instr(text, ",") > 0,
                    F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")).otherwise(text)
    as_number = _finite(c["num"]).try_cast(MONEY)
    return F.when(c["num"].isNotNull(), as_number).otherwise(_decimal_text(dotted))


def _finite(num: Column) -> Column:
    """The number, or NULL for NaN and infinities."""
    return F.when(~F.isnan(num) & (F.abs(num) != float("inf")), num)


def _decimal_text(text: Column) -> Column:
    """Plain decimal text (optional sign, digits, optional fraction) to money."""
    ok = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, text.try_cast(MONEY))


def official_amount(cell) -> Column:
    """Gross of an official-totals cell: every dot is a thousands mark."""
    c = _cell(cell)
    text = F.translate(F.regexp_replace(_strip_currency(c["text"]), r"\.", ""), ",", ".")
    as_number = _finite(c["num"]).try_cast(MONEY)
    return F.when(c["num"].isNotNull(), as_number).otherwise(_decimal_text(text))


def official_count(cell) -> Column:
    """Request or review count: number cells truncate; trimmed text loses dots
    and commas and must then be an integer."""
    c = _cell(cell)
    text = F.translate(trim_unicode(c["text"]), ".,", "")
    return F.when(c["num"].isNotNull(), _finite(c["num"]).try_cast("int")).otherwise(
        F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int")))
