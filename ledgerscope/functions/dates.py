"""Month names, case-number years and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import folded, header_key, trim_unicode

# Folded Portuguese month names, January to December.
MONTHS = ["janeiro", "fevereiro", "marco", "abril", "maio", "junho",
          "julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]

# Court case numbers: NNNNNNN-DD.YYYY.J.TR.OOOO; YYYY is the filing year.
CASE_NUMBER = r"\d{7}-\d{2}\.(\d{4})\.\d\.\d{2}\.\d{4}"
FIRST_CASE_YEAR, LAST_CASE_YEAR = 1980, 2100

# A period such as "16 de abril de 2024 a 15 de maio de 2024" in folded text.
# Each "de" may be left out, and white space around any part, too.
_DATE = r"\s*(?:de)?\s*".join([r"([0-9]{1,2})", "(" + "|".join(MONTHS) + ")", r"([0-9]{4})"])
PERIOD_TEXT = r"(?U)" + r"\s*a\s*".join([_DATE, _DATE])

_MONTH_PREFIX = r"^(" + "|".join(MONTHS) + ")"


def _month_map() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))])


def month_number(text: Column) -> Column:
    """1-12 when the folded text starts with a full month name, else NULL."""
    return month_of_folded(header_key(text))


def month_of_folded(folded_text: Column) -> Column:
    """1-12 when already header-folded text starts with a full month name."""
    name = F.regexp_extract(folded_text, _MONTH_PREFIX, 1)
    return F.try_element_at(_month_map(), name)


def case_year(text: Column) -> Column:
    """Filing year of the first case number found in the text, 1980-2100."""
    year = F.regexp_extract(text, CASE_NUMBER, 1).try_cast("int")
    return F.when(year.between(FIRST_CASE_YEAR, LAST_CASE_YEAR), year)


def _date_of(day: Column, month_name: Column, year: Column) -> Column:
    month = F.try_element_at(_month_map(), month_name)
    text = F.format_string("%04d-%02d-%02d", year.try_cast("int"), month, day.try_cast("int"))
    return F.when(month.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def period_bounds(text: Column) -> tuple[Column, Column]:
    """Start and end dates of a period label; both NULL when either is absent
    or impossible."""
    f = folded(text)
    parts = [F.regexp_extract(f, PERIOD_TEXT, i) for i in range(1, 7)]
    start = _date_of(parts[0], parts[1], parts[2])
    end = _date_of(parts[3], parts[4], parts[5])
    both = start.isNotNull() & end.isNotNull()
    return F.when(both, start), F.when(both, end)


def clean_label(text: Column) -> Column:
    """The label trimmed, trailing colons removed, trimmed again."""
    return trim_unicode(F.regexp_replace(trim_unicode(text), r":+$", ""))
