"""Date reading and printing for the mixed formats of the feeds.

Accepted text, after stripping white space and tried in order:
``d/m/yyyy`` then ``yyyy-m-d``, each optionally followed by a space or
``T`` and ``H:mm`` or ``H:mm:ss``. Day and month may have one or two
digits, the year four. Impossible dates and, by default, years before
1900 give null. Every format is tried per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.text import strip

_TIME = r"(?:[ T]\d{1,2}:\d{2}(?::\d{2})?)?"
DAY_FIRST = r"^(\d{1,2}/\d{1,2}/\d{4})" + _TIME + r"$"
ISO = r"^(\d{4}-\d{1,2}-\d{1,2})" + _TIME + r"$"
# Strict two-digit day-first form used by the notary ledger check.
DAY_FIRST_2 = r"^(\d{2}/\d{2}/\d{4})" + _TIME + r"$"
ISO_2 = r"^(\d{4}-\d{2}-\d{2})" + _TIME + r"$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def lit_date(value: str | _dt.date | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)))


def _years_from(least: int) -> str:
    """Pattern of the years from ``least`` to 9999, in four digits."""
    y = f"{least:04d}"
    later = [f"{y[:k]}[{int(y[k]) + 1}-9]\\d{{{3 - k}}}" for k in range(4) if y[k] != "9"]
    return "|".join([y, *later])


def parse_date(col: Column | str, min_year: int | None = 1900, two_digit: bool = False) -> Column:
    """Date from day-first or ISO text, with an optional time cut to the day."""
    n, year = r"(\d{2})" if two_digit else r"(\d{1,2})", f"({_years_from(min_year or 0)})"
    # One pass turns both shapes into ISO text and any other text into "--", which is no date.
    shapes = f"(?s)^(?:(?:{n}/{n}/{year}|{year}-{n}-{n}){_TIME}|.*)$"
    return F.regexp_replace(strip(_c(col)), shapes, "$3$4-$2$5-$1$6").try_cast("date")


def is_date_text(col: Column | str, two_digit: bool = False) -> Column:
    """Whether the stripped text has one of the accepted shapes (validity not checked)."""
    t = strip(_c(col))
    dmy, iso = (DAY_FIRST_2, ISO_2) if two_digit else (DAY_FIRST, ISO)
    return F.coalesce(t.rlike(dmy) | t.rlike(iso), F.lit(False))


def iso_prefix_date(col: Column | str) -> Column:
    """Date of the first ten characters when they read ``yyyy-mm-dd``."""
    head = F.substring(_c(col), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def format_date(col: Column | str, fmt: str = "dd/MM/yyyy") -> Column:
    """Print a date; null prints as empty text."""
    return F.coalesce(F.date_format(_c(col), fmt), F.lit(""))


def age_days(col: Column | str, as_of: Column) -> Column:
    """Whole days from the date to ``as_of``, floored at 0; null date gives null."""
    c = _c(col)
    return F.when(c.isNotNull(), F.greatest(F.datediff(as_of, c), F.lit(0)))


def days_overdue(col: Column | str, as_of: Column) -> Column:
    """Signed whole days from the date to ``as_of``; null date gives null."""
    return F.datediff(as_of, _c(col))


def date_from_subject(col: Column | str) -> Column:
    """Date written in a subject line: ``do dia D/M/YYYY`` first, else ``D-M-YYYY``."""
    c = _c(col)
    p1 = r"(?i)do dia (\d{1,2})/(\d{1,2})/(\d{4})"
    p2 = r"(\d{1,2})-(\d{1,2})-(\d{4})"

    def build(p):
        return F.try_to_date(F.concat_ws("-", F.regexp_extract(c, p, 3), F.regexp_extract(c, p, 2),
                                         F.regexp_extract(c, p, 1)), "yyyy-M-d")

    return F.when(c.rlike(p1), build(p1)).when(c.rlike(p2), build(p2))
