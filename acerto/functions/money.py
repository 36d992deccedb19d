"""Brazilian money text to decimals, and decimals back to export text.

Four dialects are used by the stages; all strip ``R$`` and every white
space first and read a comma as the decimal mark with dots as grouping.

* ``lenient`` - also drops any character other than digits, comma, dot
  and minus; without a comma, two or more dots are grouping; junk is null.
* ``strict`` - like lenient but keeps stray characters (so they fail), and
  two or more dots without a comma are null.
* ``careful`` - like lenient but keeps stray characters, so text such as
  ``12a,50`` is null instead of a number.
* ``zero`` - like lenient, but those two failure cases give 0.
* ``fees`` - removes every dot, reads the comma as decimal, truncates toward
  zero to cents; null or junk gives 0.

``lenient``, ``careful``, ``strict`` and ``zero`` round half-up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.text import WHITESPACE

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,12)"
DIALECTS = ("lenient", "careful", "strict", "zero", "fees")


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def _base(col: Column) -> Column:
    """Without ``R$`` and without any white space (literal operations, no regex)."""
    return F.translate(F.replace(col, F.lit("R$"), F.lit("")), WHITESPACE, "")


def _number(text: Column) -> Column:
    return text.try_cast(_WIDE)


def _cents(wide: Column) -> Column:
    return F.round(wide, 2).try_cast(MONEY)


def parse_money(col: Column | str, dialect: str = "lenient") -> Column:
    """Read a Brazilian amount in one of the dialects as decimal(18,2)."""
    if dialect not in DIALECTS:
        raise ValueError(f"unknown money dialect {dialect!r}; expected one of {DIALECTS}")
    c = _c(col)
    t = _base(c)
    if dialect == "fees":
        wide = _number(F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        trunc = F.when(wide < 0, F.ceil(wide, F.lit(2))).otherwise(F.floor(wide, F.lit(2)))
        return F.coalesce(trunc.try_cast(MONEY), F.lit(0).cast(MONEY))
    if dialect in ("lenient", "zero"):
        t = F.regexp_replace(t, r"[^0-9,.\-]", "")
    has_comma = t.contains(",")
    many_dots = F.length(t) - F.length(F.replace(t, F.lit("."), F.lit(""))) >= 2
    no_dots = F.replace(t, F.lit("."), F.lit(""))
    with_comma = F.replace(no_dots, F.lit(","), F.lit("."))
    if dialect == "strict":
        text = F.when(has_comma, with_comma).when(many_dots, F.lit(None)).otherwise(t)
        return _cents(_number(text))
    if dialect == "zero":
        text = F.when(has_comma, with_comma).when(many_dots, F.lit("0")).otherwise(t)
        return F.when(c.isNull(), F.lit(None).cast(MONEY)).otherwise(
            F.coalesce(_cents(_number(text)), F.lit(0).cast(MONEY)))
    text = F.when(has_comma, with_comma).when(many_dots, no_dots).otherwise(t)
    return _cents(_number(text))


def format_money(col: Column | str, sep: str = ",") -> Column:
    """Two decimals, ``sep`` as decimal mark, minus when negative, no grouping; null is ''."""
    c = _c(col).cast(MONEY)
    return F.coalesce(F.replace(c.cast("string"), F.lit("."), F.lit(sep)), F.lit(""))
