"""Item keys and their format rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.text import is_blank, strip

# mail: groups of ASCII letters and digits joined by single hyphens, at least two groups.
MAIL_KEY = r"^[A-Za-z0-9]+(-[A-Za-z0-9]+)+$"
# erp: three or more digits, a hyphen, two or more digits.
ERP_KEY = r"^[0-9]{3,}-[0-9]{2,}$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def matches(col: Column | str, pattern: str, mode: str = "match") -> Column:
    """Regex test anchored like Python's ``match``, ``fullmatch`` or ``search``; null is false."""
    if mode == "match":
        p = r"\A(?:" + pattern + ")"
    elif mode == "fullmatch":
        p = r"\A(?:" + pattern + r")\z"
    elif mode == "search":
        p = pattern
    else:
        raise ValueError(f"unknown match mode {mode!r}")
    return F.coalesce(_c(col).rlike(p), F.lit(False))


def full_match(col: Column | str, pattern: str) -> Column:
    """Whole-value match where ``$`` may not stop before a final newline."""
    p = pattern[:-1] + r"\z" if pattern.endswith("$") else pattern
    return F.coalesce(_c(col).rlike(p), F.lit(False))


def join_parts(*parts: Column | str, sep: str = "-", blank_is_missing: bool = False) -> Column:
    """Stripped parts joined by ``sep``; null when any part is null (or blank, if asked)."""
    cols = [strip(_c(p)) for p in parts]
    key = F.concat_ws(sep, *cols)
    missing = F.lit(False)
    for p in parts:
        missing = missing | (is_blank(_c(p)) if blank_is_missing else _c(p).isNull())
    return F.when(~missing, key)


def composite_key(*parts: Column | str, sep: str = "-") -> Column:
    """Clean key: nulls as empty, characters outside letters, digits and ``_`` removed, upper case."""
    cols = [F.upper(F.regexp_replace(F.coalesce(_c(p), F.lit("")), r"[^\p{L}\p{N}_]", "")) for p in parts]
    return F.concat_ws(sep, *cols)


def column_key(col: Column | str) -> Column:
    """Upper case without characters other than letters, digits, ``_`` and ``-``."""
    return F.regexp_replace(F.upper(strip(_c(col))), r"[^\p{L}\p{N}_\-]", "")
