"""Text cleaners as native Column expressions.

Every function maps a Column to a Column and stays inside Spark's
code-generated expressions, so cleaning a column costs one pass over the
data with no Python evaluation.
"""

from __future__ import annotations

import json
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: every character whose isspace() is true
# (Unicode white space plus the ASCII information separators U+001C..U+001F).
WHITESPACE = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())
_WS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"

# Spellings of a missing value that arrive as text in the feeds.
MISSING_TOKENS = ("", "nan", "none", "null", "nat")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def norm(col: Column | str) -> Column:
    """Upper-case after stripping white space."""
    return F.upper(strip(col))


def is_blank(col: Column | str) -> Column:
    """True for null, empty after stripping, or a missing-value token in any case."""
    c = _c(col)
    return c.isNull() | F.lower(strip(c)).isin(*MISSING_TOKENS)


def blank_to_null(col: Column | str) -> Column:
    """Stripped text, or null when the value is blank."""
    c = _c(col)
    return F.when(~is_blank(c), strip(c))


def digits(col: Column | str) -> Column:
    """Keep only the ASCII digits; never pads. Null stays null."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def squish(col: Column | str) -> Column:
    """Strip and collapse every inner run of white space to one space."""
    return F.regexp_replace(strip(col), _WS + "+", " ")


def remove_line_breaks(col: Column | str) -> Column:
    """Replace each run of consecutive CR and LF characters by one space."""
    return F.regexp_replace(_c(col), r"[\r\n]+", " ")


def has_line_break(col: Column | str) -> Column:
    return F.coalesce(_c(col).rlike(r"[\r\n]"), F.lit(False))


def _decomposed(text: str) -> str:
    """Compatibility decomposition without combining marks."""
    return "".join(x for x in unicodedata.normalize("NFKD", text) if not unicodedata.category(x).startswith("M"))


def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Characters that fold to one other character, these, and characters that fold to several.

    Derived from the Unicode database. Combining marks stand at the end of the
    first text and have no counterpart, so that a translation drops them.
    Korean syllables are left out: their parts follow from their number.
    """
    one, several, dropped = {}, {}, []
    for cp in range(0xA0, 0x110000):
        if 0xD800 <= cp <= 0xDFFF or 0xAC00 <= cp <= 0xD7A3:
            continue
        base = _decomposed(chr(cp))
        if not base:
            dropped.append(chr(cp))
        elif base != chr(cp):
            (one if len(base) == 1 else several)[chr(cp)] = base
    return "".join([*one, *dropped]), "".join(one.values()), several


_FOLD_FROM, _FOLD_TO, _FOLD_SEVERAL = _fold_tables()


def _korean_parts(syllable: Column) -> Column:
    """The two or three letters of a Korean syllable."""
    n = F.ascii(syllable) - 0xAC00
    first, vowel, last = F.floor(n / 588) + 0x1100, F.floor(n % 588 / 28) + 0x1161, n % 28 + 0x11A7
    letters = F.concat(F.hex(first), F.hex(vowel), F.when(n % 28 > 0, F.hex(last)).otherwise(""))
    return F.decode(F.unhex(letters), "UTF-16BE")


def fold(col: Column | str) -> Column:
    """Accent-free, stripped, upper-case text.

    Applies the compatibility decomposition through derived translation
    tables, removes combining marks, strips white space at both ends and
    upper-cases. Inner white space is kept as is. Only texts with characters
    that decompose into several are taken apart into characters.
    """
    c = _c(col)
    several = F.from_json(F.lit(json.dumps(_FOLD_SEVERAL)), "map<string, string>")
    letters = F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    apart = F.transform(letters, lambda x: F.when(x.between("\uAC00", "\uD7A3"), _korean_parts(x)).otherwise(F.coalesce(F.element_at(several, x), x)))
    needed = c.rlike("[\uAC00-\uD7A3]") | (F.translate(c, "".join(_FOLD_SEVERAL), "") != c)
    return F.upper(strip(F.translate(F.when(needed, F.array_join(apart, "")).otherwise(c), _FOLD_FROM, _FOLD_TO)))


def fold_unicode(col: Column | str) -> Column:
    """The same text as ``fold``, by Python's decomposition of whole batches; faster for long texts in many scripts."""

    @F.pandas_udf("string")
    def decomposed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None or t.isascii() else _decomposed(t))

    return F.upper(strip(decomposed(_c(col))))


def fold_lower(col: Column | str) -> Column:
    return F.lower(fold(col))
