"""Column shaping: header names, conforming to a schema, fallback keys, output layouts and role-based cleaning.

All of these act on the plan (names and expressions), so they add no
shuffle. Decisions that depend on the data (whether a preferred key
column has any value) are one global aggregate joined back as a single
row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.dates import parse_date
from acerto.functions.ids import clean_phone
from acerto.functions.money import parse_money
from acerto.functions.text import digits, strip
from acerto.operators.dedupe import keep_first


def _fold_name(name: str) -> str:
    import unicodedata

    base = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))
    return re.sub(r"\s+", " ", re.sub(r"[*/\n]", " ", base)).strip()


def match_headers(headers: Sequence[str], accepted: Mapping[str, Sequence[str]]) -> dict[str, int]:
    """Position of each wanted column in a delivered header row; columns the row lacks are left out.

    ``accepted`` maps a column to further names it may be delivered under.
    Names are compared without accents and in upper case, white space, ``*``,
    ``/`` and ``_`` counting as the same separator. The first cell that fits
    wins, the column's own name before its other ones.
    """
    plain = lambda name: _fold_name(name.replace("\ufeff", "").replace("_", " ")).upper()
    at: dict[str, int] = {}
    for k, cell in enumerate(headers):
        at.setdefault(plain(cell), k)
    found = {column: [at[plain(n)] for n in (column, *names) if plain(n) in at] for column, names in accepted.items()}
    return {column: places[0] for column, places in found.items() if places}


def normalize_headers(df: DataFrame, fold: bool = False) -> DataFrame:
    """Trim and upper-case column names; ``fold`` also drops accents, turns ``*``, ``/`` and newlines into spaces."""
    names = [(_fold_name(c) if fold else c.strip()).upper() for c in df.columns]
    return df.toDF(*names)


def conform(df: DataFrame, rename: Mapping[str, str | Sequence[str]] | None = None, required: Sequence[str] = (),
            preserve: Sequence[str] = (), defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns by a map of target to source name (or candidate names, first present wins).

    Listed ``preserve`` columns keep their original too; absent ``defaults``
    columns are added with their default (blank by default); a missing
    ``required`` column raises before any job runs.
    """
    out = df
    for target, source in (rename or {}).items():
        candidates = [source] if isinstance(source, str) else list(source)
        found = next((c for c in candidates if c in out.columns), None)
        if found is None or found == target:
            continue
        if found in preserve:
            out = out.withColumn(target, F.col(f"`{found}`"))
        else:
            out = out.withColumnRenamed(found, target)
    for name, value in (defaults or {}).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast("string"))
    missing = [c for c in required if c not in out.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return out


def fallback_key(df: DataFrame, preferred: str, combination: Sequence[Sequence[str]], sep: str = "||",
                 name: str = "chave") -> DataFrame:
    """The preferred column when any row has a value in it; otherwise candidate groups joined by ``sep``.

    The choice is one global ``bool_or`` (a one-row result), so the same
    rule applies to every row.
    """
    groups = [F.concat_ws("-", *[F.coalesce(strip(c), F.lit("")) for c in g if c in df.columns])
              for g in combination]
    combined = F.concat_ws(sep, *groups) if groups else F.lit(None).cast("string")
    if preferred not in df.columns:
        return df.withColumn(name, combined)
    has_any = df.agg(F.bool_or(F.length(strip(preferred)) > 0).alias("_use_preferred"))
    return (df.crossJoin(F.broadcast(has_any))
              .withColumn(name, F.when(F.coalesce(F.col("_use_preferred"), F.lit(False)), strip(preferred))
                          .otherwise(combined))
              .drop("_use_preferred"))


LayoutField = tuple[str, "str | Sequence[str] | Column | None"]


def project_layout(df: DataFrame, layout: Sequence[LayoutField]) -> DataFrame:
    """Ordered output columns: each the first existing candidate column, a Column expression, or blank.

    The fallback is by schema (which candidate columns exist), not by row.
    """
    cols = []
    for header, source in layout:
        if isinstance(source, Column):
            cols.append(source.alias(header))
            continue
        candidates = [] if source is None else ([source] if isinstance(source, str) else list(source))
        found = next((c for c in candidates if c in df.columns), None)
        cols.append((F.col(f"`{found}`") if found else F.lit("")).alias(header))
    return df.select(*cols)


def clean_table(df: DataFrame, text: Sequence[str] = (), tax_ids: Sequence[str] = (), phones: Sequence[str] = (),
                amounts: Sequence[str] = (), dates: Sequence[str] = (), dedupe_key: str | None = None,
                order: str | None = None, drop_empty: bool = False) -> DataFrame:
    """Apply cleaners by column role, then optionally keep the first row per key and drop all-null rows."""
    exprs = {}
    for c in text:
        exprs[c] = strip(c)
    for c in tax_ids:
        exprs[c] = digits(c)
    for c in phones:
        exprs[c] = clean_phone(c)
    for c in amounts:
        exprs[c] = parse_money(c, "zero")
    for c in dates:
        exprs[c] = parse_date(c)
    out = df.withColumns(exprs) if exprs else df
    if dedupe_key is not None:
        if order is None:
            raise ValueError("keeping the first row per key needs a unique order column")
        out = keep_first(out, dedupe_key, order)
    if drop_empty:
        out = out.dropna(how="all")
    return out
