"""Generic row filters as rules: status and type membership, substring terms, line breaks, judicial flags.

Each ``*_rule`` returns a boolean Column that is true when the row fails,
ready for ``rules.apply_rules``; the ``keep_*`` helpers filter directly.
A null value never matches an include list, so no row falls out of both
the valid and the invalid side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.text import fold, has_line_break, norm, remove_line_breaks, strip


def _text(col: Column | str, case_sensitive: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return strip(c) if case_sensitive else norm(c)


def status_in(col: Column | str, include: Sequence[str] = (), exclude: Sequence[str] = (),
              case_sensitive: bool = False) -> Column:
    """True when the value is in ``include`` (when given) and not in ``exclude``; exclude wins."""
    t = _text(col, case_sensitive)
    norm_list = (lambda xs: list(xs)) if case_sensitive else (lambda xs: [x.strip().upper() for x in xs])
    ok = F.lit(True)
    if include:
        ok = ok & F.coalesce(t.isin(*norm_list(include)), F.lit(False))
    if exclude:
        ok = ok & ~F.coalesce(t.isin(*norm_list(exclude)), F.lit(False))
    return ok


def type_in(col: Column | str, include: Sequence[str] = (), exclude: Sequence[str] = (), match_mode: str = "exact",
            case_sensitive: bool = False) -> Column:
    """As ``status_in`` with ``exact``, ``contains`` or ``startswith`` matching."""
    if match_mode == "exact":
        return status_in(col, include, exclude, case_sensitive)
    t = _text(col, case_sensitive)

    def hit(values):
        cond = F.lit(False)
        for v in values:
            v = v if case_sensitive else v.strip().upper()
            cond = cond | F.coalesce(t.contains(v) if match_mode == "contains" else t.startswith(v), F.lit(False))
        return cond

    if match_mode not in ("contains", "startswith"):
        raise ValueError(f"unknown match mode {match_mode!r}")
    ok = hit(include) if include else F.lit(True)
    return ok & ~hit(exclude) if exclude else ok


def contains_terms(col: Column | str, include: Sequence[str] = (), exclude: Sequence[str] = (),
                   fold_accents: bool = False) -> Column:
    """Literal substrings: any include term (or none given) and no exclude term."""
    c = F.col(col) if isinstance(col, str) else col
    t = fold(c) if fold_accents else c
    term = (lambda x: fold(F.lit(x))) if fold_accents else F.lit
    inc = F.lit(not include)
    for x in include:
        inc = inc | F.coalesce(t.contains(term(x)), F.lit(False))
    exc = F.lit(False)
    for x in exclude:
        exc = exc | F.coalesce(t.contains(term(x)), F.lit(False))
    return inc & ~exc


def line_breaks(df: DataFrame, columns: Sequence[str] | None = None, action: str = "exclude") -> DataFrame:
    """Rows with CR or LF in text columns: ``exclude`` drops them, ``flag`` adds ``_HAS_LINEBREAK``, ``clean`` replaces each run by a space."""
    cols = list(columns) if columns else [c for c, t in df.dtypes if t == "string"]
    found = F.lit(False)
    for c in cols:
        found = found | has_line_break(c)
    if action == "exclude":
        return df.filter(~found)
    if action == "flag":
        return df.withColumn("_HAS_LINEBREAK", found)
    if action == "clean":
        return df.withColumns({c: remove_line_breaks(c) for c in cols})
    raise ValueError(f"unknown line-break action {action!r}")


def route_judicial(df: DataFrame, listed: DataFrame | None = None, tax_id: str = "cpfcnpj",
                   truthy: Sequence[str] = ("1", "SIM", "TRUE", "JUDICIAL")) -> DataFrame:
    """Route from ``IS_JUDICIAL`` when present, else ``TIPO_FLUXO``, else membership in ``listed``.

    The choice is made from the schema when the plan is built.
    """
    from acerto.operators.routing import route_by_flag, route_by_membership

    for flag in ("IS_JUDICIAL", "is_judicial", "TIPO_FLUXO", "tipo_fluxo"):
        if flag in df.columns:
            return df.withColumn("route", route_by_flag(F.col(flag), truthy))
    return route_by_membership(df, listed, tax_id)
