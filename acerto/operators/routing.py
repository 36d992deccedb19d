"""Routing: add one ``route`` column in a single pass, so routes partition the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.text import fold, norm
from acerto.operators.joins import with_membership


def route_by_membership(df: DataFrame, listed: DataFrame | None, column: str,
                        names: tuple[str, str] = ("judicial", "extrajudicial"),
                        route: str = "route") -> DataFrame:
    """``names[0]`` when ``column`` is non-empty and in ``listed._id``, else ``names[1]``.

    ``listed`` is a one-column frame of ids (see ``joins.digit_ids``); no list
    routes every row to ``names[1]``.
    """
    if listed is None:
        return df.withColumn(route, F.lit(names[1]))
    hit = with_membership(df, listed, column, F.col("_id"), "_listed")
    cond = F.col("_listed") & (F.length(F.col(column)) > 0)
    return hit.withColumn(route, F.when(cond, F.lit(names[0])).otherwise(F.lit(names[1]))).drop("_listed")


def route_by_flag(col: Column, truthy: Sequence[str] = ("1", "SIM", "TRUE", "JUDICIAL"),
                  names: tuple[str, str] = ("judicial", "extrajudicial")) -> Column:
    """Route from a judicial flag column already present on the rows."""
    return F.when(F.coalesce(norm(col).isin(*truthy), F.lit(False)), F.lit(names[0])).otherwise(F.lit(names[1]))


def route_by_patterns(label: Column, rules: Sequence[tuple[Sequence[str], str]], default: str = "outros",
                      fold_accents: bool = True) -> Column:
    """First rule with a literal substring of the folded label wins; else ``default``."""
    text = fold(label) if fold_accents else F.upper(label)
    expr = None
    for terms, name in rules:
        cond = F.lit(False)
        for t in terms:
            cond = cond | F.coalesce(text.contains(t.upper()), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def route_by_value(col: Column, mappings: Sequence[tuple[str, str]], mode: str = "exact",
                   normalize: bool = True, default: str | None = None) -> Column:
    """First mapping whose value matches (``exact``, ``contains``, ``prefix``, ``suffix``) wins."""
    text = norm(col) if normalize else col
    expr = None
    for value, name in mappings:
        v = value.upper() if normalize else value
        cond = {"exact": text == v, "contains": text.contains(v), "prefix": text.startswith(v),
                "suffix": text.endswith(v)}.get(mode)
        if cond is None:
            raise ValueError(f"unknown match mode {mode!r}")
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def route_by_distinct(df: DataFrame, column: str, order_by: str, prefix: str = "",
                      max_groups: int = 100, route: str = "route") -> DataFrame:
    """One route per distinct value, for the first ``max_groups`` values by first appearance.

    The first-seen position of each value is a grouped minimum (map-side
    combined), so only one row per distinct value reaches the ranking step.
    Rows of later values get a null route; none is dropped.
    """
    seen = df.groupBy(column).agg(F.min(order_by).alias("_first"))
    # A top-k of at most max_groups rows: bounded, so broadcasting it is safe.
    first = (seen.orderBy("_first", column).limit(max_groups)
                 .select(F.col(column).alias("_v"),
                         F.concat(F.lit(prefix), F.col(column).cast("string")).alias(route)))
    return df.join(F.broadcast(first), F.col(column).eqNullSafe(F.col("_v")), "left").drop("_v")
