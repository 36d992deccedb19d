"""Row rules that attach rejection reasons instead of dropping rows.

A rule is a ``(reason, failed)`` pair where ``failed`` is a boolean Column.
Applying rules appends the reasons of every failed rule, in order, to an
``array<string>`` column, so valid and invalid rows partition the input
exactly: valid rows are those with an empty array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def reasons_of(rules: Sequence[Rule], mode: str = "all") -> Column:
    """Array of failed reasons. ``all`` keeps every one; ``first`` keeps only the first."""
    if not rules:
        return F.array().cast("array<string>")
    if mode == "first":
        expr = None
        for name, failed in rules:
            cond = F.coalesce(failed, F.lit(False))
            expr = F.when(cond, F.array(F.lit(name))) if expr is None else expr.when(cond, F.array(F.lit(name)))
        return expr.otherwise(F.array().cast("array<string>"))
    if mode != "all":
        raise ValueError(f"unknown rule mode {mode!r}")
    return F.array_compact(F.array(*[F.when(F.coalesce(f, F.lit(False)), F.lit(n)) for n, f in rules]))


def apply_rules(df: DataFrame, rules: Sequence[Rule], mode: str = "all", column: str = "reasons") -> DataFrame:
    """Append the reasons of ``rules`` to ``column`` (created when absent)."""
    new = reasons_of(rules, mode)
    if column in df.columns:
        new = F.concat(F.coalesce(F.col(column), F.array().cast("array<string>")), new)
    return df.withColumn(column, new)


def is_valid(column: str = "reasons") -> Column:
    return F.size(F.col(column)) == 0


def valid(df: DataFrame, column: str = "reasons") -> DataFrame:
    return df.filter(is_valid(column))


def invalid(df: DataFrame, column: str = "reasons") -> DataFrame:
    return df.filter(~is_valid(column))


def outcome(column: str = "reasons") -> Column:
    return F.when(is_valid(column), F.lit("valid")).otherwise(F.lit("invalid"))


def require_columns(df: DataFrame, columns: Sequence[str], on_missing: str = "raise") -> list[str]:
    """Check that ``columns`` exist. Returns the missing ones when ``on_missing='skip'``."""
    missing = [c for c in columns if c not in df.columns]
    if missing and on_missing == "raise":
        raise ValueError(f"missing required columns: {missing}")
    return missing
