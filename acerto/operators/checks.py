"""Ordered checks from a configuration, compiled to one expression that stops at the first failure.

A configuration is a list of mappings, in the order in which the checks apply:

    [{"name": "required", "columns": ["numero_contrato", "parcela"]},
     {"name": "due_date", "check": "date_range", "column": "vencimento", "max_date": "TODAY"}]

``name`` is what a failing row is marked with. ``check`` is one of ``CHECKS``
and may be left out when it equals the name; all other entries are options of
that check. Unknown checks and options raise before any data is read.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.dates import days_overdue, lit_date, parse_date
from acerto.functions.keys import matches
from acerto.functions.text import digits, has_line_break, is_blank
from acerto.operators.filters import contains_terms, type_in
from acerto.operators.joins import digit_ids

#: Names under which a lookup list holds its tax ids, after the configured one.
LIST_COLUMNS = ("CPF_CNPJ", "CPFCNPJ", "CPF CNPJ", "CPF", "CNPJ", "DOCUMENTO")


@dataclass(frozen=True)
class Context:
    """What checks may refer to: the columns at hand, the reference date and named lookup lists."""

    columns: Sequence[str]
    as_of: dt.date
    lists: Mapping[str, DataFrame]


@dataclass(frozen=True)
class Listed:
    """A check by lookup: rows fail when the digits of ``column`` are (or are not) among ``ids``."""

    column: str
    ids: DataFrame
    fails_if_listed: bool


def list_column(columns: Sequence[str], configured: str | None = None) -> str:
    """The column of a lookup list that holds the ids: the configured one, a known name in any case, else the first."""
    by_name = {c.upper(): c for c in reversed(columns)}
    return next((by_name[n.upper()] for n in (configured, *LIST_COLUMNS) if n and n.upper() in by_name), columns[0])


def _present(context: Context, column: str) -> Column:
    """The column, or null on every row when the table lacks it."""
    return F.col(column) if column in context.columns else F.lit(None).cast("string")


def _bound(value: str | dt.date | None, as_of: dt.date) -> Column | None:
    return None if value is None else lit_date(as_of if str(value).upper() == "TODAY" else value)


def required(context: Context, columns: Sequence[str]) -> Column:
    """Fails when any column is blank or absent."""
    failed = F.lit(False)
    for c in columns:
        failed = failed | is_blank(_present(context, c))
    return failed


def values(context: Context, column: str, include: Sequence[str] = (), exclude: Sequence[str] = (), match: str = "exact") -> Column:
    """Fails unless the text, trimmed and in any case, fits ``include`` (when given) and not ``exclude``."""
    return ~type_in(_present(context, column), include, exclude, match)


def terms(context: Context, column: str, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> Column:
    """Fails unless the text holds one of ``include`` (when given) and none of ``exclude``; accents do not matter."""
    return ~contains_terms(_present(context, column), include, exclude, fold_accents=True)


def date_range(context: Context, column: str, min_date: str | dt.date | None = None, max_date: str | dt.date | None = None,
               unreadable: str = "pass") -> Column:
    """Fails outside ``min_date`` to ``max_date``, both included; ``TODAY`` is the reference date."""
    date = parse_date(_present(context, column), min_year=None)
    low, high = _bound(min_date, context.as_of), _bound(max_date, context.as_of)
    outside = F.lit(False) if low is None else date < low
    outside = outside if high is None else outside | (date > high)
    return F.coalesce(outside, F.lit({"pass": False, "fail": True}[unreadable]))


def aging(context: Context, column: str, min_days: int | None = None, max_days: int | None = None, unreadable: str = "fail") -> Column:
    """Fails when the date lies fewer than ``min_days`` or more than ``max_days`` before the reference date."""
    days = days_overdue(parse_date(_present(context, column)), lit_date(context.as_of))
    outside = F.lit(False) if min_days is None else days < min_days
    outside = outside if max_days is None else outside | (days > max_days)
    return F.coalesce(outside, F.lit({"pass": False, "fail": True}[unreadable]))


def pattern(context: Context, column: str, regex: str, mode: str = "fullmatch") -> Column:
    """Fails unless the text fits a regular expression."""
    return ~matches(_present(context, column), regex, mode)


def line_breaks(context: Context, columns: Sequence[str]) -> Column:
    """Fails when a text holds a line break."""
    failed = F.lit(False)
    for c in columns:
        failed = failed | has_line_break(_present(context, c))
    return failed


def listed(context: Context, column: str, table: str, list_column_name: str | None = None, mode: str = "exclude") -> Listed:
    """Fails when the tax id is on the list (``exclude``) or is not (``include``)."""
    if table not in context.lists:
        raise ValueError(f"unknown list {table!r}; given: {sorted(context.lists)}")
    ids = context.lists[table]
    return Listed(column, digit_ids(ids, f"`{list_column(ids.columns, list_column_name)}`"), {"exclude": True, "include": False}[mode])


def condition(context: Context, fails_if: str) -> Column:
    """Fails when a condition in SQL over the table's columns is true."""
    return F.expr(fails_if)


CHECKS: dict[str, Callable[..., Column | Listed]] = {
    "required": required, "values": values, "terms": terms, "date_range": date_range, "aging": aging,
    "pattern": pattern, "line_breaks": line_breaks, "listed": listed, "condition": condition,
}


def compile_checks(df: DataFrame, config: Sequence[Mapping], as_of: dt.date, lists: Mapping[str, DataFrame] | None = None,
                   further: Mapping[str, Callable[..., Column]] | None = None) -> list[tuple[str, Column | Listed]]:
    """(name, failed) of each configured check; ``further`` adds checks of the caller's own.

    Raises for an unknown check, option or option value.
    """
    known, context, out = CHECKS | dict(further or {}), Context(df.columns, as_of, lists or {}), []
    for entry in config:
        options = dict(entry)
        name = options.pop("name")
        kind = options.pop("check", name)
        if kind not in known:
            raise ValueError(f"unknown check {kind!r}; known: {sorted(known)}")
        accepted = list(inspect.signature(known[kind]).parameters)[1:]
        if unknown := sorted(set(options) - set(accepted)):
            raise ValueError(f"unknown options {unknown} of check {name!r}; known: {accepted}")
        try:
            out.append((name, known[kind](context, **options)))
        except (KeyError, TypeError) as error:
            raise ValueError(f"check {name!r}: {error}") from error
    return out


def first_failure(df: DataFrame, checks: Sequence[tuple[str, Column | Listed]], column: str) -> DataFrame:
    """``df`` with the name of the first check that each row fails, null when it passes all of them."""
    marks, failure = [], F.lit(None).cast("string")
    conditions = []
    for k, (name, failed) in enumerate(checks):
        if isinstance(failed, Listed):
            mark, key = f"_listed{k}", f"_id{k}"
            ids = failed.ids.select(F.col("_id").alias(key), F.lit(True).alias(mark))
            df = df.join(ids, digits(_present(Context(df.columns, dt.date.min, {}), failed.column)) == F.col(key), "left").drop(key)
            marks.append(mark)
            failed = F.col(mark).isNotNull() if failed.fails_if_listed else F.col(mark).isNull()
        conditions.append((name, failed))
    for name, failed in reversed(conditions):
        failure = F.when(F.coalesce(failed, F.lit(False)), name).otherwise(failure)
    return df.withColumn(column, failure).drop(*marks)
