"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same_rows(spark_rows, duck_rows, columns) -> None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    only_a, only_b = a - b, b - a
    if only_a or only_b:
        sample_a = list(only_a.items())[:5]
        sample_b = list(only_b.items())[:5]
        raise AssertionError(f"columns {columns}: {sum(only_a.values())} rows only in Spark, e.g. {sample_a}; "
                             f"{sum(only_b.values())} rows only in DuckDB, e.g. {sample_b}")
