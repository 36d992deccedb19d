"""Deduplication by item key, without gathering a key's rows in one task.

Every per-key decision here is a grouped aggregate: ``min``, ``max`` or
``count`` over the key, which Spark combines map-side, so even a key
holding a large share of the rows costs one partial row per task before
the shuffle. Where rows must be flagged (first row, repeated key), only the
keys that repeat are joined back: any other row is the first and only one of
its key. Adaptive execution broadcasts them when they are few and otherwise
splits skewed partitions of the large side.
Rows without a key, or not eligible, never take part in a decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _eligible(key: str, eligible: Column | None) -> Column:
    cond = F.col(key).isNotNull()
    if eligible is not None:
        cond = cond & F.coalesce(eligible, F.lit(False))
    return cond


def _with_repeats(df: DataFrame, key: str, order: str | None, eligible: Column | None) -> DataFrame:
    """Add ``_elig``, and for eligible rows of a repeated key its row count ``_n`` and smallest ``order`` (``_least``)."""
    flagged = df.withColumn("_elig", _eligible(key, eligible))
    least = F.min(order) if order else F.lit(None)
    repeated = (flagged.filter("_elig").groupBy(F.col(key).alias("_repeated"))
                       .agg(F.count(F.lit(1)).alias("_n"), least.alias("_least")).filter("_n > 1"))
    return flagged.join(repeated, (F.col(key) == F.col("_repeated")) & F.col("_elig"), "left").drop("_repeated")


def flag_first(df: DataFrame, key: str, order: str, eligible: Column | None = None,
               column: str = "_first") -> DataFrame:
    """``column`` is true for the eligible row with the smallest unique ``order`` value of its key."""
    first = F.col("_elig") & (F.col("_n").isNull() | F.coalesce(F.col(order) == F.col("_least"), F.lit(False)))
    return _with_repeats(df, key, order, eligible).withColumn(column, first).drop("_elig", "_n", "_least")


def flag_repeated(df: DataFrame, key: str, eligible: Column | None = None, column: str = "_copies") -> DataFrame:
    """``column`` counts the eligible rows sharing the row's key (null for rows not taking part)."""
    copies = F.when(F.col("_elig"), F.coalesce(F.col("_n"), F.lit(1)))
    return _with_repeats(df, key, None, eligible).withColumn(column, copies).drop("_elig", "_n", "_least")


def keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """First row per key by a unique ``order`` column; rows without a key are all kept."""
    flagged = flag_first(df, key, order)
    return flagged.filter(F.col("_first") | F.col(key).isNull()).drop("_first")


def keep_latest(df: DataFrame, key: str, date: str, tie: str) -> DataFrame:
    """Row with the latest ``date`` per key, nulls last, then the largest ``tie``; adds ``copies``.

    One aggregation: ``max`` of a struct (date present, date, tie, row)
    picks the winner, and ``count`` gives the copies.
    """
    cols = [c for c in df.columns if c != key]
    best = F.max(F.struct(F.col(date).isNotNull().alias("_has"), F.col(date).alias("_d"), F.col(tie).alias("_t"),
                          *[F.col(c).alias(c) for c in cols]))
    out = df.groupBy(key).agg(best.alias("_w"), F.count(F.lit(1)).alias("copies"))
    return out.select(key, *[F.col(f"_w.{c}").alias(c) for c in cols], "copies")


def mask_priority(mask: Column) -> Column:
    """Document preference: masked company ids (18 chars) first, then persons (14), then others."""
    n = F.length(mask)
    return F.when(n == 18, 0).when(n == 14, 1).otherwise(2)
