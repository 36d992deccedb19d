"""Key lookups: anti-joins, semi-joins, first-match lookups and block lists.

All joins are equi-joins on normalised strings. The right side is always
reduced to the join key (and deduplicated where that cannot change the
result) before the join, so the shuffle carries one narrow column. Spark's
adaptive execution then broadcasts it when its measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join, with skewed partitions split, when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.text import digits


def key_set(df: DataFrame, key: Column | str, name: str = "_k") -> DataFrame:
    """Distinct non-null values of ``key`` as a one-column frame."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias(name)).filter(F.col(name).isNotNull()).distinct()


def missing_from(left: DataFrame, right: DataFrame, left_key: str, right_key: Column | str) -> DataFrame:
    """Left rows whose key equals no right key (case-sensitive); left duplicates kept."""
    keys = key_set(right, right_key, "_rk")
    return left.join(keys, F.col(left_key) == F.col("_rk"), "left_anti")


def present_in(left: DataFrame, right: DataFrame, left_key: str, right_key: Column | str) -> DataFrame:
    """Left rows whose key is among the right's non-null keys."""
    keys = key_set(right, right_key, "_rk")
    return left.join(keys, F.col(left_key) == F.col("_rk"), "left_semi")


def with_membership(left: DataFrame, right: DataFrame, left_key: str, right_key: Column | str,
                    flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the left key is among the right keys."""
    keys = key_set(right, right_key, "_rk").withColumn("_hit", F.lit(True))
    return (left.join(keys, F.col(left_key) == F.col("_rk"), "left")
                .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False)))
                .drop("_rk", "_hit"))


def digit_ids(df: DataFrame, column: str, lengths: Sequence[int] | None = None, name: str = "_id") -> DataFrame:
    """Distinct non-empty digits of ``column``, optionally restricted to some lengths."""
    d = digits(F.col(column))
    out = df.select(d.alias(name)).filter(F.length(name) > 0)
    if lengths:
        out = out.filter(F.length(name).isin(*lengths))
    return out.distinct()


def apply_blocklist(df: DataFrame, blocked: DataFrame, column: str, mode: str = "exclude") -> DataFrame:
    """Drop (``exclude``) or keep only (``include``) rows whose ``column`` is in ``blocked._id``."""
    how = {"exclude": "left_anti", "include": "left_semi"}.get(mode)
    if how is None:
        raise ValueError(f"unknown blocklist mode {mode!r}")
    return df.join(blocked.select(F.col("_id").alias("_blk")), F.col(column) == F.col("_blk"), how)


def first_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per non-null key holding ``columns`` of its first row by ``order`` (ascending, total).

    A grouped ``min`` over a struct led by the order columns, combined
    map-side, so a key holding many rows never gathers them in one task.
    """
    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                           *[F.col(c).alias(c) for c in columns]))
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(first.alias("_f"))
              .select(key, *[F.col(f"_f.{c}").alias(c) for c in columns]))


def lookup_first(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 order: Sequence[str], columns: Sequence[str], matched: str | None = None) -> DataFrame:
    """Attach ``columns`` of the first right row per key; null when unmatched."""
    firsts = first_per_key(right, right_key, order, columns).withColumnRenamed(right_key, "_rk")
    if matched:
        firsts = firsts.withColumn(matched, F.lit(True))
    out = left.join(firsts, F.col(left_key) == F.col("_rk"), "left").drop("_rk")
    if matched:
        out = out.withColumn(matched, F.coalesce(F.col(matched), F.lit(False)))
    return out
