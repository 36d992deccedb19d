"""Debtor- and protocol-level aging decisions.

A debtor's decision depends on all its rows, and one debtor may hold a
large share of a portfolio. The decision is therefore computed with a
grouped aggregate (combined map-side, so a hot debtor costs one partial row
per task) and joined back, instead of a window that would pull every row
of the hot debtor into one task. The join back is planned by adaptive
execution: broadcast when the per-debtor table is small, otherwise a
sort-merge join whose skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def debtor_max_age(df: DataFrame, debtor: str, age: Column, name: str = "max_age") -> DataFrame:
    """Per debtor, the largest ``age``."""
    return df.groupBy(debtor).agg(F.max(age).alias(name))


def aged_debtors(df: DataFrame, debtor: str, age: str, min_days: int = 90,
                 name: str = "max_age") -> DataFrame:
    """All rows of debtors whose largest ``age`` is at least ``min_days``, with that maximum."""
    ages = debtor_max_age(df, debtor, F.col(age), name).filter(F.col(name) >= min_days)
    return df.join(ages, debtor, "inner")


def age_campaign(df: DataFrame, key: str, age: str, threshold: int = 1800,
                 young: str = "Campanha 58", old: str = "Campanha 94", name: str = "campanha") -> DataFrame:
    """Per key: ``young`` when any non-null age is at most ``threshold``, else ``old``; null without ages."""
    per_key = df.groupBy(key).agg(F.min(age).alias("_min_age"))
    camp = per_key.select(key, F.when(F.col("_min_age") <= threshold, F.lit(young))
                          .when(F.col("_min_age").isNotNull(), F.lit(old)).alias(name))
    return df.join(camp, df[key].eqNullSafe(camp[key]), "left").drop(camp[key])
