"""Landed Parquet tables of a reconciliation folder.

Every job reads its inputs through ``read_table``, so Parquet's column
pruning and filter pushdown reach the scan: only the columns a plan uses
are read, and filters on raw columns become ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("mail_feed", "ledger_moves", "erp_pages", "erp_receipts", "notary_lines", "notary_fees",
          "judicial_cases", "blocked_debtors", "campaigns", "inbox_messages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    ``partitions`` deals the rows anew into that many partitions, for a file
    of few row groups whose rows need much work. Without it the result is a
    plain scan, which column pruning and filter pushdown keep cheap.
    """
    df = spark.read.parquet(table_path(folder, name))
    return df if partitions is None else df.repartition(partitions)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).mail_feed``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]
