"""Reading tables and cutting lineage for the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def work_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session that names none (a local test) gets a temporary folder,
    which the session then keeps.
    """
    known = spark.conf.get("spark.checkpoint.dir", None)
    if known:
        return known
    context = spark.sparkContext
    named = context._jsc.sc().getCheckpointDir()
    if not named.isDefined():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        named = context._jsc.sc().getCheckpointDir()
    return named.get()


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps start from the files, so losing an executor never repeats
    the work before them.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column (upper and lower case count as equal)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def key_filter(keys: DataFrame, words: int = 1 << 18) -> Callable[[Column], Column]:
    """A column function that is true for every value of ``keys`` (one column of hashes) and few others.

    It keeps long rows that match nothing out of a join's shuffle. Its bit
    table has ``words`` longs (2 MB), however many keys there are.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(words * 64))
    marks = keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({keys.columns[0]}, 64) as int))")).alias("bits")).toPandas()
    bits = np.zeros(words, np.int64)
    bits[marks["word"].to_numpy(dtype=np.int64)] = marks["bits"].to_numpy(dtype=np.int64)

    @F.pandas_udf("boolean")
    def known(column: pd.Series) -> pd.Series:
        k = column.to_numpy(dtype=np.int64) % (words * 64)
        return pd.Series((bits[k >> 6] >> (k & 63)) & 1 == 1)

    return known
