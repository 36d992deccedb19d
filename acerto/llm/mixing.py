"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. A budget of several times the source is met
by complete passes over it first. The rest is drawn in the order of
exponential keys (Efraimidis and Spirakis): a document of twice the weight is
twice as likely to come next. Only the key range in which the budget ends is
sorted; ranges below it are taken whole, ranges above it not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.llm.shared import table, written

RANGES = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """(source, source_size, target): the words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the size of the whole corpus. No target exceeds ``most_passes``
    times its source; what is cut off goes to the others by weight. With the
    sources in the order in which they reach that bound, one running sum
    tells which of them do.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    s = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most_passes)).alias("bound"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
    s = s.withColumn("level", F.col("left") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # the first source whose bound is not reached sets the level of all after it
    s = s.withColumn("free", F.min(F.when(F.col("level") * F.col("weight") < F.col("bound"), F.struct((F.col("bound") / F.col("weight")).alias("at"), F.col("level")))).over(everything))
    target = F.when(F.col("free").isNull() | (F.col("bound") / F.col("weight") < F.col("free.at")), F.col("bound")).otherwise(F.col("free.level") * F.col("weight"))
    return s.select("source", "source_size", F.least(target, "bound").alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3, seed: int = 17) -> DataFrame:
    """``doc_id``, ``size``, ``source``, ``source_size``, ``target``, ``passes`` and ``taken`` for each row of ``docs``.

    ``docs`` has doc_id, source and size (words), and may have ``weight``, a
    document's quality (null or not positive: 1). ``passes`` is how often the
    mix holds the document and ``taken`` its words times that. Equal rows are
    drawn one by one. Documents without words are never drawn, beyond the
    complete passes. The draw depends on the rows and the seed only.
    """
    given = F.col("weight").cast("double") if "weight" in docs.columns else F.lit(1.0)
    weight = F.when(given > 0, given).otherwise(1.0)
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(draw) / weight
    rows = written(docs.select("doc_id", "source", "size", key.alias("key")))
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES).cast("int"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_passes)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("full", full).withColumn("rest", F.col("target") - F.col("full") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    t = targets.withColumnRenamed("source", "of")
    plan = plan.join(t, plan["source"].eqNullSafe(t["of"])).drop("of")
    plan = plan.withColumn("left", F.col("rest") - F.col("before"))
    p = plan.select(F.col("source").alias("of"), F.col("range").alias("in_range"), "source_size", "target", "full", "left", (F.col("left") >= F.col("words")).alias("whole"))
    rows = rows.join(p, rows["source"].eqNullSafe(p["of"]) & (rows["range"] == p["in_range"])).drop("of", "in_range")
    edge = ~F.col("whole") & (F.col("left") > 0)
    running = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    last = rows.where(edge).withColumn("upto", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0)))
    last = last.withColumn("drawn", F.col("upto") - F.col("size") / 2 <= F.col("left")).drop("upto")
    rows = rows.where(~edge).withColumn("drawn", F.col("whole") & (F.col("left") > 0)).unionByName(last)
    passes = F.col("full") + (F.col("drawn") & (F.col("size") > 0)).cast("long")
    return rows.select("doc_id", "size", "source", "source_size", "target", passes.cast("long").alias("passes"), (passes * F.col("size")).cast("long").alias("taken"))


def quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, source, size in words and ``weight`` of ``docs``: 2 for documents labelled good, 0.5 for poor ones, else null."""
    judged = labels.groupBy("doc_id").agg(F.when(F.min("quality") > 0, 2.0).when(F.min("quality") == 0, 0.5).alias("weight"))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).join(judged, "doc_id", "left")


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = quality_weights(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "passes")
