"""A corpus made ready for training in five stages.

Toxic documents go, one document of each near-duplicate group stays,
documents with benchmark text go, sources are mixed to their target weights,
and the result is dealt into even shards. ``run`` applies the stages to the
``documents`` table of a folder; each stage's result is written as Parquet and
read again as the input of the next.

Every stage accepts null and repeated ids, null and empty texts, empty tables
and further columns of any name. Rows without an id are never taken for
duplicates; the mix treats them as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.benchmark_overlap import mark_overlap
from acerto.llm.mixing import mix, quality_weights
from acerto.llm.near_duplicates import near_duplicate_groups
from acerto.llm.shards import shard_rows
from acerto.llm.shared import table, unused, written
from acerto.llm.toxicity import fit, scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half, by a model learnt from the labelled ones."""
    score = scorer(fit(docs, table(spark, folder, "labels")))
    return docs.where(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of documents that share an id, each different text stays once.
    """
    groups = near_duplicate_groups(docs.select(F.col("doc_id").cast("long").alias("id"), "text"))
    repeats, drop = unused(docs, "repeats"), unused(docs, "drop")
    state = groups.where("id is not null").groupBy(F.col("id").alias("doc_id"))
    state = state.agg((F.count("*") > 1).alias(repeats), ((F.count("*") == 1) & (F.min("component") != F.col("id"))).alias(drop)).where(F.col(repeats) | F.col(drop))
    marked = docs.join(written(state), "doc_id", "left").where(~F.coalesce(F.col(drop), F.lit(False)))
    again = F.coalesce(F.col(repeats), F.lit(False))
    return marked.where(~again).unionByName(marked.where(again).dropDuplicates(["doc_id", "text"])).select(*[f"`{c}`" for c in docs.columns])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = unused(docs, "overlap")
    return mark_overlap(docs, table(spark, folder, "benchmark"), found).where(F.size(F.col(found)["spans"]) == 0).drop(found)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources holds them: complete passes first, then a weighted draw."""
    drawn = mix(quality_weights(docs, table(spark, folder, "labels")))
    passes, of = unused(docs, "passes"), unused(docs, "of")
    drawn = drawn.groupBy(F.col("doc_id").alias(of)).agg(F.max("passes").cast("int").alias(passes)).where(F.col(passes) > 0)
    repeated = docs.join(drawn, docs["doc_id"].eqNullSafe(drawn[of])).withColumn(passes, F.explode(F.array_repeat(F.lit(0), F.col(passes))))
    return repeated.select(*[f"`{c}`" for c in docs.columns])


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row with its text, shard and slot, equal texts together where a shard has room for them."""
    text = F.coalesce("text", F.lit(""))
    keys = [F.octet_length(text) + 8, F.crc32(text.cast("binary"))]
    texts = docs.groupBy(F.col("doc_id").alias("of"), keys[0].cast("long").alias("bytes"), keys[1].alias("crc")).agg(F.first("text").alias("text"))
    dealt = shard_rows(docs)
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("size") == F.col("bytes")) & (F.col("text_crc32") == F.col("crc"))
    return dealt.join(texts, same).drop("of", "bytes", "crc")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_overlap", drop_benchmark_text),
    ("mixing", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
