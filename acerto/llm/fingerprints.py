"""SimHash fingerprints of documents, and search within a Hamming radius.

Every word votes on 128 bits by its hash, with more weight for longer words,
which tell texts apart better. Texts that share much of their wording get
fingerprints that differ in few bits. All steps are Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.llm.shared import table, written

BITS = 128
#: Two vote counters of 32 bits share one long; at the largest weight that lasts for 25 million words of a document.
LANES = 0x0000000100000001
PARTS = 256


def votes(word: Column) -> list[Column]:
    """Aggregates that count the weighted votes of the words of a group for each bit, and their weight."""
    length = F.least(F.char_length(word), F.lit(16))
    weight = (F.lit(1) + F.greatest(length - 3, F.lit(0)) * F.greatest(length - 3, F.lit(0))).cast("long")
    out = [F.sum(weight).alias("weight")]
    for half in range(2):
        h = F.xxhash64(word, F.lit(half))
        out += [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(F.lit(LANES)) * weight).alias(f"v{half}_{j}") for j in range(32)]
    return out


def _half(half: int) -> Column:
    """64 bits of the fingerprint: set where more than half of the weight voted for it."""
    bits = F.lit(0).cast("long")
    for j in range(32):
        both = F.col(f"v{half}_{j}")
        low = both.bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("weight")
        high = F.shiftrightunsigned(both, 32) * 2 > F.col("weight")
        bits = bits.bitwiseOR(F.when(low, F.lit(1 << j)).otherwise(F.lit(0)).cast("long"))
        bits = bits.bitwiseOR(F.when(high, F.shiftleft(F.lit(1).cast("long"), j + 32)).otherwise(F.lit(0).cast("long")))
    return bits


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with ``high`` and ``low``, the halves of the fingerprint of each text.

    Rows of equal keys are one text. Null and empty texts share one fingerprint.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    counted = texts.select(*keys, F.explode(words).alias("word")).groupBy(*keys).agg(*votes(F.col("word")))
    return counted.select(*keys, _half(0).alias("high"), _half(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(bits: Column) -> Column:
    """The cosine similarity that ``bits`` different bits stand for, 0 at least."""
    return F.greatest(F.lit(0.0), F.cos(bits * F.lit(3.141592653589793 / BITS)))


def block_tables(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` once for each of ``radius + 1`` tables, keyed by the block of bits that comes first in it.

    Fingerprints that differ in ``radius`` bits or fewer agree in one block at least.
    """
    blocks = radius + 1
    width = 64 * 2 // blocks
    parts = []
    for k in range(blocks):
        start, end = k * width, BITS if k == blocks - 1 else (k + 1) * width
        high = ((1 << 64) - 1 >> min(64, start)) & ~((1 << 64 - min(64, end)) - 1) if start < 64 else 0
        low = ((1 << 64) - 1 >> max(0, start - 64)) & ~((1 << 128 - end) - 1) if end > 64 else 0
        signed = lambda m: m - (1 << 64) if m >> 63 else m
        cut = F.struct(F.col("high").bitwiseAND(F.lit(signed(high))).alias("high"), F.col("low").bitwiseAND(F.lit(signed(low))).alias("low"))
        parts.append(F.struct(F.lit(k).alias("table"), cut.alias("block")))
    return prints.withColumn("place", F.explode(F.array(*parts))).select("*", "place.table", "place.block").drop("place")


def close_prints(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct fingerprint of ``queries``, how many rows of ``prints`` lie within ``radius`` bits.

    Returns high, low, n_close and nearest (the smallest number of bits to
    another fingerprint within the radius, or null). Equal fingerprints are
    counted before the search, so copies never multiply its pairs.
    """
    known = block_tables(prints.groupBy("high", "low").agg(F.count("*").alias("rows")), radius)
    asked = block_tables(queries.select("high", "low").distinct(), radius).select(F.col("high").alias("q_high"), F.col("low").alias("q_low"), "table", "block")
    bits = distance(F.col("high"), F.col("low"), F.col("q_high"), F.col("q_low"))
    found = asked.join(known, ["table", "block"]).withColumn("bits", bits).where(F.col("bits") <= radius)
    each = found.groupBy("q_high", "q_low", "high", "low").agg(F.first("rows").alias("rows"), F.first("bits").alias("bits"))
    return each.groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(
        F.sum("rows").alias("n_close"), F.min(F.when(F.col("bits") > 0, F.col("bits"))).alias("nearest")
    )


def next_documents(rows: DataFrame) -> DataFrame:
    """``rows`` (key, doc_id, n_chars) with ``next_key``: that of the next lower doc_id, and of the highest after the lowest.

    Null ids come last. Ids are cut into ranges of about equal row counts;
    only the ends of the ranges meet in one place.
    """
    bounds = rows.agg(F.percentile_approx("doc_id", [k / PARTS for k in range(1, PARTS)], 10_000).alias("b")).first()["b"] or []
    steps = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds))]) if bounds else F.array().cast("array<long>")
    part = F.size(F.filter(steps, lambda b: b < F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))))
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    ranged = rows.withColumn("part", part)
    ranged = ranged.withColumn("next_key", F.lead("key").over(Window.partitionBy("part").orderBy(*order)))
    first = ranged.groupBy("part").agg(F.min(F.struct(F.expr("-coalesce(cast(doc_id as decimal(20, 0)), -9223372036854775809)").alias("at"), "key"))["key"].alias("head"))
    below = Window.orderBy(F.col("part").desc())
    heads = first.withColumn("after", F.coalesce(F.lead("head").over(below), F.first("head").over(below.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return ranged.join(heads.select("part", "after"), "part").withColumn("next_key", F.coalesce("next_key", "after")).drop("part", "after")


def fingerprint_job(spark: SparkSession, folder: str, radius: int = 3) -> DataFrame:
    """Fingerprints of all documents of the folder and of their edited texts, with a search among them.

    The edited text has its second half replaced by the beginning of the
    next document. ``n_close`` counts, for each document whose id is divisible
    by 20, the documents within ``radius`` bits, itself included. Repeated
    equal rows count as one document in the order of ids.
    """
    docs = table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = written(texts.select("key", "doc_id", F.char_length("text").alias("n_chars")))
    follow = written(next_documents(rows.distinct()))
    asked = follow.select(F.col("next_key").alias("key"), F.col("key").alias("for_key"), F.floor(F.col("n_chars") / 2).cast("int").alias("wanted"))
    one_each = texts.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text")) if rows.count() != follow.count() else texts
    heads = one_each.join(asked, "key").select(F.col("for_key").alias("key"), F.expr("left(text, wanted)").alias("head"))
    kept = F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 2) as int))")
    pairs = one_each.join(heads, "key").select("key", "text", F.concat(kept, F.col("head")).alias("edited"))
    versions = pairs.select(
        "key",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("version"), F.lit("").alias("sha256"), F.col("text").alias("text")),
                F.struct(F.lit(1).alias("version"), F.sha2("edited", 256).alias("sha256"), F.col("edited").alias("text")),
            )
        ).alias("v"),
    ).select("key", "v.*")
    prints = simhash(versions, ["key", "version", "sha256"])
    of = lambda version, name: F.max(F.when(F.col("version") == version, F.col(name)))
    prints = written(
        prints.groupBy("key").agg(of(0, "high").alias("high"), of(0, "low").alias("low"), of(1, "high").alias("e_high"), of(1, "low").alias("e_low"), of(1, "sha256").alias("edited_sha256"))
    )
    following = prints.select(F.col("key").alias("next_key"), F.col("high").alias("n_high"), F.col("low").alias("n_low"))
    result = rows.join(follow.select("key", "next_key"), "key").join(prints, "key").join(following, "next_key")
    queries = result.where("doc_id % 20 = 0")
    close = close_prints(result, queries, radius).select(F.col("high").alias("c_high"), F.col("low").alias("c_low"), "n_close")
    result = result.join(close, (F.col("high") == F.col("c_high")) & (F.col("low") == F.col("c_low")) & (F.col("doc_id") % 20 == 0), "left")
    high, low = F.col("high"), F.col("low")
    return result.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        as_text(high, low).alias("fingerprint"),
        as_text(F.col("e_high"), F.col("e_low")).alias("edited_fingerprint"),
        likeness(distance(high, low, F.col("e_high"), F.col("e_low"))).alias("near_edited"),
        likeness(distance(high, low, F.col("n_high"), F.col("n_low"))).alias("near_next"),
        "n_close",
    )
