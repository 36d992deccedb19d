"""Groups of near-duplicate documents by MinHash signatures and a Hamming join.

A signature has one b-bit value for each of 64 hash functions. Two texts that
share three quarters of their five-word shingles differ in about 16 values.
By the pigeonhole principle, signatures that differ in at most 31 values
differ in at most one value of some chunk of four. So each chunk gives four
keys, each without one of its values, and such a pair meets under at least
one key. What meets is compared on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.components import connected_components
from acerto.llm.shared import table, written
from acerto.llm.tokens import mix, shingles

VALUES, CHUNK = 64, 4
#: Signatures that differ in more values than this are not compared.
MOST_DIFFERENT = VALUES // CHUNK * 2 - 1
WORDS = 5
#: Counters for how many sets have an element; several elements may share one.
SLOTS = 1 << 18
_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=64)
def _shingled(text: str) -> np.ndarray:
    """A hot text meets many others in a row, so its shingles are kept."""
    return shingles(text, WORDS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One 16-bit value for each hash function: the low bits of the smallest scrambled shingle."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), 4096):
        block = (hashes[k : k + 4096] ^ _SEEDS[:, None]) * (_SEEDS[:, None] | np.uint64(1))
        np.minimum(least, block.min(axis=1), out=least)
    return mix(least).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """The 64 keys of each signature (rows): per chunk of four values, every choice of three."""
    parts = signatures.reshape(len(signatures), VALUES // CHUNK, CHUNK).astype(np.uint64)
    keys = np.empty((len(signatures), VALUES // CHUNK, CHUNK), np.uint64)
    place = np.arange(VALUES // CHUNK, dtype=np.uint64) * np.uint64(CHUNK)
    for out in range(CHUNK):
        a, b, c = (parts[:, :, k] for k in range(CHUNK) if k != out)
        keys[:, :, out] = mix((a << np.uint64(32) | b << np.uint64(16) | c) * np.uint64(64) + place + np.uint64(out))
    return keys.reshape(len(signatures), VALUES).view(np.int64)


def signed(docs: DataFrame) -> DataFrame:
    """id, n_shingles, same_set (a digest that equal shingle sets share) and signature of each row of ``docs`` (id, text)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingles(text, WORDS)
                twice = mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                digest = np.array([s.sum(dtype=np.uint64), twice.sum(dtype=np.uint64)]).tobytes()
                rows.append((len(s), digest, signature(s).tobytes() if len(s) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "same_set", "signature"]).assign(id=batch["id"].astype("Int64"))

    return docs.select("id", "text").mapInPandas(sign, "n_shingles long, same_set binary, signature binary, id long")


def keyed(rows: DataFrame) -> DataFrame:
    """(key, id) for each of the 64 keys of each row of ``rows`` (id, signature)."""

    @F.pandas_udf("array<long>")
    def keys(column: pd.Series) -> pd.Series:
        if not len(column):
            return pd.Series([], dtype=object)
        return pd.Series(list(chunk_keys(np.frombuffer(b"".join(column), np.uint16).reshape(-1, VALUES))))

    return rows.select("id", F.explode(keys("signature")).alias("key"))


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (id, key) whose key other rows have too, with their number ``n``.

    Spark sizes exploded keys as if each text had one. Without the hint it
    takes them for a small table and collects them all to broadcast them.
    """
    met = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return keys.join(met.hint("merge"), "key")


def central_texts(keys: DataFrame) -> DataFrame:
    """For each id of ``keys`` (id, key, n) the id ``a`` of the central text that it shares most keys with.

    Written keys take far less room in their files than in memory, so the
    hints keep them out of a broadcast here as well.
    """
    # the least edited text of a group shares keys with most others: it is the one to compare them with
    central = keys.groupBy("id").agg(F.struct(F.sum("n").alias("meets"), (-F.col("id")).alias("first")).alias("rank"))
    heads = keys.join(central.hint("merge"), "id").groupBy("key").agg((-F.max("rank")["first"]).alias("head"))
    shared = keys.join(heads.hint("merge"), "key").where("id != head").groupBy("id", "head").agg(F.count("*").alias("shared"))
    return shared.groupBy("id").agg(F.max(F.struct("shared", "head"))["head"].alias("a"))


def confirmed(pairs: DataFrame, texts: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose shingle sets share at least ``percent`` of their union."""

    @F.pandas_udf("int")
    def different(one: pd.Series, other: pd.Series) -> pd.Series:
        if not len(one):
            return pd.Series([], dtype="int32")
        values = [np.frombuffer(b"".join(c), np.uint16).reshape(-1, VALUES) for c in (one, other)]
        return pd.Series((values[0] != values[1]).sum(axis=1).astype("int32"))

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(one, other, strict=True):
            s, t = _shingled(x), _shingled(y)
            both = len(np.intersect1d(s, t, assume_unique=True))
            found.append(100 * both >= percent * (len(s) + len(t) - both))
        return pd.Series(found, dtype=bool)

    side = lambda df, name, column: df.select(F.col("id").alias(name), F.col(column).alias(f"{name}_{column}"))
    near = pairs.join(side(signatures, "a", "signature"), "a").join(side(signatures, "b", "signature"), "b")
    near = near.where(different("a_signature", "b_signature") <= MOST_DIFFERENT).select("a", "b")
    both = near.join(side(texts, "b", "text"), "b").join(side(texts, "a", "text"), "a")
    return both.where(alike("a_text", "b_text")).select("a", "b")


def links_between(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) between texts of different components among ``members`` (id, component).

    Sets that share ``percent`` of their union also share one of their rarest
    elements, and early enough in that order for the rest to suffice. Elements
    are ordered by how many sets have them, as counted in a table of fixed
    size, so the elements of edited places come first and a text that differs
    too much from all others of its group meets none of them.
    """

    @F.pandas_udf("array<long>")
    def elements(column: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, WORDS).view(np.int64) for t in column], dtype=object)

    sets = written(members.join(texts, "id").select("id", "component", elements("text").alias("elements")))
    slot = F.pmod("element", F.lit(SLOTS)).cast("int")
    counted = sets.select(F.explode("elements").alias("element")).groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).toPandas()
    uses = np.zeros(SLOTS, np.int64)
    uses[counted["slot"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)

    @F.pandas_udf("array<long>")
    def rarest(column: pd.Series) -> pd.Series:
        found = []
        for e in column:
            e = np.asarray(e, np.int64)
            found.append(e[np.lexsort((e, uses[e % SLOTS]))][: len(e) - -(-percent * len(e) // 100) + 1])
        return pd.Series(found, dtype=object)

    rows = written(sets.select("id", "component", F.size("elements").alias("size"), F.posexplode(rarest("elements")).alias("at", "element")))
    counts = rows.groupBy("element", "component").agg(F.count("*").alias("n")).groupBy("element")
    main = counts.agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("components")).where("components > 1")
    # one side of a link between components is outside the element's main component
    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("id", "component", "size", "at")]
    minor = rows.join(main, "element").where("component != main").select("element", *side("a"))
    enough = f"least(a_size - a_at, b_size - b_at) * {100 + percent} >= {percent} * (a_size + b_size)"
    pairs = minor.join(rows.select("element", *side("b")), "element").where(f"a_component != b_component and {enough}")
    pairs = pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)], dtype=np.int64)
        union = np.array([len(x) + len(y) for x, y in zip(one, other, strict=True)], dtype=np.int64) - both
        return pd.Series(100 * both >= percent * union)

    of = lambda name: sets.select(F.col("id").alias(name), F.col("elements").alias(f"{name}_elements"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(alike("a_elements", "b_elements")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """id, n_shingles and component of each row of ``docs`` (id, text).

    Documents are linked if their sets of five-word shingles share at least
    ``percent`` (75 or more) of their union; a component is named by its
    smallest id. A text of one to four words is a single shingle. Texts
    without words, empty and null ones stay alone. Rows of one id count as one
    document; rows without an id are linked with nothing and have no component.

    Equal sets are merged first. Then each text is compared with the central
    text it shares most keys with, which joins nearly all of each group.
    Texts that share a key but are not in one component by then go through an
    exact set join between components, so no link is lost.
    """
    rows = written(signed(docs))
    linkable = F.col("signature").isNotNull() & F.col("id").isNotNull()
    sets = rows.where(linkable).groupBy("same_set").agg(F.min(F.struct("id", "signature")).alias("first"))
    sets = written(sets.select("same_set", "first.*"))
    keys = written(shared_keys(keyed(sets)))
    best = written(central_texts(keys))
    texts = docs.select("id", "text")
    links = written(confirmed(best.select("a", F.col("id").alias("b")), texts, sets, percent))
    member = written(connected_components(links).select(F.col("node").alias("id"), "component"))

    placed = keys.select("key", "id").join(member, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    apart = placed.join(mixed.hint("merge"), "key").select("id", "component").distinct()
    more = links_between(written(apart), texts, percent)
    member = connected_components(links.unionByName(more)).select(F.col("node").alias("id"), "component")
    classes = sets.select("same_set", "id").join(member, "id", "left").select("same_set", F.coalesce("component", "id").alias("component"))
    grouped = rows.where(linkable).join(classes, "same_set").select("id", "n_shingles", "component")
    return grouped.unionByName(rows.where(~linkable).select("id", "n_shingles", F.col("id").alias("component")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document of the folder; the one with the smallest id is kept."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("id"), "text")
    groups = near_duplicate_groups(docs)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
