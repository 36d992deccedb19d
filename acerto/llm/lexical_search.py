"""Ranked search of documents by the words of short queries.

Only words of the queries can score, so each document is reduced to how often
it holds them and to its relative length. Documents that agree in both form a
class: every query gives them the same score. Classes are scored once, the
best ones of each query are kept, and only those are expanded into documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.llm.benchmark_overlap import item_blocks
from acerto.llm.shared import table, written
from acerto.llm.tokens import alnum_words

#: Scores computed at once by a task.
CHUNK = 1 << 21
NO_ID = np.iinfo(np.int64).max


class Queries:
    """The words of a block of queries: numbered, and each with the queries that hold it."""

    def __init__(self, texts: list[str | None]):
        words = [set(alnum_words(text)) for text in texts]
        self.number = {w: k for k, w in enumerate(sorted(set().union(*words)))}
        pairs = np.array(sorted((self.number[w], q) for q, ws in enumerate(words) for w in ws), np.int64).reshape(-1, 2)
        self.queries = pairs[:, 1]
        self.starts = np.searchsorted(pairs[:, 0], np.arange(len(self.number) + 1))
        self.size = len(texts)


def word_bags(docs: DataFrame, queries: Queries) -> DataFrame:
    """(doc_id, n, bag): all words of each text, and the number and count of each query word in it."""
    number = queries.number

    @F.pandas_udf("n long, bag binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = alnum_words(text)
            found = Counter(map(number.get, words))
            found.pop(None, None)
            rows.append((len(words), np.array(sorted(found.items()), np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["n", "bag"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), counted("text").alias("b")).select("doc_id", "b.*")


def _flat(bags: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, word and count of every entry of the bags."""
    sizes = np.fromiter((len(b) // 8 for b in bags), np.int64, len(bags))
    pairs = np.frombuffer(b"".join(bags), np.uint32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def document_frequencies(classes: DataFrame, words: int) -> np.ndarray:
    """In how many documents each of the ``words`` numbered words occurs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(words, np.int64)
        for frame in frames:
            at, word, _ = _flat(frame["bag"])
            np.add.at(total, word, frame["docs"].to_numpy(np.int64)[at])
        found = np.flatnonzero(total)
        yield pd.DataFrame({"word": found, "docs": total[found]})

    counts = classes.select("bag", "docs").mapInPandas(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).toPandas()
    out = np.zeros(words, np.int64)
    out[counts["word"].to_numpy(np.int64)] = counts["docs"].to_numpy(np.int64)
    return out


def _scores(frame: pd.DataFrame, queries: Queries, weight: np.ndarray) -> np.ndarray:
    """Score of every class (row) for every query (column)."""
    at, word, count = _flat(frame["bag"])
    part = weight[word] * (1_000_000_000 * count // (1000 * count + 8 * frame["m"].to_numpy(np.int64)[at]))
    uses = queries.starts[word + 1] - queries.starts[word]
    within = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
    query = queries.queries[np.repeat(queries.starts[word], uses) + within]
    scores = np.zeros(len(frame) * queries.size, np.int64)
    np.add.at(scores, np.repeat(at, uses) * queries.size + query, np.repeat(part, uses))
    return scores.reshape(len(frame), queries.size)


def best_classes(classes: DataFrame, queries: Queries, weight: np.ndarray, top: int) -> DataFrame:
    """The ``top`` classes of each query with a score above 0; ties by the smallest document id in the class.

    A query's best documents always lie in these classes. Each task keeps its
    own best ones, so few rows are shuffled.
    """

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        least = np.ones(queries.size, np.int64)
        for frame in frames:
            entries = frame["bag"].str.len().to_numpy(np.int64) // 8
            cost = np.cumsum(queries.size + entries * max(1, len(queries.queries) // max(1, len(queries.number))))
            for _, part in frame.groupby(cost // CHUNK, sort=False):
                scores = _scores(part, queries, weight)
                row, query = np.nonzero(scores >= least)
                found = part.iloc[row].assign(query=query, score=scores[row, query])
                best = (found if best is None else pd.concat([best, found])).sort_values(["query", "score", "first"], ascending=[True, False, True])
                best = best.groupby("query").head(top)
                full = best.groupby("query")["score"].agg(["size", "min"]).query("size == @top")
                least[full.index.to_numpy(np.int64)] = full["min"]
        if best is not None:
            yield best[["query", "score", "first", "key", "m", "bag"]]

    found = classes.select("first", "key", "m", "bag").mapInPandas(pick, "query long, score long, first long, key long, m long, bag binary")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first", "key", "m"))
    return found.withColumn("place", place).where(F.col("place") <= top).drop("place", "first")


def _search_block(docs: DataFrame, items: list[tuple], id_type: str, top: int) -> DataFrame | None:
    queries = Queries([text for _, text in items])
    bags = written(word_bags(docs, queries))
    n, length = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n or not queries.number:
        return None
    bags = bags.where(F.length("bag") > 0).select("doc_id", F.expr(f"10 + (90 * n * {n}L) div {length}L").alias("m"), F.xxhash64("bag").alias("key"), "bag")
    same = ["key", "m", "bag"]
    classes = written(bags.groupBy(*same).agg(F.count("*").alias("docs"), F.coalesce(F.min("doc_id"), F.lit(int(NO_ID))).alias("first")))
    frequency = document_frequencies(classes, len(queries.number))
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    best = written(best_classes(classes, queries, weight, top))
    # the first documents of each class are all that a query can need of it
    turn = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last()))
    keys = best.select("key").distinct()  # ``top`` numbers for each query of the block, so small enough to broadcast
    members = bags.join(F.broadcast(keys), "key").withColumn("turn", turn).where(F.col("turn") <= top).drop("turn")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    ranked = best.join(members, same).withColumn("rank", rank).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(items)], "query long, item_id string")
    return ranked.join(names, "query").select(F.col("item_id").cast(id_type).alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each row of ``items`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are
    lower-cased. A word counts once for an item, more the rarer it is, and
    more often used in a document or in a shorter one. Documents without any
    word of the item are left out, so an item may get fewer rows or none.
    Null texts have no words. Repeated rows of ``docs`` are ranked each on its
    own, documents without an id last among equal scores; repeated items get
    their own rows. Items are taken in blocks of up to ``block_bytes`` of
    text, each against all documents.
    """
    out = None
    id_type = items.schema["item_id"].dataType.simpleString()
    for block in item_blocks(items, block_bytes):
        found = _search_block(docs.select("doc_id", "text"), block, id_type, top)
        if found is not None:
            out = found if out is None else out.unionByName(found)
    return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long") if out is None else out


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of the folder for each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
