"""Hard negatives for contrastive training, from exact integer inner products.

For an anchor vector, the closest vectors of its own label are its positives.
A hard negative has another label but scores almost as high as a positive.
Vectors are compared all with all anchors. To do so with few multiplications,
the components of several vectors are packed into fields of one wide number;
a single product with an anchor's component then counts for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acerto.llm.shared import written

#: A double holds integers up to this size exactly.
EXACT = 1 << 53
#: Anchors and vectors that one task compares at a time, and the products it holds at once.
ANCHORS, VECTORS, PRODUCTS = 4096, 1 << 13, 1 << 21


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    sizes = np.asarray(vectors.combine_chunks().value_lengths()).astype(np.int64)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.combine_chunks().flatten())
    return out


def _longest(rows: np.ndarray) -> int:
    """The largest squared length of any row."""
    if not rows.size:
        return 0
    if int(np.abs(rows).max()) ** 2 * rows.shape[1] >= 1 << 62:
        return max(sum(int(x) ** 2 for x in row) for row in rows)
    return int((rows * rows).sum(axis=1).max())


def inner_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``anchors`` with all rows of ``vectors``.

    No product exceeds ``bound`` (Cauchy-Schwarz), so a field of twice that
    range holds one. All fields but the highest are biased by ``bound``, by
    way of one more component that is 1 in every anchor, so that none goes
    below zero and borrows from the next. Products that need more than 53 bits
    are made one by one in 64-bit integers.
    """
    bound = isqrt(_longest(anchors) * _longest(vectors)) + 1
    if bound >= 1 << 63:
        raise OverflowError("an inner product needs more than 64 bits")
    bits = (2 * bound).bit_length()
    fields = 1
    while (bound + 1) << (bits * fields) <= EXACT:
        fields += 1
    if bound >= EXACT:
        return anchors @ vectors.T
    count = ceil(len(vectors) / fields)
    padded = np.zeros((fields * count, vectors.shape[1]), np.int64)
    padded[: len(vectors)] = vectors
    packed = np.zeros((count, vectors.shape[1] + 1), np.int64)
    for k in range(fields):
        packed[:, :-1] += padded[k * count : (k + 1) * count] << (bits * k)
        packed[:, -1] += (bound << (bits * k)) if k < fields - 1 else 0
    once = np.column_stack([anchors, np.ones(len(anchors), np.int64)]).astype(np.float64)
    wide = (once @ packed.T.astype(np.float64)).astype(np.int64)
    parts = [((wide >> (bits * k)) & ((1 << bits) - 1)) - bound for k in range(fields - 1)]
    return np.hstack([*parts, wide >> (bits * (fields - 1))])[:, : len(vectors)]


def _products(anchors: pa.Table, vectors: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """First anchor, first vector and scores of each piece of a group."""
    a, v = matrix(anchors["vector"]), matrix(vectors["vector"])
    width = max(a.shape[1], v.shape[1])
    a, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, v))
    step = max(1, PRODUCTS // max(1, len(a)))
    for at in range(0, len(v), step):
        yield at, inner_products(a, v[at : at + step])


def _highest(scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``top`` highest entries above the smallest integer in each row, the leftmost first among equals."""
    none = np.iinfo(np.int64).min
    rows, columns, every = [], [], np.arange(len(scores))
    for _ in range(min(top, scores.shape[1])):
        best = scores.argmax(axis=1)
        left = scores[every, best] > none
        rows.append(every[left])
        columns.append(best[left])
        scores[every, best] = none
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (every[:0], every[:0])


def _compare(anchors: DataFrame, vectors: DataFrame, size: tuple[int, int], kernel, schema: str) -> DataFrame:
    """Applies ``kernel(anchors, vectors)`` to every block of anchors with every block of vectors.

    Both sides are dealt by a hash of their id into blocks of bounded size.
    Each block is sent once for every block of the other side.
    """
    rows, columns = size
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = anchors.withColumn("row", deal(rows)).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
    right = vectors.withColumn("column", deal(columns)).withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(kernel, schema)


def _ranked(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    """The ``top`` rows of each key by score, then by id, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def nearest_positives(anchors: DataFrame, vectors: DataFrame, size: tuple[int, int], top: int) -> DataFrame:
    """(anchor_id, vec_id, score, rank): the ``top`` other vectors of each anchor's label."""

    def kernel(a: pa.Table, v: pa.Table) -> pa.Table:
        v = v.sort_by("vec_id")
        ids, labels = np.asarray(a["vec_id"]), np.asarray(a["label"])
        out = {"anchor_id": [], "vec_id": [], "score": []}
        for at, scores in _products(a, v):
            others, kinds = (np.asarray(v[c])[at : at + scores.shape[1]] for c in ("vec_id", "label"))
            allowed = np.where((labels[:, None] == kinds) & (ids[:, None] != others), scores, np.iinfo(np.int64).min)
            row, column = _highest(allowed, top)
            out["anchor_id"].append(ids[row])
            out["vec_id"].append(others[column])
            out["score"].append(scores[row, column])
        return pa.table({k: np.concatenate(x) if x else np.empty(0, np.int64) for k, x in out.items()})

    return _ranked(_compare(anchors, vectors, size, kernel, "anchor_id long, vec_id long, score long"), ["anchor_id"], top)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, vector).

    Components are multiplied by ``scale`` and rounded down; a score is the
    integer inner product. For each of an anchor's ``positives`` nearest
    vectors of its label, the ``negatives`` highest-scoring vectors of other
    labels are returned whose score is ``band`` percent of the positive's (both
    ends included). Equal scores are ordered by id.

    Rows without an id, a label or a vector, or with a null, infinite or
    undefined component, take no part. Shorter vectors count as filled up with
    zeros. Repeated rows are candidates of their own, but never positives of
    an anchor with their id; of several rows with an anchor's id, the one with
    the smallest label and vector is the anchor. An anchor without positives
    or negatives gives no rows.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*")
    counts = vectors.agg(F.count_if(is_anchor), F.count("*")).first()
    size = (ceil(counts[0] / ANCHORS) or 1, ceil(counts[1] / VECTORS) or 1)

    near = nearest_positives(anchors, rows, size, positives)
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("p"))
    known = written(anchors.join(known, "vec_id").select("*", F.col("p.id").alias("positive_id"), F.col("p.score").alias("positive_score")).drop("p"))

    def kernel(a: pa.Table, v: pa.Table) -> pa.Table:
        v = v.sort_by("vec_id")
        none = np.iinfo(np.int64).min
        ids, labels = np.asarray(a["vec_id"]), np.asarray(a["label"])
        sizes = np.asarray(a["positive_id"].combine_chunks().value_lengths()).astype(np.int64) if len(a) else np.empty(0, np.int64)
        positive, target = matrix(a["positive_id"]), matrix(a["positive_score"])
        out = {k: [] for k in ("anchor_id", "turn", "positive_id", "positive_score", "vec_id", "score")}
        for at, scores in _products(a, v):
            others, kinds = (np.asarray(v[c])[at : at + scores.shape[1]] for c in ("vec_id", "label"))
            scores[labels[:, None] == kinds] = none
            for turn in range(positive.shape[1]):
                goal = target[:, turn]
                low, high = -(-band[0] * goal // 100), band[1] * goal // 100
                allowed = np.where((scores >= low[:, None]) & (scores <= high[:, None]) & (turn < sizes)[:, None], scores, none)
                row, column = _highest(allowed, negatives)
                for name, found in zip(out, (ids[row], np.full(len(row), turn), positive[row, turn], goal[row], others[column], scores[row, column]), strict=True):
                    out[name].append(found)
        return pa.table({k: np.concatenate(x) if x else np.empty(0, np.int64) for k, x in out.items()})

    schema = "anchor_id long, turn long, positive_id long, positive_score long, vec_id long, score long"
    found = _ranked(_compare(known, rows, size, kernel, schema), ["anchor_id", "turn"], negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
