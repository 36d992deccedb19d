"""Text quality, judged line by line with a linear-chain conditional random field.

Every line is described by its characters and words and by those of the lines
around it. The chain labels each line good or bad: forward and backward passes
give the probability of "good" for each line in view of the whole document.
A document's score is the mean of these probabilities, weighted by the length
of the lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.shared import table

#: Kinds of bytes that are counted in a line; all others count as letters.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\x0b\x0c\r",
    "sentence": b".,;:'\"()-?",
    "shout": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CODES = np.zeros(256, np.int64)
for _k, _chars in enumerate(KINDS.values(), start=1):
    _CODES[list(_chars)] = _k
#: The seven kinds of bytes, length, word length, distinct words, repeated line, and lone symbols as words.
OWN = len(KINDS) + 6


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features (a row for each line with any word) and lengths in bytes of the lines of a text."""
    lines = [line for line in (text or "").split("\n") if line and not line.isspace()]
    if not lines:
        return np.empty((0, 3 * OWN)), np.empty(0)
    seen: set[str] = set()
    shape = np.empty((len(lines), 5))
    encoded = [line.encode("utf-8", "surrogatepass") for line in lines]
    for k, line in enumerate(lines):
        words = line.split()
        different = len(set(words))
        shape[k] = len(words), len(line) / len(words), different / len(words), line in seen, sum(map(line.count, (" | ", " - ", " * "))) / len(words)
        seen.add(line)
    sizes = np.fromiter(map(len, encoded), np.int64, len(lines))
    at = np.repeat(np.arange(len(lines)), sizes)
    codes = _CODES[np.frombuffer(b"".join(encoded), np.uint8)]
    kinds = np.bincount(at * (len(KINDS) + 1) + codes, minlength=len(lines) * (len(KINDS) + 1)).reshape(len(lines), -1) / sizes[:, None]
    own = np.column_stack([kinds, np.log1p(shape[:, 0]), np.log(shape[:, 1]), shape[:, 2:]])
    none = np.zeros((1, OWN))
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]), sizes.astype(float)


@dataclass(frozen=True)
class Chain:
    """Weights of the line features (standardised by ``mean`` and ``spread``) and of label changes.

    ``moves[a, b]`` is the weight of a line labelled b (1: good) after one labelled a.
    """

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    untold: float = 0.5

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """How much each line alone speaks for "good"."""
        return np.column_stack([np.ones(len(features)), (features - self.mean) / self.spread]) @ self.weights


def _in_steps(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of documents from long to short, and how many have a line at each step."""
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")


def marginals(evidence: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once.

    ``evidence`` holds the lines of one document after the other and ``sizes``
    their numbers. Returns the probability of "good" for each line and, for
    each line but a document's first, of all four pairs of labels with the
    line before it.
    """
    order, active = _in_steps(sizes)
    starts = (np.cumsum(sizes) - sizes)[order]
    ends = starts + sizes[order] - 1
    local = np.column_stack([np.zeros(len(evidence)), evidence])
    move = np.exp(moves - moves.max())
    force = np.exp(local - local.max(axis=1, keepdims=True))
    ahead, back = force.copy(), np.ones_like(force)
    for t, n in enumerate(active):
        at = starts[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ move
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t, n in enumerate(active):
        if t:
            at = ends[:n] - t
            back[at] = (back[at + 1] * force[at + 1]) @ move.T
            back[at] /= back[at].sum(axis=1, keepdims=True)
    both = ahead * back
    good = both[:, 1] / both.sum(axis=1)
    first = np.zeros(len(evidence), bool)
    first[starts[sizes[order] > 0]] = True
    later = np.flatnonzero(~first)
    pairs = ahead[later - 1][:, :, None] * move * (force[later] * back[later])[:, None, :]
    return good, pairs / pairs.sum(axis=(1, 2), keepdims=True)


def fit_chain(features: np.ndarray, sizes: np.ndarray, quality: np.ndarray, rounds: int = 2, steps: int = 60, ridge: float = 1e-3) -> Chain:
    """A chain from documents labelled good (1) or bad (0) as a whole.

    At first each line has its document's label. Later rounds relabel lines
    that the chain is sure about, such as a broken line in a good document,
    and fit again.
    """
    label = np.repeat(quality, sizes).astype(np.int64)
    weight = np.repeat(1 / np.maximum(sizes, 1), sizes)
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    first = np.zeros(len(x), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    later = np.flatnonzero(~first)
    w = np.zeros(x.shape[1] + 4)
    for turn in range(rounds):
        momentum, scale = np.zeros_like(w), np.zeros_like(w)
        pairs_seen = np.zeros((len(later), 2, 2))
        pairs_seen[np.arange(len(later)), label[later - 1], label[later]] = 1
        for step in range(1, steps + 1):  # Adam on the log-likelihood of the labels
            good, pairs = marginals(x @ w[:-4], sizes, w[-4:].reshape(2, 2))
            slope = np.concatenate([x.T @ (weight * (label - good)), np.tensordot(weight[later], pairs_seen - pairs, 1).ravel()]) / len(sizes) - ridge * w
            momentum = 0.9 * momentum + 0.1 * slope
            scale = 0.99 * scale + 0.01 * slope**2
            w = w + 0.1 * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        if turn < rounds - 1:
            alone = 1 / (1 + np.exp(-(x @ w[:-4])))
            label = np.where(alone > 0.95, 1, np.where(alone < 0.05, 0, np.repeat(quality, sizes))).astype(np.int64)
    return Chain(mean, spread, w[:-4], w[-4:].reshape(2, 2), float(quality.mean()))


def is_held_out(doc_id: Column) -> Column:
    """One document in four, by its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 5_000, most_lines: int = 1_000) -> Chain | None:
    """A chain from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Learns from at most ``most_labelled`` labelled documents, drawn by a hash
    of their id, none of them held out or longer than ``most_lines`` lines.
    Returns None unless there are documents of both kinds.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = chosen.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [line_features(t)[0] for t in frame["text"]]
            yield frame[["doc_id", "quality"]].assign(features=[f.astype(np.float32).tobytes() for f in found])

    short = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"))) < most_lines
    # the sample is bounded, and a hint keeps whole texts out of the shuffle
    known = docs.select("doc_id", "text").where(short).join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("string").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    sample = known.mapInPandas(described, "doc_id string, quality int, features binary").toPandas()
    sample = sample[sample["features"].str.len() > 0].sort_values(["doc_id", "features"])
    if sample["quality"].nunique() < 2:
        return None
    features = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, 3 * OWN).astype(float)
    sizes = sample["features"].str.len().to_numpy(np.int64) // (12 * OWN)
    return fit_chain(features, sizes, sample["quality"].to_numpy(np.int64))


def good_lines(texts: pd.Series, chain: Chain) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the probability that each of its lines is good, and the lengths of the lines."""
    found = [line_features(t) for t in texts]
    sizes = np.array([len(lengths) for _, lengths in found], np.int64)
    if not sizes.sum():
        return [(np.empty(0), np.empty(0))] * len(found)
    good, _ = marginals(chain.evidence(np.vstack([f for f, _ in found])), sizes, chain.moves)
    return list(zip(np.split(good, np.cumsum(sizes)[:-1]), (lengths for _, lengths in found), strict=True))


def scorer(chain: Chain | None):
    """A column function: the quality of a text, from 0 to 1.

    Null and empty texts, and all texts without a model, get the share of good
    documents among the labelled ones (one half without a model).
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if chain is None:
                yield pd.Series(np.full(len(texts), 0.5))
                continue
            scores: list[float] = []
            for at in range(0, len(texts), 256):
                scores += [float(np.average(good, weights=size)) if len(good) else chain.untold for good, size in good_lines(texts.iloc[at : at + 256], chain)]
            yield pd.Series(scores, dtype=float)

    return score


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the folder, learnt from the labelled documents that are not held out.

    A document counts as good when at least 0.7 of its text does.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    score = scorer(fit(docs, table(spark, folder, "labels")))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
