"""Scoring documents by a small language model that sees both sides of a word.

Every word that the corpus holds often enough is a token of its own, so the
vocabulary grows with the corpus; only rarer words fall into classes by length
and characters. A network predicts each token from its two neighbours. It
takes the steps of a binary tree over all tokens, frequent ones near the root,
so a prediction costs a few steps however many tokens there are, and the
probabilities of all tokens still sum to one. Tasks train on their own texts
and their changes are averaged. A document's score sums the log-probability of
every token given its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.shared import table, written
from acerto.llm.tokens import ALNUM, word_hashes

#: Classes of rare words: twelve lengths, each with letters a-z only, with digits, or with other characters.
LENGTHS, SHAPES = 12, 3
CLASSES = LENGTHS * SHAPES
#: A word of its own stands between documents; no text can hold it, as it is no letter or digit.
EDGE = b"\x01"
EDGE_HASH = word_hashes(EDGE).view(np.int64)[0]
#: Bytes of text taken at once, and tokens in one training step.
CHUNK, STEP = 1 << 20, 4096
WIDTH = 16
#: Rows of weights that are packed and averaged together.
BLOCK = 4096


def _chunks(texts: pd.Series) -> Iterator[tuple[int, int, bytes]]:
    """First and last row and the words of consecutive texts, an edge before each text and after the last."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass").translate(ALNUM))
        size += len(held[-1])
        if size >= CHUNK or k == len(texts) - 1:
            yield first, k + 1, EDGE + b" " + (b" " + EDGE + b" ").join(held) + b" " + EDGE
            first, held, size = k + 1, [], 0


def _classes(words: bytes) -> np.ndarray:
    """The class of each space-separated word by length and characters."""
    found = []
    for at in _blocks(words):
        b = np.frombuffer(at, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], b != 32, [False]])))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            shape = np.maximum.reduceat(np.where(b >= 128, 1, np.where((b >= 48) & (b < 58), 2, 0)).astype(np.int8), starts)
            found.append((np.minimum(ends - starts, LENGTHS) - 1) * SHAPES + shape)
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _blocks(words: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(words):
        end = words.find(b" ", at + CHUNK)
        end = len(words) if end < 0 else end
        yield words[at:end]
        at = end


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash), class and n, the number of uses, of every distinct word of ``docs`` (text)."""

    def summed(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(parts).groupby("word", sort=False, as_index=False).agg({"class": "first", "n": "sum"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for _, _, words in _chunks(batch["text"]):
                found, first, n = np.unique(word_hashes(words).view(np.int64), return_index=True, return_counts=True)
                parts.append(pd.DataFrame({"word": found, "class": _classes(words)[first].astype(np.int32), "n": n}))
                held += len(found)
                if held > 2_000_000:
                    yield summed(parts)
                    parts, held = [], 0
        if parts:
            yield summed(parts)

    found = docs.select("text").mapInPandas(count, "word long, class int, n long").where(F.col("word") != int(EDGE_HASH))
    return found.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Model:
    """The vocabulary, the tree over its tokens and the weights of the network.

    Tokens are the ``words`` (sorted hashes), then the classes of rare words,
    then the edge, which is never predicted. ``parent`` and ``side`` (1 or -1)
    lead from each token or inner node of the tree to the one above; ``depth``
    is a token's distance from the root, and ``place`` its place among the leaves
    from one side of the tree to the other. ``weights`` holds a row for each token
    as left neighbour, for each as right neighbour, and for each inner node,
    whose last value is its bias.
    """

    words: np.ndarray
    parent: np.ndarray
    side: np.ndarray
    depth: np.ndarray
    place: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        return len(self.words) + CLASSES

    def tokens(self, words: bytes) -> np.ndarray:
        """The token of each word."""
        h = word_hashes(words).view(np.int64)
        at = np.searchsorted(self.words, h)
        known = np.append(self.words, 0)[at] == h
        known &= at < len(self.words)
        return np.where(h == EDGE_HASH, self.size, np.where(known, at, len(self.words) + _classes(words)))

    def hidden(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The network's inner values for neighbours, with a one for the bias."""
        h = np.tanh(self.weights[left] + self.weights[self.size + 1 + right])
        h[:, -1] = 1
        return h

    def steps(self, token: np.ndarray, hidden: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """From the tokens up to the root: the nodes' rows and weights, the side taken and its log-odds.

        Tokens come deepest first, so each step concerns the first few of them.
        """
        at, depth = token, -self.depth[token]
        for level in range(1, 1 - int(depth[0]) if len(depth) else 1):
            at = at[: np.searchsorted(depth, -level, side="right")]
            rows, side = self.parent[at] + self.size + 2, self.side[at]
            node = self.weights[rows]
            yield rows, node, side, np.einsum("ij,ij->i", node, hidden[: len(at)]) * side
            at = self.parent[at]

    def log_probability(self, left: np.ndarray, right: np.ndarray, token: np.ndarray) -> np.ndarray:
        """log P(token | left, right) of each position."""
        out = np.zeros(len(token))
        for k in range(0, len(token), STEP):
            order = k + np.argsort(-self.depth[token[k : k + STEP]], kind="stable")
            found = np.zeros(len(order))
            for _, _, _, odds in self.steps(token[order], self.hidden(left[order], right[order])):
                found[: len(odds)] -= np.logaddexp(np.float32(0), -odds)
            out[order] = found
        return out

    def learn(self, left: np.ndarray, right: np.ndarray, token: np.ndarray, spread: np.ndarray, uses: np.ndarray, rate: float) -> None:
        """One Adagrad step on the log-probability of all given positions; ``uses`` counts what each row learnt from.

        Positions are taken in the order of the tree's leaves. Those below one
        inner node are then neighbours, so its change is the sum of a run.
        """
        order = np.argsort(self.place[token])
        left, right, token = left[order], right[order], token[order]
        hidden, depth, at = self.hidden(left, right), self.depth[token], token.copy()
        back = np.zeros_like(hidden)
        for level in range(int(depth.max()), 0, -1):
            here = np.flatnonzero(depth >= level)
            own = slice(None) if len(here) == len(at) else here
            rows, side, h = self.parent[at[own]], self.side[at[own]], hidden[own]
            at[own] = rows
            rows = rows + self.size + 2
            node = self.weights[rows]
            odds = np.einsum("ij,ij->i", node, h) * side
            error = (side / (1 + np.exp(np.clip(odds, -60, 60))))[:, None]
            back[own] += error * node
            self._add(rows, error * h, spread, uses, rate)
        back *= 1 - hidden**2
        for rows in (left, self.size + 1 + right):
            order = np.argsort(rows)
            self._add(rows[order], back[order], spread, uses, rate)

    def _add(self, rows: np.ndarray, grad: np.ndarray, spread: np.ndarray, uses: np.ndarray, rate: float) -> None:
        """Change the weights of ``rows``, whose equal values are neighbours, by the sums of their gradients."""
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        used, grad = rows[starts], np.add.reduceat(grad, starts, axis=0)
        uses[used] += np.diff(np.append(starts, len(rows)))
        spread[used] += np.einsum("ij,ij->i", grad, grad) / WIDTH
        self.weights[used] += grad * (rate / np.sqrt(spread[used] + 1e-6))[:, None]


def untrained(words: np.ndarray, counts: np.ndarray, seed: int = 5) -> Model:
    """A model that gives each token its share of all uses, whatever its neighbours.

    ``counts`` are the uses of the sorted ``words`` and then of the classes.
    The tree is Huffman's: the two rarest parts are joined first.
    """
    size = len(counts)
    weight = np.concatenate([counts + 1.0, np.zeros(size - 1)])
    order, parent = np.argsort(counts, kind="stable").tolist(), np.zeros(2 * size - 1, np.int32)
    side, n, leaf, inner = np.ones(2 * size - 1, np.float32), weight.tolist(), 0, size
    bias = np.zeros(size - 1, np.float32)
    leaves = [1] * size + [0] * (size - 1)
    for new in range(size, 2 * size - 1):
        pair = []
        for _ in range(2):
            if leaf < size and (inner >= new or n[order[leaf]] <= n[inner]):
                pair.append(order[leaf])
                leaf += 1
            else:
                pair.append(inner)
                inner += 1
        a, b = pair
        n[new], parent[a], parent[b], side[b] = n[a] + n[b], new, new, -1
        bias[new - size] = np.log(n[a] / n[b])
        leaves[new] = leaves[a] + leaves[b]
    depth, place = np.zeros(2 * size - 1, np.int16), np.zeros(2 * size - 1, np.int32)
    for node in range(2 * size - 3, -1, -1):
        above = parent[node]
        depth[node] = depth[above] + 1
        place[node] = place[above] + (leaves[above] - leaves[node] if side[node] < 0 else 0)
    weights = np.zeros((2 * (size + 1) + size - 1, WIDTH), np.float32)
    weights[: 2 * (size + 1)] = np.random.default_rng(seed).normal(0, 0.3, (2 * (size + 1), WIDTH))
    weights[2 * (size + 1) :, -1] = bias
    return Model(words, parent, side, depth, place[:size], weights)


def vocabulary(docs: DataFrame, least: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of all words used ``least`` times or more, and the uses of these and of each class of rarer words."""
    counted = written(word_counts(docs))
    common = counted.where(F.col("n") >= least).select("word", "n").toArrow().sort_by("word")
    rare = np.zeros(CLASSES, np.int64)
    for r in counted.where(F.col("n") < least).groupBy("class").agg(F.sum("n").alias("n")).collect():
        rare[r["class"]] = r.n
    return common["word"].to_numpy(), np.concatenate([common["n"].to_numpy(), rare])


def train(docs: DataFrame, least: int = 10, rounds: int = 2, rate: float = 0.1, enough: int = 5_000_000, learners: int = 12) -> Model:
    """A model of all texts of ``docs``.

    Each round takes its share of the texts, so every text is learnt from. Its
    tasks, ``learners`` at most, start from the same weights; their changes are averaged by how much
    each learnt about a row. Corpora of fewer than ``enough`` words are gone
    through several times.
    """
    words, counts = vocabulary(docs, least)
    model = untrained(words, counts)
    passes = int(np.clip(enough // max(1, counts.sum()), 1, 50))

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = replace(model, weights=model.weights.copy())
        spread, uses = np.zeros(len(own.weights), np.float32), np.zeros(len(own.weights), np.int64)
        rng = np.random.default_rng(1)
        for batch in batches:
            for _, _, chunk in _chunks(batch["text"]):
                t = own.tokens(chunk)
                inside = np.flatnonzero(t != own.size)
                for _ in range(passes):
                    rng.shuffle(inside)
                    for k in range(0, len(inside), STEP):
                        at = inside[k : k + STEP]
                        own.learn(t[at - 1], t[at + 1], t[at], spread, uses, rate)
        learnt = np.flatnonzero(uses)
        for rows in np.split(learnt, np.flatnonzero(np.diff(learnt // BLOCK)) + 1):
            if len(rows):
                change = (own.weights[rows] - model.weights[rows]).astype(np.float16)
                packed = [(rows % BLOCK).astype(np.int32).tobytes(), uses[rows].tobytes(), change.tobytes()]
                yield pd.DataFrame([[rows[0] // BLOCK, *packed]], columns=["block", "rows", "uses", "change"])

    def averaged(parts: pd.DataFrame) -> pd.DataFrame:
        total, weight = np.zeros((BLOCK, WIDTH)), np.zeros(BLOCK)
        for part in parts.itertuples():  # one from each learner
            rows, uses = np.frombuffer(part.rows, np.int32), np.frombuffer(part.uses, np.int64)
            total[rows] += np.frombuffer(part.change, np.float16).reshape(-1, WIDTH) * uses[:, None].astype(float)
            weight[rows] += uses
        change = (total / np.maximum(weight, 1)[:, None]).astype(np.float32)
        return pd.DataFrame({"block": parts["block"].iloc[:1], "change": [change.tobytes()]})

    for k in range(rounds):
        part = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).coalesce(learners)
        packed = part.mapInPandas(changes, "block long, rows binary, uses binary, change binary")
        total = written(packed.groupBy("block").applyInPandas(averaged, "block long, change binary"))
        for r in total.toLocalIterator():
            rows = model.weights[r.block * BLOCK : (r.block + 1) * BLOCK]
            rows += np.frombuffer(r.change, np.float32).reshape(BLOCK, WIDTH)[: len(rows)]
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, log_likelihood and mean_log_likelihood of each document.

    Null, empty and wordless texts have no tokens, a sum of 0 and no mean.
    """

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count, total = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for first, last, chunk in _chunks(batch["text"]):
                t = model.tokens(chunk)
                inside = np.flatnonzero(t != model.size)
                row = np.cumsum(t == model.size)[inside] - 1
                found = model.log_probability(t[inside - 1], t[inside + 1], t[inside])
                count[first:last] = np.bincount(row, minlength=last - first)
                total[first:last] = np.bincount(row, found, minlength=last - first)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_tokens": count, "log_likelihood": total})

    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scored, "doc_id long, n_tokens long, log_likelihood double")
    return out.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def pseudo_likelihood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all documents of the folder and score them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score(docs, train(docs))
