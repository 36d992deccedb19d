"""Toxicity of texts by a weighted grammar of clauses.

Words are tagged as insults, threats, targets, negations or reported speech.
Small finite-state transducers then pass over the tags of each clause: the
first takes the force out of denied insults, the second out of quoted ones,
and the last adds up weights, more where an insult meets a target. Insults
that the word list lacks are learnt from labelled documents, and so is how
clause weights turn into a score between 0 and 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.shared import table
from acerto.llm.tokens import alnum_words

TAGS = {
    "insult": "idiot idiots moron morons loser losers stupid pathetic worthless disgusting scum trash clown imbecile vermin filth idiota imbécil estúpido estúpida basura dummkopf abschaum idioten connard connasse ordure",
    "threat": "kill hurt destroy beat burn stab shoot matar töten tuer",
    "target": "you your yours they them he him she her people du ihr euch tu vous usted ustedes",
    "not": "not never no nicht kein keine keiner pas jamais nunca",
    "says": "said says say called calls wrote writes quote quoted according sagte dijo écrit",
}
#: "aren't" is read as "are not".
SHORT_NOT = re.compile(r"n['\u2019]t\b")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
#: How often a word must be met in toxic texts, each time between other words, and its least share of all its uses.
LEAST_CONTEXTS, LEAST_SHARE, LEAST_GAIN = 6, 0.8, 12.0


@dataclass(frozen=True)
class Transducer:
    """(state, tag) to (next state, output); a missing pair falls back to the state's ``*``."""

    moves: dict[tuple[int, str], tuple[int, str | float]]

    def run(self, tags: list[str]) -> list[str | float]:
        """The outputs for a sequence of tags; the output ``=`` repeats the tag."""
        state, out = 0, []
        for tag in tags:
            state, made = self.moves.get((state, tag)) or self.moves[state, "*"]
            out.append(tag if made == "=" else made)
        return out


#: A negation reaches over the next three words.
NEGATION = Transducer(
    {(0, "*"): (0, "=")}
    | {(s, "not"): (3, "=") for s in range(4)}
    | {(s, "*"): (s - 1, "=") for s in (1, 2, 3)}
    | {(s, tag): (s - 1, "denied") for s in (1, 2, 3) for tag in ("insult", "threat")}
)
#: Reported speech reaches to the end of the clause.
REPORT = Transducer({(0, "*"): (0, "="), (0, "says"): (1, "="), (1, "*"): (1, "="), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "quoted")})
#: Weights of denied and quoted insults and threats.
DENIED, QUOTED = 0.3, 0.5
#: State 1: a target was named; 2: a threat waits for its target.
WEIGHTS = Transducer(
    {(s, "*"): (s, 0.0) for s in (0, 1, 2)}
    | {(s, tag): (s, w) for s in (0, 1, 2) for tag, w in (("denied", DENIED), ("quoted", QUOTED))}
    | {(0, "insult"): (0, 1.0), (1, "insult"): (1, 1.5), (2, "insult"): (2, 1.5)}
    | {(0, "target"): (1, 0.0), (1, "target"): (1, 0.0), (2, "target"): (1, 1.0)}
    | {(s, "threat"): (2, 0.0) for s in (0, 1, 2)}
)


@dataclass(frozen=True)
class Model:
    """Tagged words and the weights of a logistic score."""

    tags: dict[bytes, str]
    weights: tuple[float, ...] = (-3.0, 4.0, 1.0, 0.0, 0.0)
    strong: frozenset[bytes] = field(default=frozenset())


def grammar(learnt: list[str] = ()) -> Model:
    """The word list with further insults."""
    tags = {w.encode(): tag for tag, words in TAGS.items() for w in words.split()}
    tags |= {w.encode(): "insult" for w in learnt if w.encode() not in tags}
    return Model(tags, strong=frozenset(w for w, tag in tags.items() if tag in ("insult", "threat")))


def clause_weights(text: str | None, model: Model) -> tuple[float, float, int, int]:
    """The sum of all clause weights of a text, the largest without denied and quoted words, and the numbers of these."""
    text = (text or "").lower()
    if model.strong.isdisjoint(alnum_words(text)):
        return 0.0, 0.0, 0, 0
    total, most, denied, quoted = 0.0, 0.0, 0, 0
    for clause in CLAUSE_END.split(SHORT_NOT.sub(" not", text)):
        words = alnum_words(clause)
        if not model.strong.isdisjoint(words):
            read = REPORT.run(NEGATION.run([model.tags.get(w, "other") for w in words]))
            weights = WEIGHTS.run(read)
            total += sum(weights)
            most = max(most, sum(w for tag, w in zip(read, weights, strict=True) if tag not in ("denied", "quoted")))
            denied, quoted = denied + read.count("denied"), quoted + read.count("quoted")
    return total, most, denied, quoted


def _features(texts: pd.Series, model: Model) -> np.ndarray:
    total, most, denied, quoted = np.array([clause_weights(t, model) for t in texts], dtype=float).reshape(-1, 4).T
    direct = np.maximum(0, total - DENIED * denied - QUOTED * quoted)
    return np.column_stack([np.ones(len(total)), np.minimum(1, most * 2), np.log1p(direct), np.log1p(denied), np.log1p(quoted)])


def scorer(model: Model):
    """A column function: the toxicity of a text, from 0 to 1. Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-_features(texts, model) @ np.array(model.weights))))

    return score


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, toxic) of up to ``most`` labelled documents, each text once, drawn by a hash of the id."""
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = chosen.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    known = docs.select("doc_id", "text").join(chosen, "doc_id").where("text is not null")
    return known.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))


def learnt_insults(sample: DataFrame) -> list[str]:
    """Words that occur in toxic texts far more often than chance allows, the clearest first.

    Each use between the same two neighbours counts once, so copies of one
    text cannot make its words look toxic.
    """
    words = F.split(F.regexp_replace(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), " ")
    uses = sample.select("toxic", words.alias("w")).select(
        "toxic", F.explode(F.arrays_zip(F.col("w").alias("word"), F.slice("w", 2, F.size("w")).alias("next"), F.concat(F.array(F.lit("")), F.col("w")).alias("last"))).alias("u")
    )
    uses = uses.select("toxic", "u.word", F.xxhash64("u.next", "u.last").alias("context")).where("word != ''")
    counts = uses.groupBy("word", "context").agg(F.max("toxic").alias("toxic")).groupBy("word").agg(F.sum("toxic").cast("double").alias("t"), F.count("*").alias("n"))
    share = counts.agg((F.sum("t") / F.sum("n")).alias("share")).first()["share"]
    if not share or share >= LEAST_SHARE:
        return []
    clean = F.col("n") - F.col("t")
    gain = F.col("t") * F.log(F.col("t") / (F.col("n") * share)) + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0.0)
    found = counts.where((F.col("t") >= LEAST_CONTEXTS) & (F.col("t") >= LEAST_SHARE * F.col("n"))).withColumn("gain", gain)
    return [r.word for r in found.where(F.col("gain") >= LEAST_GAIN).orderBy(F.desc("gain"), "word").collect()]


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``most_labelled`` labelled documents are used, none of them held
    out. Without labels of both kinds, the word list alone decides.
    """
    sample = labelled_sample(docs, labels, most_labelled)
    model = grammar(learnt_insults(sample))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features(texts, model)))

    rows = sample.select(features("text").alias("x"), "toxic").groupBy("x", "toxic").agg(F.count("*").alias("n")).collect()
    if len({r.toxic for r in rows}) < 2:
        return model
    x, y, n = (np.array([r[k] for r in rows], dtype=float) for k in ("x", "toxic", "n"))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps with a small ridge, so that separable labels give finite weights
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (n * (p - y)) + 0.1 * w)
    return Model(model.tags, tuple(float(v) for v in w), model.strong)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the folder, learnt from the documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    score = scorer(fit(docs, table(spark, folder, "labels")))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
