"""Finding benchmark questions and answers inside documents.

Every run of ten words of a benchmark item is a pattern of one Aho-Corasick
automaton. Documents are normalised the same way and read once, whatever the
number of items; word positions lead back to the original text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.shared import table, written
from acerto.llm.tokens import alnum_words

WINDOW = 10
FOUND = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def item_windows(words: list[bytes], width: int = WINDOW) -> set[str]:
    """All runs of ``width`` words, each between spaces; a shorter item is one run, an empty one none."""
    if not words:
        return set()
    # one character for each byte, so that positions need no decoding
    return {" " + b" ".join(words[k : k + width]).decode("latin-1") + " " for k in range(max(1, len(words) - width + 1))}


def automaton(items: list[tuple[str, str]], width: int = WINDOW) -> ahocorasick.Automaton:
    """The automaton of all windows of (item_id, text) pairs."""
    owners: dict[str, list[str]] = {}
    for item, text in items:
        for window in item_windows(alnum_words(text), width):
            owners.setdefault(window, []).append(item)
    machine = ahocorasick.Automaton()
    for window, who in owners.items():
        machine.add_word(window, (len(window), window.count(" ") - 1, who))
    machine.make_automaton()
    return machine


def find_windows(machine: ahocorasick.Automaton, text: str | None) -> tuple[int, list[dict[str, int]], list[str]]:
    """Number of words, merged runs of hit words (first and last) and the items found."""
    words = alnum_words(text)
    if not words or not len(machine):
        return len(words), [], []
    joined = " " + b" ".join(words).decode("latin-1") + " "
    starts: list[int] = []
    spans: list[dict[str, int]] = []
    items: set[str] = set()
    for end, (length, count, who) in machine.iter(joined):
        starts = starts or [0, *accumulate(len(w) + 1 for w in words)]
        first = bisect_right(starts, end - length + 1) - 1
        items.update(who)
        if spans and first <= spans[-1]["last"] + 1 and first >= spans[-1]["first"]:
            spans[-1]["last"] = max(spans[-1]["last"], first + count - 1)
        else:
            spans.append({"first": first, "last": first + count - 1})
    return len(words), merged(spans), sorted(items - {None})


def merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[dict[str, int]] = []
    for s in sorted(spans, key=lambda s: (s["first"], s["last"])):
        if out and s["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], s["last"])
        else:
            out.append(dict(s))
    return out


def finder(items: list[tuple[str, str]], width: int = WINDOW) -> Callable[[Column], Column]:
    """A column function: the words, spans and items that the given items hit in a text."""
    built: list[ahocorasick.Automaton] = []

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not built:  # once for each Python worker and task
            built.append(automaton(items, width))
        for texts in batches:
            yield pd.DataFrame([find_windows(built[0], t) for t in texts], columns=["n_words", "spans", "items"])

    return found


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items (item_id, text) in blocks of about ``block_bytes`` of text, one on the driver at a time; null texts are left out."""
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for k in range(blocks):
        yield [tuple(r) for r in benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]


def mark_overlap(docs: DataFrame, benchmark: DataFrame, column: str = "overlap", width: int = WINDOW, block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with ``column``: the number of words, the hit word spans and the items found in ``text``.

    One automaton holds up to ``block_bytes`` of benchmark text. A larger
    benchmark is taken in blocks, each read against all documents and written
    before the next. Null and empty texts have no words. Items without an id
    hit words like any other, but are not listed. All other columns
    stay as they are; one named like ``column`` is replaced.
    """
    docs = docs.drop(column)
    for k, items in enumerate(item_blocks(benchmark, block_bytes)):
        new = finder(items, width)(F.col("text"))
        if k == 0:
            docs = docs.withColumn(column, new)
        else:
            docs = written(docs).withColumn(f"{column}_more", new)
            old, more = F.col(column), F.col(f"{column}_more")
            both = F.struct(old["n_words"].alias("n_words"), F.concat(old["spans"], more["spans"]).alias("spans"), F.array_union(old["items"], more["items"]).alias("items"))
            docs = docs.withColumn(column, both).drop(f"{column}_more")
    return docs


def hit_words(spans: Column) -> Column:
    """Number of words in any of the spans, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto"))
    step = lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"] - 1, a["upto"]))).alias("n"), F.greatest(a["upto"], s["last"]).alias("upto"))
    return F.aggregate(F.array_sort(spans), start, step)["n"]


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document of the folder holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = mark_overlap(docs, table(spark, folder, "benchmark")).select("doc_id", "overlap.*")
    items = F.array_sort("items")
    return found.select(
        "doc_id",
        "n_words",
        hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )
