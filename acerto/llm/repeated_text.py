"""Removing long passages that occur more than once in a corpus.

Every byte inside a 200-byte string that also starts somewhere else goes.
Equal strings are found by prefix doubling: the name of a string of length 2n
follows from the names of its two halves, so positions are ranked by ever
longer prefixes and drop out once theirs is unique. Two ideas keep that small
on a cluster:

* Names are 64-bit fingerprints made inside a task instead of sorted ranks,
  so only two of the rounds need a shuffle: after 32 and after 200 bytes.
* After 32 bytes, a position is named together with its neighbours. Each
  200-byte window is represented by the smallest 32-byte name in it, its
  anchor, which depends on nothing but its bytes. Neighbouring windows mostly
  share an anchor; such a run of windows is one row. A run whose anchor occurs
  nowhere else has no repeated window; one that occurs elsewhere as a whole is
  repeated throughout. Only runs that differ from others with the same anchor
  enter the last round window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.shared import key_filter, table, written
from acerto.llm.tokens import mix

LENGTH, SEED_LENGTH = 200, 32
BLOCK = 1 << 18
#: Windows that a task holds before it passes them on, and about how many are compared in one place.
FLUSH, PART = 200_000, 400_000
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLY)


def _join(names: np.ndarray, apart: int) -> np.ndarray:
    """Names of the strings made of each string and the one that starts ``apart`` bytes later."""
    joined = names[:-apart] * _MULTIPLY
    joined += names[apart:]
    joined ^= joined >> np.uint64(32)
    joined *= _MULTIPLY
    return joined


def runs(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a text: its first position, the names of its 200-byte windows, and its runs.

    Runs come as the index of their first window, the name of their anchor
    and a name for all their bytes. A text below 200 bytes has no windows.
    """
    for start in range(0, max(0, len(text) - LENGTH + 1), BLOCK):
        names = _BYTES[np.frombuffer(text[start : start + BLOCK + LENGTH - 1], np.uint8)]
        size = 1
        while size < SEED_LENGTH:
            names, size = _join(names, size), size * 2
        seeds = names
        while size * 2 <= LENGTH:
            names, size = _join(names, size), size * 2
        windows = _join(names, LENGTH - size)
        # the leftmost smallest seed of each window; the low bits hold its position
        low = np.uint64(0x3FFFFF)
        least = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
        reach, width = 1, LENGTH - SEED_LENGTH + 1
        while reach * 2 <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
        if width > reach:
            least = np.minimum(least[: reach - width], least[width - reach :])
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.concatenate([first[1:], [len(anchor)]]) - 1
        # a run spans fewer bytes than two windows, so its first and last window tell it all
        whole = mix(windows[first] * _MULTIPLY + windows[last] + (last - first).astype(np.uint64))
        yield start, windows, first, seeds[anchor[first]], whole


def run_table(texts: DataFrame) -> DataFrame:
    """(key, anchor, run, n): how often each run occurs in each text of ``texts`` (key, text)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                parts = []
                for key, text in zip(batch["key"][at : at + 500], batch["text"][at : at + 500], strict=True):
                    for _, _, _, anchors, whole in runs(text.encode("utf-8", "surrogatepass")):
                        run, where, n = np.unique(whole, return_index=True, return_counts=True)
                        parts.append((np.full(len(run), key), anchors[where].view(np.int64), run.view(np.int64), n))
                if parts:
                    yield pd.DataFrame(dict(zip(("key", "anchor", "run", "n"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return texts.select("key", "text").mapInPandas(find, "key long, anchor long, run long, n long")


def _packed(part: int, known: bool, names: np.ndarray, keys: np.ndarray, at: np.ndarray) -> dict[str, object]:
    return {"part": part, "known": known, "names": names.tobytes(), "keys": keys.tobytes(), "at": at.astype(np.int32).tobytes()}


def window_table(texts: DataFrame, parts: int) -> DataFrame:
    """The windows of chosen runs of ``texts`` (key, text, chosen: array of (run, own)), many to a row.

    Windows are dealt into ``parts`` by their names, with the key and position
    of those that need an answer (``own``). Windows that meet an equal one
    within the task have theirs at once, in rows marked ``known``, and only one
    of them goes on, so a passage of many documents stays small.
    """

    def flush(found: list[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
        names, keys, at, own = map(np.concatenate, zip(*found, strict=True))
        _, first, where, n = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        again = (n > 1)[where]
        known = again & own
        rows = [_packed(int(names[0] % np.uint64(parts)), True, names[:0], keys[known], at[known])]
        # what goes on: single windows, and one of each group, which needs no answer any more
        keep = ~again
        keep[first] = True
        at = np.where(again | ~own, -1, at)[keep]
        names, keys = names[keep], np.where(again | ~own, 0, keys)[keep]
        part = (names % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((at, keys, part))  # equal keys side by side compress well
        names, keys, at, part = names[order], keys[order], at[order], part[order]
        edges = np.searchsorted(part, np.arange(parts + 1))
        rows += [_packed(k, False, names[i:j], keys[i:j], at[i:j]) for k, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if i < j]
        yield pd.DataFrame(rows).astype({"part": "int32"})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for batch in batches:
            for key, text, chosen in zip(batch["key"], batch["text"], batch["chosen"], strict=True):
                own = {c["run"]: c["own"] for c in chosen}
                for start, windows, first, _, whole in runs(text.encode("utf-8", "surrogatepass")):
                    run, where = np.unique(whole.view(np.int64), return_index=True)
                    ends = np.append(first, len(windows))
                    for r, k in zip(run.tolist(), where, strict=True):
                        if r in own:
                            i, j = ends[k], ends[k + 1]
                            found.append((windows[i:j], np.full(j - i, key), np.arange(start + i, start + j), np.full(j - i, own[r])))
                            held += j - i
                if held > FLUSH:
                    yield from flush(found)
                    found, held = [], 0
        if found:
            yield from flush(found)

    return texts.select("key", "text", "chosen").mapInPandas(find, "part int, known boolean, names binary, keys binary, at binary")


def repeated_windows(windows: DataFrame, parts: int) -> DataFrame:
    """(key, at): the positions of repeated windows in each text that has any, as packed 32-bit numbers.

    What the windows of one part show goes on in packs, one for each of as
    many groups of keys as there are parts, not in a row for each key.
    """

    def unpacked(batch: pd.DataFrame, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(batch[column]), kind)

    def split(by: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
        which, first = np.unique(by, return_index=True)
        return which, [[part.tobytes() for part in np.split(c, first[1:])] if len(which) else [] for c in columns]

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        known, open_ = part[part["known"]], part[~part["known"]]
        _, where, n = np.unique(unpacked(open_, "names", np.uint64), return_inverse=True, return_counts=True)
        keys, at = unpacked(open_, "keys", np.int64), unpacked(open_, "at", np.int32)
        hit = (n > 1)[where] & (at >= 0)
        keys, at = np.concatenate([keys[hit], unpacked(known, "keys", np.int64)]), np.concatenate([at[hit], unpacked(known, "at", np.int32)])
        order = np.lexsort((at, keys, keys % parts))
        which, (packed_keys, packed_at) = split(keys[order] % parts, keys[order], at[order])
        return pd.DataFrame({"pack": which.astype(np.int32), "keys": packed_keys, "at": packed_at})

    def gather(packs: pd.DataFrame) -> pd.DataFrame:
        keys, at = unpacked(packs, "keys", np.int64), unpacked(packs, "at", np.int32)
        order = np.lexsort((at, keys))
        which, (packed_at,) = split(keys[order], at[order])
        return pd.DataFrame({"key": which, "at": packed_at})

    packs = windows.groupBy("part").applyInPandas(compare, "pack int, keys binary, at binary")
    return packs.groupBy("pack").applyInPandas(gather, "key long, at binary")


def removed(text: bytes, whole_runs: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which bytes lie in a window of one of the given runs or in one that starts at a given position."""
    change = np.zeros(len(text) + 1, np.int32)
    for start, windows, first, _, whole in runs(text):
        hit = np.repeat(np.isin(whole.view(np.int64), whole_runs), np.diff(np.append(first, len(windows))))
        hit[repeated[(repeated >= start) & (repeated < start + len(windows))] - start] = True
        at = np.flatnonzero(hit) + start
        change[at] += 1
        change[at + LENGTH] -= 1
    return np.cumsum(change[:-1]) > 0


def _one_of_each(texts: DataFrame, chosen: DataFrame, facts: DataFrame) -> DataFrame:
    """``texts`` with ``facts`` (key, of, ...), one row for equal texts: that of document ``of``.

    ``chosen`` (key, of) names the same rows. They are picked before the
    join, so copies of a text are not shuffled.
    """
    picked = key_filter(chosen.select(F.xxhash64("key", "of").alias("row")))
    return texts.where(picked(F.xxhash64("key", "doc_id"))).join(facts, "key").where(F.col("doc_id").eqNullSafe(F.col("of")))


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each row of ``docs`` (doc_id, text).

    All repeats are judged on the given texts, and every occurrence goes.
    Rows of equal text repeat each other, equal ids or not. Null texts count
    as empty. ``with_text`` adds the kept bytes as ``kept``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"))
    one_each = written(texts.groupBy("key").agg(F.min("doc_id").alias("of")))

    # anchors that occur once are dropped before runs are compared: most of them do
    found = written(run_table(texts.where(F.octet_length("text") >= LENGTH)))
    anchors = found.groupBy("anchor").agg(F.sum("n").alias("uses"), (F.min("run") != F.max("run")).alias("varied"))
    anchors = written(anchors.where("uses > 1").select("anchor", "varied"))
    found = found.where(key_filter(anchors.select("anchor"), 1 << 20)("anchor"))
    by_run = found.groupBy("anchor", "run").agg(F.sum("n").alias("n"), F.min("key").alias("shown_by"))
    shared = by_run.join(anchors, "anchor").select("anchor", "run", (F.col("n") > 1).alias("whole"), "varied", "shown_by")
    state = found.join(shared, ["anchor", "run"]).select("key", "run", "whole", (F.col("varied") & (~F.col("whole") | (F.col("key") == F.col("shown_by")))).alias("compare"))
    state = written(state.where("whole or compare").distinct())

    compared = state.where("compare")
    parts = 1 + compared.count() * (LENGTH - SEED_LENGTH) // 2 // PART
    chosen = compared.groupBy("key").agg(F.collect_list(F.struct("run", (~F.col("whole")).alias("own"))).alias("chosen"))
    chosen = written(chosen.join(one_each, "key"))
    repeated = repeated_windows(window_table(_one_of_each(texts, chosen, chosen), parts), parts).withColumnRenamed("at", "windows")
    wholes = state.where("whole").groupBy("key").agg(F.collect_list("run").alias("runs"))
    marks = written(wholes.join(repeated, "key", "full"))
    marked = key_filter(marks.select("key"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for text, whole_runs, single in zip(batch["text"], batch["runs"], batch["windows"], strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                kept, n, spans = raw, 0, 0
                if whole_runs is not None or single is not None:
                    gone = removed(raw, none if whole_runs is None else np.asarray(whole_runs), none if single is None else np.frombuffer(single, np.int32))
                    n, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((len(raw), n, spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield out.assign(id=batch["id"].astype("Int64").to_numpy(dtype=object, na_value=None))

    form = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, id long"
    touched = one_each.where(marked("key"))
    touched = _one_of_each(texts, touched, touched.join(marks, "key", "left")).select(F.col("key").alias("id"), "text", "runs", "windows")
    touched = touched.mapInPandas(cut, form).withColumnRenamed("id", "key").dropDuplicates(["key"])
    touched = texts.where(marked("key")).select("doc_id", "key").join(touched, "key")
    others = texts.where(~marked("key")).select(F.col("doc_id").alias("id"), "text", F.lit(None).cast("array<long>").alias("runs"), F.lit(None).cast("binary").alias("windows"))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if with_text else [])]
    return touched.select(*columns).unionByName(others.mapInPandas(cut, form).withColumnRenamed("id", "doc_id").select(*columns))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document of the folder without repeated passages."""
    return remove_repeats(table(spark, folder, "documents"))
