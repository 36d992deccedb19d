"""Finding personal data and credentials in text.

One Aho-Corasick automaton finds the places where personal data can be: at
signs, plus signs, digits, URL schemes and words that announce an identifier.
From each such place a small parser expands to the exact boundaries and
validates what it found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.shared import table

#: Kinds found by form alone, in the order in which spans of one start are listed.
FORMS = ("email", "ip", "card", "phone")
#: Kinds found next to a cue.
CUED = ("login", "local_phone", "account")
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "account", "iban", "passport", "ssn")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"\([0-9]{2,3}\) ?[0-9]{3,5}[ .-][0-9]{4}(?![0-9])")
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
VALUE = re.compile(r"""(?: ?(?:no|number|id)\b\.?)? ?[:=#] ?["']?((?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]{6,})""")
AWS_KEY = re.compile(r"AKIA[0-9A-Z]{12,}")


def _machine() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for digit in "0123456789":
        machine.add_word(digit, ("digit", 1))
    for mark, name in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("AKIA", "aws")):
        machine.add_word(mark, (name, len(mark)))
    for cue in CUES:
        for spelled in {cue, cue.upper(), cue.capitalize()}:
            machine.add_word(spelled, ("cue", len(spelled)))
    machine.make_automaton()
    return machine


MACHINE = _machine()


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data, by start and then kind; offsets count characters.

    Matches of one kind never overlap, and the leftmost comes first. A match
    that fails validation is dropped without another try inside it.
    """
    text = text or ""
    spans: list[tuple[str, int, int]] = []
    upto = dict.fromkeys((*FORMS, *CUED), 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        upto[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (anchor, length) in MACHINE.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at and "0" <= text[at - 1] <= "9":
                continue
            for kind, form in (("ip", IP), ("card", CARD)):
                if at >= upto[kind] and (m := form.match(text, at)):
                    take(kind, at, m.end(), _valid(kind, m.group()))
            if at and text[at - 1] == "(" and at > max(upto["phone"], upto["local_phone"]) and (m := LOCAL_PHONE.match(text, at - 1)):
                take("local_phone", at - 1, m.end())
        elif anchor == "at":
            start = at
            while start > upto["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "plus":
            if m := PHONE.match(text, at):
                take("phone", at, m.end(), _valid("phone", m.group()))
        elif anchor == "scheme":
            if m := LOGIN.match(text, at):
                take("login", *m.span(1))
        elif anchor == "aws":
            if at >= upto["account"] and (m := AWS_KEY.match(text, at)):
                take("account", at, m.end())
        elif at >= upto["account"] and (m := VALUE.match(text, last + 1)):
            take("account", *m.span(1))
    order = {kind: k for k, kind in enumerate((*FORMS, *CUED))}
    return sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))


def personal_data(text: Column) -> Column:
    """The spans of personal data in a text column; none for null and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] for t in texts], dtype=object)

    return spans(text)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in each document of the folder."""
    docs = table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*FORMS))
    return docs.select("doc_id", *[count(kind) for kind in FORMS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
