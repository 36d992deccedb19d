"""Delivery selection over the index of landed e-mail messages."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.dates import date_from_subject
from acerto.functions.text import strip
from acerto.sources.tables import Tables

MB = 1_048_576


@dataclass(frozen=True)
class FeedRule:
    """One attachment class of one feed: sender, subject term and attachment name tests."""
    feed: str
    classe: str
    sender: str
    subject_contains: str | None = None
    name_contains: str | None = None
    name_suffixes: tuple[str, ...] = ()


# Delivery feeds of the two e-mailed creditors.
FEED_RULES = (
    FeedRule("mail", "carteira", "carteira@vivenda-urbana.example", "base", None, (".zip", ".csv")),
    FeedRule("notary", "carteira", "protesto@oficio2-lagoaclara.example", "protesto", None, (".zip",)),
    FeedRule("notary", "custas", "protesto@oficio2-lagoaclara.example", None, "custas", (".xlsx",)),
)


def select_feed_messages(messages: DataFrame, as_of: dt.datetime = dt.datetime(2026, 12, 2),
                         days_back: int = 7, rules=FEED_RULES, require_all: bool = True) -> DataFrame:
    """Newest matching message per (feed, class) within the look-back window.

    Each rule becomes a filter; the matches are unioned and the newest per
    (feed, class) is a grouped ``max`` over (time, message id). With
    ``require_all`` the job fails when a feed has no matching message.
    """
    # bounds as text are read in the session's time zone, like the times of the messages
    start, end = (F.lit(str(x)).cast("timestamp") for x in (as_of - dt.timedelta(days=days_back), as_of))
    window = (F.col("recebido_em") >= start) & (F.col("recebido_em") < end)
    m = messages.filter(window).select(
        "message_id", "anexo", "recebido_em", F.lower(strip("remetente")).alias("_from"),
        F.lower("assunto").alias("_subj"), F.lower("anexo").alias("_name"))
    parts = None
    for r in rules:
        cond = F.col("_from") == r.sender.lower()
        if r.subject_contains:
            cond = cond & F.col("_subj").contains(r.subject_contains.lower())
        if r.name_contains:
            cond = cond & F.col("_name").contains(r.name_contains.lower())
        if r.name_suffixes:
            ends = F.lit(False)
            for s in r.name_suffixes:
                ends = ends | F.col("_name").endswith(s.lower())
            cond = cond & ends
        part = m.filter(F.coalesce(cond, F.lit(False))).select(
            F.lit(r.feed).alias("feed"), F.lit(r.classe).alias("classe"), "message_id", "anexo", "recebido_em")
        parts = part if parts is None else parts.unionByName(part)
    newest = F.max(F.struct("recebido_em", "message_id", "anexo")).alias("_n")
    out = parts.groupBy("feed", "classe").agg(newest).select(
        "feed", "classe", F.col("_n.message_id").alias("message_id"), F.col("_n.anexo").alias("anexo"),
        F.to_date("_n.recebido_em").alias("data_extracao"))
    if require_all:
        feeds = sorted({r.feed for r in rules})
        found = {row.feed for row in out.select("feed").distinct().collect()}
        missing = [f for f in feeds if f not in found]
        if missing:
            raise RuntimeError(f"no delivery message found for feed(s): {missing}")
    return out


def snapshot_size_check(messages: DataFrame, min_mb: float = 1.0) -> DataFrame:
    """Snapshot attachments (.zip, .csv) with their size and whether they look truncated."""
    name = F.lower("anexo")
    snap = messages.filter(F.coalesce(name.endswith(".zip") | name.endswith(".csv"), F.lit(False)))
    return snap.select("message_id", "anexo", (F.col("anexo_bytes") / MB).cast("double").alias("size_mb"),
                       F.coalesce(F.col("anexo_bytes") < min_mb * MB, F.lit(True)).alias("truncated"))


def subject_dates(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", date_from_subject("assunto").alias("data_assunto"))


def select_feed_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_feed_messages(Tables(spark, folder).inbox_messages)


def snapshot_size_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_size_check(Tables(spark, folder).inbox_messages)


def subject_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return subject_dates(Tables(spark, folder).inbox_messages)
