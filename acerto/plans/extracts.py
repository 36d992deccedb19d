"""Extracts from the agency's own tables: ledger extract, judicial list, agreements and block list.

These replace database queries with filters and dimension joins on the
landed ledger, lawsuit and block-list tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.dates import lit_date, parse_date
from acerto.functions.text import digits, norm, strip
from acerto.sources.tables import Tables

MAIL_CREDITOR = "VIVENDA URBANA EMPREENDIMENTOS S.A."
ERP_CREDITOR = "HORIZONTE SERRA OBRAS LTDA"


def ledger_extract(ledger: DataFrame, campaigns: DataFrame, creditor: str = MAIL_CREDITOR,
                   campaign_ids: Sequence[int] | None = None, due_from: dt.date | str | None = None,
                   due_to: dt.date | str | None = None, movement_status=(0, 1), origins=("C", "I")) -> DataFrame:
    """Active movements of one creditor with their campaign label; optional campaign list and due bounds.

    Unreadable due dates fail any given bound. ``campaigns`` does not grow
    with the portfolio, so it is broadcast.
    """
    df = ledger.filter((norm("credor") == creditor.upper()) & F.col("status_mov").isin(*movement_status)
                       & norm("origem").isin(*origins))
    if campaign_ids is not None:
        df = df.filter(F.col("campanha_id").isin(*campaign_ids))
    due = parse_date("vencimento", min_year=None)
    if due_from is not None:
        df = df.filter(F.coalesce(due >= lit_date(due_from), F.lit(False)))
    if due_to is not None:
        df = df.filter(F.coalesce(due <= lit_date(due_to), F.lit(False)))
    labels = campaigns.select(F.col("campanha_id").alias("_cid"), F.col("nome").alias("campanha"))
    df = df.join(F.broadcast(labels), F.col("campanha_id") == F.col("_cid"), "left")
    return df.select("movimentacoes_id", "campanha_id", "campanha", "cpfcnpj_cliente", "parcela", "vencimento",
                     "valor", "status_titulo")


def judicial_extract(cases: DataFrame, ledger: DataFrame, group: str = "IMOBILIARIO",
                     campaign_id: int = 42) -> DataFrame:
    """Distinct ``(cpfcnpj, origem)`` of a group's lawsuits (``processo``) and the judicial campaign (``campanha``)."""
    has_case = F.col("numero_processo").isNotNull() & (strip("numero_processo") != "") & (
        F.lower(strip("numero_processo")) != "none")
    proc = cases.filter((norm("grupo") == group.upper()) & has_case).select(
        digits("cpf_cnpj").alias("cpfcnpj"), F.lit("processo").alias("origem"))
    camp = ledger.filter(F.col("campanha_id") == campaign_id).select(
        digits("cpfcnpj_cliente").alias("cpfcnpj"), F.lit("campanha").alias("origem"))
    return proc.unionByName(camp).filter(F.length("cpfcnpj") > 0).distinct()


def open_agreements(ledger: DataFrame, creditor: str = ERP_CREDITOR) -> DataFrame:
    """Debtors with an open agreement movement (document number starting with ``AC``), with counts."""
    rows = ledger.filter((norm("credor") == creditor.upper()) & (F.col("status_mov") == 0)
                         & strip("numero_documento").startswith("AC"))
    d = digits("cpfcnpj_cliente")
    return (rows.select(d.alias("cpfcnpj")).filter(F.length("cpfcnpj") > 0)
                .groupBy("cpfcnpj").agg(F.count(F.lit(1)).alias("movements")))


SOURCE_RANK = (("processos", 1), ("campanha_judicial", 2), ("planilha_juridico", 3))


def merge_registries(cases: DataFrame, ranks: Sequence[tuple[str, int]] = SOURCE_RANK,
                     other_rank: int = 4) -> DataFrame:
    """One registry row per tax id: lowest source rank, then smallest case number and origin (nulls last).

    The winner is a grouped ``min`` over an ordered struct, combined
    map-side, so a tax id listed many times never gathers in one task.
    """
    rank = F.lit(other_rank)
    expr = None
    for name, r in ranks:
        expr = F.when(F.col("fonte") == name, r) if expr is None else expr.when(F.col("fonte") == name, r)
    rank = expr.otherwise(other_rank) if expr is not None else rank
    d = digits("cpf_cnpj")
    rows = cases.select(d.alias("cpfcnpj"), "fonte", "origem", "numero_processo", rank.alias("_rank")).filter(
        F.length("cpfcnpj") > 0)
    order = F.struct("_rank", F.col("numero_processo").isNull().alias("_np_null"), "numero_processo",
                     F.col("origem").isNull().alias("_or_null"), "origem", "fonte")
    return (rows.groupBy("cpfcnpj")
                .agg(F.min(order).alias("w"), F.count_distinct("fonte").alias("sources"))
                .select("cpfcnpj", F.col("w.fonte").alias("fonte"), F.col("w.origem").alias("origem"),
                        F.col("w.numero_processo").alias("numero_processo"), "sources"))


def merge_blocklists(spark: SparkSession, blocked: DataFrame, inline: Sequence[str] = ()) -> DataFrame:
    """Distinct digits of inline values and the block-list table, with table presence and first inclusion."""
    table = blocked.select(digits("documento").alias("cpfcnpj"), F.lit(True).alias("_t"), "incluido_em")
    parts = table
    if inline:
        extra = spark.createDataFrame([(v,) for v in inline], "v string").select(
            digits("v").alias("cpfcnpj"), F.lit(False).alias("_t"), F.lit(None).cast("timestamp").alias("incluido_em"))
        parts = table.unionByName(extra)
    return (parts.filter(F.length("cpfcnpj") > 0).groupBy("cpfcnpj")
                 .agg(F.bool_or("_t").alias("in_table"),
                      F.min(F.when(F.col("_t"), F.col("incluido_em"))).alias("first_included")))


# ------------------------------------------------------------ folder jobs


def ledger_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_extract(t.ledger_moves, t.campaigns)


def judicial_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return judicial_extract(t.judicial_cases, t.ledger_moves)


def open_agreements_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_agreements(Tables(spark, folder).ledger_moves)


def registry_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_registries(Tables(spark, folder).judicial_cases)


def blocklist_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_blocklists(spark, Tables(spark, folder).blocked_debtors)
