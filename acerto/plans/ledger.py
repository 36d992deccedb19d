"""Ledger-side routing, filtering and lookups by campaign, key and judicial status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.dates import parse_date
from acerto.functions.keys import join_parts
from acerto.functions.text import digits, fold, is_blank, strip
from acerto.operators.dedupe import keep_latest
from acerto.operators.joins import digit_ids, lookup_first
from acerto.operators.routing import route_by_distinct, route_by_membership, route_by_patterns
from acerto.sources.tables import Tables

# Campaign routing rules, first match wins: label substrings and the route they give.
CAMPAIGN_RULES = ((("JURIDICO", "JUDICIAL"), "juridico"), (("PROTESTO",), "protesto"), (("VIVENDA",), "vivenda"),
                  (("HORIZONTE",), "horizonte"))


def _labels(campaigns: DataFrame) -> DataFrame:
    """Campaign labels; the campaign table does not grow with the portfolio, so it is broadcast."""
    return F.broadcast(campaigns.select(F.col("campanha_id").alias("_cid"), F.col("nome").alias("_label")))


def campaign_routing(ledger: DataFrame, campaigns: DataFrame, rules=CAMPAIGN_RULES,
                     default: str = "outros") -> DataFrame:
    df = ledger.join(_labels(campaigns), F.col("campanha_id") == F.col("_cid"), "left")
    return df.select("movimentacoes_id", route_by_patterns(F.col("_label"), rules, default).alias("route"))


def campaign_split_distinct(ledger: DataFrame, prefix: str = "camp_", max_groups: int = 100) -> DataFrame:
    out = route_by_distinct(ledger.select("movimentacoes_id", "campanha_id"), "campanha_id", "movimentacoes_id",
                            prefix, max_groups)
    return out.select("movimentacoes_id", "route")


def campaign_filter(ledger: DataFrame, campaigns: DataFrame, include: Sequence[str] = ("HORIZONTE SERRA",),
                    exclude: Sequence[str] = ("JURIDICO",)) -> DataFrame:
    """Rows whose folded campaign label holds any include term and no exclude term."""
    df = ledger.join(_labels(campaigns), F.col("campanha_id") == F.col("_cid"), "inner")
    label = fold("_label")
    inc = F.lit(len(include) == 0)
    for t in include:
        inc = inc | label.contains(fold(F.lit(t)))
    exc = F.lit(False)
    for t in exclude:
        exc = exc | label.contains(fold(F.lit(t)))
    return df.filter(F.coalesce(inc & ~exc, F.lit(False))).select("movimentacoes_id", "campanha_id")


def keep_latest_settlement(ledger: DataFrame) -> DataFrame:
    df = ledger.select(strip("parcela").alias("chave"), "movimentacoes_id",
                       parse_date("data_baixa", min_year=None).alias("data_baixa"), "parcela")
    df = df.filter(~is_blank("parcela")).drop("parcela")
    return keep_latest(df, "chave", "data_baixa", "movimentacoes_id").select(
        "chave", "movimentacoes_id", "data_baixa", "copies")


def lookup_campaign(feed: DataFrame, ledger: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each snapshot line with the campaign of the first ledger row holding its key."""
    right = (ledger.filter(~is_blank("parcela"))
                   .select(strip("parcela").alias("_key"), "movimentacoes_id", "campanha_id"))
    left = feed.select("line_no", join_parts("numero_contrato", "parcela").alias("chave"))
    out = lookup_first(left, right, "chave", "_key", ["movimentacoes_id"], ["campanha_id"], matched="matched")
    out = (out.join(_labels(campaigns), F.col("campanha_id") == F.col("_cid"), "left")
              .withColumnRenamed("_label", "campanha"))
    return out.select("line_no", "chave", "campanha_id", "campanha", "matched")


def judicial_routing(feed: DataFrame, cases: DataFrame, lengths: Sequence[int] = (11, 14)) -> DataFrame:
    df = feed.select("line_no", digits("cpfcnpj_cliente").alias("cpfcnpj"))
    return route_by_membership(df, digit_ids(cases, "cpf_cnpj", lengths), "cpfcnpj").select(
        "line_no", "cpfcnpj", "route")


# ------------------------------------------------------------ folder jobs


def campaign_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return campaign_routing(t.ledger_moves, t.campaigns)


def campaign_split_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_split_distinct(Tables(spark, folder).ledger_moves)


def campaign_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return campaign_filter(t.ledger_moves, t.campaigns)


def keep_latest_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    return keep_latest_settlement(Tables(spark, folder).ledger_moves)


def lookup_first_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lookup_campaign(t.mail_feed, t.ledger_moves, t.campaigns)


def judicial_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return judicial_routing(t.mail_feed, t.judicial_cases)
