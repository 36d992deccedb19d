"""The erp profile: a builder's creditor records landed as API response pages.

Stages: ``flatten_pages`` (responses to one text row per record),
``treat_creditor``, ``treat_ledger``, ``prepare_receipts``, ``intake``,
``settlement``, ``returns`` and ``contacts``. The ``*_job(spark, folder)``
functions run a stage over the landed tables with the profile defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.dates import iso_prefix_date, lit_date, parse_date
from acerto.functions.keys import ERP_KEY, full_match, join_parts
from acerto.functions.money import parse_money
from acerto.functions.text import digits, fold, is_blank, norm, strip
from acerto.operators import rules as R
from acerto.operators.contacts import unpivot_contacts
from acerto.operators.joins import key_set
from acerto.plans import extracts
from acerto.plans.mail import ledger_extract, reject_repeated, required_rules
from acerto.session import share
from acerto.sources.tables import Tables

RECORD_FIELDS = ("CLIENTE", "CPF", "NUM_VENDA", "ID_PARCELA", "PARCELA", "VENCIMENTO", "VALOR_ORIGINAL",
                 "VALOR_ATUALIZADO", "TIPO_PAGTO", "NOME_EMPREENDIMENTO", "CNPJ_EMPREENDIMENTO",
                 "DSC_SIT_VENDA", "TELEFONE", "EMAIL")

#: What comes before a JSON number (whole strings and other marks), and the number.
NUMBER_IN_JSON = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


@dataclass(frozen=True)
class ErpProfile:
    creditor: str = "HORIZONTE SERRA OBRAS LTDA"
    as_of: dt.date = dt.date(2026, 11, 30)
    excluded_payment_types: tuple[str, ...] = ("PERMUTA", "FINANCIAMENTO FIXO")
    settlement_campaign: int = 41
    settlement_open: tuple[str, ...] = ("ABERTO",)
    open_status: tuple[str, ...] = ("ABERTO", "EM ABERTO", "VENCIDO", "A VENCER")
    return_campaign_term: str = "HORIZONTE SERRA"
    returns_judicial_lengths: tuple[int, ...] = (11, 14)
    return_status: str = "98"
    settlement_status: str = "2"
    contact_note: str = "Base Horizonte - "
    judicial_group: str = "IMOBILIARIO"
    judicial_campaign: int = 42
    movement_status: tuple[int, ...] = (0, 1)
    origins: tuple[str, ...] = ("C", "I")


PROFILE = ErpProfile()


def flatten_pages(pages: DataFrame, data_key: str | None = None) -> DataFrame:
    """One text row per creditor record of the landed responses.

    A top-level array gives one row per element that is an object; an
    object holding ``NUM_VENDA`` gives one row at ``pos`` 0; any other
    object, an empty array or unparsable text gives none. ``data_key``
    optionally names a dotted path holding the records inside each body.
    Values keep their JSON text: strings unchanged, numbers as written.
    """
    body = F.col("body")
    if data_key:
        body = F.get_json_object(body, "$." + data_key)
    b = strip(body)
    # a lone record is read as an array of one
    b = F.when(b.startswith("["), b).when(
        F.coalesce(F.array_contains(F.json_object_keys(b), "NUM_VENDA"), F.lit(False)), F.concat(F.lit("["), b, F.lit("]")))
    # numbers are quoted before parsing, so they keep the digits they are written with
    records = F.from_json(F.regexp_replace(b, NUMBER_IN_JSON, '$1"$2"'), "array<string>")
    is_object = F.transform(F.from_json(b, "array<variant>"), lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    rows = pages.select("page_id", F.posexplode(F.arrays_zip(records.alias("rec"), is_object.alias("is_object"))).alias("pos", "_el"))
    rows = rows.filter("_el.is_object").select("page_id", "pos", F.col("_el.rec").alias("_rec"))
    schema = "struct<" + ",".join(f"`{f}`:string" for f in RECORD_FIELDS) + ">"
    rec = F.from_json("_rec", schema)
    return rows.select("page_id", F.col("pos").cast("int").alias("pos"),
                       *[rec[f].alias(f.lower()) for f in RECORD_FIELDS])


def pages_without_records(pages: DataFrame, flat: DataFrame) -> DataFrame:
    """How many pages gave no record."""
    with_rows = flat.select("page_id").distinct()
    return pages.join(with_rows, "page_id", "left_anti").agg(F.count(F.lit(1)).alias("pages_without_records"))


def treat_creditor(flat: DataFrame) -> DataFrame:
    """Key the records, reject blank tax ids and every record of a repeated key."""
    df = flat.select(
        "page_id", "pos",
        join_parts("num_venda", "id_parcela", blank_is_missing=True).alias("chave"),
        strip("cpf").alias("cpfcnpj"), is_blank("cpf").alias("_no_tax_id"),
        norm("dsc_sit_venda").alias("status_titulo"), strip("tipo_pagto").alias("tipo_pagto"),
        iso_prefix_date("vencimento").alias("vencimento"), parse_money("valor_original", "careful").alias("valor"),
        strip("cliente").alias("nome"), strip("num_venda").alias("numero_contrato"),
        strip("parcela").alias("observacao_parcela"), "telefone", "email")
    df = R.apply_rules(df, [("CHAVE_VAZIA", F.col("chave").isNull()), ("CPFCNPJ_VAZIO", F.col("_no_tax_id"))])
    df = reject_repeated(df).drop("_no_tax_id")
    return df.withColumn("outcome", R.outcome())


def ledger_rules() -> list[R.Rule]:
    """Why a row of the ledger extract is rejected; ``chave`` is its stripped item key."""
    return [
        ("CHAVE_VAZIA", is_blank("chave")),
        ("CHAVE_FORMATO_INVALIDO", ~is_blank("chave") & ~full_match(F.col("chave"), ERP_KEY)),
        *required_rules(["cpfcnpj_cliente", "numero_contrato", "parcela", "vencimento", "valor"]),
    ]


def treat_ledger(ledger: DataFrame, profile: ErpProfile = PROFILE) -> DataFrame:
    """The creditor's ledger extract with a strict numeric key and required fields."""
    df = ledger_extract(ledger, profile.creditor, profile.movement_status, profile.origins)
    df = df.withColumn("chave", strip("parcela")).withColumn("status_titulo", norm("status_titulo"))
    return reject_repeated(R.apply_rules(df, ledger_rules())).withColumn("outcome", R.outcome())


def prepare_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with a non-zero settled agency fee, keyed to ledger items; repeats kept."""
    fee = parse_money("honorario_baixado", "careful")
    return receipts.filter(F.coalesce(fee, F.lit(0)) != 0).select(
        F.when(~is_blank("id_parcela"), F.concat(strip("num_venda"), F.lit("-"), strip("id_parcela")))
        .alias("chave"),
        fee.alias("honorario"), parse_date("data_recebimento", min_year=None).alias("data_recebimento"),
        parse_money("valor_recebido", "careful").alias("valor_recebido"))


def receipt_fanout(prepared: DataFrame) -> DataFrame:
    """Keys whose receipts would repeat settlement rows."""
    return (prepared.filter(F.col("chave").isNotNull()).groupBy("chave")
                    .agg(F.count(F.lit(1)).alias("receipts"),
                         F.count_distinct(F.struct("data_recebimento", "valor_recebido")).alias("distinct_receipts"),
                         F.sum("valor_recebido").cast("decimal(18,2)").alias("total_recebido"))
                    .filter(F.col("receipts") >= 2))


def due_window(flat: DataFrame, start: dt.date | str = "2017-01-01", end: dt.date | str | None = "AUTO",
               as_of: dt.date = PROFILE.as_of) -> DataFrame:
    """Records whose due date lies in ``[start, end]``; an absent or ``AUTO`` end is ``as_of`` minus 6 days."""
    stop = F.date_sub(lit_date(as_of), 6) if end is None or str(end).upper() == "AUTO" else lit_date(end)
    v = iso_prefix_date("vencimento")
    return flat.select("page_id", "pos", v.alias("vencimento")).filter(
        F.col("vencimento").between(lit_date(start), stop))


def intake(creditor: DataFrame, ledger_valid: DataFrame, judicial: DataFrame,
           profile: ErpProfile = PROFILE) -> DataFrame:
    """Valid creditor items, minus excluded payment types, that the ledger lacks; routed."""
    c = creditor.filter(R.is_valid()).filter(
        ~F.coalesce(norm("tipo_pagto").isin(*profile.excluded_payment_types), F.lit(False)))
    new = c.join(key_set(ledger_valid, "chave", "_lk"), F.col("chave") == F.col("_lk"), "left_anti")
    ids = judicial.select(F.col("cpfcnpj").alias("_j")).distinct()
    d = digits("cpfcnpj")
    routed = (new.join(ids, d == F.col("_j"), "left")
                 .withColumn("route", F.when(F.col("_j").isNotNull() & (F.length(d) > 0), "judicial")
                             .otherwise("extrajudicial")))
    return routed.select("chave", "cpfcnpj", "nome", "numero_contrato", "observacao_parcela", "vencimento",
                         "valor", "tipo_pagto", "route")


def settlement(ledger_valid: DataFrame, creditor: DataFrame, agreements: DataFrame, prepared: DataFrame,
               profile: ErpProfile = PROFILE, keep: Sequence[str] = ()) -> DataFrame:
    """Open items of the settlement campaign the creditor no longer lists, minus agreements, with receipts.

    ``keep`` adds ledger columns.
    """
    lrows = ledger_valid.filter((F.col("campanha_id") == profile.settlement_campaign)
                                & F.col("status_titulo").isin(*profile.settlement_open))
    ckeys = key_set(creditor, "chave", "_ck")
    agr = agreements.select(F.col("cpfcnpj").alias("_a")).distinct()
    rest = (lrows.join(ckeys, F.col("chave") == F.col("_ck"), "left_anti")
                 .withColumn("cpfcnpj", digits("cpfcnpj_cliente"))
                 .join(agr, F.col("cpfcnpj") == F.col("_a"), "left_anti"))
    r = prepared.filter(F.col("chave").isNotNull()).select(
        F.col("chave").alias("_rk"), "data_recebimento", "valor_recebido")
    out = rest.join(r, F.col("chave") == F.col("_rk"), "left")
    return out.select("movimentacoes_id", "chave", "cpfcnpj", parse_money("valor", "careful").alias("valor"),
                      F.lit(profile.settlement_status).alias("status_acordo"), "data_recebimento", "valor_recebido",
                      (F.col("data_recebimento").isNotNull() & F.col("valor_recebido").isNotNull())
                      .alias("com_recebimento"), *keep)


def returns(ledger_valid: DataFrame, creditor: DataFrame, prepared: DataFrame, campaigns: DataFrame,
            judicial: DataFrame, profile: ErpProfile = PROFILE, keep: Sequence[str] = ()) -> DataFrame:
    """Open campaign items the creditor does not list as open and that have no receipt; ``keep`` adds ledger columns."""
    labels = campaigns.select(F.col("campanha_id").alias("_cid"), F.col("nome").alias("_label"))
    opened = (ledger_valid.filter(F.col("status_titulo").isin(*profile.open_status))
                          .join(F.broadcast(labels), F.col("campanha_id") == F.col("_cid"), "inner")
                          .filter(F.coalesce(fold("_label").contains(profile.return_campaign_term), F.lit(False))))
    c_open = creditor.filter(R.is_valid() & F.col("status_titulo").isin(*profile.open_status))
    rest = (opened.join(key_set(c_open, "chave", "_ck"), F.col("chave") == F.col("_ck"), "left_anti")
                  .join(key_set(prepared, "chave", "_rk"), F.col("chave") == F.col("_rk"), "left_anti"))
    ids = judicial.select(F.col("cpfcnpj").alias("_j")).filter(
        F.length("_j").isin(*profile.returns_judicial_lengths)).distinct()
    d = digits("cpfcnpj_cliente")
    routed = rest.withColumn("cpfcnpj", d).join(ids, F.col("cpfcnpj") == F.col("_j"), "left")
    return routed.select(
        "movimentacoes_id", "chave", "cpfcnpj", parse_date("vencimento").alias("vencimento"),
        parse_money("valor", "careful").alias("valor"), F.lit(profile.return_status).alias("status"),
        lit_date(profile.as_of).alias("data_devolucao"),
        F.when(F.col("_j").isNotNull(), "judicial").otherwise("extrajudicial").alias("route"), *keep)


def returns_funnel(ledger_valid: DataFrame, creditor: DataFrame, prepared: DataFrame, campaigns: DataFrame,
                   profile: ErpProfile = PROFILE) -> DataFrame:
    """Open campaign ledger rows, after removing open creditor keys, after removing receipt keys."""
    labels = campaigns.select(F.col("campanha_id").alias("_cid"), F.col("nome").alias("_label"))
    opened = (ledger_valid.filter(F.col("status_titulo").isin(*profile.open_status))
                          .join(F.broadcast(labels), F.col("campanha_id") == F.col("_cid"), "inner")
                          .filter(F.coalesce(fold("_label").contains(profile.return_campaign_term), F.lit(False))))
    c_open = key_set(creditor.filter(R.is_valid() & F.col("status_titulo").isin(*profile.open_status)),
                     "chave", "_ck").withColumn("_c", F.lit(True))
    r = key_set(prepared, "chave", "_rk").withColumn("_r", F.lit(True))
    df = opened.join(c_open, F.col("chave") == F.col("_ck"), "left").join(r, F.col("chave") == F.col("_rk"), "left")
    return df.agg(F.count(F.lit(1)).alias("open_ledger"), F.count_if(F.col("_c").isNull()).alias("minus_creditor"),
                  F.count_if(F.col("_c").isNull() & F.col("_r").isNull()).alias("minus_receipts"))


def contacts(creditor: DataFrame, intake_rows: DataFrame, profile: ErpProfile = PROFILE) -> DataFrame:
    """Phones and e-mails of valid creditor records whose key is in the intake."""
    src = (creditor.filter(R.is_valid())
                   .join(key_set(intake_rows, "chave", "_ik"), F.col("chave") == F.col("_ik"), "left_semi")
                   .withColumn("_d", digits("cpfcnpj")))
    out = unpivot_contacts(src, "_d", ["page_id", "pos"], [("telefone", digits("telefone"))],
                           [("email", strip("email"))], name=F.col("nome"), principal="all",
                           name_first_non_blank=False)
    return out.select("cpfcnpj", "tipo", "contato", "nome", "principal",
                      F.lit(profile.contact_note + profile.as_of.strftime("%d/%m/%Y")).alias("observacao"))


# ------------------------------------------------------------ folder jobs


class _Run:
    """The treated inputs of one folder; ``shared`` keeps them for plans that read them in many branches."""

    def __init__(self, spark: SparkSession, folder: str, profile: ErpProfile = PROFILE, shared: bool = False):
        self.t = Tables(spark, folder)
        self.profile = profile
        keep = share if shared else (lambda df: df)
        self.flat = flatten_pages(self.t.erp_pages)
        self.creditor = keep(treat_creditor(self.flat))
        self.ledger = treat_ledger(self.t.ledger_moves, profile)
        self.ledger_valid = keep(self.ledger.filter(R.is_valid()))
        self.receipts = prepare_receipts(self.t.erp_receipts)

    def judicial(self) -> DataFrame:
        return extracts.judicial_extract(self.t.judicial_cases, self.t.ledger_moves,
                                         self.profile.judicial_group, self.profile.judicial_campaign)

    def agreements(self) -> DataFrame:
        return extracts.open_agreements(self.t.ledger_moves, self.profile.creditor)

    def intake(self) -> DataFrame:
        return intake(self.creditor, self.ledger_valid, self.judicial(), self.profile)


def flatten_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_pages(Tables(spark, folder).erp_pages)


def treat_creditor_job(spark: SparkSession, folder: str) -> DataFrame:
    return _Run(spark, folder).creditor.select(
        "page_id", "pos", "chave", "cpfcnpj", "status_titulo", "tipo_pagto", "vencimento", "valor", "outcome",
        "reasons")


def treat_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return treat_ledger(Tables(spark, folder).ledger_moves).select(
        "movimentacoes_id", "chave", "status_titulo", "campanha_id", "outcome", "reasons")


def prepare_receipts_job(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_receipts(Tables(spark, folder).erp_receipts)


def receipt_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    return receipt_fanout(prepare_receipts(Tables(spark, folder).erp_receipts))


def due_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return due_window(flatten_pages(Tables(spark, folder).erp_pages))


def intake_job(spark: SparkSession, folder: str) -> DataFrame:
    return _Run(spark, folder).intake()


def settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _Run(spark, folder)
    return settlement(r.ledger_valid, r.creditor, r.agreements(), r.receipts)


def returns_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _Run(spark, folder)
    return returns(r.ledger_valid, r.creditor, r.receipts, r.t.campaigns, r.judicial())


def contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _Run(spark, folder, shared=True)
    return contacts(r.creditor, r.intake())

