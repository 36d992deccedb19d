"""The notary profile: a protest office's text deliveries against the agency ledger.

Stages: ``parse_lines`` (fixed-width or semicolon text to typed rows),
``treat_creditor`` (date, age, mask, key, age campaign, quarantine),
``treat_ledger``, ``prepare_fees``, ``intake`` with its co-debtor side
table, ``settlement`` and ``fee_check``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.dates import age_days, lit_date, parse_date
from acerto.functions.ids import clean_postal_code, mask_tax_id, parse_flag
from acerto.functions.keys import column_key
from acerto.functions.money import parse_money
from acerto.functions.text import digits, has_line_break, is_blank, norm, squish, strip
from acerto.operators import rules as R
from acerto.operators.aging import age_campaign
from acerto.operators.dedupe import mask_priority
from acerto.operators.joins import key_set
from acerto.plans.mail import ledger_extract
from acerto.session import share
from acerto.sources.tables import Tables

# Field names of a delivery, in file order, as written in the header line.
FIELDS = ("Protocolo", "VrTitulo", "DtAnuencia", "Devedor", "Endereco", "Cidade", "Cep", "CpfCnpj", "Intimado",
          "Custas", "Credor")

_FLAG_WORD = r"(?<![\p{L}\p{N}])(?i:true|false|verdadeiro|falso)(?![\p{L}\p{N}])"
_TAX_ID = r"(?<![0-9])(?:\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}|\d{3}\.\d{3}\.\d{3}-\d{2}|\d{14}|\d{11})(?![0-9])"
_AMOUNT = r"R\$\s*-?[0-9.]*[0-9](?:,[0-9]+)?"


@dataclass(frozen=True)
class NotaryProfile:
    creditor: str = "2 OFICIO DE PROTESTO DE LAGOA CLARA"
    as_of: dt.date = dt.date(2026, 11, 30)
    extraction_date: dt.date = dt.date(2026, 11, 30)
    age_threshold: int = 1800
    young_campaign: str = "Campanha 58"
    old_campaign: str = "Campanha 94"
    agreement_campaign: str = "Campanha 78"
    agreement_label_token: str = "78"
    open_status: tuple[str, ...] = ("aberto", "em aberto", "a", "0")
    settlement_status: str = "2"
    movement_status: tuple[int, ...] = (0, 1)
    origins: tuple[str, ...] = ("C", "I")


PROFILE = NotaryProfile()


# ---------------------------------------------------------------- parse


def _take_first(text: Column, pattern: str) -> tuple[Column, Column]:
    """The first match of ``pattern`` in ``text`` and ``text`` without it (squished)."""
    found = F.regexp_extract(text, "(" + pattern + ")", 1)
    rest = squish(F.regexp_replace(text, "^(.*?)" + pattern, "$1"))
    return found, rest


def cut_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_id, file_name, line) cut into their fields ``_f``; ``_ok`` when their number is right.

    Only each file's first line is treated as its header: field offsets are
    computed per file and joined to the data lines, so no line content is
    gathered on the driver.
    """
    header = F.regexp_replace(F.col("line"), r"^\x{FEFF}", "")
    heads = lines.filter(F.col("line_no") == 1).select("file_name", header.alias("_h"))
    pos = [F.instr(F.col("_h"), n).alias(f"_p{i}") for i, n in enumerate(FIELDS)]
    heads = heads.select("file_name", "_h", *pos)
    ordered = F.lit(True)
    for i in range(len(FIELDS)):
        ordered = ordered & (F.col(f"_p{i}") > 0)
        if i:
            ordered = ordered & (F.col(f"_p{i}") > F.col(f"_p{i - 1}"))
    heads = heads.withColumn("_fixed", ~F.col("_h").contains(";") & ordered).drop("_h")

    data = lines.filter((F.col("line_no") != 1) & (strip("line") != ""))
    df = data.join(heads, "file_name", "left")
    fixed = [F.expr(f"substring(line, _p{i}, _p{i + 1} - _p{i})") for i in range(len(FIELDS) - 1)]
    fixed.append(F.expr(f"substring(line, _p{len(FIELDS) - 1}, 2147483647)"))
    parts = F.split(F.col("line"), ";", -1)
    fields = F.when(F.coalesce(F.col("_fixed"), F.lit(False)), F.array(*fixed)).otherwise(parts)
    df = df.select("line_id", "file_name", "line", fields.alias("_f"))
    return df.withColumn("_ok", F.size("_f") == len(FIELDS))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed creditor rows from raw delivery lines, with a ``reason`` for unreadable ones."""
    cols = [F.when(F.col("_ok"), squish(F.get("_f", i))).alias(n) for i, n in enumerate(FIELDS)]
    df = cut_lines(lines).select("line_id", "_ok", *cols)

    # Repair fields that slid into the creditor text, in this order: flag, tax id, fee. Each decision is
    # materialised before the field it tests is replaced.
    for field, pattern in (("Intimado", _FLAG_WORD), ("CpfCnpj", _TAX_ID), ("Custas", _AMOUNT)):
        found, rest = _take_first(F.col("Credor"), pattern)
        take = (F.coalesce(F.col(field), F.lit("")) == "") & (found != "")
        df = (df.withColumn("_take", F.coalesce(take, F.lit(False))).withColumn("_found", found)
                .withColumn("Credor", F.when(F.col("_take"), rest).otherwise(F.col("Credor")))
                .withColumn(field, F.when(F.col("_take"), F.col("_found")).otherwise(F.col(field)))
                .drop("_take", "_found"))

    reason = F.when(~F.col("_ok"), "FORMATO_DESCONHECIDO").when(
        F.coalesce(F.col("Protocolo"), F.lit("")) == "", "PROTOCOLO_VAZIO")
    money = {n: F.when(F.col("_ok"), parse_money(n, "fees")) for n in ("VrTitulo", "Custas")}
    return df.select(
        "line_id", F.col("Protocolo").alias("protocolo"), money["VrTitulo"].alias("vr_titulo"),
        F.col("DtAnuencia").alias("dt_anuencia"), F.col("Devedor").alias("devedor"),
        F.col("Endereco").alias("endereco"), F.col("Cidade").alias("cidade"),
        clean_postal_code("Cep").alias("cep"), F.col("CpfCnpj").alias("cpfcnpj"),
        parse_flag("Intimado").alias("intimado"), money["Custas"].alias("custas"),
        F.col("Credor").alias("credor"), reason.alias("reason"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line that needs a look at the delivery itself, with all its ``reasons``.

    An unreadable line or one without a protocol has that reason alone. Any
    other may have a consent date that is missing, impossible or before 1900,
    and line breaks inside its fields (those at a field's end do no harm).
    """
    field = {n: F.get("_f", i) for i, n in enumerate(FIELDS)}
    consent = squish(field["DtAnuencia"])
    date = parse_date(consent, min_year=None)
    unreadable = F.when(~F.col("_ok"), "FORMATO_DESCONHECIDO").when(squish(field["Protocolo"]) == "", "PROTOCOLO_VAZIO")
    bad_date = (F.when(consent == "", "DATA_ANUENCIA_VAZIA").when(date.isNull(), "DATA_ANUENCIA_INVALIDA")
                 .when(F.year(date) < 1900, "DATA_ANUENCIA_ANTERIOR_1900"))
    breaks = [F.when(has_line_break(strip(f)), f"QUEBRA_LINHA_{n.upper()}") for n, f in field.items()]
    reasons = F.when(unreadable.isNotNull(), F.array(unreadable)).otherwise(F.array_compact(F.array(bad_date, *breaks)))
    return (cut_lines(lines).select("line_id", "file_name", F.col("line").alias("linha"), reasons.alias("reasons"))
                            .filter(F.size("reasons") > 0))


# ---------------------------------------------------------------- treat


def treat_creditor(parsed: DataFrame, profile: NotaryProfile = PROFILE) -> DataFrame:
    """Date, age, mask and key parsed rows; campaign per protocol; quarantine bad consent dates."""
    df = parsed.filter(F.col("reason").isNull())
    df = df.select(
        "*", parse_date("dt_anuencia").alias("data_anuencia"),
        mask_tax_id("cpfcnpj").alias("cpfcnpj_mask"), column_key("protocolo").alias("chave"))
    df = df.withColumn("aging", age_days("data_anuencia", lit_date(profile.as_of)).cast("int"))
    df = age_campaign(df, "chave", "aging", profile.age_threshold, profile.young_campaign, profile.old_campaign)
    empty = F.coalesce(F.col("dt_anuencia"), F.lit("")) == ""
    df = R.apply_rules(df, [("DATA_ANUENCIA_VAZIA", empty),
                            ("DATA_ANUENCIA_INVALIDA", ~empty & F.col("data_anuencia").isNull())])
    return df.withColumn("outcome", R.outcome())


def campaign_counts(treated: DataFrame, profile: NotaryProfile = PROFILE) -> DataFrame:
    """Rows and protocols per campaign, and those moved to the young campaign by the mixed-age rule."""
    moved = (F.col("aging") > profile.age_threshold) & (F.col("campanha") == profile.young_campaign)
    moved = F.coalesce(moved, F.lit(False))
    return (treated.withColumn("campanha", F.coalesce(F.col("campanha"), F.lit("SEM_CAMPANHA")))
                   .groupBy("campanha")
                   .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("chave").alias("keys"),
                        F.count_if(moved).alias("moved_rows"),
                        F.count_distinct(F.when(moved, F.col("chave"))).alias("moved_keys")))


def ledger_rules() -> list[R.Rule]:
    """Every reason to reject a row of the ledger extract; ``chave`` is its stripped protocol."""
    parsed, blank_venc = parse_date("vencimento", min_year=None), is_blank("vencimento")
    return [
        ("CHAVE_VAZIA", is_blank("chave")),
        ("CHAVE_COM_VIRGULA", F.col("chave").contains(",")),
        ("CHAVE_FORMATO_DATA", F.col("chave").rlike(r"^\d{1,2}/")),
        ("CHAVE_COM_HIFEN", F.col("chave").contains("-")),
        ("CHAVE_UM_DIGITO", F.col("chave").rlike(r"^\d\z")),
        ("VENCIMENTO_VAZIO", blank_venc),
        ("VENCIMENTO_FORMATO", ~blank_venc & parsed.isNull()),
        ("VENCIMENTO_ANO", ~blank_venc & (F.year(parsed) < 1900)),
    ]


def treat_ledger(ledger: DataFrame, profile: NotaryProfile = PROFILE) -> DataFrame:
    """The notary ledger extract with every key and due-date reason."""
    df = ledger_extract(ledger, profile.creditor, profile.movement_status, profile.origins)
    df = R.apply_rules(df.withColumn("chave", strip("parcela")).withColumn("vencimento_raw", F.col("vencimento")), ledger_rules())
    return df.withColumn("vencimento", parse_date("vencimento", min_year=None)).withColumn("outcome", R.outcome())


def prepare_fees(fees: DataFrame) -> DataFrame:
    """Fee rows keyed by protocol with fees, cancellation and their total; repeats kept."""
    custas = parse_money("custas_pago", "fees")
    canc = parse_money("cancelamento_pago", "fees")
    return fees.select(
        F.regexp_replace("protocolo", r"[^\p{L}\p{N}_]", "").alias("protocolo"),
        custas.alias("custas"), canc.alias("cancelamento"), (custas + canc).cast("decimal(18,2)").alias("total_pago"),
        parse_date("data_pagamento", min_year=None).alias("data_pagamento"))


# ----------------------------------------------------------------- stages


def agreement_debtors(ledger: DataFrame, campaigns: DataFrame, profile: NotaryProfile = PROFILE) -> DataFrame:
    """Tax ids with an open item in a campaign whose label holds the agreement token (untreated ledger)."""
    labels = campaigns.filter(F.col("nome").contains(profile.agreement_label_token)).select(
        F.col("campanha_id").alias("_cid"))
    rows = ledger.filter((norm("credor") == profile.creditor.upper())
                         & F.coalesce(F.lower(strip("status_titulo")).isin(*profile.open_status), F.lit(False)))
    rows = rows.join(F.broadcast(labels), F.col("campanha_id") == F.col("_cid"), "left_semi")
    d = digits("cpfcnpj_cliente")
    return rows.select(d.alias("_id")).filter(F.length("_id").isin(11, 14)).distinct()


def pending(creditor: DataFrame, ledger_valid: DataFrame, ledger: DataFrame, campaigns: DataFrame,
            profile: NotaryProfile = PROFILE) -> DataFrame:
    """Valid creditor rows whose protocol the ledger lacks, with the agreement campaign override and a primary flag."""
    c = creditor.filter(R.is_valid())
    p = c.join(key_set(ledger_valid, strip("chave"), "_lk"), F.col("chave") == F.col("_lk"), "left_anti")
    agreed = agreement_debtors(ledger, campaigns, profile).withColumn("_agreed", F.lit(True))
    p = (p.withColumn("_d", digits("cpfcnpj"))
          .join(agreed, F.col("_d") == F.col("_id"), "left")
          .withColumn("campanha", F.when(F.col("_agreed") & F.length("_d").isin(11, 14),
                                         F.lit(profile.agreement_campaign)).otherwise(F.col("campanha")))
          .drop("_d", "_id", "_agreed"))
    # Primary row per protocol: masked company id, then person, then others; latest consent date
    # (nulls last); lowest line id. A grouped min over that order, joined back by protocol.
    order = F.struct(mask_priority(F.col("cpfcnpj_mask")).alias("_p"), F.col("data_anuencia").isNull().alias("_dn"),
                     (-F.unix_date("data_anuencia")).alias("_d"), F.col("line_id").alias("_l"),
                     F.col("cpfcnpj_mask").alias("_m"))
    prim = p.groupBy("chave").agg(F.min(order).alias("_w")).select(
        F.col("chave").alias("_pk"), F.col("_w._l").alias("_primary_line"), F.col("_w._m").alias("_primary_mask"))
    return (p.join(prim, F.col("chave") == F.col("_pk"), "left").drop("_pk")
             .withColumn("_rn", F.when(F.col("line_id") == F.col("_primary_line"), 1).otherwise(2)))


def intake(pend: DataFrame) -> DataFrame:
    """One primary debtor row per new protocol."""
    return pend.filter(F.col("_rn") == 1).select(
        "chave", "line_id", "cpfcnpj_mask", "devedor", F.col("custas").alias("valor"),
        F.col("data_anuencia").alias("vencimento"), "campanha")


def co_debtors(pend: DataFrame) -> DataFrame:
    """The non-primary rows of each new protocol, typed and tied to the primary debtor."""
    n = F.length("cpfcnpj_mask")
    return (pend.filter(F.col("_rn") > 1)
                .select("line_id", F.col("chave").alias("chave_principal"),
                        F.col("_primary_mask").alias("cpfcnpj_principal"), "cpfcnpj_mask",
                        F.when(n == 18, "CNPJ_DUPLICADO").when(n == 14, "CPF_ADICIONAL")
                        .otherwise("DOCUMENTO_ADICIONAL").alias("tipo")))


def open_ledger(ledger_valid: DataFrame, profile: NotaryProfile = PROFILE) -> DataFrame:
    return ledger_valid.filter(~is_blank("chave") & F.coalesce(
        F.lower(strip("status_titulo")).isin(*profile.open_status), F.lit(False)))


def not_listed(ledger_valid: DataFrame, creditor: DataFrame, profile: NotaryProfile = PROFILE) -> DataFrame:
    """Open ledger rows whose protocol the valid creditor rows do not list."""
    return open_ledger(ledger_valid, profile).join(
        key_set(creditor.filter(R.is_valid()), "chave", "_ck"), F.col("chave") == F.col("_ck"), "left_anti")


def settlement(ledger_valid: DataFrame, creditor: DataFrame, fees: DataFrame,
               profile: NotaryProfile = PROFILE, keep: Sequence[str] = ()) -> DataFrame:
    """Open ledger protocols no longer listed, once per matching fee row; paid on the extraction date.

    ``keep`` adds ledger columns.
    """
    rest = not_listed(ledger_valid, creditor, profile)
    f = fees.select(F.col("protocolo").alias("_fp"), "total_pago")
    return rest.join(f, F.col("chave") == F.col("_fp"), "inner").select(
        "movimentacoes_id", "chave", digits("cpfcnpj_cliente").alias("cpfcnpj"), parse_money("valor", "careful").alias("valor"),
        "vencimento", F.lit(profile.settlement_status).alias("status_acordo"),
        lit_date(profile.extraction_date).alias("data_pagamento"), F.col("total_pago").alias("valor_recebido"), *keep)


def fee_check(ledger_valid: DataFrame, creditor: DataFrame, fees: DataFrame,
              profile: NotaryProfile = PROFILE) -> DataFrame:
    """Open ledger protocols no longer listed that have no fee row."""
    rest = not_listed(ledger_valid, creditor, profile)
    return rest.join(key_set(fees, "protocolo", "_fp"), F.col("chave") == F.col("_fp"), "left_anti").select(
        "movimentacoes_id", "chave", F.lit("SEM_CUSTAS_PAGAS").alias("motivo"))


def presence_audit(creditor: DataFrame, ledger_valid: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Four mismatch counts between expected ledger presence and the intake and ledger keys."""
    keys = key_set(creditor.filter(R.is_valid()), "chave", "k")
    lk = key_set(ledger_valid, strip("chave"), "_lk").withColumn("_flag", F.lit(True))
    b = key_set(ledger_valid, "chave", "_bk").withColumn("_b", F.lit(True))
    a = key_set(intake_rows, "chave", "_ak").withColumn("_a", F.lit(True))
    df = (keys.join(lk, F.col("k") == F.col("_lk"), "left").join(b, F.col("k") == F.col("_bk"), "left")
              .join(a, F.col("k") == F.col("_ak"), "left"))
    flag = F.col("_flag").isNotNull()
    inb = F.col("_b").isNotNull()
    ina = F.col("_a").isNotNull()
    return df.agg(F.count_if(flag & ~inb).alias("flagged_missing_from_b"),
                  F.count_if(~flag & inb).alias("unflagged_present_in_b"),
                  F.count_if(flag & ina).alias("flagged_in_a"),
                  F.count_if(~flag & ~ina).alias("unflagged_missing_from_a"))


def aging_audit(treated: DataFrame, as_of: dt.date = PROFILE.as_of, tolerance: int = 1) -> DataFrame:
    """Largest gap between stored and recomputed ages, and rows beyond the tolerance."""
    rows = treated.filter(F.col("aging").isNotNull() & F.col("data_anuencia").isNotNull())
    gap = F.abs(F.col("aging") - F.greatest(F.datediff(lit_date(as_of), F.col("data_anuencia")), F.lit(0)))
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(gap), F.lit(0)).cast("int").alias("max_gap"),
                    F.count_if(gap > tolerance).alias("over_tolerance"))


# ------------------------------------------------------------ folder jobs


class _Run:
    """The treated inputs of one folder, each built when a job asks for it."""

    def __init__(self, spark: SparkSession, folder: str, profile: NotaryProfile = PROFILE):
        self.t = Tables(spark, folder)
        self.profile = profile

    @cached_property
    def creditor(self) -> DataFrame:
        return treat_creditor(parse_lines(self.t.notary_lines), self.profile)

    @cached_property
    def shared_creditor(self) -> DataFrame:
        return share(self.creditor)

    @cached_property
    def ledger_valid(self) -> DataFrame:
        return treat_ledger(self.t.ledger_moves, self.profile).filter(R.is_valid())

    @cached_property
    def fees(self) -> DataFrame:
        return prepare_fees(self.t.notary_fees)

    def pending(self) -> DataFrame:
        return pending(self.shared_creditor, self.ledger_valid, self.t.ledger_moves, self.t.campaigns, self.profile)


def parse_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(Tables(spark, folder).notary_lines).drop("endereco")


def quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(Tables(spark, folder).notary_lines)


def prepare_fees_job(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_fees(Tables(spark, folder).notary_fees)


def treat_creditor_job(spark: SparkSession, folder: str) -> DataFrame:
    return _Run(spark, folder).creditor.select(
        "line_id", "chave", "data_anuencia", "aging", "cpfcnpj_mask", "campanha", "outcome", "reasons")


def campaign_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_counts(_Run(spark, folder).creditor)


def treat_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return treat_ledger(Tables(spark, folder).ledger_moves).select(
        "movimentacoes_id", "chave", "vencimento_raw", "vencimento", "status_titulo", "campanha_id", "outcome",
        "reasons")


def intake_job(spark: SparkSession, folder: str) -> DataFrame:
    return intake(_Run(spark, folder).pending())


def co_debtors_job(spark: SparkSession, folder: str) -> DataFrame:
    return co_debtors(_Run(spark, folder).pending())


def settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _Run(spark, folder)
    return settlement(r.ledger_valid, r.creditor, r.fees)


def fee_check_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _Run(spark, folder)
    return fee_check(r.ledger_valid, r.creditor, r.fees)


def presence_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _Run(spark, folder)
    return presence_audit(r.shared_creditor, r.ledger_valid, intake(r.pending()))


def aging_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return aging_audit(_Run(spark, folder).creditor)
