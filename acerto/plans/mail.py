"""The mail profile: a developer's delimited snapshot against the agency ledger.

Stages, each a function of DataFrames:

* ``treat_creditor`` - clean and key snapshot lines, quarantine lines with
  reasons, keep the first line of a repeated item key.
* ``treat_ledger`` - the creditor's ledger extract with key-format and
  required-field checks; every row of a repeated key is rejected.
* ``eligible`` - open items of allowed types of unblocked, aged debtors.
* ``intake`` - eligible items the ledger lacks, routed by the judicial list.
* ``settlement`` - items paid at the creditor that the ledger holds open.
* ``returns`` - open ledger items the creditor no longer lists as eligible.
* ``contacts`` - phones and e-mails of the intake debtors.

The ``*_job(spark, folder)`` functions run a stage over the landed tables
of ``folder`` with the profile defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.functions.dates import days_overdue, format_date, lit_date, parse_date
from acerto.functions.ids import clean_phone, valid_phone
from acerto.functions.keys import MAIL_KEY, full_match, join_parts
from acerto.functions.money import parse_money
from acerto.functions.text import digits, is_blank, norm, strip
from acerto.operators import rules as R
from acerto.operators.dedupe import flag_first, flag_repeated
from acerto.operators.joins import digit_ids, key_set
from acerto.operators.routing import route_by_flag, route_by_membership
from acerto.session import share
from acerto.sources.tables import Tables


@dataclass(frozen=True)
class MailProfile:
    creditor: str = "VIVENDA URBANA EMPREENDIMENTOS S.A."
    as_of: dt.date = dt.date(2026, 11, 30)
    open_status: str = "EM ABERTO"
    paid_status: str = "BAIXADO"
    types: tuple[str, ...] = ("PROSOLUTO", "ITBI", "EVOLUCAO DE OBRA")
    min_aging_days: int = 90
    ledger_open: tuple[str, ...] = ("ABERTO", "EM ABERTO")
    intake_judicial_lengths: tuple[int, ...] = (11,)
    returns_judicial_lengths: tuple[int, ...] = (11, 14)
    return_status: str = "98"
    settlement_status: str = "2"
    contact_note: str = "Base Vivenda - "
    movement_status: tuple[int, ...] = (0, 1)
    origins: tuple[str, ...] = ("C", "I")
    return_campaign_include: tuple[str, ...] = field(default_factory=tuple)


PROFILE = MailProfile()


# ---------------------------------------------------------------- treat


def treat_creditor(raw: DataFrame) -> DataFrame:
    """One row per snapshot line with ``chave``, cleaned values, ``reasons`` and ``outcome``.

    ``outcome`` is ``invalid`` with any reason, ``duplicate`` when a lower
    ``line_no`` without reasons holds the same key, else ``kept``.
    """
    chave = join_parts("numero_contrato", "parcela", blank_is_missing=True)
    df = raw.select(
        "line_no",
        chave.alias("chave"),
        digits("cpfcnpj_cliente").alias("cpfcnpj"),
        "cpfcnpj_cliente",
        is_blank("cpfcnpj_cliente").alias("_no_tax_id"),
        strip("nome_razao_social").alias("nome_razao_social"),
        strip("numero_contrato").alias("numero_contrato"),
        strip("parcela").alias("parcela"),
        parse_date("vencimento").alias("vencimento"),
        parse_money("valor", "careful").alias("valor"),
        norm("status_titulo").alias("status_titulo"),
        norm("tipo_parcela").alias("tipo_parcela"),
        strip("empreendimento").alias("empreendimento"),
        "tel_residencial", "tel_comercial", "tel_celular", "email",
        parse_date("data_baixa", min_year=None).alias("data_baixa"),
        parse_money("valor_recebido", "careful").alias("valor_recebido"),
        "tipo_fluxo", "data_base",
    )
    df = R.apply_rules(df, [
        ("CHAVE_VAZIA", F.col("chave").isNull()),
        ("CPFCNPJ_AUSENTE", F.col("_no_tax_id")),
        ("VENCIMENTO_AUSENTE", F.col("vencimento").isNull()),
    ]).drop("_no_tax_id")
    df = flag_first(df, "chave", "line_no", eligible=R.is_valid())
    outcome = F.when(~R.is_valid(), "invalid").when(F.col("_first"), "kept").otherwise("duplicate")
    return df.withColumn("outcome", outcome).drop("_first")


def kept(treated: DataFrame) -> DataFrame:
    return treated.filter(F.col("outcome") == "kept")


def duplicate_report(treated: DataFrame) -> DataFrame:
    """Every line without reasons whose key is held by two or more such lines."""
    clean = treated.filter(R.is_valid())
    groups = (clean.groupBy("chave")
                   .agg(F.count(F.lit(1)).alias("dup_count"), F.min("line_no").alias("first_line"))
                   .filter(F.col("dup_count") >= 2))
    return (clean.select("line_no", "chave").join(groups, "chave")
                 .select("line_no", "chave", "dup_count", "first_line",
                         (F.col("line_no") == F.col("first_line")).alias("kept")))


def reason_counts(treated: DataFrame) -> DataFrame:
    """Rows per rejection reason among invalid rows; a row counts once per reason."""
    return (treated.filter(~R.is_valid()).select(F.explode("reasons").alias("reason"))
                   .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def ledger_extract(ledger: DataFrame, creditor: str, movement_status=(0, 1), origins=("C", "I")) -> DataFrame:
    """Active movements of one creditor from allowed origins."""
    return ledger.filter((norm("credor") == creditor.upper()) & F.col("status_mov").isin(*movement_status)
                         & norm("origem").isin(*origins))


def required_rules(columns) -> list[R.Rule]:
    return [(f"VAZIO_{c.upper()}", is_blank(c)) for c in columns]


def reject_repeated(df: DataFrame, key: str = "chave", reason: str = "CHAVE_DUPLICADA") -> DataFrame:
    """Add ``reason`` to every row without reasons whose key two or more such rows hold."""
    df = flag_repeated(df, key, eligible=R.is_valid(), column="_copies")
    return df.withColumn("reasons", F.when(R.is_valid() & (F.col("_copies") >= 2), F.array(F.lit(reason)))
                         .otherwise(F.col("reasons"))).drop("_copies")


def ledger_rules() -> list[R.Rule]:
    """Why a row of the ledger extract is rejected; ``chave`` is its stripped item key."""
    return [
        ("CHAVE_VAZIA", is_blank("chave")),
        ("CHAVE_FORMATO_INVALIDO", ~is_blank("chave") & ~full_match(F.col("chave"), MAIL_KEY)),
        *required_rules(["cpfcnpj_cliente", "numero_contrato", "parcela", "vencimento", "valor"]),
        ("VENCIMENTO_INVALIDO", ~is_blank("vencimento") & parse_date("vencimento").isNull()),
    ]


def treat_ledger(ledger: DataFrame, profile: MailProfile = PROFILE) -> DataFrame:
    """The creditor's ledger extract with ``reasons`` and ``outcome``."""
    df = ledger_extract(ledger, profile.creditor, profile.movement_status, profile.origins)
    df = reject_repeated(R.apply_rules(df.withColumn("chave", strip("parcela")), ledger_rules()))
    return (df.withColumn("vencimento_raw", F.col("vencimento")).withColumn("vencimento", parse_date("vencimento"))
              .withColumn("outcome", R.outcome()))


def valid_ledger(treated_ledger: DataFrame) -> DataFrame:
    return treated_ledger.filter(R.is_valid())


# ------------------------------------------------------------- eligibility


def blocked_ids(blocked: DataFrame) -> DataFrame:
    """Non-empty digits of the block list, distinct."""
    return digit_ids(blocked, "documento")


def judicial_ids(cases: DataFrame, lengths) -> DataFrame:
    return digit_ids(cases, "cpf_cnpj", lengths)


def flag_eligibility(creditor_kept: DataFrame, blocked: DataFrame, profile: MailProfile = PROFILE,
                     status: str | None = None, aging: bool = True) -> DataFrame:
    """Add the eligibility step flags ``_status``, ``_type``, ``_aged`` and ``_unblocked``.

    ``_aged`` is decided per debtor over rows passing the status and type
    tests: the largest age in days must reach ``min_aging_days``. The
    per-debtor maximum is a grouped aggregate joined back to the rows.
    """
    as_of = lit_date(profile.as_of)
    st = profile.open_status if status is None else status
    df = (creditor_kept
          .withColumn("_status", F.coalesce(F.col("status_titulo") == st, F.lit(False)))
          .withColumn("_type", F.coalesce(F.col("tipo_parcela").isin(*profile.types), F.lit(False))))
    if aging:
        ages = (df.filter(F.col("_status") & F.col("_type"))
                  .groupBy("cpfcnpj").agg(F.max(days_overdue("vencimento", as_of)).alias("_max_age"))
                  .filter(F.col("_max_age") >= profile.min_aging_days)
                  .select(F.col("cpfcnpj").alias("_aged_id"), F.lit(True).alias("_aged")))
        df = (df.join(ages, F.col("cpfcnpj") == F.col("_aged_id"), "left").drop("_aged_id")
                .withColumn("_aged", F.coalesce(F.col("_aged"), F.lit(False)) & F.col("_status") & F.col("_type")))
    else:
        df = df.withColumn("_aged", F.col("_status") & F.col("_type"))
    blk = blocked_ids(blocked).select(F.col("_id").alias("_blk"), F.lit(True).alias("_is_blk"))
    return (df.join(blk, F.col("cpfcnpj") == F.col("_blk"), "left").drop("_blk")
              .withColumn("_unblocked", ~F.coalesce(F.col("_is_blk"), F.lit(False))).drop("_is_blk"))


_FLAGS = ["_status", "_type", "_aged", "_unblocked"]


def eligible(creditor_kept: DataFrame, blocked: DataFrame, profile: MailProfile = PROFILE) -> DataFrame:
    """Kept rows that are open, of an allowed type, of an aged debtor and not blocked."""
    df = flag_eligibility(creditor_kept, blocked, profile)
    return df.filter(F.col("_aged") & F.col("_unblocked")).drop(*_FLAGS)


def assert_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail the job when ``key`` repeats; the check runs inside the plan."""
    counted = flag_repeated(df, key, column="_n")
    return (counted.filter(F.assert_true(F.coalesce(F.col("_n"), F.lit(1)) == 1, F.lit(f"{what}: repeated key"))
                         .isNull())
                   .drop("_n"))


# ----------------------------------------------------------------- stages


def intake(creditor_kept: DataFrame, ledger_valid: DataFrame, blocked: DataFrame, cases: DataFrame,
           profile: MailProfile = PROFILE, check: bool = False) -> DataFrame:
    """Eligible creditor items whose key the valid ledger lacks, with ``route``.

    Keys are unique by construction (one kept row per key, and neither the
    anti-join nor the routing join can repeat a row). ``check`` adds an
    in-plan assertion that fails the job on a repeated key; runs check
    their committed intake instead, which costs no extra shuffle.
    """
    return intake_of(eligible(creditor_kept, blocked, profile), ledger_valid, cases, profile, check)


def intake_of(elig: DataFrame, ledger_valid: DataFrame, cases: DataFrame, profile: MailProfile = PROFILE,
              check: bool = False) -> DataFrame:
    """Intake from already eligible rows."""
    new = elig.join(key_set(ledger_valid, "chave", "_lk"), F.col("chave") == F.col("_lk"), "left_anti")
    routed = route_by_membership(new, judicial_ids(cases, profile.intake_judicial_lengths), "cpfcnpj")
    out = routed.select("chave", "cpfcnpj", "nome_razao_social", "numero_contrato", "parcela", "vencimento",
                        "valor", "empreendimento", "tipo_parcela", "route")
    return assert_unique(out, "chave", "mail intake") if check else out


def aging_removed(creditor_kept: DataFrame, profile: MailProfile = PROFILE) -> DataFrame:
    """Debtors whose open rows of allowed types never reach the aging threshold."""
    as_of = lit_date(profile.as_of)
    rows = creditor_kept.filter(F.coalesce((F.col("status_titulo") == profile.open_status)
                                           & F.col("tipo_parcela").isin(*profile.types), F.lit(False)))
    per = rows.groupBy("cpfcnpj").agg(F.max(days_overdue("vencimento", as_of)).alias("max_age"),
                                      F.count(F.lit(1)).alias("rows"))
    return per.filter(F.coalesce(F.col("max_age") < profile.min_aging_days, F.lit(True)))


def funnel(creditor_kept: DataFrame, ledger_valid: DataFrame, blocked: DataFrame,
           profile: MailProfile = PROFILE) -> DataFrame:
    """Rows left after each eligibility step, computed in one aggregation."""
    df = flag_eligibility(creditor_kept, blocked, profile)
    df = df.join(key_set(ledger_valid, "chave", "_lk").withColumn("_in_l", F.lit(True)),
                 F.col("chave") == F.col("_lk"), "left")
    s2 = F.col("_status")
    s3 = s2 & F.col("_type")
    s4 = s3 & F.col("_aged")
    s5 = s4 & F.col("_unblocked")
    s6 = s5 & F.col("_in_l").isNull()
    agg = df.agg(F.count(F.lit(1)).alias("c1"), F.count_if(s2).alias("c2"), F.count_if(s3).alias("c3"),
                 F.count_if(s4).alias("c4"), F.count_if(s5).alias("c5"), F.count_if(s6).alias("c6"))
    names = ["all", "status", "type", "aging", "blocklist", "not_in_ledger"]
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("name"), F.col(f"c{i + 1}").alias("rows"))
                      for i, n in enumerate(names)])
    out = agg.select(F.col("c1").alias("_base"), F.explode(steps).alias("s")).select("s.*", "_base")
    return out.select(F.col("step").cast("int"), "name", F.col("rows").cast("bigint"),
                      F.when(F.col("_base") > 0, F.col("rows") / F.col("_base")).otherwise(F.lit(0.0))
                      .cast("double").alias("rate"))


def paid_rows(creditor_kept: DataFrame, blocked: DataFrame, profile: MailProfile = PROFILE) -> DataFrame:
    """Kept rows marked paid, of allowed types, not blocked; no aging test."""
    df = flag_eligibility(creditor_kept, blocked, profile, status=profile.paid_status, aging=False)
    return df.filter(F.col("_aged") & F.col("_unblocked")).drop(*_FLAGS)


def open_ledger(ledger_valid: DataFrame, profile: MailProfile = PROFILE) -> DataFrame:
    return ledger_valid.filter(F.coalesce(norm("status_titulo").isin(*profile.ledger_open), F.lit(False)))


def settlement(creditor_kept: DataFrame, ledger_valid: DataFrame, blocked: DataFrame,
               profile: MailProfile = PROFILE, keep: Sequence[str] = ()) -> DataFrame:
    """Paid creditor items still open in the ledger, routed by the snapshot's flow flag; ``keep`` adds creditor columns."""
    paid = paid_rows(creditor_kept, blocked, profile)
    still_open = paid.join(key_set(open_ledger(ledger_valid, profile), "chave", "_lk"),
                           F.col("chave") == F.col("_lk"), "left_semi")
    return still_open.select(
        "chave", "cpfcnpj", "nome_razao_social", "valor", "vencimento",
        F.lit(profile.settlement_status).alias("status_acordo"),
        F.col("data_baixa").alias("data_pagamento"), "valor_recebido",
        route_by_flag(F.col("tipo_fluxo"), truthy=("JUDICIAL",)).alias("route"), *keep)


def snapshot_date(raw: DataFrame, fallback: dt.date | None = None) -> DataFrame:
    """One row: the first parseable ``data_base`` by ``line_no``, else ``fallback``."""
    parsed = parse_date("data_base", min_year=None)
    first = raw.filter(parsed.isNotNull()).agg(F.min_by(parsed, F.col("line_no")).alias("d"))
    return first.select(F.coalesce(F.col("d"), lit_date(fallback)).alias("data_referencia"))


def returns(ledger_valid: DataFrame, creditor_kept: DataFrame, blocked: DataFrame, cases: DataFrame,
            settled: DataFrame, raw: DataFrame, profile: MailProfile = PROFILE) -> DataFrame:
    """Open ledger items in neither the eligible creditor rows nor the settlement."""
    return returns_of(ledger_valid, eligible(creditor_kept, blocked, profile), cases, settled, raw, profile)


def returns_of(ledger_valid: DataFrame, elig: DataFrame, cases: DataFrame, settled: DataFrame, raw: DataFrame,
               profile: MailProfile = PROFILE, keep: Sequence[str] = ()) -> DataFrame:
    """Returns from already eligible creditor rows; ``keep`` adds ledger columns."""
    opened = open_ledger(ledger_valid, profile)
    rest = (opened.join(key_set(elig, "chave", "_ek"), F.col("chave") == F.col("_ek"), "left_anti")
                  .join(key_set(settled, "chave", "_sk"), F.col("chave") == F.col("_sk"), "left_anti"))
    rest = rest.withColumn("cpfcnpj", digits("cpfcnpj_cliente"))
    routed = route_by_membership(rest, judicial_ids(cases, profile.returns_judicial_lengths), "cpfcnpj")
    date = snapshot_date(raw, profile.as_of)
    return routed.crossJoin(F.broadcast(date)).select(
        "chave", "cpfcnpj", strip("nome_razao_social").alias("nome_razao_social"), "vencimento",
        parse_money("valor", "careful").alias("valor"), strip("tipo_parcela").alias("tipo_parcela"),
        F.col("data_referencia").alias("data_devolucao"), F.lit(profile.return_status).alias("status"), "route", *keep)


def returns_funnel(ledger_valid: DataFrame, elig: DataFrame, settled: DataFrame,
                   profile: MailProfile = PROFILE) -> DataFrame:
    """Open ledger rows, after removing eligible creditor keys, after removing settled keys."""
    opened = open_ledger(ledger_valid, profile)
    elig = key_set(elig, "chave", "_ek").withColumn("_e", F.lit(True))
    sett = key_set(settled, "chave", "_sk").withColumn("_s", F.lit(True))
    df = (opened.join(elig, F.col("chave") == F.col("_ek"), "left")
                .join(sett, F.col("chave") == F.col("_sk"), "left"))
    return df.agg(F.count(F.lit(1)).alias("open_ledger"),
                  F.count_if(F.col("_e").isNull()).alias("minus_eligible"),
                  F.count_if(F.col("_e").isNull() & F.col("_s").isNull()).alias("minus_settled"))


def contacts(raw: DataFrame, intake_rows: DataFrame, profile: MailProfile = PROFILE) -> DataFrame:
    """One row per distinct valid phone or e-mail of each intake debtor, from all its snapshot lines."""
    from acerto.operators.contacts import unpivot_contacts

    debtors = key_set(intake_rows, "cpfcnpj", "_d")
    lines = raw.withColumn("cpfcnpj", digits("cpfcnpj_cliente"))
    src = lines.join(debtors, F.col("cpfcnpj") == F.col("_d"), "left_semi")
    phones = [(c, clean_phone(c)) for c in ("tel_residencial", "tel_comercial", "tel_celular")]
    out = unpivot_contacts(src, "cpfcnpj", "line_no", phones, [("email", strip("email"))],
                           phone_ok=valid_phone, name=F.col("nome_razao_social"),
                           principal="first_phone")
    date = snapshot_date(raw, profile.as_of)
    return out.crossJoin(F.broadcast(date)).select(
        "cpfcnpj", "tipo", "contato", "nome", "principal",
        F.concat(F.lit(profile.contact_note), format_date("data_referencia")).alias("observacao"))


# ------------------------------------------------------------ folder jobs


def contact_outcomes(raw: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Contacts created, discarded and duplicate among all snapshot lines of the intake debtors."""
    from acerto.operators.contacts import contact_counts

    lines = raw.withColumn("_debtor", digits("cpfcnpj_cliente")).join(
        key_set(intake_rows, "cpfcnpj", "_d"), F.col("_debtor") == F.col("_d"), "left_semi")
    phones = [(c, clean_phone(c)) for c in ("tel_residencial", "tel_comercial", "tel_celular")]
    return contact_counts(lines, "_debtor", phones, [("email", strip("email"))], valid_phone)


def forecast(creditor_kept: DataFrame, ledger_valid: DataFrame, blocked: DataFrame, profile: MailProfile = PROFILE,
             days: int = 90) -> DataFrame:
    """Size of the intake on each of the next ``days`` days if neither side changes.

    Only the debtor's age depends on the date. A debtor's items enter
    together, on the day its oldest one reaches the aging threshold, so each
    debtor is one row and the days add up what entered by then.
    """
    rows = flag_eligibility(creditor_kept, blocked, profile, aging=False).filter("_aged and _unblocked")
    rows = rows.join(key_set(ledger_valid, "chave", "_lk"), F.col("chave") == F.col("_lk"), "left")
    new = F.col("_lk").isNull()
    debtors = rows.filter(F.col("cpfcnpj").isNotNull()).groupBy("cpfcnpj").agg(
        F.greatest(F.date_add(F.min("vencimento"), profile.min_aging_days), lit_date(profile.as_of)).alias("data"),
        F.count_if(new).alias("itens"), F.sum(F.when(new, F.col("valor"))).alias("valor"))
    entered = debtors.filter("itens > 0").groupBy("data").agg(
        F.sum("itens").alias("itens"), F.count(F.lit(1)).alias("devedores"), F.sum("valor").alias("valor"))
    calendar = creditor_kept.sparkSession.range(days + 1).select(
        F.date_add(lit_date(profile.as_of), F.col("id").cast("int")).alias("data"))
    # one row a day from here on
    until = Window.orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.coalesce(F.sum(c).over(until), F.lit(0)) for c in ("itens", "devedores", "valor")}
    out = calendar.join(entered, "data", "left").select(
        "data", total["itens"].alias("itens"), total["devedores"].alias("devedores"),
        total["valor"].cast("decimal(18,2)").alias("valor"))
    return out.withColumn("novos_itens", F.col("itens") - F.lag("itens").over(Window.orderBy("data")))


def _inputs(spark: SparkSession, folder: str):
    """Tables, kept creditor lines and valid ledger rows."""
    t = Tables(spark, folder)
    return t, kept(treat_creditor(t.mail_feed)), valid_ledger(treat_ledger(t.ledger_moves))


def treat_creditor_job(spark: SparkSession, folder: str) -> DataFrame:
    return treat_creditor(Tables(spark, folder).mail_feed).select(
        "line_no", "chave", "cpfcnpj", "vencimento", "valor", "status_titulo", "tipo_parcela", "outcome", "reasons")


def treat_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return treat_ledger(Tables(spark, folder).ledger_moves).select(
        "movimentacoes_id", "chave", "vencimento", "status_titulo", "campanha_id", "outcome", "reasons")


def duplicate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_report(treat_creditor(Tables(spark, folder).mail_feed))


def reason_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reason_counts(treat_creditor(Tables(spark, folder).mail_feed))


def intake_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _inputs(spark, folder)
    return intake(c, lv, t.blocked_debtors, t.judicial_cases)


def funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _inputs(spark, folder)
    return funnel(c, lv, t.blocked_debtors)


def settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _inputs(spark, folder)
    return settlement(c, lv, t.blocked_debtors)


def returns_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _inputs(spark, folder)
    c = share(c.select("chave", "cpfcnpj", "vencimento", "status_titulo", "tipo_parcela"))
    # only open ledger items are returned, so one that is paid at the creditor is also one being settled
    return returns(lv, c, t.blocked_debtors, t.judicial_cases, paid_rows(c, t.blocked_debtors), t.mail_feed)


def contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _inputs(spark, folder)
    return contacts(t.mail_feed, share(intake(c, lv, t.blocked_debtors, t.judicial_cases).select("cpfcnpj")))


def contact_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _inputs(spark, folder)
    return contact_outcomes(t.mail_feed, share(intake(c, lv, t.blocked_debtors, t.judicial_cases).select("cpfcnpj")))


def forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _inputs(spark, folder)
    return forecast(c, lv, t.blocked_debtors)


def reference_date_job(spark: SparkSession, folder: str, explicit: dt.date | None = None,
                       fallback: dt.date = PROFILE.as_of) -> DataFrame:
    """The snapshot's reference date and its label."""
    raw = Tables(spark, folder).mail_feed
    d = (spark.range(1).select(lit_date(explicit).alias("data_referencia")) if explicit is not None
         else snapshot_date(raw, fallback))
    return d.select("data_referencia",
                    F.concat(F.lit(PROFILE.contact_note), format_date("data_referencia")).alias("rotulo"))
