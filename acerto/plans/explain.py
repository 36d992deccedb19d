"""Reports that explain a run's results: payments found in the ledger, items it holds already, and reasons for returns.

Each report looks item keys up in a treated table that has first been reduced
to one row for each key, so repeated rows never multiply a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.text import is_blank, norm, strip
from acerto.operators import rules as R
from acerto.plans import erp, mail, notary, runs
from acerto.session import share
from acerto.sources.tables import Tables

CREDITORS = {"mail": mail.PROFILE.creditor, "erp": erp.PROFILE.creditor, "notary": notary.PROFILE.creditor}


def match_payments(payments: DataFrame, treated: DataFrame) -> DataFrame:
    """``payments`` (perfil, chave, data, valor) with ``situacao``: the best state in which the ledger holds the item.

    ``treated`` is the shared treated ledger. An item is ``aberto``, else
    ``fechado``, else ``quarentena`` when only rejected rows hold it, else
    ``ausente``. Payments without a key are ``ausente``.
    """
    status = norm("status_titulo")
    opened = (F.when(F.col("perfil") == "mail", status.isin(*mail.PROFILE.ledger_open))
              .when(F.col("perfil") == "erp", status.isin(*erp.PROFILE.open_status))
              .otherwise(F.lower(strip("status_titulo")).isin(*notary.PROFILE.open_status)))
    state = F.when(~R.is_valid(), 1).when(F.coalesce(opened, F.lit(False)), 3).otherwise(2)
    held = treated.filter(F.col("chave").isNotNull()).groupBy("perfil", "chave").agg(F.max(state).alias("_state"))
    found = payments.withColumn("_k", F.when(~is_blank("chave"), F.col("chave"))).join(
        held.select(F.col("perfil").alias("_p"), F.col("chave").alias("_h"), "_state"),
        (F.col("perfil") == F.col("_p")) & (F.col("_k") == F.col("_h")), "left")
    names = F.when(F.col("_state") == 3, "aberto").when(F.col("_state") == 2, "fechado").when(F.col("_state") == 1, "quarentena")
    return found.select("perfil", "chave", "data", "valor", names.otherwise("ausente").alias("situacao"))


def held_already(intake: DataFrame, ledger: DataFrame) -> DataFrame:
    """Items of ``intake`` (perfil, chave) that the creditor's ledger rows hold, with their number and why the run missed them.

    The reasons are those of the treated ledger, and ``FORA_DO_EXTRATO`` for
    rows whose movement status or origin keeps them out of the extract.
    """
    treated = runs.treat_shared_ledger(ledger).select("movimentacoes_id", "perfil", "chave", "reasons")
    owner = F.lit(None).cast("string")
    for name, creditor in CREDITORS.items():
        owner = F.when(norm("credor") == creditor.upper(), name).otherwise(owner)
    rows = ledger.select("movimentacoes_id", owner.alias("perfil"), strip("parcela").alias("chave")).filter("perfil is not null")
    outside = rows.join(treated.select("movimentacoes_id"), "movimentacoes_id", "left_anti").withColumn("reasons", F.array(F.lit("FORA_DO_EXTRATO")))
    held = treated.unionByName(outside).join(intake.distinct(), ["perfil", "chave"], "left_semi")
    # few distinct lists of reasons exist, however many rows an item has
    reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons"))))
    return held.groupBy("perfil", "chave").agg(F.count(F.lit(1)).alias("movimentos"), reasons.alias("motivos"))


def explain_returns(returned: DataFrame, creditor: DataFrame, profile: str, tests: dict[str, str]) -> DataFrame:
    """``returned`` (chave, valor) with the first reason that applies, the creditor's status and a priority.

    ``creditor`` is the treated creditor table; ``tests`` maps each further
    reason to a boolean column of its kept row that is false when it applies.
    """
    kept = F.col("outcome").isin("kept", "valid")
    row = F.max(F.when(kept, F.struct("status_titulo", F.col("valor").alias("_value"), *tests.values()))).alias("_row")
    listed = creditor.filter(F.col("chave").isNotNull()).groupBy(F.col("chave").alias("_c")).agg(row)
    df = returned.join(listed, F.col("chave") == F.col("_c"), "left")
    reason = F.when(F.col("_c").isNull(), "nao_listado").when(F.col("_row").isNull(), "rejeitado")
    for name, passed in tests.items():
        reason = reason.when(~F.coalesce(F.col(f"_row.{passed}"), F.lit(False)), name)
    theirs = F.col("_row._value")
    apart = F.coalesce(F.abs(F.col("valor") - theirs) > theirs / 2, F.lit(False))
    priority = F.when((F.col("valor") > 10_000) | apart, "ALTA").when(F.col("valor") >= 1_000, "MEDIA").otherwise("BAIXA")
    return df.select(F.lit(profile).alias("perfil"), "chave", reason.alias("motivo"), F.col("_row.status_titulo").alias("status_credor"), "valor", priority.alias("prioridade"))


# ------------------------------------------------------------ folder jobs


def payment_matching_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment that the creditors report, and whether the ledger holds its item."""
    t = Tables(spark, folder)
    paid = mail.kept(mail.treat_creditor(t.mail_feed)).filter(F.col("status_titulo") == mail.PROFILE.paid_status)
    parts = {"mail": paid.select("chave", F.col("data_baixa").alias("data"), F.col("valor_recebido").alias("valor")),
             "erp": erp.prepare_receipts(t.erp_receipts).select("chave", F.col("data_recebimento").alias("data"), F.col("valor_recebido").alias("valor")),
             "notary": notary.prepare_fees(t.notary_fees).select(F.col("protocolo").alias("chave"), F.col("data_pagamento").alias("data"), F.col("total_pago").alias("valor"))}
    rows = [df.select(F.lit(name).alias("perfil"), "*") for name, df in parts.items()]
    return match_payments(rows[0].unionByName(rows[1]).unionByName(rows[2]), runs.treat_shared_ledger(t.ledger_moves))


def intake_already_held_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intake items of all profiles that would be loaded a second time."""
    jobs = {"mail": mail.intake_job, "erp": erp.intake_job, "notary": notary.intake_job}
    keys = [share(job(spark, folder).select(F.lit(name).alias("perfil"), "chave")) for name, job in jobs.items()]
    return held_already(keys[0].unionByName(keys[1]).unionByName(keys[2]), Tables(spark, folder).ledger_moves)


def return_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Why each mail and erp item is handed back."""
    t = Tables(spark, folder)
    treated = share(mail.treat_creditor(t.mail_feed).select("chave", "cpfcnpj", "vencimento", "valor", "status_titulo", "tipo_parcela", "outcome"))
    flagged = mail.flag_eligibility(mail.kept(treated), t.blocked_debtors)
    creditor = flagged.unionByName(treated.filter("outcome != 'kept'"), allowMissingColumns=True)
    returned = share(mail.returns_job(spark, folder).select("chave", "valor"))
    by_mail = explain_returns(returned, creditor, "mail", {"status": "_status", "tipo": "_type", "aging": "_aged", "bloqueado": "_unblocked"})
    records = erp.treat_creditor(erp.flatten_pages(t.erp_pages)).withColumn("_open", F.col("status_titulo").isin(*erp.PROFILE.open_status))
    by_erp = explain_returns(share(erp.returns_job(spark, folder).select("chave", "valor")), records, "erp", {"status": "_open"})
    return by_mail.unionByName(by_erp)
