"""Files for the ledger's loader: every settlement, return and contact of the three profiles.

The loader takes one file for each profile, stage and route, with its own
headings in a fixed column order. A run writes all files to a new folder and
puts that folder in the place of the last one when they are complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.dates import format_date, parse_date
from acerto.functions.money import format_money
from acerto.functions.text import norm, strip
from acerto.operators import rules as R
from acerto.plans import erp, extracts, layouts, mail, notary
from acerto.plans.store import filesystem, run_root
from acerto.session import share
from acerto.sources.sinks import write_ordered_files
from acerto.sources.tables import Tables

#: The creditors' company ids, as the loader knows them.
CREDITOR_IDS = {"mail": "41.902.377/0001-08", "erp": "63.118.540/0001-91", "notary": "27.655.013/0001-46"}
CSV = {"sep": ";", "emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
COLUMNS = ("perfil", "etapa", "arquivo", "cnpj_credor", "cpfcnpj", "nome", "documento", "vencimento", "valor", "tipo_parcela",
           "status", "data", "valor_recebido", "telefone", "email", "principal", "observacao")


def records(rows: DataFrame, profile: str, stage: str, file: Column, creditor_id: str, **values: Column) -> DataFrame:
    """``rows`` as text in the loader's columns; those without a value are empty."""
    values |= {"perfil": F.lit(profile), "etapa": F.lit(stage), "arquivo": file, "cnpj_credor": F.lit(creditor_id)}
    return rows.select(*[F.coalesce(values.get(c, F.lit("")).cast("string"), F.lit("")).alias(c) for c in COLUMNS])


def _closed(rows: DataFrame, profile: str, file: Column, creditor_id: str, due: Column, paid_on: str) -> DataFrame:
    return records(rows, profile, "baixa", file, creditor_id, cpfcnpj=strip("cpfcnpj_cliente"), nome=strip("nome_razao_social"),
                   documento=F.col("chave"), vencimento=format_date(due), valor=format_money("valor"), status=F.col("status_acordo"),
                   data=format_date(paid_on), valor_recebido=format_money("valor_recebido"))


def _returned(rows: DataFrame, profile: str, creditor_id: str) -> DataFrame:
    return records(rows, profile, "devolucao", F.col("route"), creditor_id, cpfcnpj=strip("cpfcnpj_cliente"), nome=strip("nome_razao_social"),
                   documento=F.col("chave"), vencimento=format_date("vencimento"), valor=format_money("valor"),
                   tipo_parcela=norm("tipo_parcela"), status=F.col("status"), data=format_date("data_devolucao"))


def _contacts(rows: DataFrame, profile: str) -> DataFrame:
    return records(rows, profile, "contato", F.lit("unico"), "", cpfcnpj=F.col("cpfcnpj"), nome=F.col("nome"),
                   telefone=F.when(F.col("tipo") == "TELEFONE", F.col("contato")), email=F.when(F.col("tipo") == "EMAIL", F.col("contato")),
                   principal=F.when(F.col("principal"), F.lit("1")), observacao=F.col("observacao"))


def mail_records(t: Tables, creditor_id: str, profile: mail.MailProfile = mail.PROFILE) -> DataFrame:
    """Settlements, returns and contacts of the mail profile."""
    kept = share(mail.kept(mail.treat_creditor(t.mail_feed)))
    ledger = share(mail.valid_ledger(mail.treat_ledger(t.ledger_moves, profile)))
    eligible = share(mail.eligible(kept, t.blocked_debtors, profile))
    settled = share(mail.settlement(kept, ledger, t.blocked_debtors, profile, keep=["cpfcnpj_cliente"]))
    returned = mail.returns_of(ledger, eligible, t.judicial_cases, settled, t.mail_feed, profile, keep=["cpfcnpj_cliente"])
    debtors = share(mail.intake_of(eligible, ledger, t.judicial_cases, profile).select("cpfcnpj"))
    parts = [_closed(settled, "mail", F.col("route"), creditor_id, F.col("vencimento"), "data_pagamento"),
             _returned(returned, "mail", creditor_id), _contacts(mail.contacts(t.mail_feed, debtors, profile), "mail")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def erp_records(t: Tables, creditor_id: str, profile: erp.ErpProfile = erp.PROFILE) -> DataFrame:
    """Settlements, returns and contacts of the erp profile."""
    creditor = share(erp.treat_creditor(erp.flatten_pages(t.erp_pages)))
    ledger = share(erp.treat_ledger(t.ledger_moves, profile).filter(R.is_valid()))
    receipts = share(erp.prepare_receipts(t.erp_receipts))
    judicial = share(extracts.judicial_extract(t.judicial_cases, t.ledger_moves, profile.judicial_group, profile.judicial_campaign))
    agreements = extracts.open_agreements(t.ledger_moves, profile.creditor)
    own = ["cpfcnpj_cliente", "nome_razao_social"]
    settled = erp.settlement(ledger, creditor, agreements, receipts, profile, keep=[*own, "vencimento"])
    returned = erp.returns(ledger, creditor, receipts, t.campaigns, judicial, profile, keep=[*own, "tipo_parcela"])
    intake = erp.intake(creditor, ledger, judicial, profile)
    file = F.when(F.col("com_recebimento"), "com_recebimento").otherwise("sem_recebimento")
    return (_closed(settled, "erp", file, creditor_id, parse_date("vencimento"), "data_recebimento")
            .unionByName(_returned(returned, "erp", creditor_id)).unionByName(_contacts(erp.contacts(creditor, intake, profile), "erp")))


def notary_records(t: Tables, creditor_id: str, profile: notary.NotaryProfile = notary.PROFILE) -> DataFrame:
    """Settlements of the notary profile."""
    creditor = notary.treat_creditor(notary.parse_lines(t.notary_lines), profile)
    ledger = notary.treat_ledger(t.ledger_moves, profile).filter(R.is_valid())
    settled = notary.settlement(ledger, creditor, notary.prepare_fees(t.notary_fees), profile, keep=["cpfcnpj_cliente", "nome_razao_social"])
    return _closed(settled, "notary", F.lit("unico"), creditor_id, F.col("vencimento"), "data_pagamento")


def layout_of(profile: str, stage: str) -> list[tuple[str, str]]:
    """Headings of a file in the loader's order, each with the record column it shows."""
    if stage == "contato":
        return layouts.CONTACT_FILE
    if stage == "devolucao":
        return layouts.RETURN_FILE
    return layouts.ERP_SETTLEMENT_FILE if profile == "erp" else layouts.SETTLEMENT_FILE


def write_files(rows: DataFrame, root: str) -> DataFrame:
    """One file for each profile, stage and route of ``rows`` under ``<root>/current``; returns (name, file).

    Lines are ordered by tax id and item. The files of the last run move to
    ``<root>/replaced`` once the new ones are complete.
    """
    spark = rows.sparkSession
    run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    name = F.concat_ws("_", "perfil", "etapa", "arquivo")
    kinds = [(p, e) for p in CREDITOR_IDS for e in ("baixa", "devolucao", "contato")]
    line = F.lit(None).cast("string")
    for p, e in kinds:
        cells = F.struct(*[F.col(c).alias(h) for h, c in layout_of(p, e)])
        line = F.when((F.col("perfil") == p) & (F.col("etapa") == e), F.to_csv(cells, CSV)).otherwise(line)
    lines = rows.select(name.alias("name"), line.alias("line"), "cpfcnpj", "documento", "telefone", "email")
    files = [(r.name, r.perfil, r.etapa) for r in rows.select(name.alias("name"), "perfil", "etapa").distinct().collect()]
    headings = {n: ";".join(h for h, _ in layout_of(p, e)) for n, p, e in files}
    written = write_ordered_files(lines, headings, f"{root}/incoming/{run}", ["cpfcnpj", "documento", "telefone", "email", "line"])
    fs, new = filesystem(spark, f"{root}/incoming/{run}")
    _, current = filesystem(spark, f"{root}/current")
    if fs.exists(current):
        _, old = filesystem(spark, f"{root}/replaced/{run}")
        fs.mkdirs(old.getParent())
        if not fs.rename(current, old):
            raise RuntimeError(f"could not set aside {current}")
    if not fs.rename(new, current):
        raise RuntimeError(f"could not publish {new}")
    return written.select("name", F.format_string(f"{root}/current/%s.csv", "name").alias("file"))


def loader_files(spark: SparkSession, folder: str, work_dir: str | None = None, creditor_ids: dict[str, str] = CREDITOR_IDS) -> DataFrame:
    """Write the loader's files from the tables of ``folder``; returns their records."""
    t = Tables(spark, folder)
    # each profile is one job of its own; a single plan of all three takes far longer to prepare
    build = {"mail": mail_records, "erp": erp_records, "notary": notary_records}
    parts = [share(records_of(t, creditor_ids[profile])) for profile, records_of in build.items()]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    write_files(rows, run_root(spark, work_dir, "loader"))
    return rows


def loader_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return loader_files(spark, folder)
