"""From delivered archives to the mail intake, in one run.

A delivery is a folder of ZIP archives. Each holds a delimited text file whose
header may order and spell the columns its own way. The run restores the order
of the delivered lines, treats them and compares them with the ledger. Every
step is committed before the next one reads it, so a run that was stopped goes
on where it ended, and the treated snapshot and its quarantine stay at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.text import blank_to_null
from acerto.plans import mail, runs
from acerto.plans.store import StageStore, run_root
from acerto.sources import files
from acerto.sources.tables import Tables, table_path

#: Columns of a mail snapshot and the other names they are delivered under.
COLUMNS = {
    "cpfcnpj_cliente": ("CPF CNPJ", "CPFCNPJ"),
    "nome_razao_social": (),
    "numero_contrato": (),
    "parcela": (),
    "vencimento": (),
    "valor": (),
    "status_titulo": ("STATUS",),
    "tipo_parcela": ("TIPO",),
    "empreendimento": ("COLIGADA",),
    "tel_residencial": (),
    "tel_comercial": (),
    "tel_celular": (),
    "email": (),
    "data_baixa": (),
    "valor_recebido": (),
    "tipo_fluxo": (),
    "data_base": (),
}
REQUIRED = ("cpfcnpj_cliente", "numero_contrato", "parcela", "vencimento", "valor", "status_titulo")


def delivery_intake(spark: SparkSession, deliveries: str, folder: str, work_dir: str | None = None,
                    profile: mail.MailProfile = mail.PROFILE, strict: bool = False) -> DataFrame:
    """The intake from the ZIP archives in ``deliveries`` and the other tables of ``folder``.

    A file without a required column stops the run with the file's name. With
    ``strict`` it also stops, before the intake, when the treated snapshot has
    no valid line or repeats an item key.
    """
    t = Tables(spark, folder)
    tables = [table_path(folder, n) for n in ("ledger_moves", "blocked_debtors", "judicial_cases")]
    store = StageStore(spark, run_root(spark, work_dir, "deliveries"), [deliveries, *tables], runs.run_params(profile))
    delivered = store.stage("delivered", lambda: files.read_deliveries(spark, f"{deliveries}/*.zip", COLUMNS, REQUIRED))
    treated = store.stage("treated", lambda: mail.treat_creditor(files.number_lines(delivered)), counts=runs.treated_counts())
    store.stage("quarantine", lambda: treated.filter(F.col("outcome") == "invalid"))
    if strict:
        runs.require_whole(store, "treated")
    ledger = mail.valid_ledger(mail.treat_ledger(t.ledger_moves, profile))
    intake = store.stage("intake", lambda: mail.intake(mail.kept(treated), ledger, t.blocked_debtors, t.judicial_cases, profile), "route")
    runs.fail_on_repeated_keys(intake, "chave", "delivered intake")
    store.publish()
    return intake.select("chave", "cpfcnpj", blank_to_null("nome_razao_social").alias("nome_razao_social"), "numero_contrato",
                         "parcela", "vencimento", "valor", "tipo_parcela", "route")
