"""Export of the mail profile's stage outputs: one file set for each stage and route, plus the quarantine."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.operators import rules as R
from acerto.plans import layouts, loader, mail
from acerto.plans.store import filesystem, run_root
from acerto.session import share
from acerto.sources.sinks import write_bundle, write_delimited
from acerto.sources.tables import Tables


def export_bundle(spark: SparkSession, folder: str, work_dir: str | None = None, archive: bool = False,
                  creditor_id: str = "") -> DataFrame:
    """Write intake, settlement, returns and contacts in the loaders' layouts, and the creditor quarantine; returns the manifest.

    Each export goes to a new folder named by time; a ``published`` marker
    names the current one, so a new export replaces the previous one in a
    single step without deleting it. The manifest is written once and read
    back, so listing it does not write the files again.
    """
    root = run_root(spark, work_dir, "exports")
    out = f"{root}/bundles/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    t = Tables(spark, folder)
    tc = mail.treat_creditor(t.mail_feed)
    lv = mail.valid_ledger(mail.treat_ledger(t.ledger_moves))
    intake = mail.intake(mail.kept(tc), lv, t.blocked_debtors, t.judicial_cases)
    laid_out = layouts.lay_out(intake, layouts.mail_intake(creditor_id), keep=("route",))
    manifest = write_bundle(laid_out, f"{out}/intake", by="route", archive=archive).withColumn("output", F.lit("intake"))
    records = share(loader.mail_records(t, creditor_id or loader.CREDITOR_IDS["mail"]))
    for stage, output in {"baixa": "settlement", "devolucao": "returns", "contato": "contacts"}.items():
        rows = records.filter(F.col("etapa") == stage).withColumn("route", F.col("arquivo"))
        if not rows.isEmpty():
            files = write_bundle(layouts.lay_out(rows, loader.layout_of("mail", stage), keep=("route",)), f"{out}/{output}", by="route", archive=archive)
            manifest = manifest.unionByName(files.withColumn("output", F.lit(output)))
    quarantine = tc.filter(~R.is_valid()).select("line_no", "chave", "cpfcnpj",
                                                 F.array_join("reasons", "; ").alias("motivo"))
    wrote = write_delimited(quarantine, f"{out}/quarantine")
    manifest.write.parquet(f"{out}/_manifest_intake")
    parts = spark.read.parquet(f"{out}/_manifest_intake")
    if wrote:
        q = spark.read.option("header", True).option("sep", ";").csv(f"{out}/quarantine")
        parts = parts.unionByName(q.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("quarantine").alias("route"), F.lit(f"{out}/quarantine").alias("file"), "rows",
            F.lit("quarantine").alias("output")))
    fs, p = filesystem(spark, f"{root}/published/{out.rsplit('/', 1)[1]}")
    fs.create(p, False).close()
    return parts.select("output", "route", "file", F.col("rows").cast("bigint"))


def export_bundle_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_bundle(spark, folder, archive=True)
