"""Runs of clients that have no profile of their own: their checks come from a configuration.

Each delivered line is checked in the configured order. Lines that pass are
compared with the ledger: they are new, or the ledger holds them already.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.keys import join_parts
from acerto.functions.text import strip
from acerto.operators.checks import compile_checks, first_failure
from acerto.operators.joins import with_membership
from acerto.plans import mail, runs
from acerto.plans.store import StageStore, run_root
from acerto.sources.tables import Tables, table_path

#: Checks of a client that lists open items with contract, instalment and tax id.
CHECKS = (
    {"name": "required", "columns": ["cpfcnpj_cliente", "numero_contrato", "parcela"]},
    {"name": "status", "check": "values", "column": "status_titulo", "include": ["ABERTO", "EM ABERTO"]},
    {"name": "due_date", "check": "date_range", "column": "vencimento", "min_date": "1900-01-01", "max_date": "TODAY"},
    {"name": "blocklist", "check": "listed", "column": "cpfcnpj_cliente", "table": "blocked_debtors"},
)


@dataclass(frozen=True)
class ClientConfig:
    """A client: its checks in order, its creditor in the ledger and the columns that make up an item key."""

    checks: Sequence[Mapping] = CHECKS
    creditor: str = mail.PROFILE.creditor
    as_of: dt.date = dt.date(2026, 11, 30)
    key: tuple[str, ...] = ("numero_contrato", "parcela")
    snapshot: str = "mail_feed"
    lists: tuple[str, ...] = ("blocked_debtors",)
    further: Mapping[str, Callable[..., Column]] = field(default_factory=dict)


def check_lines(lines: DataFrame, ledger: DataFrame, lists: Mapping[str, DataFrame], config: ClientConfig) -> DataFrame:
    """``lines`` with ``chave``, ``falha`` (the first failed check) and ``destino``.

    ``destino`` is ``rejeitado`` after a failure, ``existente`` when the
    ledger extract of the creditor holds the key, else ``novo``.
    """
    checks = compile_checks(lines, config.checks, config.as_of, lists, config.further)
    checked = first_failure(lines.withColumn("chave", join_parts(*config.key, blank_is_missing=True)), checks, "falha")
    held = with_membership(checked, mail.ledger_extract(ledger, config.creditor), "chave", strip("parcela"), "_held")
    target = F.when(F.col("falha").isNotNull(), "rejeitado").when(F.col("_held"), "existente").otherwise("novo")
    return held.withColumn("destino", target).drop("_held")


def client_run(spark: SparkSession, folder: str, config: ClientConfig | None = None, work_dir: str | None = None,
               run_name: str | None = None) -> DataFrame:
    """Check every line of the client's snapshot; returns (line_no, chave, falha, destino).

    The run also writes the rejected lines in full, each with the check it
    failed, and the number of lines for each check. A run with checks of the
    caller's own starts afresh unless ``run_name`` names the one to continue.
    """
    config, t = config or ClientConfig(), Tables(spark, folder)
    lines, lists = getattr(t, config.snapshot), {name: getattr(t, name) for name in config.lists}
    plan = check_lines(lines, t.ledger_moves, lists, config)
    inputs = [table_path(folder, n) for n in (config.snapshot, "ledger_moves", *config.lists)]
    params = runs.run_params(replace(config, further={})) | runs.given(spark, dict(config.further), None, run_name)
    store = StageStore(spark, run_root(spark, work_dir, "clients"), inputs, params)
    checked = store.stage("checked", lambda: plan)
    store.stage("rejected", lambda: checked.filter(F.col("falha").isNotNull()))
    store.stage("failures", lambda: checked.filter(F.col("falha").isNotNull()).groupBy("falha").agg(F.count(F.lit(1)).alias("linhas")))
    store.publish()
    return checked.select("line_no", "chave", "falha", "destino")


def client_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_run(spark, folder)
