"""Delivered archives, loader files and configured checks, on hand-made rows and against the source jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from acerto.operators import checks
from acerto.plans import client, delivery, erp, loader, mail, notary
from acerto.sources import files
from acerto.sources.tables import Tables, table_path

# Made-up receivables: the same columns under differing headers.
FIRST = ["CPF/CNPJ", "Nome Razão Social", "Número\nContrato", "\tParcela*", "Vencimento", "VALOR", "Status", "Tipo"]
SECOND = ["STATUS TÍTULO", "tipo_parcela", "valor", "vencimento", "PARCELA", "numero_contrato", "nome / razao_social", "CPFCNPJ"]


def deliver(folder, number, header, rows, member="carteira.csv"):
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(f"{folder}/carteira_{number:03d}.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("capa.pdf", "capa")
        with z.open(member, "w") as raw:
            text = io.TextIOWrapper(raw, "utf-8", newline="")
            writer = csv.writer(text, delimiter=";")
            writer.writerow(header)
            writer.writerows(rows)
            text.flush()


@pytest.fixture()
def folder(spark, sf0001, work_dir):
    """The lists and an empty ledger beside which deliveries are read."""
    t = Tables(spark, sf0001)
    t.ledger_moves.limit(0).write.parquet(table_path(f"{work_dir}/tables", "ledger_moves"))
    for name in ("blocked_debtors", "judicial_cases"):
        getattr(t, name).limit(0).write.parquet(table_path(f"{work_dir}/tables", name))
    return f"{work_dir}/tables"


def line(contract, part, name="Ana; \"Lia\"\nSouza", due="01/02/2020"):
    return ["00012345678", name, contract, part, due, "1.234,50", "em aberto", "ITBI"]


def test_delivered_archives_become_the_intake(spark, folder, work_dir):
    deliver(f"{work_dir}/in", 1, FIRST, [line("0001", "001"), line("0002", "002", name=" nan ")])
    # the second header lists the columns backwards, with status before type
    rows = [r[1::-1] + r[2:] for r in (line("0001", "001", name="later")[::-1], line("0003", "1")[::-1])]
    deliver(f"{work_dir}/in", 2, SECOND, rows, "x.txt")
    out = {r.chave: r for r in delivery.delivery_intake(spark, f"{work_dir}/in", folder, f"{work_dir}/work", strict=False).collect()}
    assert set(out) == {"0001-001", "0002-002", "0003-1"}
    assert out["0001-001"].nome_razao_social == "Ana; \"Lia\"\nSouza" and out["0002-002"].nome_razao_social is None
    assert out["0003-1"].cpfcnpj == "00012345678" and str(out["0003-1"].valor) == "1234.50"
    with pytest.raises(RuntimeError, match="1 rows repeat an item key"):
        delivery.delivery_intake(spark, f"{work_dir}/in", folder, f"{work_dir}/strict", strict=True)


def test_missing_column_names_its_file_and_strict_runs_refuse_an_empty_snapshot(spark, folder, work_dir):
    deliver(f"{work_dir}/in", 1, FIRST, [line("1", "1")])
    deliver(f"{work_dir}/in", 7, FIRST[:-2], [line("2", "2")[:-2]])
    with pytest.raises(Exception, match=r"carteira_007.zip: missing required columns \['status_titulo'\]"):
        delivery.delivery_intake(spark, f"{work_dir}/in", folder, f"{work_dir}/work")
    deliver(f"{work_dir}/none", 1, FIRST, [])
    assert delivery.delivery_intake(spark, f"{work_dir}/none", folder, f"{work_dir}/work").count() == 0
    with pytest.raises(RuntimeError, match="no valid row"):
        delivery.delivery_intake(spark, f"{work_dir}/none", folder, f"{work_dir}/work", strict=True)


def test_lines_are_numbered_across_archives(spark, work_dir):
    for k, n in enumerate((3, 0, 2)):
        deliver(f"{work_dir}/in", k, ["A"], [[f"{k}.{i}"] for i in range(n)])
    rows = files.number_lines(files.read_deliveries(spark, f"{work_dir}/in/*.zip", {"a": (), "b": ()}))
    assert sorted((r.line_no, r.a, r.b) for r in rows.collect()) == [(1, "0.0", None), (2, "0.1", None), (3, "0.2", None), (4, "2.0", None), (5, "2.1", None)]


def test_loader_files_hold_the_rows_of_the_source_jobs_and_replace_the_last_run(spark, sf0001, work_dir):
    rows = loader.loader_files(spark, sf0001, work_dir)
    got = Counter((r.perfil, r.etapa, r.arquivo) for r in rows.collect())
    jobs = {("mail", "baixa"): mail.settlement_job, ("mail", "devolucao"): mail.returns_job, ("erp", "devolucao"): erp.returns_job,
            ("erp", "baixa"): erp.settlement_job, ("notary", "baixa"): notary.settlement_job, ("mail", "contato"): mail.contacts_job, ("erp", "contato"): erp.contacts_job}
    expected = Counter()
    for (profile, stage), job in jobs.items():
        for r in job(spark, sf0001).collect():
            receipt = "com_recebimento" if getattr(r, "com_recebimento", False) else "sem_recebimento"
            file = receipt if (profile, stage) == ("erp", "baixa") else getattr(r, "route", "unico")
            expected[profile, stage, file] += 1
    assert got == expected and len(got) > 4

    current = f"{work_dir}/acerto/loader/current"
    names = {"_".join(k) + ".csv": n for k, n in got.items()}
    for name, n in names.items():
        with open(f"{current}/{name}", newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f, delimiter=";"))
        assert len(lines) == n + 1 and all(len(x) == len(lines[0]) for x in lines)
        key = [h.replace("/", "") for h in lines[0]].index("CPFCNPJ CLIENTE")
        assert [x[key] for x in lines[1:]] == sorted(x[key] for x in lines[1:])
    loader.write_files(rows.where("perfil = 'notary' or etapa = 'contato'"), f"{work_dir}/acerto/loader")
    assert {f for f in os.listdir(current) if f.endswith(".csv")} == {n for n in names if n.startswith("notary") or "contato" in n}


def fails(spark, rows, schema, config, lists=None, **more):
    df = spark.createDataFrame(rows, schema)
    compiled = checks.compile_checks(df, config, dt.date(2026, 11, 30), lists, **more)
    return [r.falha for r in checks.first_failure(df, compiled, "falha").orderBy("n").collect()]


def test_the_first_failing_check_names_the_row(spark):
    config = [{"name": "required", "columns": ["a"]}, {"name": "late", "check": "date_range", "column": "d", "min_date": "2020-01-01", "max_date": "TODAY"},
              {"name": "old", "check": "aging", "column": "d", "max_days": 400, "unreadable": "pass"}, {"name": "kind", "check": "values", "column": "a", "exclude": ["X"]},
              {"name": "code", "check": "pattern", "column": "a", "regex": "[A-Z]+"}, {"name": "own", "check": "even", "column": "n"}]
    rows = [(1, "A", "30/11/2026"), (3, " ", "01/12/2026"), (5, "A", "01/12/2026"), (7, "A", "2019-12-31"), (9, " x", "2026-01-01"), (11, "a1", "junk"), (13, "A", "01/01/2020"), (14, "A", None)]
    even = {"even": lambda context, column: F.col(column) % 2 == 0}
    assert fails(spark, rows, "n int, a string, d string", config, further=even) == [None, "required", "late", "late", "kind", "code", "old", "own"]
    assert fails(spark, rows[:1], "n int, a string, d string", config[3:4] + [{"name": "gone", "check": "required", "columns": ["absent"]}]) == ["gone"]


def test_lists_by_alias_and_mode(spark):
    ids = {"some": spark.createDataFrame([("x", "1.1-1"), ("y", ""), ("z", None)], "motivo string, Cpf string")}
    rows, schema = [(1, "111"), (2, "2"), (3, None), (4, "")], "n int, t string"
    check = {"name": "l", "check": "listed", "column": "t", "table": "some"}
    assert fails(spark, rows, schema, [check], ids) == ["l", None, None, None]
    assert fails(spark, rows, schema, [check | {"mode": "include"}], ids) == [None, "l", "l", "l"]
    assert fails(spark, rows, schema, [check | {"list_column_name": "motivo"}], ids) == [None] * 4
    assert checks.list_column(["a", "documento", "cnpj"]) == "cnpj" and checks.list_column(["a", "b"]) == "a" and checks.list_column(["a", "B"], "b") == "B"


@pytest.mark.parametrize("entry", [{"name": "nothing"}, {"name": "required", "columns": [], "colour": 1}, {"name": "required"},
                                   {"name": "d", "check": "date_range", "column": "n", "unreadable": "maybe"}, {"name": "listed", "column": "n", "table": "none"}])
def test_unknown_checks_and_options_fail_before_any_job(spark, entry):
    with pytest.raises(ValueError):
        checks.compile_checks(spark.range(1).toDF("n"), [entry], dt.date(2026, 11, 30))


def test_client_run_writes_rejected_lines_and_counts(spark, sf0001, work_dir):
    config = client.ClientConfig(checks=client.CHECKS[::-1])
    out = client.client_run(spark, sf0001, config, work_dir)
    rejected = Counter(r.falha for r in out.collect() if r.falha)
    found = spark.read.parquet(f"{work_dir}/acerto/clients/runs/*/failures").collect()
    assert rejected and rejected == {r.falha: r.linhas for r in found}
    assert spark.read.parquet(f"{work_dir}/acerto/clients/runs/*/rejected").count() == sum(rejected.values())
