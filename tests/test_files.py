"""Round trips through delivered files: ZIP members, XLSX sheets and route bundles."""

from __future__ import annotations

import io
import os
import tracemalloc
import zipfile
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from acerto.sources import files, sinks


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_zip_member_choice_and_round_trip(spark, work_dir):
    _zip(f"{work_dir}/a.zip", {"leia-me.txt": "nota", "base.csv": "\ufeffCHAVE;VALOR\r\nA-1;1,00\r\nB-2;\"3;5\"\r\n"})
    _zip(f"{work_dir}/b.zip", {"base_20240101.txt": "CHAVE;VALOR\nC-3;2,00\n", "outro.csv": "X\n1\n"})
    got = files.read_zipped_csv(spark, f"{work_dir}/a.zip")
    assert sorted((r.CHAVE, r.VALOR) for r in got.collect()) == [("A-1", "1,00"), ("B-2", "3;5")]
    pref = files.read_zipped_csv(spark, f"{work_dir}/b.zip", prefer="base")
    assert [(r.CHAVE, r.VALOR) for r in pref.collect()] == [("C-3", "2,00")]
    assert files.pick_member(["x.txt", "y.csv"]) == "y.csv"
    assert files.pick_member(["x.txt"]) == "x.txt" and files.pick_member(["x.xml"]) is None


def test_zip_members_are_tagged(spark, work_dir):
    _zip(f"{work_dir}/c.zip", {"carteira_extrajudicial.csv": "K\n1\n2\n", "carteira_judicial.csv": "K\n3\n"})
    got = sorted((r.K, r.origem) for r in files.read_zip_members(spark, f"{work_dir}/c.zip").collect())
    assert got == [("1", "extrajudicial"), ("2", "extrajudicial"), ("3", "judicial")]


def _xlsx(path, rows):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared = sorted({v for r in rows for v in r})
    idx = {v: i for i, v in enumerate(shared)}
    cells = "".join(f'<row r="{i + 1}">' + "".join(f'<c r="{chr(65 + j)}{i + 1}" t="s"><v>{idx[v]}</v></c>'
                                                    for j, v in enumerate(r)) + "</row>" for i, r in enumerate(rows))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                    f'2006/relationships"><Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/s1.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(f"<si><t>{v}</t></si>" for v in shared)
                    + "</sst>")
        zf.writestr("xl/worksheets/s1.xml", f'<worksheet xmlns="{ns}"><sheetData>{cells}</sheetData></worksheet>')


def test_workbook_round_trip(spark, work_dir):
    _xlsx(f"{work_dir}/custas.xlsx", [["\tProtocolo ", "Custas Pago"], ["100", "1,50"], ["101", "2,00"]])
    got = sorted((r.Protocolo, r["Custas Pago"]) for r in files.read_workbook(spark, f"{work_dir}/custas.xlsx").collect())
    assert got == [("100", "1,50"), ("101", "2,00")]


def test_bundle_round_trip(spark, work_dir):
    df = spark.createDataFrame([("A-1", Decimal("1.50"), "judicial"), ("B-2", Decimal("-2.00"), "extrajudicial"),
                                ("C-3", None, "extrajudicial")], "chave string, valor decimal(18,2), route string")
    manifest = sinks.write_bundle(df, f"{work_dir}/plain", archive=False).collect()
    assert sorted((r.route, r.rows) for r in manifest) == [("extrajudicial", 2), ("judicial", 1)]
    back = spark.read.option("header", True).option("sep", ";").csv(f"{work_dir}/plain")
    assert sorted((r.chave, r.valor or "", r.route) for r in back.collect()) == [
        ("A-1", "1,50", "judicial"), ("B-2", "-2,00", "extrajudicial"), ("C-3", "", "extrajudicial")]
    zipped = sinks.write_bundle(df.repartition(2), f"{work_dir}/zipped", archive=True).collect()
    assert sum(r.rows for r in zipped) == 3
    texts = []
    for r in zipped:
        with zipfile.ZipFile(r.file) as zf:
            texts += zf.read(zf.namelist()[0]).decode("utf-8-sig").splitlines()[1:]
    assert sorted(texts) == ["A-1;1,50", "B-2;-2,00", "C-3;"]
    assert not sinks.write_delimited(df.limit(0), f"{work_dir}/empty")
    assert not os.path.exists(f"{work_dir}/empty")


def test_landed_messages_round_trip(spark, work_dir):
    from email.message import EmailMessage

    from acerto.plans.inbox import select_feed_messages
    from acerto.sources.messages import read_messages

    # Messages, senders and attachments below are made up for the test.
    def write(name, sender, subject, date, attachments):
        m = EmailMessage()
        m["From"] = sender
        m["Subject"] = subject
        m["Date"] = date
        m.set_content("segue anexo")
        for fname, data in attachments:
            m.add_attachment(data, maintype="application", subtype="octet-stream", filename=fname)
        with open(f"{work_dir}/{name}.eml", "wb") as fh:
            fh.write(bytes(m))

    write("a", "Carteira <CARTEIRA@vivenda-urbana.example>", "Base de titulos", "Mon, 30 Nov 2026 14:00:00 +0000",
          [("carteira.zip", b"x" * 2048)])
    write("b", "protesto@oficio2-lagoaclara.example", "Protestos do dia 29/11/2026", "Sun, 29 Nov 2026 08:00:00 -0300",
          [("protestos.zip", b"y" * 10), ("custas_pagas.xlsx", b"z" * 30)])
    write("c", "outro@example.org", "Sem anexo", "Sat, 28 Nov 2026 10:00:00 +0000", [])
    rows = read_messages(spark, f"{work_dir}/*.eml")
    got = sorted((r.remetente, r.anexo or "", r.anexo_bytes or 0) for r in rows.collect())
    assert got == [("CARTEIRA@vivenda-urbana.example", "carteira.zip", 2048),
                   ("outro@example.org", "", 0),
                   ("protesto@oficio2-lagoaclara.example", "custas_pagas.xlsx", 30),
                   ("protesto@oficio2-lagoaclara.example", "protestos.zip", 10)]
    indexed = rows.withColumn("message_id", F.monotonically_increasing_id())
    picked = {(r.feed, r.classe): r.anexo for r in select_feed_messages(indexed).collect()}
    assert picked == {("mail", "carteira"): "carteira.zip", ("notary", "carteira"): "protestos.zip",
                      ("notary", "custas"): "custas_pagas.xlsx"}


def test_delimited_text_and_the_latest_snapshot(spark, work_dir):
    for name, body in (("old.csv", "\ufeffCHAVE;VALOR\n001;\"1;5\"\n"), ("new.csv", "CHAVE;VALOR\n002;\"a \"\"b\"\" c\"\n003;\n")):
        with open(f"{work_dir}/{name}", "w", encoding="utf-8") as f:
            f.write(body)
    os.utime(f"{work_dir}/old.csv", (1_000_000_000, 1_000_000_000))
    assert files.latest_snapshot(spark, f"{work_dir}/*.csv").endswith("/new.csv")
    rows = lambda name: sorted(map(tuple, files.read_delimited(spark, f"{work_dir}/{name}").collect()))
    assert rows("old.csv") == [("001", "1;5")] and rows("new.csv") == [("002", 'a "b" c'), ("003", None)]
    _zip(f"{work_dir}/older.zip", {"a.csv": "K\n1\n"})
    os.utime(f"{work_dir}/older.zip", (900_000_000, 900_000_000))
    assert files.latest_snapshot(spark, f"{work_dir}/*.*").endswith("/older.zip")


def _peak_mb(work) -> float:
    """MB of Python memory that ``work`` takes at most."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_reading_an_archive_copies_none_of_it():
    blob = io.BytesIO()
    with zipfile.ZipFile(blob, "w") as zf:
        zf.writestr("foto.jpg", bytes(40_000_000))
        zf.writestr("base.csv", "CHAVE\r\nA-1\r\n")
    batch = pa.RecordBatch.from_pydict({"path": ["a.zip"], "content": [blob.getvalue()]})
    for every in (False, True):
        read = files._zip_rows(None, None, ";", every, None)
        assert _peak_mb(lambda: [b.num_rows for b in read(iter([batch]))]) < 10


def test_an_archive_is_read_piece_by_piece(spark, work_dir):
    with zipfile.ZipFile(f"{work_dir}/a.zip", "w") as zf:
        zf.writestr("base.csv", "CHAVE;VALOR\r\nA-1;1,00\r\nB-2\r\n")
        zf.writestr("outra.csv", "VALOR; CHAVE\r\n2,00;C-3\r\n")
    found = files._found_archives(spark, f"{work_dir}/a.zip")
    assert [r.content for r in found.collect()] == [None]  # tasks open the path, whatever its size
    rows = files.read_zip_members(spark, f"{work_dir}/a.zip").select("member", "row_no", "CHAVE", "VALOR")
    assert sorted(map(tuple, rows.collect())) == [("base.csv", 1, "A-1", "1,00"), ("base.csv", 2, "B-2", None), ("outra.csv", 1, "C-3", "2,00")]
    assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()


def test_zipping_a_route_holds_one_batch_at_a_time(work_dir, monkeypatch):
    monkeypatch.setattr(TaskContext, "get", staticmethod(lambda: SimpleNamespace(partitionId=lambda: 0)))
    frames = (pd.DataFrame({"route": "judicial", "nota": [f"{k}-{n}-" + "x" * 1000 for n in range(1000)]}) for k in range(40))
    write = sinks._zip_writer(work_dir, "route", ["NOTA"], ";")
    assert _peak_mb(lambda: list(write(frames))) < 10
    with zipfile.ZipFile(f"{work_dir}/route=judicial/part-00000.zip") as zf:
        assert zf.read("judicial.csv").count(b"\r\n") == 40_001
