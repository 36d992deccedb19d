"""Forecast, contact counts, quarantines and portfolio movements, by the laws that tie them to the stages."""

from __future__ import annotations

import dataclasses
import datetime as dt

from acerto.plans import mail, notary


def test_forecast_equals_the_intake_of_each_day(spark, sf0001):
    t, creditor, ledger = mail._inputs(spark, sf0001)
    # an early date, as all debtors of the tables are old by the default one
    start = dt.date(2018, 3, 1)
    profile = dataclasses.replace(mail.PROFILE, as_of=start)
    days = {r.data: r for r in mail.forecast(creditor, ledger, t.blocked_debtors, profile, days=60).collect()}
    assert len(days) == 61 and days[start].novos_itens is None
    for day in (start, start + dt.timedelta(31), start + dt.timedelta(60)):
        then = dataclasses.replace(profile, as_of=day)
        rows = mail.intake(creditor, ledger, t.blocked_debtors, t.judicial_cases, then).collect()
        got = days[day]
        assert (got.itens, got.devedores) == (len(rows), len({r.cpfcnpj for r in rows}))
        assert got.valor == sum(r.valor or 0 for r in rows)
    assert days[start + dt.timedelta(60)].itens > days[start].itens


def test_forecast_of_empty_tables_is_zero(spark, sf0001):
    t, creditor, ledger = mail._inputs(spark, sf0001)
    rows = mail.forecast(creditor.limit(0), ledger, t.blocked_debtors, days=2).collect()
    assert [(r.itens, r.devedores, r.valor, r.novos_itens) for r in rows] == [(0, 0, 0, None), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_created_contacts_are_the_contact_list(spark, sf0001):
    counts = {r.tipo: r for r in mail.contact_counts_job(spark, sf0001).collect()}
    listed = {r.tipo: r["count"] for r in mail.contacts_job(spark, sf0001).groupBy("tipo").count().collect()}
    assert {kind: r.criados for kind, r in counts.items()} == listed
    total = {kind: r.criados + r.descartados + r.duplicados for kind, r in counts.items()}
    assert total["TELEFONE"] == 3 * total["EMAIL"] > 0 and all(r.vazios <= r.descartados for r in counts.values())


def test_notary_quarantine_lists_every_reason(spark):
    # lines made up for the test
    cells = ["1", "1,00", "01/02/2020", "Ana", "Rua", "X", "1", "", "", "", "C"]

    def line(**changed):
        return ";".join(changed.get(n, c) for n, c in zip(notary.FIELDS, cells, strict=True))

    lines = [";".join(notary.FIELDS), line(), "1;2", line(Protocolo=" ", DtAnuencia=""), line(DtAnuencia=" "), line(DtAnuencia="31/02/2020"),
             line(DtAnuencia="01/02/1820", Devedor="A\nB", Credor="C\r\nD"), line(Devedor="Ana\n"), "  "]
    table = spark.createDataFrame([(i, "f", i, text) for i, text in enumerate(lines, 1)], "line_id long, file_name string, line_no long, line string")
    got = {r.line_id: r.reasons for r in notary.quarantine(table).collect()}
    assert got == {3: ["FORMATO_DESCONHECIDO"], 4: ["PROTOCOLO_VAZIO"], 5: ["DATA_ANUENCIA_VAZIA"], 6: ["DATA_ANUENCIA_INVALIDA"],
                   7: ["DATA_ANUENCIA_ANTERIOR_1900", "QUEBRA_LINHA_DEVEDOR", "QUEBRA_LINHA_CREDOR"]}
