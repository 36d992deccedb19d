"""Reconciliation stages on small made-up portfolios (names, ids and phones are invented for the test)."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from acerto.plans import audits, erp, mail, notary

FEED = ("line_no long, cpfcnpj_cliente string, nome_razao_social string, numero_contrato string, parcela string, "
        "vencimento string, valor string, status_titulo string, tipo_parcela string, empreendimento string, "
        "tel_residencial string, tel_comercial string, tel_celular string, email string, data_baixa string, "
        "valor_recebido string, tipo_fluxo string, data_base string")
LEDGER = ("movimentacoes_id long, campanha_id long, credor string, cnpj_credor string, cpfcnpj_cliente string, "
          "nome_razao_social string, numero_contrato string, empreendimento string, data_cadastro string, "
          "parcela string, vencimento string, valor string, status_titulo string, tipo_parcela string, "
          "status_mov int, origem string, numero_documento string, data_baixa string")
CRED = mail.PROFILE.creditor


def feed_row(line, tax, contract, inst, status="EM ABERTO", due="01/01/2020", tipo="PROSOLUTO", phones=(None, None, None),
             email=None, fluxo=None, paid=None, name="Cliente Teste", base="15/02/2024"):
    return (line, tax, name, contract, inst, due, "100,00", status, tipo, "EMP", *phones, email, paid,
            "100,00" if paid else None, fluxo, base)


def ledger_row(mid, key, status="Aberto", tax="111", credor=CRED, campaign=101, due="01/01/2020", valor="100,00",
               contract="C", mov=0, origin="C", doc=None):
    return (mid, campaign, credor, "00", tax, "Cliente", contract, "EMP", "01/01/2019", key, due, valor, status,
            "PROSOLUTO", mov, origin, doc, None)


def tables(spark, feed_rows, ledger_rows, blocked=(), judicial=()):
    raw = spark.createDataFrame(feed_rows, FEED)
    led = spark.createDataFrame(ledger_rows, LEDGER)
    blk = spark.createDataFrame([(b, dt.datetime(2024, 1, 1)) for b in blocked] or [], "documento string, incluido_em timestamp")
    jud = spark.createDataFrame([(j, "JUDICIAL", "1", "processos", "IMOBILIARIO") for j in judicial] or [],
                                "cpf_cnpj string, origem string, numero_processo string, fonte string, grupo string")
    return raw, led, blk, jud


def test_intake_routes_judicial_debtors(spark):
    raw, led, blk, jud = tables(spark, [feed_row(1, "111", "A", "1"), feed_row(2, "222", "B", "1")],
                                [ledger_row(10, "B-1", tax="222")], judicial=["111"])
    c = mail.kept(mail.treat_creditor(raw))
    lv = mail.valid_ledger(mail.treat_ledger(led))
    profile = dataclasses.replace(mail.PROFILE, intake_judicial_lengths=())
    got = [(r.chave, r.route) for r in mail.intake(c, lv, blk, jud, profile).collect()]
    assert got == [("A-1", "judicial")]


def test_repeated_intake_key_fails_the_job(spark):
    raw, led, blk, jud = tables(spark, [feed_row(1, "111", "A", "1")], [])
    c = mail.kept(mail.treat_creditor(raw))
    doubled = c.unionByName(c)
    with pytest.raises(Exception):
        mail.intake(doubled, mail.valid_ledger(mail.treat_ledger(led)), blk, jud, check=True).collect()


def test_treat_keeps_first_and_quarantines(spark):
    rows = [feed_row(1, "111", "A", "1"), feed_row(2, "111", "A", "1"), feed_row(3, " ", "A", "2"),
            feed_row(4, "111", None, "3", due="31/02/2023"), feed_row(5, "nan", "A", " ")]
    raw, *_ = tables(spark, rows, [])
    got = {r.line_no: (r.outcome, r.reasons) for r in mail.treat_creditor(raw).collect()}
    assert got[1] == ("kept", []) and got[2] == ("duplicate", [])
    assert got[3] == ("invalid", ["CPFCNPJ_AUSENTE"])
    assert got[4] == ("invalid", ["CHAVE_VAZIA", "VENCIMENTO_AUSENTE"])
    assert got[5] == ("invalid", ["CHAVE_VAZIA", "CPFCNPJ_AUSENTE"])
    counts = {r.reason: r.rows for r in mail.reason_counts(mail.treat_creditor(raw)).collect()}
    assert counts == {"CPFCNPJ_AUSENTE": 2, "CHAVE_VAZIA": 2, "VENCIMENTO_AUSENTE": 1}
    dups = {r.line_no: (r.dup_count, r.kept) for r in mail.duplicate_report(mail.treat_creditor(raw)).collect()}
    assert dups == {1: (2, True), 2: (2, False)}


def test_ledger_key_format_and_repeats(spark):
    led = spark.createDataFrame([ledger_row(1, "A-1"), ledger_row(2, "SEMFORMATO"), ledger_row(3, ""),
                                 ledger_row(4, "B-2"), ledger_row(5, "B-2"), ledger_row(6, "C-3", mov=2)], LEDGER)
    got = {r.movimentacoes_id: r.reasons for r in mail.treat_ledger(led).collect()}
    assert got[1] == [] and got[2] == ["CHAVE_FORMATO_INVALIDO"]
    assert got[3] == ["CHAVE_VAZIA", "VAZIO_PARCELA"]
    assert got[4] == got[5] == ["CHAVE_DUPLICADA"] and 6 not in got


def test_settlement_semi_join_and_portfolio(spark):
    rows = [feed_row(1, "111", "C1", "001", status="BAIXADO", fluxo="JUDICIAL", paid="10/01/2024"),
            feed_row(2, "222", "C2", "002", status="BAIXADO", paid="2024-01-11"),
            feed_row(3, "333", "C3", "003")]
    raw, led, blk, jud = tables(spark, rows, [ledger_row(1, "C1-001", "EM ABERTO"), ledger_row(2, "C2-002", "EM ABERTO")])
    c = mail.kept(mail.treat_creditor(raw))
    got = {r.chave: (r.route, r.data_pagamento) for r in
           mail.settlement(c, mail.valid_ledger(mail.treat_ledger(led)), blk).collect()}
    assert got == {"C1-001": ("judicial", dt.date(2024, 1, 10)), "C2-002": ("extrajudicial", dt.date(2024, 1, 11))}


def test_returns_funnel_and_date(spark):
    rows = [feed_row(1, "111", "1", "1"), feed_row(2, "111", "1", "2")]
    ledger = [ledger_row(i, f"1-{i}", "EM ABERTO") for i in range(1, 5)]
    raw, led, blk, jud = tables(spark, rows, ledger)
    c = mail.kept(mail.treat_creditor(raw))
    lv = mail.valid_ledger(mail.treat_ledger(led))
    settled = spark.createDataFrame([("1-4",)], "chave string")
    out = mail.returns(lv, c, blk, jud, settled, raw).collect()
    assert [r.chave for r in out] == ["1-3"]
    assert out[0].status == "98" and out[0].data_devolucao == dt.date(2024, 2, 15)
    f = mail.returns_funnel(lv, mail.eligible(c, blk), settled).first()
    assert (f.open_ledger, f.minus_eligible, f.minus_settled) == (4, 2, 1)


def test_contacts_from_all_debtor_lines(spark):
    rows = [feed_row(1, "111", "A", "1", phones=("(11) 99999-9999", "1133334444", None), email=" Ana@X.example "),
            feed_row(2, "111", "A", "2", phones=("11999999999", None, "123"), email="ana@x.example"),
            feed_row(3, "222", "B", "1", phones=(None, None, "+55 21 98888-7777"))]
    raw, led, blk, jud = tables(spark, rows, [])
    intake = spark.createDataFrame([("111",), ("222",)], "cpfcnpj string")
    got = sorted((r.cpfcnpj, r.tipo, r.contato, r.principal) for r in mail.contacts(raw, intake).collect())
    assert got == [("111", "EMAIL", "Ana@X.example", False), ("111", "TELEFONE", "1133334444", False),
                   ("111", "TELEFONE", "11999999999", True), ("222", "TELEFONE", "21988887777", True)]


def test_erp_pages_flatten_shapes(spark):
    pages = spark.createDataFrame([
        (1, dt.datetime(2026, 11, 1), '[{"NUM_VENDA": 27, "ID_PARCELA": 971, "CPF": "1"}, 5, {"NUM_VENDA": "7"}]'),
        (2, dt.datetime(2026, 11, 1), '{"NUM_VENDA": 3, "ID_PARCELA": 10}'),
        (3, dt.datetime(2026, 11, 1), '{"erro": "timeout", "status": 504}'),
        (4, dt.datetime(2026, 11, 1), "[]"), (5, dt.datetime(2026, 11, 1), "not json")],
        "page_id long, fetched_at timestamp, body string")
    got = sorted((r.page_id, r.pos, r.num_venda, r.id_parcela) for r in erp.flatten_pages(pages).collect())
    assert got == [(1, 0, "27", "971"), (1, 2, "7", None), (2, 0, "3", "10")]
    assert erp.pages_without_records(pages, erp.flatten_pages(pages)).first()[0] == 3


def test_notary_fixed_width_and_primary_debtor(spark):
    names = notary.FIELDS
    header = "\ufeff" + "".join(n.ljust(20) for n in names).rstrip()
    pos = [i * 20 for i in range(len(names))]

    def line(values):
        out = ""
        for p, v in zip(pos, values):
            out = out.ljust(p) + v
        return out
    lines = [header,
             line(["100", "1,00", "01/01/2020", "Ana", "Rua", "X", "12345678", "00000000191", "True", "R$ 1,00", "CRED"]),
             line(["100", "1,00", "01/01/2020", "Bia", "Rua", "X", "1", "12345678000199", "false", "R$ 2,00", "CRED"]),
             "   ",
             line(["101", "2,00", "", "Cid", "Rua", "X", "1", "", "", "", "CRED verdadeiro 111.444.777-35 R$ 3,50"])]
    df = spark.createDataFrame([(i + 1, "f.txt", i + 1, l) for i, l in enumerate(lines)],
                               "line_id long, file_name string, line_no long, line string")
    parsed = {r.line_id: r for r in notary.parse_lines(df).collect()}
    assert set(parsed) == {2, 3, 5}
    assert parsed[5].intimado is True and parsed[5].cpfcnpj == "111.444.777-35"
    assert str(parsed[5].custas) == "3.50" and parsed[5].credor == "CRED"
    treated = notary.treat_creditor(notary.parse_lines(df))
    assert {r.line_id: r.reasons for r in treated.collect()}[5] == ["DATA_ANUENCIA_VAZIA"]
    empty_ledger = spark.createDataFrame([], LEDGER)
    camp = spark.createDataFrame([(78, "000078 - PROTESTO ACORDO", "X", False)], "campanha_id long, nome string, credor string, judicial boolean")
    treated_ledger = notary.treat_ledger(empty_ledger)
    pend = notary.pending(treated, treated_ledger, empty_ledger, camp)
    prim = notary.intake(pend).collect()
    assert [(r.chave, r.line_id) for r in prim] == [("100", 3)]
    co = notary.co_debtors(pend).collect()
    assert [(r.line_id, r.cpfcnpj_principal, r.tipo) for r in co] == [(2, "12.345.678/0001-99", "CPF_ADICIONAL")]


def test_json_pages_keep_numbers_as_written_and_take_objects_only(spark):
    body = '[{"NUM_VENDA": 12, "VALOR_ORIGINAL": 12345678.90, "CPF": "n \\"1\\": 2"}, "{\\"NUM_VENDA\\": 1}", 5, null, {"NUM_VENDA": "7", "VALOR_ORIGINAL": 1.50}]'
    pages = [(1, body), (2, '{"NUM_VENDA": 3, "VALOR_ORIGINAL": -1.5}'), (3, '{"x": 1}'), (4, "[]"), (5, "[{bad"), (6, None), (7, "")]
    flat = erp.flatten_pages(spark.createDataFrame(pages, "page_id long, body string"))
    got = sorted(tuple(r) for r in flat.select("page_id", "pos", "num_venda", "valor_original", F.coalesce("cpf", F.lit("-"))).collect())
    assert got == [(1, 0, "12", "12345678.90", 'n "1": 2'), (1, 4, "7", "1.50", "-"), (2, 0, "3", "-1.5", "-")]


def test_divergences_are_marked_and_graded_alike_from_both_sides(spark):
    creditor = [("a", "1", 60000, "ABERTO"), ("c", "1", 100, "ABERTO"), ("d", "1", 100, "BAIXADO"), ("e", "1", 100, "ABERTO"), ("f", "1", None, "ABERTO"), ("g", "1", 100, "ABERTO")]
    ledger = [("b", "1", "60000,00", "Aberto"), ("c", "1", "2.000,00", "Aberto"), ("d", "1", "100,00", "Aberto"), ("e", "2", "100,00", "Aberto"), ("f", "1", "100,00", "Aberto"), ("g", "1", "100,00", "Aberto")]
    report = audits.divergence_report(spark.createDataFrame(creditor, "chave string, cpfcnpj string, valor int, status_titulo string"),
                                      spark.createDataFrame(ledger, "chave string, cpfcnpj_cliente string, valor string, status_titulo string"))
    assert {r.chave: (r.divergencias, r.severidade) for r in report.collect()} == {
        "a": (["so_credor"], "ALTA"), "b": (["so_ledger"], "ALTA"), "c": (["valor_difere"], "MEDIA"), "d": (["situacao_difere"], "BAIXA"),
        "e": (["documento_difere"], "BAIXA"), "f": (["sem_valor"], "BAIXA"), "g": ([], None)}
