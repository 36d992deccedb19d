"""Header normalisation, conforming, fallback keys, layouts, role cleaning, generic filters and run hooks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from acerto.operators import filters, shaping
from acerto.plans import layouts
from acerto.sources import sinks


def test_normalize_headers_and_conform(spark):
    df = spark.createDataFrame([("1", "x")], ["  Tel. Residencial ", "DATA/BASE\n"])
    assert shaping.normalize_headers(df).columns == ["TEL. RESIDENCIAL", "DATA/BASE"]
    assert shaping.normalize_headers(spark.createDataFrame([("1",)], ["Situação*Título"]), fold=True).columns == [
        "SITUACAO TITULO"]
    raw = spark.createDataFrame([("a", "b")], ["CPF", "NOME"])
    out = shaping.conform(raw, rename={"CPFCNPJ_CLIENTE": ["CPF_CNPJ", "CPF"], "NOME_RAZAO_SOCIAL": "NOME"},
                          preserve=["NOME"], defaults={"EMAIL": ""}, required=["CPFCNPJ_CLIENTE"])
    assert sorted(out.columns) == ["CPFCNPJ_CLIENTE", "EMAIL", "NOME", "NOME_RAZAO_SOCIAL"]
    with pytest.raises(ValueError):
        shaping.conform(raw, required=["PARCELA"])


def test_fallback_key_is_chosen_for_the_whole_table(spark):
    with_key = spark.createDataFrame([("K1", "C", "1"), (None, "C", "2")], "CHAVE string, CONTRATO string, PARCELA string")
    got = [r.chave for r in shaping.fallback_key(with_key, "CHAVE", [["CONTRATO", "PARCELA"]]).collect()]
    assert got == ["K1", None]
    no_key = spark.createDataFrame([(None, "C", "1"), ("", "D", "2")], "CHAVE string, CONTRATO string, PARCELA string")
    got = sorted(r.chave for r in shaping.fallback_key(no_key, "CHAVE", [["CONTRATO", "PARCELA"], ["PARCELA"]]).collect())
    assert got == ["C-1||1", "D-2||2"]


def test_layout_and_export_text(spark):
    df = spark.createDataFrame([("A-1", "111", "Ana", "A", "1", dt.date(2024, 1, 5), Decimal("10.50"), "E", "ITBI",
                                 "judicial")],
                               "chave string, cpfcnpj string, nome_razao_social string, numero_contrato string, "
                               "parcela string, vencimento date, valor decimal(18,2), empreendimento string, "
                               "tipo_parcela string, route string")
    out = sinks.as_export_text(layouts.lay_out(df, layouts.mail_intake("00.000.000/0001-00"), keep=("route",)),
                               keep=("route",))
    assert out.columns[:4] == ["CPFCNPJ CLIENTE", "NOME / RAZAO SOCIAL", "NUMERO CONTRATO", "PARCELA"]
    r = out.first()
    assert r["VENCIMENTO"] == "05/01/2024" and r["VALOR"] == "10,50" and r["CNPJ CREDOR"] == "00.000.000/0001-00"
    assert r["route"] == "judicial"


def test_clean_table_roles(spark):
    df = spark.createDataFrame([(" a ", "1.234,5", "01/02/2024", "(11) 99999-9999", "000.1", 1),
                                (" a ", None, None, None, "000.1", 2), (None, None, None, None, None, 3)],
                               "t string, v string, d string, p string, k string, o long")
    out = shaping.clean_table(df, text=["t"], amounts=["v"], dates=["d"], phones=["p"], tax_ids=["k"],
                              dedupe_key="k", order="o").collect()
    assert len(out) == 2
    first = [r for r in out if r.o == 1][0]
    assert (first.t, first.v, first.d, first.p, first.k) == ("a", Decimal("1234.50"), dt.date(2024, 2, 1),
                                                             "11999999999", "0001")


def test_generic_filters(spark):
    df = spark.createDataFrame([(" em aberto ", "Evolução de obra"), ("BAIXADO", "ITBI"), (None, None)], "s string, t string")
    assert [r[0] for r in df.select(filters.status_in("s", ["EM ABERTO"])).collect()] == [True, False, False]
    assert [r[0] for r in df.select(filters.status_in("s", exclude=["BAIXADO"])).collect()] == [True, False, True]
    assert [r[0] for r in df.select(filters.type_in("t", ["EVOLU"], match_mode="startswith")).collect()] == [
        True, False, False]
    assert [r[0] for r in df.select(filters.contains_terms("t", ["EVOLUCAO"], fold_accents=True)).collect()] == [
        True, False, False]
    lb = spark.createDataFrame([("a\r\nb", "x"), ("c", "d")], "u string, w string")
    assert filters.line_breaks(lb).count() == 1
    assert [r.u for r in filters.line_breaks(lb, action="clean").collect()] == ["a b", "c"]
    assert [r._HAS_LINEBREAK for r in filters.line_breaks(lb, action="flag").collect()] == [True, False]
    flagged = spark.createDataFrame([("sim",), ("nao",)], "IS_JUDICIAL string")
    assert [r.route for r in filters.route_judicial(flagged).collect()] == ["judicial", "extrajudicial"]
