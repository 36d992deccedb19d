"""Queries without reference SQL, checked against brute-force versions over the whole tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pytest
import xxhash

from acerto.plans import audits, cleaning
from acerto.sources.tables import table_path

FOLDERS = ("sf0.01", "odd")


def _folder(data_root, name):
    path = data_root / name
    if not path.exists():
        pytest.skip(f"no {name} tables")
    return str(path)


@pytest.mark.parametrize("name", FOLDERS)
def test_key_format_sample_is_smallest_unsigned_xxhash(spark, data_root, name):
    folder = _folder(data_root, name)
    ledger = pd.read_parquet(table_path(folder, "ledger_moves"), columns=["parcela"])
    keys = {p.strip() for p in ledger.parcela.dropna()}
    keys = {k for k in keys if k.lower() not in ("", "nan", "none", "null", "nat")}
    want = sorted(keys, key=lambda k: (xxhash.xxh64_intdigest(k.encode("utf-8"), seed=42), k))[:10]
    got = [r.chave for r in audits.key_format_sample_job(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def _fold(text):
    if text is None:
        return None
    base = "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.category(ch).startswith("M"))
    return base.strip().upper()


@pytest.mark.parametrize("name", FOLDERS)
def test_text_fold_matches_unicode_decomposition(spark, data_root, name):
    folder = _folder(data_root, name)
    names = pd.read_parquet(table_path(folder, "mail_feed"), columns=["line_no", "nome_razao_social"])
    want = {r.line_no: _fold(r.nome_razao_social) for r in names.itertuples()}
    got = {r.line_no: r.folded for r in cleaning.text_fold_job(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_debtors_within_five_percent(spark, data_root, name):
    folder = _folder(data_root, name)
    ledger = pd.read_parquet(table_path(folder, "ledger_moves"), columns=["campanha_id", "cpfcnpj_cliente"])
    ledger["d"] = ledger.cpfcnpj_cliente.fillna("").str.replace(r"[^0-9]", "", regex=True)
    exact = ledger[ledger.d != ""].groupby("campanha_id").d.nunique().to_dict()
    rows = ledger.groupby("campanha_id").size().to_dict()
    for r in audits.approx_debtors_job(spark, folder).collect():
        assert r.rows == rows[r.campanha_id]
        want = exact.get(r.campanha_id, 0)
        assert abs(r.debtors_approx - want) <= 0.05 * want
