"""Column cleaners on small hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from acerto.functions import text
from acerto.functions.dates import date_from_subject, format_date, parse_date
from acerto.functions.ids import clean_phone, clean_postal_code, mask_tax_id, parse_flag, valid_phone
from acerto.functions.keys import MAIL_KEY, full_match
from acerto.functions.money import format_money, parse_money
from acerto.functions.text import blank_to_null, digits, fold, is_blank, squish, strip


def one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_lenient_cases(spark):
    got = one(spark, ["0,01", "1.234,56", "1234.56", "R$ 1.234,56", "valor", None, "  R$  99,99 ", "1,2,3", "-"],
              parse_money)
    assert got == [Decimal("0.01"), Decimal("1234.56"), Decimal("1234.56"), Decimal("1234.56"), None, None,
                   Decimal("99.99"), None, None]


def test_money_dialect_examples(spark):
    values = ["1.234,56", "1.234", "1,239", "1.234.567", "abc", None]
    assert one(spark, values, lambda c: parse_money(c, "lenient")) == [
        Decimal("1234.56"), Decimal("1.23"), Decimal("1.24"), Decimal("1234567.00"), None, None]
    assert one(spark, values, lambda c: parse_money(c, "strict")) == [
        Decimal("1234.56"), Decimal("1.23"), Decimal("1.24"), None, None, None]
    assert one(spark, values, lambda c: parse_money(c, "zero")) == [
        Decimal("1234.56"), Decimal("1.23"), Decimal("1.24"), Decimal("0.00"), Decimal("0.00"), None]
    assert one(spark, values, lambda c: parse_money(c, "fees")) == [
        Decimal("1234.56"), Decimal("1234.00"), Decimal("1.23"), Decimal("1234567.00"), Decimal("0.00"),
        Decimal("0.00")]


def test_money_rounds_half_up_and_formats(spark):
    assert one(spark, ["2,675", "-2,675"], parse_money) == [Decimal("2.68"), Decimal("-2.68")]
    texts = one(spark, ["1.234,5", "-3", None], lambda c: format_money(parse_money(c)))
    assert texts == ["1234,50", "-3,00", ""]
    assert one(spark, texts[:2], parse_money) == [Decimal("1234.50"), Decimal("-3.00")]


def test_dates(spark):
    values = ["31/12/2023", "2023-12-31", "1/2/2024", " 05/06/2020 10:31:07 ", "2022-09-01T00:00:00",
              "31/02/2023", "00/00/0000", "01/01/0024", "sem data", None, "NaT"]
    got = one(spark, values, parse_date)
    assert got == [dt.date(2023, 12, 31), dt.date(2023, 12, 31), dt.date(2024, 2, 1), dt.date(2020, 6, 5),
                   dt.date(2022, 9, 1), None, None, None, None, None, None]
    assert one(spark, ["01/01/0024"], lambda c: parse_date(c, min_year=None)) == [dt.date(24, 1, 1)]
    printed = one(spark, values[:3], lambda c: format_date(parse_date(c)))
    assert printed == ["31/12/2023", "31/12/2023", "01/02/2024"]
    assert one(spark, printed, parse_date) == got[:3]


def test_subject_dates(spark):
    got = one(spark, ["Protestos do dia 3/11/2026", "Base 29-11-2026", "Custas pagas", "do dia 31/02/2026"],
              date_from_subject)
    assert got == [dt.date(2026, 11, 3), dt.date(2026, 11, 29), None, None]


def test_phones(spark):
    got = one(spark, ["(11) 99999-9999", None, "+55 (11) 98765-4321", "011 3333-4444", "123"], clean_phone)
    assert got == ["11999999999", "", "11987654321", "1133334444", "123"]
    assert one(spark, got, valid_phone) == [True, False, True, True, False]
    assert one(spark, got, clean_phone) == got


def test_tax_ids_postal_codes_flags(spark):
    assert one(spark, ["00000045741", "12345678000199", " 123 45 ", None], mask_tax_id) == [
        "000.000.457-41", "12.345.678/0001-99", "12345", None]
    assert one(spark, ["40607-323", "4060", None], clean_postal_code) == ["40607323", "4060", None]
    assert one(spark, ["True", "falso", "VERDADEIRO", "talvez", None], parse_flag) == [True, False, True, None, None]


def test_text_cleaners(spark):
    assert one(spark, ["  ab \t", None], strip) == ["ab", None]
    assert one(spark, [" a \n  b ", None], squish) == ["a b", None]
    assert one(spark, ["", " NaN ", "none", "NULL", "NaT", "x", None], is_blank) == [
        True, True, True, True, True, False, True]
    assert one(spark, [" x ", "nan"], blank_to_null) == ["x", None]
    assert one(spark, ["000.000.457-41", None], digits) == ["00000045741", None]


def test_fold_laws(spark):
    names = ["  Ícaro Conceição ", "icaro conceicao", "Straße", "ﬁta", "ABC 123", None]
    got = one(spark, names, fold)
    assert got[0] == got[1] == "ICARO CONCEICAO"
    assert got[2] == "STRASSE" and got[3] == "FITA" and got[4] == "ABC 123" and got[5] is None
    assert one(spark, got, fold) == got


def test_mail_key_format(spark):
    assert one(spark, ["A-1", "SEMFORMATO", "", "VU1-001", "A--1", "A-1\n", None],
               lambda c: full_match(c, MAIL_KEY)) == [True, False, False, True, False, False, False]


def test_fold_equals_python_for_every_character(spark):
    points = [cp for cp in range(1, 0x110000) if not 0xD800 <= cp <= 0xDFFF]
    texts = [("a" + "".join(map(chr, points[k : k + 100])) + "b",) for k in range(0, len(points), 100)]
    df = spark.createDataFrame([*texts, (None,), ("",), (" \u00a0 caf\u00e9 \U0001d400 \uac01 \u338f ",)], "t string").repartition(8)
    assert df.where(~text.fold("t").eqNullSafe(text.fold_unicode("t"))).count() == 0


def test_a_date_is_read_in_one_pass(spark):
    days = {"1/2/2020": "2020-02-01", " 2020-2-1T10:30 ": "2020-02-01", "29/02/2024 1:02:03": "2024-02-29", "29/02/2023": None, "1/1/1900": "1900-01-01",
            "31/12/1899": None, "2020-01": None, "2020": None, "2020-01-01Tx": None, "1/2/20200": None, "a\n01/02/2020": None, "": None}
    rows = spark.createDataFrame(list(days.items()), "text string, day string").withColumn("read", parse_date("text").cast("string"))
    assert {r.text: r.read for r in rows.collect()} == days
    assert rows._jdf.queryExecution().analyzed().toString().count("regexp") == 1
