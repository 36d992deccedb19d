"""Column cleaning jobs over whole tables: money, dates, phones, names, tax ids and row checks.

Each job applies native Column expressions to every row of a landed
table, so it is a single narrow stage with no shuffle, except the debtor
aging jobs, which aggregate per debtor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.dates import days_overdue, format_date, lit_date, parse_date
from acerto.functions.ids import clean_phone, mask_tax_id, tax_id_kind, valid_phone
from acerto.functions.keys import MAIL_KEY, full_match
from acerto.functions.money import format_money, parse_money
from acerto.functions.text import blank_to_null, digits, fold_unicode, has_line_break, remove_line_breaks, strip
from acerto.sources.tables import Tables

AS_OF = dt.date(2026, 11, 30)
PHONE_COLUMNS = ("tel_residencial", "tel_comercial", "tel_celular")


def money_dialects(df: DataFrame, column: str = "valor", row_id: str = "line_no") -> DataFrame:
    return df.select(row_id, *[parse_money(column, d).alias(d) for d in ("lenient", "strict", "zero", "fees")])


def money_format(df: DataFrame, column: str = "valor", row_id: str = "line_no") -> DataFrame:
    amount = parse_money(column, "lenient")
    return df.select(row_id, amount.alias("amount"), format_money(amount).alias("texto"))


def date_parse_format(df: DataFrame, column: str = "vencimento", row_id: str = "movimentacoes_id") -> DataFrame:
    d = parse_date(column)
    return df.select(row_id, d.alias("data"), format_date(d).alias("texto"))


def phone_clean(df: DataFrame, columns=PHONE_COLUMNS, row_id: str = "line_no") -> DataFrame:
    """One row per row and phone column with the cleaned number and its validity."""
    items = F.array(*[F.struct(F.lit(c).alias("coluna"), clean_phone(c).alias("numero")) for c in columns])
    out = df.select(row_id, F.explode(items).alias("p")).select(row_id, "p.coluna", "p.numero")
    return out.withColumn("valido", valid_phone("numero"))


def primary_phone(df: DataFrame, columns=PHONE_COLUMNS, row_id: str = "line_no") -> DataFrame:
    """Digits-only phones and the first non-empty one."""
    d = {c: digits(c) for c in columns}
    first = F.coalesce(*[F.when(F.length(v) > 0, v) for v in d.values()])
    return df.select(row_id, *[v.alias(c) for c, v in d.items()], first.alias("telefone_principal"))


def text_fold(df: DataFrame, column: str = "nome_razao_social", row_id: str = "line_no") -> DataFrame:
    return df.select(row_id, fold_unicode(column).alias("folded"))


def tax_id_mask(df: DataFrame, column: str = "cpfcnpj_cliente", row_id: str = "movimentacoes_id") -> DataFrame:
    return df.select(row_id, digits(column).alias("digitos"), mask_tax_id(column).alias("mascara"),
                     tax_id_kind(column).alias("tipo"))


def blank_normalize(df: DataFrame) -> DataFrame:
    """Every text column with blank spellings turned into null and the rest stripped."""
    return df.select(*[blank_to_null(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def line_break_scan(df: DataFrame, row_id: str = "line_no") -> DataFrame:
    """One row per (row, text column) holding CR or LF, with the cleaned text."""
    text = [c for c, t in df.dtypes if t == "string"]
    items = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("v")) for c in text])
    out = df.select(row_id, F.explode(items).alias("x")).select(row_id, "x.coluna", "x.v")
    return out.filter(has_line_break("v")).select(row_id, "coluna", remove_line_breaks("v").alias("limpo"))


def key_format_check(df: DataFrame) -> DataFrame:
    """The built mail item key of every line with a format verdict."""
    chave = F.when(F.col("numero_contrato").isNotNull() & F.col("parcela").isNotNull(),
                   F.concat(strip("numero_contrato"), F.lit("-"), strip("parcela")))
    out = df.select("line_no", chave.alias("chave"))
    empty = F.col("chave").isNull() | (strip("chave") == "")
    return out.withColumn("motivo", F.when(empty, "CHAVE_VAZIA").when(
        ~full_match(F.col("chave"), MAIL_KEY), "CHAVE_FORMATO_INVALIDO"))


def aging_window(df: DataFrame, as_of: dt.date = AS_OF, min_age_days: int | None = 90,
                 max_age_days: int | None = None, null_action: str = "include",
                 column: str = "vencimento", row_id: str = "movimentacoes_id") -> DataFrame:
    """Inclusive age bounds in days relative to ``as_of``; missing dates pass with ``include``."""
    if null_action not in ("include", "exclude"):
        raise ValueError(f"unknown null_action {null_action!r}")
    age = days_overdue(parse_date(column), lit_date(as_of))
    ok = F.lit(True)
    if min_age_days is not None:
        ok = ok & (age >= min_age_days)
    if max_age_days is not None:
        ok = ok & (age <= max_age_days)
    passa = F.when(age.isNull(), F.lit(null_action == "include")).otherwise(ok)
    return df.select(row_id, age.cast("int").alias("age"), passa.alias("passa"))


def date_range_check(df: DataFrame, column: str = "data_cadastro", min_year: int = 1900, max_year: int = 2100,
                     null_action: str = "include", row_id: str = "movimentacoes_id") -> DataFrame:
    """Plausible-year check: ``DATA_FORA_DO_INTERVALO`` outside, ``DATA_AUSENTE`` for missing with exclude."""
    d = parse_date(column, min_year=None)
    y = F.year(d)
    motivo = F.when(d.isNull(), F.lit("DATA_AUSENTE") if null_action == "exclude" else F.lit(None)).when(
        (y < min_year) | (y > max_year), "DATA_FORA_DO_INTERVALO")
    return df.select(row_id, d.alias("data"), motivo.cast("string").alias("motivo"))


def _debtor_lines(df: DataFrame, as_of: dt.date) -> DataFrame:
    d = digits("cpfcnpj_cliente")
    v = parse_date("vencimento")
    return df.select("line_no", d.alias("debtor"), v.alias("_venc")).filter(
        F.col("debtor").isNotNull() & (F.length("debtor") > 0)).withColumn(
        "age", days_overdue("_venc", lit_date(as_of)).cast("int"))


def aged_debtors(df: DataFrame, as_of: dt.date = AS_OF, min_days: int = 90) -> DataFrame:
    """All dated lines of debtors whose largest age reaches ``min_days``, with that maximum."""
    lines = _debtor_lines(df, as_of).filter(F.col("_venc").isNotNull())
    ages = lines.groupBy("debtor").agg(F.max("age").alias("max_age")).filter(F.col("max_age") >= min_days)
    return lines.join(ages, "debtor").select("line_no", "debtor", "age", "max_age")


def removed_debtors(df: DataFrame, as_of: dt.date = AS_OF, min_days: int = 90) -> DataFrame:
    """Debtors dropped by the aging rule, plus debtors with an unreadable due date."""
    lines = _debtor_lines(df, as_of)
    per = lines.groupBy("debtor").agg(F.max("age").alias("max_age"),
                                      F.count_if(F.col("_venc").isNull()).alias("bad_dates"))
    removed = F.coalesce(F.col("max_age") < min_days, F.lit(True))
    return per.withColumn("removed", removed).filter(F.col("removed") | (F.col("bad_dates") > 0)).select(
        "debtor", "max_age", "bad_dates", "removed")


# ------------------------------------------------------------ folder jobs


def money_dialects_job(spark: SparkSession, folder: str) -> DataFrame:
    return money_dialects(Tables(spark, folder).mail_feed)


def money_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return money_format(Tables(spark, folder).mail_feed)


def date_parse_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return date_parse_format(Tables(spark, folder).ledger_moves)


def phone_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    return phone_clean(Tables(spark, folder).mail_feed)


def primary_phone_job(spark: SparkSession, folder: str) -> DataFrame:
    return primary_phone(Tables(spark, folder).mail_feed)


def text_fold_job(spark: SparkSession, folder: str) -> DataFrame:
    return text_fold(Tables(spark, folder).mail_feed)


def tax_id_mask_job(spark: SparkSession, folder: str) -> DataFrame:
    return tax_id_mask(Tables(spark, folder).ledger_moves)


def blank_normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    return blank_normalize(Tables(spark, folder).erp_receipts)


def line_break_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_break_scan(Tables(spark, folder).mail_feed)


def key_format_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_format_check(Tables(spark, folder).mail_feed)


def aging_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return aging_window(Tables(spark, folder).ledger_moves)


def date_range_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return date_range_check(Tables(spark, folder).ledger_moves)


def aged_debtors_job(spark: SparkSession, folder: str) -> DataFrame:
    return aged_debtors(Tables(spark, folder).mail_feed)


def removed_debtors_job(spark: SparkSession, folder: str) -> DataFrame:
    return removed_debtors(Tables(spark, folder).mail_feed)
