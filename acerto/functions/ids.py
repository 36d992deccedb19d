"""Tax ids, phones, e-mails, postal codes and flags as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.text import digits, squish, strip


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def mask_tax_id(col: Column | str) -> Column:
    """11 digits as ``ddd.ddd.ddd-dd``, 14 as ``dd.ddd.ddd/dddd-dd``, else the input without white space."""
    c = _c(col)
    d = digits(c)
    return (F.when(F.length(d) == 11, F.regexp_replace(d, r"^(\d{3})(\d{3})(\d{3})(\d{2})$", "$1.$2.$3-$4"))
            .when(F.length(d) == 14, F.regexp_replace(d, r"^(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})$", "$1.$2.$3/$4-$5"))
            .otherwise(F.regexp_replace(c, r"(?U)\s", "")))


def tax_id_kind(col: Column | str) -> Column:
    """CPF for 11 digits, CNPJ for 14, else OUTRO."""
    d = digits(_c(col))
    return F.when(F.length(d) == 11, "CPF").when(F.length(d) == 14, "CNPJ").otherwise("OUTRO")


def clean_phone(col: Column | str) -> Column:
    """Digits; a leading 55 dropped when longer than 11, then one leading 0. Null gives ''."""
    d = F.coalesce(digits(_c(col)), F.lit(""))
    no_country = F.when((F.length(d) > 11) & d.startswith("55"), F.substr(d, F.lit(3))).otherwise(d)
    return F.regexp_replace(no_country, r"^0", "")


def valid_phone(col: Column | str) -> Column:
    """Whether a cleaned phone has 10 or 11 digits."""
    return F.length(_c(col)).isin(10, 11)


def clean_email(col: Column | str) -> Column:
    """Stripped e-mail when it holds ``@``, else null."""
    t = strip(_c(col))
    return F.when(t.contains("@"), t)


def clean_postal_code(col: Column | str) -> Column:
    """The digits when there are exactly 8, else the squished text."""
    d = digits(_c(col))
    return F.when(F.length(d) == 8, d).otherwise(squish(_c(col)))


def parse_flag(col: Column | str) -> Column:
    """true/verdadeiro and false/falso in any case; anything else null."""
    t = F.lower(strip(_c(col)))
    return F.when(t.isin("true", "verdadeiro"), F.lit(True)).when(t.isin("false", "falso"), F.lit(False))
