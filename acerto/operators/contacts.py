"""Contact lists: one row per distinct phone or e-mail of a debtor.

Contact columns are unpivoted with one ``explode`` over an array of
structs, so each source row is read once. Deduplication, the first-seen
spelling of an e-mail, the debtor's name and the principal phone are all
grouped aggregates. Rows are first reduced by hashing to the earliest of each
spelling, so a debtor holding a large share of the rows takes no more memory
than its distinct contacts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.text import is_blank, strip
from acerto.session import spread


def _earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` without those that another one with the same ``keys`` precedes; ``order`` holds numbers.

    Only a number is aggregated, which Spark does by hashing. The least of a
    struct with text makes it sort all rows of a task first.
    """
    *major, last = order
    return rows.groupBy(*keys, *major, F.col(last).isNull().alias("_none")).agg(F.min(last).alias(last)).drop("_none")


def unpivot_contacts(df: DataFrame, debtor: str, order: str | Sequence[str],
                     phones: Sequence[tuple[str, Column]], emails: Sequence[tuple[str, Column]],
                     phone_ok: Callable[[Column], Column] | None = None, name: Column | None = None,
                     principal: str = "first_phone", name_first_non_blank: bool = True) -> DataFrame:
    """Distinct ``(debtor, tipo, contato)`` rows with ``nome`` and ``principal``.

    ``order`` gives the row order used for "first" (a column or list of
    columns); the contact's column position breaks ties. Phones are kept
    when non-empty and, if given, ``phone_ok``; e-mails when they hold
    ``@``, compared in lower case and emitted as first seen.
    ``principal`` is ``first_phone`` (the debtor's first phone only) or
    ``all`` (every row).
    """
    if principal not in ("all", "first_phone"):
        raise ValueError(f"unknown principal rule {principal!r}")
    orders = [f"_o{k}" for k in range(1 if isinstance(order, str) else len(order))]
    value, is_phone = F.col("contato"), F.col("_pos") < len(phones)
    valid = F.when(is_phone, (F.length(value) > 0) & (phone_ok(value) if phone_ok else F.lit(True))).otherwise(value.contains("@"))
    given = F.array(*[v for _, v in (*phones, *emails)])
    lines = df.select(F.col(debtor).alias("cpfcnpj"), *[F.col(c).alias(o) for o, c in zip(orders, [order] if isinstance(order, str) else order)],
                      (F.lit(None).cast("string") if name is None else strip(name)).alias("nome"), given.alias("_given"))
    contacts = (lines.select("cpfcnpj", *orders, F.posexplode("_given").alias("_pos", "contato")).filter(valid)
                     .withColumn("tipo", F.when(is_phone, "TELEFONE").otherwise("EMAIL"))
                     .withColumn("_same", F.when(is_phone, value).otherwise(F.lower(value))))
    seen = F.struct(*orders, "_pos")
    by_contact = _earliest(spread(contacts, "cpfcnpj", "tipo", "_same"), ["cpfcnpj", "tipo", "_same", "_pos", "contato"], orders)
    firsts = (by_contact.groupBy("cpfcnpj", "tipo", "_same").agg(F.min(F.struct(seen.alias("seen"), "contato")).alias("f"))
                        .select("cpfcnpj", "tipo", F.col("f.contato").alias("contato"), F.col("f.seen").alias("_seen")))
    if principal == "all":
        out = firsts.withColumn("principal", F.lit(True))
    else:
        first_phone = firsts.filter(F.col("tipo") == "TELEFONE").groupBy("cpfcnpj").agg(F.min("_seen").alias("_pseen"))
        out = (firsts.join(first_phone, "cpfcnpj", "left")
                     .withColumn("principal", F.coalesce((F.col("tipo") == "TELEFONE") & (F.col("_seen") == F.col("_pseen")), F.lit(False)))
                     .drop("_pseen"))
    if name is None:
        return out.withColumn("nome", F.lit(None).cast("string")).drop("_seen")
    named = lines.select("cpfcnpj", *orders, "nome")
    if name_first_non_blank:
        named = named.filter(~is_blank("nome"))
    names = _earliest(spread(named, "cpfcnpj"), ["cpfcnpj", "nome"], orders).groupBy("cpfcnpj").agg(F.min(F.struct(*orders, "nome"))["nome"].alias("nome"))
    return out.join(names, "cpfcnpj", "left").drop("_seen")


def contact_counts(df: DataFrame, debtor: str, phones: Sequence[tuple[str, Column]], emails: Sequence[tuple[str, Column]],
                   phone_ok: Callable[[Column], Column] | None = None) -> DataFrame:
    """What became of each contact value, by kind: ``criados``, ``descartados`` (of them ``vazios``), ``duplicados``.

    ``phones`` and ``emails`` pair the delivered column with its cleaned
    value. Valid values of a debtor that are equal (e-mails in any case)
    create one contact; the others are duplicates. Both kinds always have a row.
    """
    def item(kind: str, given: str, valid: Column, value: Column):
        return F.struct(F.lit(kind).alias("tipo"), F.when(valid, value).alias("v"), is_blank(given).alias("blank"))

    items = [item("TELEFONE", g, (F.length(v) > 0) & (phone_ok(v) if phone_ok else F.lit(True)), v) for g, v in phones]
    items += [item("EMAIL", g, v.contains("@"), F.lower(v)) for g, v in emails]
    values = df.select(F.col(debtor).alias("d"), F.explode(F.array(*items)).alias("c")).select("d", "c.*")
    per = values.groupBy("tipo", "d", "v").agg(F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("blanks"))
    valid = F.col("v").isNotNull()
    counts = per.groupBy("tipo").agg(
        F.count_if(valid).alias("criados"), F.sum(F.when(~valid, F.col("n"))).alias("descartados"),
        F.sum("blanks").alias("vazios"), F.sum(F.when(valid, F.col("n") - 1)).alias("duplicados"))
    kinds = df.sparkSession.range(1).select(F.explode(F.array(F.lit("TELEFONE"), F.lit("EMAIL"))).alias("tipo"))
    return kinds.join(counts, "tipo", "left").fillna(0)
