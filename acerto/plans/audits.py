"""Audits and reports over stage outputs: set invariants, key comparisons, profiles and divergences.

Every audit is a grouped aggregate or a join of key sets, so no key list
is collected on the driver. Offender samples are bounded top-k queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.functions.keys import MAIL_KEY, full_match, join_parts
from acerto.functions.money import parse_money
from acerto.functions.text import digits, is_blank, norm, strip
from acerto.operators import rules as R
from acerto.operators.joins import key_set
from acerto.plans import mail
from acerto.session import share
from acerto.sources.tables import Tables


def tag_keys(**sets: DataFrame) -> DataFrame:
    """One row per distinct key with a boolean column per named key set (each a one-column ``_k`` frame)."""
    parts = None
    names = list(sets)
    for name, keys in sets.items():
        tagged = keys.select(F.col("_k").alias("k"), *[F.lit(n == name).alias(n) for n in names])
        parts = tagged if parts is None else parts.unionByName(tagged)
    return parts.groupBy("k").agg(*[F.bool_or(n).alias(n) for n in names])


def _sample(flags: DataFrame, cond: Column, limit: int) -> DataFrame:
    """The ``limit`` smallest offending keys as a bounded top-k."""
    return flags.filter(cond).select("k").orderBy("k").limit(limit)


def difference_audit(result: DataFrame, source: DataFrame, other: DataFrame, key: str = "chave",
                     limit: int = 5) -> DataFrame:
    """Checks that result keys are in ``source``, disjoint from ``other`` and equal to the difference."""
    flags = tag_keys(r=key_set(result, key), s=key_set(source, key), o=key_set(other, key))
    r, s, o = F.col("r"), F.col("s"), F.col("o")
    checks = {"in_source": r & ~s, "disjoint": r & o,
              "equal_difference": (s & ~o & ~r) | (r & ~(s & ~o))}
    counts = flags.agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    samples = None
    for n, c in checks.items():
        part = _sample(flags, c, limit).withColumn("check", F.lit(n))
        samples = part if samples is None else samples.unionByName(part)
    samples = samples.groupBy("check").agg(F.array_sort(F.collect_list("k")).alias("sample"))
    rows = counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("offenders"))
                                             for n in checks])).alias("x")).select("x.*")
    out = rows.join(samples, "check", "left")
    return out.select("check", F.col("offenders").cast("bigint"),
                      F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("sample"),
                      (F.col("offenders") == 0).alias("ok"))


def key_diff(a: DataFrame, b: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """Distinct keys only in A, only in B and in both (``_k`` key frames)."""
    if case_insensitive:
        a = a.select(F.upper("_k").alias("_k"))
        b = b.select(F.upper("_k").alias("_k"))
    flags = tag_keys(a=a.distinct(), b=b.distinct())
    lado = F.when(F.col("a") & F.col("b"), "both").when(F.col("a"), "only_a").otherwise("only_b")
    return flags.select(F.col("k").alias("chave"), lado.alias("lado"))


def compare_snapshots(current: DataFrame, previous: DataFrame, key: str = "chave") -> DataFrame:
    """Row counts of two snapshots and their shared, new and dropped key counts, in one row."""
    flags = tag_keys(cur=key_set(current, key), prev=key_set(previous, key))
    keys = flags.agg(F.count_if(F.col("cur") & F.col("prev")).alias("shared_keys"),
                     F.count_if(F.col("cur") & ~F.col("prev")).alias("new_keys"),
                     F.count_if(~F.col("cur") & F.col("prev")).alias("dropped_keys"))
    rows = current.agg(F.count(F.lit(1)).alias("current_rows")).crossJoin(
        previous.agg(F.count(F.lit(1)).alias("previous_rows")))
    return rows.crossJoin(keys).withColumn("row_difference", F.col("current_rows") - F.col("previous_rows"))


def key_format_sample(keys: DataFrame, n: int = 10, pattern: str = MAIL_KEY, seed: int = 42) -> DataFrame:
    """``n`` keys with the smallest unsigned 64-bit xxHash64 of their UTF-8 bytes, with a format verdict.

    Spark's ``xxhash64`` uses seed 42 and returns the value as a signed
    long; ordering first by sign bit and then by value gives the unsigned
    order. A top-k keeps the sample bounded.
    """
    if seed != 42:
        raise ValueError("xxhash64 in Spark uses seed 42")
    h = F.xxhash64(F.col("_k"))
    return (keys.distinct().select("_k", (h < 0).alias("_hi"), h.alias("_h"))
                .orderBy("_hi", "_h", "_k").limit(n)
                .select(F.col("_k").alias("chave"), full_match(F.col("_k"), pattern).alias("valido")))


def offender_summary(offenders: DataFrame, limit: int = 5) -> DataFrame:
    """Total offending keys, the first ``limit`` joined by ', ' and how many more."""
    total = offenders.agg(F.count(F.lit(1)).alias("total"))
    first = offenders.orderBy("_k").limit(limit).agg(F.array_sort(F.collect_list("_k")).alias("_f"))
    return total.crossJoin(first).select(
        "total", F.array_join(F.coalesce(F.col("_f"), F.array().cast("array<string>")), ", ").alias("primeiros"),
        F.greatest(F.col("total") - limit, F.lit(0)).cast("bigint").alias("mais"))


def integrity(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Row count, distinct non-null keys and surplus rows sharing a key, in one aggregation."""
    k = df.select(key.alias("_k"))
    return k.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_k").alias("distinct_keys"),
                 F.count("_k").alias("_keyed")).select(
        F.lit(name).alias("tabela"), "rows", "distinct_keys", (F.col("_keyed") - F.col("distinct_keys")).alias("surplus"),
        (F.col("rows") == 0).alias("empty"))


def enforce_integrity(report: DataFrame) -> DataFrame:
    """Fail the job when any table is empty or has surplus keyed rows (strict mode)."""
    bad = (F.col("surplus") > 0) | F.col("empty")
    return report.filter(F.assert_true(~bad, F.concat(F.lit("integrity check failed for "), F.col("tabela")))
                         .isNull())


def match_rate(creditor: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys in both, on one side only, the match rate and one-sided amounts (key frames with ``valor``)."""
    a = creditor.select(F.col("chave").alias("k"), F.col("valor").alias("_va"))
    b = ledger.select(F.col("chave").alias("k"), F.col("valor").alias("_vb"))
    a_keys = a.groupBy("k").agg(F.sum("_va").alias("va"))
    b_keys = b.groupBy("k").agg(F.sum("_vb").alias("vb"))
    j = a_keys.withColumn("_a", F.lit(True)).join(b_keys.withColumn("_b", F.lit(True)), "k", "full_outer")
    ina, inb = F.col("_a").isNotNull(), F.col("_b").isNotNull()
    agg = j.agg(F.count_if(ina & inb).alias("in_both"), F.count_if(ina & ~inb).alias("only_creditor"),
                F.count_if(~ina & inb).alias("only_ledger"), F.count(F.lit(1)).alias("_all"),
                F.sum(F.when(ina & ~inb, F.col("va"))).alias("_vc"), F.sum(F.when(~ina & inb, F.col("vb"))).alias("_vl"))
    return agg.select(
        "in_both", "only_creditor", "only_ledger",
        F.when(F.col("_all") > 0, F.col("in_both") / F.col("_all")).otherwise(F.lit(0.0)).alias("match_rate"),
        F.coalesce(F.col("_vc"), F.lit(0)).cast("decimal(18,2)").alias("valor_only_creditor"),
        F.coalesce(F.col("_vl"), F.lit(0)).cast("decimal(18,2)").alias("valor_only_ledger"))


def exact_median(values: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median per group (mean of the two middle values when the count is even).

    No group's rows are gathered in one task. A ``percentile_approx`` pass
    brackets the middle positions between two values ``lo`` and ``hi``
    (its rank error is at most count/accuracy, and the bracket is widened
    beyond that); a counting pass checks the bracket and falls back to the
    group's whole range if it missed; then only the values inside the
    bracket, reduced to (value, count) pairs, are ranked to find the middle.
    What is known of each group is one row, which every task gets: a join by
    shuffle would sort all values of a group in one task. So groups should be
    few, such as creditors.
    """
    v = values.filter(F.col(value).isNotNull()).select(group, F.col(value).alias("_v"))
    eps = 5.0 / accuracy
    approx = v.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"))
    approx = approx.select(group, "_n", "_min", "_max", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"),
                           F.floor((F.col("_n") + 1) / 2).alias("_p1"), F.ceil((F.col("_n") + 1) / 2).alias("_p2"))
    j = v.join(F.broadcast(approx), group)
    check = j.groupBy(group).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
                                 F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"))
    bounds = approx.join(F.broadcast(check), group).select(
        group, "_p1", "_p2",
        F.when((F.col("_below") < F.col("_p1")) & (F.col("_upto") >= F.col("_p2")), F.col("_lo"))
         .otherwise(F.col("_min")).alias("_lo"),
        F.when((F.col("_below") < F.col("_p1")) & (F.col("_upto") >= F.col("_p2")), F.col("_hi"))
         .otherwise(F.col("_max")).alias("_hi"))
    inside = v.join(F.broadcast(bounds), group)
    below = inside.groupBy(group).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    counts = (inside.filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
                    .groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(group).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    run = (counts.join(F.broadcast(below), group).join(F.broadcast(bounds.select(group, "_p1", "_p2")), group)
                 .withColumn("_hi_pos", F.col("_below") + F.sum("_c").over(w))
                 .withColumn("_lo_pos", F.col("_hi_pos") - F.col("_c") + 1))
    hit1 = (F.col("_lo_pos") <= F.col("_p1")) & (F.col("_p1") <= F.col("_hi_pos"))
    hit2 = (F.col("_lo_pos") <= F.col("_p2")) & (F.col("_p2") <= F.col("_hi_pos"))
    return run.groupBy(group).agg(
        ((F.max(F.when(hit1, F.col("_v"))).cast("double") + F.max(F.when(hit2, F.col("_v"))).cast("double"))
         / 2).alias("median"))


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Per creditor: rows, blank and repeated keys, unreadable amounts and amount statistics."""
    df = ledger.select(norm("credor").alias("credor"), strip("parcela").alias("_k"), is_blank("parcela").alias("_bk"),
                       parse_money("valor").alias("_v"))
    df = share(df)  # the counts, the repeated keys and the median read these four columns many times
    base = df.groupBy("credor").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_bk").alias("blank_keys"),
        F.count_if(F.col("_v").isNull()).alias("bad_amounts"), F.min("_v").alias("min_valor"),
        F.max("_v").alias("max_valor"), F.avg("_v").cast("double").alias("mean_valor"))
    dups = (df.filter(~F.col("_bk")).groupBy("credor", "_k").agg(F.count(F.lit(1)).alias("_c"))
              .groupBy("credor").agg(F.count_if(F.col("_c") >= 2).alias("dup_keys")))
    med = exact_median(df, "credor", "_v").withColumnRenamed("median", "median_valor")
    return (base.join(dups, "credor", "left").join(med, "credor", "left")
                .select("credor", "rows", "blank_keys", F.coalesce("dup_keys", F.lit(0)).cast("bigint").alias("dup_keys"),
                        "bad_amounts", F.col("min_valor").cast("decimal(18,2)"), F.col("max_valor").cast("decimal(18,2)"),
                        "mean_valor", "median_valor"))


def approx_debtors_per_campaign(ledger: DataFrame, campaigns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct debtors per campaign (1% relative standard deviation)."""
    d = digits("cpfcnpj_cliente")
    per = ledger.groupBy("campanha_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(F.length(d) > 0, d), rsd).cast("double").alias("debtors_approx"))
    labels = F.broadcast(campaigns.select(F.col("campanha_id").alias("_cid"), "nome"))
    return per.join(labels, F.col("campanha_id") == F.col("_cid"), "left").select(
        "campanha_id", "nome", "rows", "debtors_approx")


#: Grades of a divergence and the amount from which each applies.
GRADES = {"BAIXA": 0, "MEDIA": 1_000, "ALTA": 10_000}


def divergence_report(creditor: DataFrame, ledger: DataFrame, open_status: tuple[str, ...] = ("ABERTO", "EM ABERTO"),
                      tolerance: float = 0.01, grades: dict[str, int] = GRADES) -> DataFrame:
    """Items of both sides by key, with a column for each way in which the sides disagree.

    ``so_credor`` and ``so_ledger`` mark items that one side lacks. For items
    of both, ``valor_difere`` marks amounts further apart than ``tolerance``,
    ``sem_valor`` an amount that one side or both cannot state,
    ``documento_difere`` other tax ids and ``situacao_difere`` items open on
    one side only. ``divergencias`` lists the names of those that hold, and
    ``severidade`` is the highest grade that the larger of the two amounts
    reaches, whichever side states it; null where the sides agree.
    """
    sides = {"credor": creditor.select("chave", F.col("cpfcnpj").alias("documento"), "valor", F.col("status_titulo").alias("status")),
             "ledger": ledger.select("chave", digits("cpfcnpj_cliente").alias("documento"), parse_money("valor").alias("valor"),
                                     norm("status_titulo").alias("status"))}
    c, lg = F.col("credor"), F.col("ledger")
    paired = sides["credor"].select("chave", F.struct("documento", "valor", "status").alias("credor")).join(
        sides["ledger"].select("chave", F.struct("documento", "valor", "status").alias("ledger")), "chave", "full")
    is_open = lambda side: F.coalesce(side["status"].isin(*open_status), F.lit(False))
    on_both = c.isNotNull() & lg.isNotNull()
    checks = {
        "so_credor": lg.isNull(),
        "so_ledger": c.isNull(),
        "valor_difere": on_both & (F.abs(c["valor"] - lg["valor"]) > tolerance),
        "sem_valor": on_both & (c["valor"].isNull() | lg["valor"].isNull()),
        "documento_difere": on_both & (c["documento"] != lg["documento"]),
        "situacao_difere": on_both & (is_open(c) != is_open(lg)),
    }
    checked = paired.select("chave", *[side[f].alias(f"{f}_{name}") for f in ("valor", "status") for name, side in (("credor", c), ("ledger", lg))],
                            *[F.coalesce(check, F.lit(False)).alias(name) for name, check in checks.items()])
    amount = F.coalesce(F.greatest(F.abs("valor_credor"), F.abs("valor_ledger")), F.lit(0))
    reached = F.array_max(F.array(*[F.when(amount >= least, F.struct(F.lit(least).alias("least"), F.lit(grade).alias("grade")))
                                    for grade, least in grades.items()]))
    found = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in checks]))
    return checked.withColumn("divergencias", found).withColumn("severidade", F.when(F.size("divergencias") > 0, reached["grade"]))


# ------------------------------------------------------------ folder jobs


def _mail_sides(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    c = mail.kept(mail.treat_creditor(t.mail_feed))
    lv = mail.valid_ledger(mail.treat_ledger(t.ledger_moves))
    return t, c, lv


def intake_difference_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lv = _mail_sides(spark, folder)
    elig, lv = share(mail.eligible(c, t.blocked_debtors)), share(lv)
    result = mail.intake_of(elig, lv, t.judicial_cases)
    return difference_audit(result, elig, lv)


def key_diff_job(spark: SparkSession, folder: str, case_insensitive: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    a = t.mail_feed.select(join_parts("numero_contrato", "parcela").alias("_k")).filter(F.col("_k").isNotNull())
    b = (t.ledger_moves.filter(norm("credor") == mail.PROFILE.creditor)
          .select(strip("parcela").alias("_k")).filter(F.col("_k").isNotNull() & (F.col("_k") != "")))
    return key_diff(a, b, case_insensitive)


def key_format_sample_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    keys = Tables(spark, folder).ledger_moves.filter(~is_blank("parcela")).select(strip("parcela").alias("_k"))
    return key_format_sample(keys, n)


def offender_summary_job(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    _, c, lv = _mail_sides(spark, folder)
    offenders = key_set(c, "chave").join(key_set(lv, "chave", "_lk"), F.col("_k") == F.col("_lk"), "left_semi")
    return offender_summary(offenders, limit)


def table_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return integrity(t.mail_feed, join_parts("numero_contrato", "parcela"), "mail_feed").unionByName(
        integrity(t.ledger_moves, strip("parcela"), "ledger_moves"))


def match_rate_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    _, c, lv = _mail_sides(spark, folder)
    return match_rate(c, lv.withColumn("valor", parse_money("valor")))


def ledger_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_profile(Tables(spark, folder).ledger_moves)


def approx_debtors_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_debtors_per_campaign(t.ledger_moves, t.campaigns)


def divergence_report_job(spark: SparkSession, folder: str) -> DataFrame:
    _, c, lv = _mail_sides(spark, folder)
    return divergence_report(c, lv)
