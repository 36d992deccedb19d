"""Operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from acerto.operators import rules as R
from acerto.operators.contacts import unpivot_contacts
from acerto.operators.dedupe import keep_first, keep_latest
from acerto.operators.joins import digit_ids, missing_from, present_in
from acerto.operators.routing import route_by_distinct, route_by_membership, route_by_patterns
from acerto.plans import audits, cleaning


def test_anti_and_semi_join(spark):
    left = spark.createDataFrame([("1",), ("2",), ("3",), ("3",), (None,)], "k string")
    right = spark.createDataFrame([("2",), (None,)], "k string")
    assert sorted(r.k or "" for r in missing_from(left, right, "k", "k").collect()) == ["", "1", "3", "3"]
    assert [r.k for r in present_in(left, right, "k", "k").collect()] == ["2"]


def test_aging_keeps_all_rows_of_aged_debtors(spark):
    # As of 2024-01-31, limit 90: debtor 123 has ages 95 and 10, debtor 456 has 85 and 5.
    as_of = dt.date(2024, 1, 31)
    rows = [(1, "123", (as_of - dt.timedelta(days=95)).strftime("%d/%m/%Y")),
            (2, "123", (as_of - dt.timedelta(days=10)).strftime("%d/%m/%Y")),
            (3, "456", (as_of - dt.timedelta(days=85)).strftime("%d/%m/%Y")),
            (4, "456", (as_of - dt.timedelta(days=5)).strftime("%d/%m/%Y")),
            (5, "789", None), (6, "790", "31/02/2023")]
    df = spark.createDataFrame(rows, "line_no long, cpfcnpj_cliente string, vencimento string")
    kept = cleaning.aged_debtors(df, as_of=as_of)
    assert sorted(r.line_no for r in kept.collect()) == [1, 2]
    removed = {r.debtor: r for r in cleaning.removed_debtors(df, as_of=as_of).collect()}
    assert set(removed) == {"456", "789", "790"}
    assert removed["789"].bad_dates == 1 and removed["789"].max_age is None


def test_reasons_partition_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", "x"), (3, "a", "b")], "id int, a string, b string")
    out = R.apply_rules(df, [("A_VAZIO", F.col("a").isNull() | (F.col("a") == "")), ("B_NULO", F.col("b").isNull())])
    got = {r.id: r.reasons for r in out.collect()}
    assert got == {1: ["A_VAZIO", "B_NULO"], 2: ["A_VAZIO"], 3: []}
    assert R.valid(out).count() + R.invalid(out).count() == df.count()
    first = R.apply_rules(df, [("A", F.col("a").isNull()), ("B", F.col("b").isNull())], mode="first")
    assert {r.id: r.reasons for r in first.collect()}[1] == ["A"]


def test_keep_first_and_latest(spark):
    df = spark.createDataFrame([("k", 3, None), ("k", 1, dt.date(2020, 1, 1)), ("j", 2, dt.date(2021, 1, 1)),
                                (None, 4, None), (None, 5, None)], "key string, id int, d date")
    assert sorted(r.id for r in keep_first(df, "key", "id").collect()) == [1, 2, 4, 5]
    latest = {r.key: (r.id, r.copies) for r in keep_latest(df.filter("key is not null"), "key", "d", "id").collect()}
    assert latest == {"k": (1, 2), "j": (2, 1)}


def test_routes_partition_the_input(spark):
    df = spark.createDataFrame([("11111111111",), ("22222222222",), ("",), (None,)], "cpfcnpj string")
    listed = digit_ids(spark.createDataFrame([("111.111.111-11",)], "cpf_cnpj string"), "cpf_cnpj")
    routed = route_by_membership(df, listed, "cpfcnpj").collect()
    assert len(routed) == 4
    assert sorted(r.route for r in routed) == ["extrajudicial"] * 3 + ["judicial"]
    labels = spark.createDataFrame([("Protesto Jurídico",), ("Vivenda",), (None,)], "l string")
    rules = [(("JURIDICO",), "juridico"), (("PROTESTO",), "protesto"), (("VIVENDA",), "vivenda")]
    assert [r[0] for r in labels.select(route_by_patterns(F.col("l"), rules)).collect()] == [
        "juridico", "vivenda", "outros"]


def test_route_by_distinct_gives_null_beyond_max(spark):
    df = spark.createDataFrame([(1, 7), (2, 5), (3, 7), (4, 9)], "id int, c int")
    got = {r.id: r.route for r in route_by_distinct(df, "c", "id", "camp_", max_groups=2).collect()}
    assert got == {1: "camp_7", 2: "camp_5", 3: "camp_7", 4: None}


def test_exact_median_matches_pandas(spark):
    rows = [("a", float(v)) for v in [1, 5, 2, 8, 8, 3]] + [("b", 4.0), ("b", None), ("c", 1.0), ("c", 2.0), ("c", 10.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in audits.exact_median(df, "g", "v").collect()}
    assert got == {"a": 4.0, "b": 4.0, "c": 2.0}


def test_difference_audit_lists_offenders(spark):
    k = lambda vals: spark.createDataFrame([(v,) for v in vals], "chave string")
    out = {r.check: r for r in audits.difference_audit(k(["a", "b", "x"]), k(["a", "b", "c"]), k(["b"])).collect()}
    assert out["in_source"].offenders == 1 and out["in_source"].sample == ["x"]
    assert out["disjoint"].sample == ["b"]
    assert out["equal_difference"].sample == ["b", "c", "x"] and not out["equal_difference"].ok


def test_exact_median_with_narrow_bracket(spark):
    import random

    import pandas as pd

    rng = random.Random(7)
    rows = [("a", float(rng.randint(0, 500))) for _ in range(20001)] + [("b", float(rng.randint(0, 50))) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = pd.DataFrame(rows, columns=["g", "v"]).groupby("g").v.median().to_dict()
    got = {r.g: r.median for r in audits.exact_median(df, "g", "v", accuracy=50).collect()}
    assert got == want


def test_exact_median_never_sorts_a_group_in_one_task(spark):
    df = spark.range(1000).selectExpr("if(id % 10 = 0, 'b', 'a') as g", "cast(id as double) as v")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table was small
    try:
        medians = audits.exact_median(df, "g", "v")
        assert "SortMergeJoin" not in medians._jdf.queryExecution().sparkPlan().toString()
        assert {r.g: r.median for r in medians.collect()} == {"a": 500.0, "b": 495.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_routes_by_value_and_block_list_modes(spark):
    from acerto.operators.joins import apply_blocklist
    from acerto.operators.routing import route_by_value

    df = spark.createDataFrame([(1, " ab "), (2, "abc"), (3, "cab"), (4, None)], "n int, t string").orderBy("n")
    rules = [("AB", "x"), ("c", "y")]
    routes = lambda mode: [r[0] for r in df.select(route_by_value(F.col("t"), rules, mode, default="z")).collect()]
    assert routes("exact") == ["x", "z", "z", "z"] and routes("prefix") == ["x", "x", "y", "z"]
    assert routes("suffix") == ["x", "y", "x", "z"] and routes("contains") == ["x", "x", "x", "z"]
    listed = spark.createDataFrame([("abc",)], "_id string")
    found = lambda mode: sorted(r.n for r in apply_blocklist(df, listed, "t", mode).collect())
    assert found("exclude") == [1, 3, 4] and found("include") == [2]


def test_contacts_are_reduced_by_hashing_before_any_sort(spark):
    # names, phones and addresses are made up for this test
    lines = spark.createDataFrame([("1", 2, "Ana", "11999999999", "b@x.example"), ("1", 1, " ", "11999999999", "B@x.example"), ("1", 3, "Eva", "1133334444", None)],
                                  "d string, n long, name string, phone string, email string")
    out = unpivot_contacts(lines, "d", "n", [("phone", F.col("phone"))], [("email", F.col("email"))], name=F.col("name"))
    assert sorted((r.contato, r.nome, r.principal) for r in out.collect()) == [
        ("1133334444", "Ana", False), ("11999999999", "Ana", True), ("B@x.example", "Ana", False)]
    plan = out._jdf.queryExecution().sparkPlan().toString()
    *branches, _ = re.split(r"LocalTableScan|Scan ExistingRDD", plan)
    assert branches and all(re.findall(r"(\w+)Aggregate\(", b)[-1] == "Hash" for b in branches)
