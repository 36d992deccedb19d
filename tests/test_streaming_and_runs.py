"""Streaming intake against the batch intake, and rerunnable reconciliation runs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from acerto.plans import mail
from acerto.plans.inbox import select_feed_messages
from acerto.sources.tables import Tables, table_path
from acerto.streaming.mail_intake import MailIntakeStream, mail_intake_stream


def _split_snapshot(spark, folder, out, parts=3):
    raw = spark.read.parquet(table_path(folder, "mail_feed"))
    n = raw.count()
    for i in range(parts):
        part = raw.filter((raw.line_no > i * n // parts) & (raw.line_no <= (i + 1) * n // parts))
        part.coalesce(1).write.parquet(f"{out}/tmp{i}")
        name = next(f for f in os.listdir(f"{out}/tmp{i}") if f.endswith(".parquet"))
        os.link(f"{out}/tmp{i}/{name}", f"{out}/src/{i:03d}.parquet")


def test_stream_equals_batch_and_restarts(spark, sf0001, work_dir):
    os.makedirs(f"{work_dir}/src")
    _split_snapshot(spark, sf0001, work_dir)
    stream = MailIntakeStream(spark, f"{work_dir}/src", sf0001, work_dir=f"{work_dir}/state")
    stream.run()
    got = stream.current()
    batch = mail.intake_job(spark, sf0001).select(*got.columns)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    epochs = os.listdir(f"{stream.root}/lines")
    assert len([e for e in epochs if e.startswith("epoch=")]) == 3
    again = MailIntakeStream(spark, f"{work_dir}/src", sf0001, work_dir=f"{work_dir}/state")
    again.run()
    assert again.current().exceptAll(batch).count() == 0
    assert len([e for e in os.listdir(f"{stream.root}/lines") if e.startswith("epoch=")]) == 3


def test_batches_bounded_by_size_hold_many_files(spark, sf0001, work_dir):
    os.makedirs(f"{work_dir}/src")
    _split_snapshot(spark, sf0001, work_dir)
    late = f"{work_dir}/002.parquet"
    os.replace(f"{work_dir}/src/002.parquet", late)
    batch = mail.intake_job(spark, sf0001)
    for epochs in (1, 2):
        got = mail_intake_stream(spark, f"{work_dir}/src", sf0001, work_dir=f"{work_dir}/state")
        assert len(glob.glob(f"{work_dir}/state/acerto/mail_stream/*/start=*/lines/epoch=*")) == epochs
        if epochs == 1:
            os.replace(late, f"{work_dir}/src/002.parquet")
    batch = batch.select(*got.columns)
    assert got.exceptAll(batch).count() == batch.exceptAll(got).count() == 0


def test_stream_with_out_of_order_deliveries(spark, sf0001, work_dir):
    os.makedirs(f"{work_dir}/src")
    raw = spark.read.parquet(table_path(sf0001, "mail_feed"))
    n = raw.count()
    # Deliver the last third first, so earlier lines of a key arrive after later ones.
    for i, (lo, hi) in enumerate([(2 * n // 3, n), (0, n // 3), (n // 3, 2 * n // 3)]):
        part = raw.filter((raw.line_no > lo) & (raw.line_no <= hi))
        part.coalesce(1).write.parquet(f"{work_dir}/tmp{i}")
        name = next(f for f in os.listdir(f"{work_dir}/tmp{i}") if f.endswith(".parquet"))
        os.link(f"{work_dir}/tmp{i}/{name}", f"{work_dir}/src/{i:03d}.parquet")
    stream = MailIntakeStream(spark, f"{work_dir}/src", sf0001, work_dir=f"{work_dir}/state")
    stream.run()
    got = stream.current()
    batch = mail.intake_job(spark, sf0001).select(*got.columns)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_goes_on_after_new_files_and_follows_a_changed_ledger(spark, sf0001, work_dir):
    os.makedirs(f"{work_dir}/src")
    _split_snapshot(spark, sf0001, work_dir)
    os.rename(f"{work_dir}/src/002.parquet", f"{work_dir}/late.parquet")
    first = MailIntakeStream(spark, f"{work_dir}/src", sf0001, work_dir=f"{work_dir}/state")
    first.run()
    os.rename(f"{work_dir}/late.parquet", f"{work_dir}/src/002.parquet")
    later = MailIntakeStream(spark, f"{work_dir}/src", sf0001, work_dir=f"{work_dir}/state")
    later.run()
    got, batch = later.current(), mail.intake_job(spark, sf0001).select(*later.current().columns)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert len([e for e in os.listdir(f"{later.root}/lines") if e.startswith("epoch=")]) == 3

    # the same tables, but without ledger rows
    os.makedirs(f"{work_dir}/other")
    for name in ("blocked_debtors", "judicial_cases"):
        spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(f"{work_dir}/other", name))
    spark.read.parquet(table_path(sf0001, "ledger_moves")).limit(0).write.parquet(table_path(f"{work_dir}/other", "ledger_moves"))
    unlisted = MailIntakeStream(spark, f"{work_dir}/src", f"{work_dir}/other", work_dir=f"{work_dir}/state")
    unlisted.run()
    assert unlisted.root == later.root and unlisted.current().count() > got.count()


def test_stream_starts_over_when_a_snapshot_is_replaced(spark, sf0001, work_dir):
    raw, source = Tables(spark, sf0001).mail_feed, f"{work_dir}/src"
    os.makedirs(source)

    def deliver(rows, name):
        rows.coalesce(1).write.parquet(f"{work_dir}/{name}")
        part = next(f for f in os.listdir(f"{work_dir}/{name}") if f.endswith(".parquet"))
        os.replace(f"{work_dir}/{name}/{part}", f"{source}/feed.parquet")

    current = lambda: MailIntakeStream(spark, source, sf0001, work_dir=f"{work_dir}/state")
    deliver(raw.filter("line_no % 3 = 0"), "first")
    first = current()
    first.run()
    deliver(raw, "second")
    second = current()
    second.run()
    got, batch = second.current(), mail.intake_job(spark, sf0001).select(*second.current().columns)
    assert second.root != first.root and got.exceptAll(batch).count() == batch.exceptAll(got).count() == 0
    assert current().root == second.root


def test_message_window_follows_the_session_time_zone(spark):
    rows = [(1, "carteira@vivenda-urbana.example", "base", "2026-12-01 23:00:00", "a.zip"), (2, "carteira@vivenda-urbana.example", "base", "2026-12-02 00:30:00", "b.zip")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/Sao_Paulo", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            messages = spark.createDataFrame(rows, "message_id long, remetente string, assunto string, recebido_em string, anexo string")
            found = select_feed_messages(messages.withColumn("recebido_em", F.col("recebido_em").cast("timestamp")), require_all=False)
            assert [r.message_id for r in found.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_junk_amounts_of_returns_are_null(spark, sf0001, work_dir):
    t = Tables(spark, sf0001)
    ledger = mail.valid_ledger(mail.treat_ledger(t.ledger_moves)).withColumn("valor", F.lit("12a,50"))
    kept = mail.kept(mail.treat_creditor(t.mail_feed)).limit(0)
    settled = mail.settlement(kept, ledger, t.blocked_debtors)
    assert {r.valor for r in mail.returns(ledger, kept, t.blocked_debtors, t.judicial_cases, settled, t.mail_feed).collect()} == {None}
