"""Landed e-mail messages (``.eml`` files) as the message index the feed selection reads.

Each message file is one ``binaryFile`` row, parsed on the executors with
the standard ``email`` package inside ``mapInArrow``; the output has one
row per message and attachment (a message without attachments gives one
row with a null attachment), matching the ``inbox_messages`` table.
"""

from __future__ import annotations

import datetime as dt
import email
import email.policy
import email.utils
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = ("path string, remetente string, assunto string, recebido_em timestamp, anexo string, "
                  "anexo_bytes long")
_ARROW = pa.schema([("path", pa.string()), ("remetente", pa.string()), ("assunto", pa.string()),
                    ("recebido_em", pa.timestamp("us")), ("anexo", pa.string()), ("anexo_bytes", pa.int64())])


def _rows(path: str, content: bytes) -> Iterator[dict]:
    msg = email.message_from_bytes(content, policy=email.policy.default)
    sender = email.utils.parseaddr(str(msg.get("From", "")))[1] or None
    subject = str(msg.get("Subject", "")) or None
    when = None
    if msg.get("Date"):
        parsed = email.utils.parsedate_to_datetime(str(msg["Date"]))
        if parsed.tzinfo is not None:
            parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        when = parsed
    found = False
    for part in msg.iter_attachments():
        name = part.get_filename()
        if name is None:
            continue
        payload = part.get_payload(decode=True) or b""
        found = True
        yield {"path": path, "remetente": sender, "assunto": subject, "recebido_em": when, "anexo": name,
               "anexo_bytes": len(payload)}
    if not found:
        yield {"path": path, "remetente": sender, "assunto": subject, "recebido_em": when, "anexo": None,
               "anexo_bytes": None}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out = []
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            out.extend(_rows(path, content))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW)


def read_messages(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per landed message and attachment: sender, subject, received time, attachment name and size."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInArrow(_parse, MESSAGE_SCHEMA)
