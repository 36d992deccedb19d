"""Delivered files: delimited text, ZIP archives and XLSX workbooks, read in parallel.

Archives and workbooks are listed with Spark's ``binaryFile`` source, one
row per file, and opened on the executors inside ``mapInArrow`` with the
standard library (``zipfile``, ``csv``, ``xml.etree``). Workbooks are loaded
whole, archives piece by piece. Many deliveries are therefore read in parallel, and only
each file's header row reaches the driver, to name the columns. Every
value is read as text; typing happens later in the treat stages.
"""

from __future__ import annotations

import contextlib
import csv
import io
import posixpath
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.functions.text import strip
from acerto.operators.shaping import match_headers

ROW_SCHEMA = "path string, member string, row_no long, values array<string>"
_ARROW_ROWS = pa.schema([("path", pa.string()), ("member", pa.string()), ("row_no", pa.int64()),
                         ("values", pa.list_(pa.string()))])
_BATCH = 10_000


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ";", encoding: str = "UTF-8",
                   multi_line: bool = False) -> DataFrame:
    """Header CSV or TSV as all-text columns; a UTF-8 byte-order mark is dropped by the reader."""
    return spark.read.csv(paths, header=True, sep=sep, encoding=encoding, escape='"', multiLine=multi_line,
                          inferSchema=False)


def pick_member(names: Sequence[str], member: str | None = None, prefer: str | None = None) -> str | None:
    """The member to read: a named one, else a TXT whose name holds ``prefer``, else the first CSV, else a TXT."""
    files = [n for n in names if not n.endswith("/")]
    if member is not None:
        return member if member in files else None
    lower = {n: n.lower() for n in files}
    if prefer:
        for n in files:
            if lower[n].endswith(".txt") and prefer.lower() in lower[n]:
                return n
    for n in files:
        if lower[n].endswith(".csv"):
            return n
    for n in files:
        if lower[n].endswith(".txt"):
            return n
    return None


def _records(archive: zipfile.ZipFile, member: str, sep: str, password: bytes | None = None) -> Iterator[list[str]]:
    """Records of a delimited member (UTF-8, byte-order mark optional), unpacked as they are read; blank lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    with archive.open(member, pwd=password) as packed:
        text = io.TextIOWrapper(packed, encoding="utf-8-sig", errors="replace", newline="")
        yield from filter(None, csv.reader(text, delimiter=sep, quotechar='"'))


def _emit(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    buf = []
    for r in rows:
        buf.append(r)
        if len(buf) >= _BATCH:
            yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_ROWS.names, b)) for b in buf], schema=_ARROW_ROWS)
            buf = []
    if buf:
        yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_ROWS.names, b)) for b in buf], schema=_ARROW_ROWS)


def _found_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Path of each archive, with its content only where tasks cannot open the path themselves."""
    found = spark.read.format("binaryFile").load(paths)
    first = found.select("path").first()
    try:
        fs.FileSystem.from_uri(first["path"] if first else "file:///")
    except (OSError, ValueError, NotImplementedError):
        return found.select("path", "content")
    return found.select("path", F.lit(None).cast("binary").alias("content"))


@contextlib.contextmanager
def _opened(path: str, content: pa.BinaryScalar) -> Iterator[zipfile.ZipFile]:
    """An archive that is read piece by piece, so that its size takes no memory."""
    with contextlib.ExitStack() as opened:
        if content.is_valid:
            source = pa.BufferReader(content.as_buffer())
        else:
            store, at = fs.FileSystem.from_uri(path)
            source = io.BufferedReader(opened.enter_context(store.open_input_file(at)), 1 << 20)
        yield opened.enter_context(zipfile.ZipFile(source))


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, zipfile.ZipFile]]:
    """Path and opened archive of each row of ``_found_archives``."""
    for b in batches:
        for path, content in zip(b.column("path").to_pylist(), b.column("content"), strict=True):
            with _opened(path, content) as archive:
                yield path, archive


def _members(batches: Iterator[pa.RecordBatch], member: str | None, prefer: str | None, sep: str, all_csv: bool,
             password: str | None) -> Iterator[tuple[str, str, list[str], Iterator[list[str]]]]:
    """Archive, name, header and further records of each member to read."""
    for path, archive in _archives(batches):
        names = archive.namelist()
        chosen = [n for n in names if n.lower().endswith(".csv")] if all_csv else [pick_member(names, member, prefer)]
        if not chosen or chosen == [None]:
            raise ValueError(f"{path}: no readable member among {names}")
        for m in chosen:
            records = _records(archive, m, sep, password.encode() if password else None)
            yield path, m, [h.replace("\ufeff", "").strip() for h in next(records, [])], records


def _zip_headers(*choice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, header, _ in _members(batches, *choice):
            yield pa.RecordBatch.from_pydict({"header": pa.array([header], pa.list_(pa.string()))})

    return run


def _zip_rows(member: str | None, prefer: str | None, sep: str, all_csv: bool, password: str | None, names: Sequence[str] = ()):
    """Reads path, member, row_no and the columns called ``names``, as ``_0``, ``_1`` and so on."""
    types = pa.schema([("path", pa.string()), ("member", pa.string()), ("row_no", pa.int64()), *((f"_{k}", pa.string()) for k in range(len(names)))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, m, header, records in _members(batches, member, prefer, sep, all_csv, password):
            at = [header.index(n) if n in header else None for n in names]
            for first, rows in _numbered(records):
                yield _batch([[path] * len(rows), [m] * len(rows), range(first, first + len(rows)), *_columns(rows, at)], types)

    return run


def _read_members(spark: SparkSession, paths: str | Sequence[str], *choice) -> DataFrame:
    """Members of each archive as all-text rows, each named by its own header.

    The headers are read first, and only distinct ones reach the driver. Each
    member is then read once, its values straight into their columns.
    """
    found = _found_archives(spark, paths)
    headers = found.mapInArrow(_zip_headers(*choice), "header array<string>").distinct().collect()
    names = list(dict.fromkeys(n for h in headers for n in h["header"]))
    schema = ", ".join(["path string, member string, row_no long", *(f"_{k} string" for k in range(len(names)))])
    rows = found.mapInArrow(_zip_rows(*choice, names), schema)
    return rows.select("path", "member", "row_no", *[F.col(f"_{k}").alias(n) for k, n in enumerate(names)])


def _numbered(records: Iterator[list[str]]) -> Iterator[tuple[int, tuple[list[str], ...]]]:
    """Records in groups, each with the number of its first record, counted from 1."""
    first = 1
    for rows in batched(records, _BATCH):
        yield first, rows
        first += len(rows)


def _columns(rows: Sequence[list[str]], at: Sequence[int | None]) -> list[list[str | None]]:
    """The values at each position of ``at``; null where a record is too short or has no such column."""
    return [[None] * len(rows) if k is None else [r[k] if k < len(r) else None for r in rows] for k in at]


def _batch(columns: Sequence[Iterable], types: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.types, strict=True)], schema=types)


def _table_from_rows(rows: DataFrame, keys: Sequence[str] = ("path", "member")) -> DataFrame:
    """Name the columns from each file's header row (row 0); only distinct header rows reach the driver."""
    clean = F.transform("values", lambda x: strip(F.replace(x, F.lit("\ufeff"), F.lit(""))))
    head = rows.filter(F.col("row_no") == 0).select(*keys, clean.alias("_header"))
    names = dict.fromkeys(n for h in head.select("_header").distinct().collect() for n in h["_header"])
    body = rows.filter(F.col("row_no") > 0).join(head, list(keys))
    at = {n: F.array_position("_header", n).cast("int") for n in names}
    return body.select(*keys, "row_no", *[F.when(at[n] > 0, F.try_element_at("values", at[n])).alias(n) for n in names])


def read_zipped_csv(spark: SparkSession, paths: str | Sequence[str], member: str | None = None,
                    prefer: str | None = None, sep: str = ";", password: str | None = None) -> DataFrame:
    """One member of each archive (named, preferred TXT, first CSV, or TXT) as all-text rows.

    Archives are read in parallel, one per task; a ZipCrypto ``password``
    is supported by the standard library. Fails when an archive has no
    readable member.
    """
    return _read_members(spark, paths, member, prefer, sep, False, password)


def read_deliveries(spark: SparkSession, paths: str | Sequence[str], accepted: Mapping[str, Sequence[str]],
                    required: Sequence[str] = (), prefer: str | None = None, sep: str = ";") -> DataFrame:
    """The data member of each archive as all-text columns, whatever order and spelling its header has.

    ``accepted`` names the columns and the other names each may be delivered
    under (see ``shaping.match_headers``); columns that a file lacks are null.
    ``path`` is the archive and ``row_no`` counts its records from 1. A file
    without one of the ``required`` columns stops the job with its name.
    """
    names = list(accepted)
    types = pa.schema([("path", pa.string()), ("row_no", pa.int64())] + [(n, pa.string()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, archive in _archives(batches):
            member = pick_member(archive.namelist(), prefer=prefer)
            if member is None:
                raise ValueError(f"{path}: no readable member among {archive.namelist()}")
            records = _records(archive, member, sep)
            at = match_headers(next(records, []), accepted)
            if missing := [c for c in required if c not in at]:
                raise ValueError(f"{path}: missing required columns {missing} in {member}")
            for first, rows in _numbered(records):
                yield _batch([[path] * len(rows), range(first, first + len(rows)), *_columns(rows, [at.get(n) for n in names])], types)

    return _found_archives(spark, paths).mapInArrow(run, ", ".join(["path string", "row_no long", *(f"`{n}` string" for n in names)]))


def number_lines(rows: DataFrame, name: str = "line_no") -> DataFrame:
    """``rows`` of several files with one running number, files in the order of their path.

    ``rows`` is read twice, so it should be a written table. The counts per
    file are one row each.
    """
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("_lines"))
    offsets = counts.select(F.col("path").alias("_path"), F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    return rows.join(offsets, F.col("path") == F.col("_path")).withColumn(name, F.col("_before") + F.col("row_no")).drop("_path", "_before", "row_no")


def read_zip_members(spark: SparkSession, paths: str | Sequence[str], sep: str = ";",
                     password: str | None = None) -> DataFrame:
    """Every CSV member of each archive stacked, with an ``origem`` tag from the member name.

    ``extrajudicial`` is tested before ``judicial``, since the first name contains the second.
    """
    out = _read_members(spark, paths, None, None, sep, True, password)
    name = F.lower("member")
    return out.withColumn("origem", F.when(name.contains("extrajudicial"), "extrajudicial")
                          .when(name.contains("judicial"), "judicial").otherwise(F.lit(None)))


# ------------------------------------------------------------------ XLSX

def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _elements(book: zipfile.ZipFile, member: str, name: str) -> Iterator[ET.Element]:
    """Each element called ``name`` of an XML member, dropped again before the next one is read."""
    with book.open(member) as stream:
        for _, element in ET.iterparse(stream):
            if element.tag.endswith("}" + name):
                yield element
                element.clear()


def _text(element: ET.Element) -> str:
    """All text and values below an element, without formulas."""
    return "".join(part.text or "" for part in element.iter() if part.tag.endswith(("}t", "}v")))


def workbook_rows(content: bytes, sheet: int = 0) -> Iterator[list[str]]:
    """Rows of one worksheet of an XLSX workbook as text, streamed row by row; rows without cells are left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        targets = {link.get("Id"): link.get("Target") for link in _elements(book, "xl/_rels/workbook.xml.rels", "Relationship")}
        ids = [value for s in _elements(book, "xl/workbook.xml", "sheet") for name, value in s.items() if name.endswith("}id")]
        table = "xl/sharedStrings.xml"
        strings = [_text(item) for item in _elements(book, table, "si")] if table in book.namelist() else []
        for row in _elements(book, posixpath.join("/xl", targets[ids[sheet]])[1:], "row"):
            line: list[str] = []
            for cell in row:
                value = _text(cell)
                at = _col_index(cell.get("r")) if cell.get("r") else len(line)
                line += [""] * (at + 1 - len(line))
                line[at] = strings[int(value)] if value and cell.get("t") == "s" else value
            if line:
                yield line


def read_workbook(spark: SparkSession, paths: str | Sequence[str], sheet: int = 0) -> DataFrame:
    """One worksheet of each workbook as all-text rows, the first row naming the columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for b in batches:
                for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                    for i, values in enumerate(workbook_rows(content, sheet)):
                        yield path, f"sheet{sheet}", i, values
        yield from _emit(rows())

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return _table_from_rows(files.mapInArrow(run, ROW_SCHEMA))


def landed_files(spark: SparkSession, paths: str | Sequence[str], min_mb: float = 1.0) -> DataFrame:
    """Size check of landed files without loading their content."""
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return files.withColumn("size_mb", F.col("length") / 1_048_576).withColumn(
        "truncated", F.col("length") < min_mb * 1_048_576)


def latest_snapshot(spark: SparkSession, pattern: str) -> str | None:
    """Path of the newest file matching a glob, by modification time; ZIP files win over CSV files."""
    files = spark.read.format("binaryFile").load(pattern).select("path", "modificationTime")
    zipped = F.lower("path").endswith(".zip")
    row = files.select(F.max_by("path", F.struct(zipped, F.col("modificationTime"))).alias("p")).first()
    return row["p"] if row else None
