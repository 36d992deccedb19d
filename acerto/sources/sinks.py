"""Exports for the agency's loaders: delimited text per route, optionally zipped.

Typed columns are laid out as text at the edge: decimals with a comma as
decimal mark and dates day-first. Route outputs are written with
``partitionBy``, one folder per route, by every task in parallel. Zipped
bundles are written by the executors themselves, one archive per task and
route, so no route is ever gathered into a single task.
"""

from __future__ import annotations

import contextlib
import csv
import io
import uuid
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from acerto.functions.dates import format_date
from acerto.functions.money import format_money


def as_export_text(df: DataFrame, decimal: str = ",", date_format: str = "dd/MM/yyyy",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Every column as export text: decimals with ``decimal``, dates day-first, null as empty."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in keep:
            cols.append(c)
        elif isinstance(f.dataType, DecimalType):
            cols.append(format_money(c, decimal).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(format_date(c, date_format).alias(f.name))
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(format_date(c, date_format + " HH:mm:ss").alias(f.name))
        else:
            cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = ";", decimal: str = ",",
                    partition_by: str | None = None, skip_empty: bool = True) -> bool:
    """Write header CSV; returns False (writing nothing) for an empty table when ``skip_empty``."""
    if skip_empty and df.isEmpty():
        return False
    out = as_export_text(df, decimal, keep=(partition_by,) if partition_by else ())
    w = out.write.mode("errorifexists").option("header", True).option("sep", sep).option("emptyValue", "")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)
    return True


@contextlib.contextmanager
def packed_text(archive: zipfile.ZipFile, name: str) -> Iterator[io.TextIOWrapper]:
    """A new text member of ``archive``, packed as it is written, so its size takes no memory."""
    with archive.open(name, "w", force_zip64=True) as member, io.TextIOWrapper(member, encoding="utf-8", newline="") as text:
        yield text


def _zip_writer(path: str, by: str, headings: list[str], sep: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        filesystem, base = pafs.FileSystem.from_uri(path)
        names, writers, rows = {}, {}, {}
        with contextlib.ExitStack() as opened:
            for pdf in frames:
                for route, g in pdf.groupby(by, dropna=False, sort=False):
                    route = str(route)
                    if route not in writers:
                        target = f"{base}/{by}={route}"
                        filesystem.create_dir(target, recursive=True)
                        names[route], rows[route] = f"{target}/part-{part:05d}.zip", 0
                        out = opened.enter_context(filesystem.open_output_stream(names[route]))
                        archive = opened.enter_context(zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED))
                        text = opened.enter_context(packed_text(archive, f"{route}.csv"))
                        text.write("\ufeff")
                        writers[route] = csv.writer(text, delimiter=sep, lineterminator="\r\n")
                        writers[route].writerow(headings)
                    writers[route].writerows(g.drop(columns=by).itertuples(index=False, name=None))
                    rows[route] += len(g)
        yield pd.DataFrame([(r, names[r], rows[r]) for r in names], columns=["route", "file", "rows"])

    return run


def write_bundle(df: DataFrame, path: str, by: str = "route", archive: bool = False, sep: str = ";",
                 decimal: str = ",") -> DataFrame:
    """One output per route under ``path``; returns one row per written file with its row count.

    Without ``archive`` this is a partitioned CSV write. With it, each task
    zips its rows of each route into ``<by>=<route>/part-<task>.zip``; file
    names depend only on the task's partition, so a retried task rewrites
    its own archive instead of adding one.
    """
    text = as_export_text(df, decimal, keep=(by,))
    columns = [c for c in text.columns if c != by]
    if not archive:
        text.write.mode("errorifexists").option("header", True).option("sep", sep).partitionBy(by).csv(path)
        files = df.sparkSession.read.option("header", True).option("sep", sep).csv(path)
        return files.groupBy(by).agg(F.count(F.lit(1)).alias("rows")).withColumnRenamed(by, "route").select(
            "route", F.lit(path).alias("file"), "rows")
    plain = text.toDF(*[c if c == by else f"_{k}" for k, c in enumerate(text.columns)])  # headings may hold dots
    return plain.mapInPandas(_zip_writer(path, by, columns, sep), "route string, file string, rows long")


def _join_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Writes each file from its heading and its parts, copied as bytes one after the other."""
    from pyarrow import fs as pafs

    for frame in frames:
        for row in frame.itertuples():
            filesystem, target = pafs.FileSystem.from_uri(row.file)
            filesystem.create_dir(target.rpartition("/")[0], recursive=True)
            attempt = f"{target}.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(attempt) as out:
                out.write(f"{row.heading}\r\n".encode())
                for part in row.parts:
                    with filesystem.open_input_stream(pafs.FileSystem.from_uri(part)[1]) as source:
                        while block := source.read(1 << 22):
                            out.write(block)
            filesystem.move(attempt, target)  # a repeated task writes the same file again
            yield pd.DataFrame({"name": [row.name], "file": [row.file]})


def write_ordered_files(lines: DataFrame, headings: dict[str, str], path: str, order: Sequence[str]) -> DataFrame:
    """One text file ``<path>/<name>.csv`` for each name (letters, digits, ``_``) in ``lines`` (name, line), sorted by ``order``.

    All tasks sort and write parts of every file side by side. The parts of a
    file are then copied together behind its heading, so no task ever holds or
    sorts a whole file. Names without lines get no file. Returns (name, file).
    """
    spark = lines.sparkSession
    parts = f"{path}/_parts"
    by = [F.col("name"), *map(F.col, order)]
    sorted_lines = lines.repartitionByRange(*by).sortWithinPartitions(*by)
    sorted_lines.select("name", "line").write.partitionBy("name").option("lineSep", "\r\n").text(parts)
    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(parts).where(F.col("length") > 0)
    name = F.regexp_extract("path", r"/name=([^/]*)/", 1)
    # one row for each part written; the number in its name follows the order of the lines
    found = written.select(name.alias("name"), "path").groupBy("name").agg(F.array_sort(F.collect_list("path")).alias("parts"))
    titles = spark.createDataFrame([(n, h, f"{path}/{n}.csv") for n, h in headings.items()], "name string, heading string, file string")
    jobs = found.join(titles, "name").select("name", "heading", "file", "parts")
    return spark.createDataFrame(jobs.repartition("name").mapInPandas(_join_parts, "name string, file string").collect(), "name string, file string")
