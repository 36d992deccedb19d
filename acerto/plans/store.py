"""Persisted, resumable stage outputs in a shared folder.

A run writes each stage's output as Parquet under
``<root>/<run_key>/<stage>``. The key is a fingerprint of the inputs (paths,
sizes and modification times) and the parameters, so a rerun after a stop
finds the stages already completed and continues with the next one. A
stage is written to a fresh temporary folder and renamed into place only
after Spark has committed it, so a stage folder is either complete or
absent. Publishing a run adds a marker named by time and key; the newest
marker is the current output, which replaces the previous run's in one
step without deleting anything.

``root`` must be shared by the whole cluster; ``run_root`` takes it from
``spark.checkpoint.dir`` when no folder is given.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from acerto.session import checkpoint_dir


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> list:
    """Size and modification time of every input path (recursively for folders)."""
    out = []
    for path in paths:
        fs, p = filesystem(spark, path)
        if not fs.exists(p):
            out.append([path, None])
            continue
        it = fs.listFiles(p, True)
        size, mtime, n = 0, 0, 0
        while it.hasNext():
            st = it.next()
            size += st.getLen()
            mtime = max(mtime, st.getModificationTime())
            n += 1
        out.append([path, size, mtime, n])
    return out


def run_root(spark: SparkSession, work_dir: str | None, name: str) -> str:
    base = work_dir or checkpoint_dir(spark)
    if not base:
        raise RuntimeError("no shared work folder: pass work_dir or set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/acerto/{name}"


class StageStore:
    """Stage outputs of one run, keyed by inputs and parameters.

    ``hooks`` maps a stage name to a user transform applied to that stage's
    output before it is committed (a post-processing hook); runs apply
    hooks named after an input table to that input before any stage reads it.
    Hooked runs should pass a distinct ``params`` entry so their outputs are
    kept apart from unhooked ones.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: Iterable[str], params: dict,
                 hooks: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark = spark
        self.hooks = hooks or {}
        self.root = root.rstrip("/")
        digest = json.dumps({"inputs": input_fingerprint(spark, inputs), "params": params}, sort_keys=True,
                            default=str)
        self.key = hashlib.sha256(digest.encode()).hexdigest()[:20]
        self.base = f"{self.root}/runs/{self.key}"

    def path(self, stage: str) -> str:
        return f"{self.base}/{stage}"

    def done(self, stage: str) -> bool:
        return path_exists(self.spark, f"{self.path(stage)}/_SUCCESS")

    def _read_json(self, path: str):
        fs, p = filesystem(self.spark, path)
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_json(self, path: str, value) -> None:
        fs, p = filesystem(self.spark, path)
        out = fs.create(p, True)
        out.write(bytearray(json.dumps(value).encode("utf-8")))
        out.close()

    def read(self, stage: str) -> DataFrame:
        """Read a committed stage with the schema recorded at commit (empty outputs have no files)."""
        schema = StructType.fromJson(self._read_json(f"{self.path(stage)}/_schema.json"))
        return self.spark.read.schema(schema).parquet(self.path(stage))

    def counts(self, stage: str) -> dict[str, int]:
        """The figures that a committed stage recorded while it was written."""
        return self._read_json(f"{self.path(stage)}/_counts.json")

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None,
              counts: dict[str, Column] | None = None) -> DataFrame:
        """Return the persisted output of ``name``, computing and committing it when absent.

        ``counts`` are aggregates over the output, taken while it is written.
        """
        if not self.done(name):
            tmp = f"{self.base}/_incoming/{name}-{uuid.uuid4().hex}"
            df = build()
            if name in self.hooks:
                df = df.transform(self.hooks[name])
            seen = Observation() if counts else None
            if seen is not None:
                df = df.observe(seen, *[c.alias(k) for k, c in counts.items()])
            w = df.write.mode("errorifexists")
            if partition_by:
                w = w.partitionBy(partition_by)
            w.parquet(tmp)
            fs, src = filesystem(self.spark, tmp)
            self._write_json(f"{tmp}/_schema.json", self._stored_schema(df, partition_by).jsonValue())
            if seen is not None:
                self._write_json(f"{tmp}/_counts.json", seen.get)
            _, dst = filesystem(self.spark, self.path(name))
            fs.mkdirs(dst.getParent())
            if not fs.rename(src, dst) and not self.done(name):
                raise RuntimeError(f"could not commit stage {name} to {self.path(name)}")
        return self.read(name)

    @staticmethod
    def _stored_schema(df: DataFrame, partition_by: str | None) -> StructType:
        """Schema as Spark reads the stage back: partition columns come last."""
        if not partition_by:
            return df.schema
        fields = [f for f in df.schema.fields if f.name != partition_by]
        return StructType(fields + [df.schema[partition_by]])

    def publish(self) -> str:
        """Mark this run as the current one; earlier runs stay on disk untouched."""
        marker = f"{self.root}/published/{int(time.time() * 1000):015d}-{self.key}"
        fs, p = filesystem(self.spark, marker)
        if not fs.exists(p):
            fs.create(p, False).close()
        return marker


def current_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the most recently published run under ``root``."""
    fs, p = filesystem(spark, f"{root.rstrip('/')}/published")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    return f"{root.rstrip('/')}/runs/{names[-1].split('-', 1)[1]}" if names else None
