"""Mail intake kept current while snapshot lines arrive as a stream.

Snapshot lines are read with Structured Streaming from Parquet files; a number
of files or, without one, their size bounds each micro-batch. Each micro-batch is
handled in ``foreachBatch``:

1. the batch's lines are committed to a ``lines`` table under the stream's
   shared folder, as the epoch's own partition, written to a fresh folder
   and renamed into place; an epoch that is replayed after a restart finds
   its partition committed and skips the write, so no line is lost or
   repeated;
2. the debtors the batch can change are found (debtors of its lines and
   debtors sharing a key with them: a later line can change a debtor's
   aging decision or which line of a key is first), and only their intake
   rows are recomputed with the batch stages (treat, eligibility,
   anti-join with the valid ledger, routing); the rows and the list of
   touched debtors are committed as the epoch's update.

Lines and the stream's checkpoint belong to the source path, so a restart
continues after the last completed batch, also when files were added. Each file
is read once. When a file that was read has since changed, such as a snapshot
delivered anew under its old name, the stream starts over from the files as
they are. Updates depend on the ledger, the lists and the code as well: when one
of these changes, the intake is built anew from the committed lines.

The current intake takes, for
each debtor, its rows from the latest update that touched it. A batch
treats only the lines of the debtors and keys it touches; finding them is a
semi-join against the committed lines. The first batch has no earlier lines to
search. Batches bounded by size keep the number of those searches small, however
many files hold the lines.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.keys import join_parts
from acerto.functions.text import digits
from acerto.plans import mail
from acerto.session import share
from acerto.plans.store import filesystem, input_fingerprint, path_exists, run_root
from acerto.sources.tables import Tables, table_path

#: Bytes of new files that one micro-batch takes at most, or nearly so, when no number of files is given.
BATCH_BYTES = 1 << 30
OUTPUT_COLUMNS = ("chave", "cpfcnpj", "vencimento", "valor", "route")


def _commit(spark: SparkSession, df: DataFrame, final: str, scratch: str) -> None:
    """Write ``df`` to a fresh folder and rename it to ``final`` unless ``final`` is already committed."""
    if path_exists(spark, f"{final}/_SUCCESS"):
        return
    tmp = f"{scratch}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(tmp)
    fs, src = filesystem(spark, tmp)
    _, dst = filesystem(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not path_exists(spark, f"{final}/_SUCCESS"):
        raise RuntimeError(f"could not commit {final}")


def source_files(spark: SparkSession, source: str) -> list[list]:
    """Path, size and modification time of every file of the source."""
    fs, p = filesystem(spark, source)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append([f.getPath().toString(), f.getLen(), f.getModificationTime()])
    return found


class MailIntakeStream:
    """A restartable streaming intake over snapshot files, with static ledger, block list and judicial list."""

    def __init__(self, spark: SparkSession, source: str, folder: str, work_dir: str | None = None,
                 profile: mail.MailProfile = mail.PROFILE, max_files_per_trigger: int | None = 1):
        self.spark = spark
        self.source = source
        self.tables = Tables(spark, folder)
        self.profile = profile
        from acerto.plans.runs import code_fingerprint
        statics = [table_path(folder, n) for n in ("ledger_moves", "blocked_debtors", "judicial_cases")]
        stamp = {"inputs": input_fingerprint(spark, statics), "profile": dataclasses.asdict(profile), "code": code_fingerprint()}
        self.root = self._current_root(f"{run_root(spark, work_dir, 'mail_stream')}/{self._digest(source)}")
        self.results = f"{self.root}/results/{self._digest(stamp)}"
        self.max_files = max_files_per_trigger
        self.schema = spark.read.parquet(source).schema

    @staticmethod
    def _digest(value) -> str:
        return hashlib.sha256(json.dumps(value, default=str, sort_keys=True).encode()).hexdigest()[:20]

    def _current_root(self, base: str) -> str:
        """The folder of the lines read so far, or a new one if any file read for it has changed."""
        files = {f[0]: f[1:] for f in source_files(self.spark, self.source)}
        number = self._last(base, "start=")
        if number >= 0:
            read = self.spark.read.parquet(f"{base}/start={number}/files/*").collect()
            if all(files.get(r.path, [r.size, r.time]) == [r.size, r.time] for r in read):
                return f"{base}/start={number}"
        return f"{base}/start={number + 1}"

    def _note_files(self) -> None:
        """Record the size and time of every file before the stream reads it."""
        files = self.spark.createDataFrame(source_files(self.spark, self.source), "path string, size long, time long")
        files.coalesce(1).write.parquet(f"{self.root}/files/{uuid.uuid4().hex}")

    def _epochs(self, folder: str, prefix: str = "epoch=") -> list[int]:
        """The numbers of the folders under ``folder`` whose name starts with ``prefix``."""
        fs, p = filesystem(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [int(n.split("=")[1]) for n in names if n.startswith(prefix)]

    def _last(self, folder: str, prefix: str = "epoch=") -> int:
        """The highest of these numbers, or -1."""
        return max(self._epochs(folder, prefix), default=-1)

    def _catch_up(self) -> None:
        """Treat the ledger once, and build the intake of lines that were committed under another ledger or code."""
        lv = mail.valid_ledger(mail.treat_ledger(self.tables.ledger_moves, self.profile)).select("chave")
        _commit(self.spark, lv, f"{self.results}/ledger", f"{self.root}/_incoming")
        last = self._last(f"{self.root}/lines")
        if last > self._last(f"{self.results}/updates"):
            self._update_all(f"epoch={last:012d}")

    def _update_all(self, tag: str) -> None:
        """Commit the intake of all lines as one update that touches every debtor."""
        lines = self._lines()
        debtors = self._keyed(lines).select(F.col("_d").alias("debtor")).filter("debtor is not null").distinct()
        self._update(tag, debtors, self._intake(lines))

    def _update(self, tag: str, debtors: DataFrame, rows: DataFrame) -> None:
        _commit(self.spark, debtors, f"{self.results}/touched/{tag}", f"{self.root}/_incoming")
        _commit(self.spark, rows, f"{self.results}/updates/{tag}", f"{self.root}/_incoming")

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/lines/epoch=*")

    def _intake(self, lines: DataFrame) -> DataFrame:
        t = self.tables
        kept = mail.kept(mail.treat_creditor(lines))
        lv = self.spark.read.schema("chave string").parquet(f"{self.results}/ledger")
        return mail.intake(kept, lv, t.blocked_debtors, t.judicial_cases, self.profile).select(*OUTPUT_COLUMNS)

    @staticmethod
    def _keyed(lines: DataFrame) -> DataFrame:
        return lines.withColumn("_d", digits("cpfcnpj_cliente")).withColumn(
            "_k", join_parts("numero_contrato", "parcela", blank_is_missing=True))

    def _batch(self, batch: DataFrame, epoch: int) -> None:
        """Commit the batch's lines, then recompute and commit the intake of the debtors it can change.

        A debtor's intake rows depend on its own lines (aging) and on every
        line holding one of its keys (which line comes first). Debtors with
        a new line, and debtors sharing a key with a new line, are touched;
        their rows are recomputed from the lines of those debtors and of
        those keys. Every other debtor's rows stay as they were.
        """
        tag = f"epoch={epoch:012d}"
        _commit(self.spark, batch, f"{self.root}/lines/{tag}", f"{self.root}/_incoming")
        if path_exists(self.spark, f"{self.results}/updates/{tag}/_SUCCESS"):
            return
        if self._epochs(f"{self.root}/lines") == [epoch]:
            self._update_all(tag)
            return
        lines = self._keyed(self._lines())
        new = self._keyed(batch)
        new_keys = new.select(F.col("_k").alias("_nk")).filter(F.col("_nk").isNotNull()).distinct()
        sharing = lines.join(new_keys, F.col("_k") == F.col("_nk"), "left_semi").select("_d")
        touched = new.select("_d").unionByName(sharing).filter(F.col("_d").isNotNull()).distinct()
        touched = share(touched.withColumnRenamed("_d", "_t"))
        of_debtors = lines.join(touched, F.col("_d") == F.col("_t"), "left_semi")
        their_keys = of_debtors.select(F.col("_k").alias("_rk")).filter(F.col("_rk").isNotNull()).distinct()
        related = lines.join(touched, F.col("_d") == F.col("_t"), "left").join(
            their_keys, F.col("_k") == F.col("_rk"), "left").filter(
            F.col("_t").isNotNull() | F.col("_rk").isNotNull()).drop("_t", "_rk", "_d", "_k")
        rows = self._intake(related).join(touched, F.col("cpfcnpj") == F.col("_t"), "left_semi")
        self._update(tag, touched.select(F.col("_t").alias("debtor")), rows)

    def run(self) -> None:
        """Process every line available now, then stop; a later call continues from the checkpoint."""
        self._note_files()
        self._catch_up()
        bound = ("maxBytesPerTrigger", BATCH_BYTES) if self.max_files is None else ("maxFilesPerTrigger", self.max_files)
        reader = self.spark.readStream.schema(self.schema).option(*bound)
        fs, p = filesystem(self.spark, self.source)
        if fs.getFileStatus(p).isFile():
            # A file source watches a folder: watch the file's folder, matching only its name.
            reader = reader.option("pathGlobFilter", p.getName())
            stream = reader.parquet(p.getParent().toString())
        else:
            stream = reader.parquet(self.source)
        q = (stream.writeStream.foreachBatch(self._batch)
                   .option("checkpointLocation", f"{self.root}/checkpoint")
                   .trigger(availableNow=True).start())
        q.awaitTermination()

    def current(self) -> DataFrame:
        """The intake now: for each debtor, its rows from the latest batch that touched it."""
        if self._last(f"{self.results}/updates") < 0:
            self._catch_up()
            return self._intake(self.spark.createDataFrame([], self.schema))
        updates = self.spark.read.parquet(f"{self.results}/updates")
        touched = self.spark.read.parquet(f"{self.results}/touched")
        latest = touched.groupBy("debtor").agg(F.max("epoch").alias("_last"))
        return (updates.join(latest, (F.col("cpfcnpj") == F.col("debtor")) & (F.col("epoch") == F.col("_last")),
                             "left_semi")
                       .select(*OUTPUT_COLUMNS))


def mail_intake_stream(spark: SparkSession, source: str, folder: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    s = MailIntakeStream(spark, source, folder, work_dir, max_files_per_trigger=max_files_per_trigger)
    s.run()
    return s.current()


def mail_intake_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's snapshot file through the intake and return the final state."""
    return mail_intake_stream(spark, table_path(folder, "mail_feed"), folder)
