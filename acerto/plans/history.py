"""The history of a creditor's items over its successive deliveries.

An item's version is a longest run of successive deliveries that list it with
the same values. The history keeps one row for each version, not one for each
item and delivery, so it grows with what changes. Each delivery cuts the
versions at its date and is then joined to its neighbours. A delivery may thus
come late or be delivered again, and the order of arrival never matters.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from acerto.plans import runs
from acerto.plans.store import filesystem

#: What a version of an item holds besides its key.
VALUES = ("cpfcnpj", "vencimento", "valor", "status_titulo", "tipo_parcela")


def _date(value: dt.date | None) -> Column:
    return F.lit(value).cast("date")


def add_delivery(versions: DataFrame | None, items: DataFrame, date: dt.date, dates: list[dt.date]) -> DataFrame:
    """``versions`` (chave, de, ate, values) with the delivery of ``date``, in the place of an earlier one of that date.

    ``items`` holds each key once; ``dates`` are those of all deliveries so
    far. A key's versions are read together: at most one for each delivery.
    """
    known = sorted({*dates, date})
    pieces = items.select("chave", _date(date).alias("de"), _date(date).alias("ate"), *VALUES)
    if versions is not None:
        before, after = max((d for d in known if d < date), default=None), min((d for d in known if d > date), default=None)
        covers = (F.col("de") <= _date(date)) & (F.col("ate") >= _date(date))
        whole = F.struct("de", "ate")
        left = F.when(F.col("de") < _date(date), F.struct(F.col("de"), _date(before).alias("ate")))
        right = F.when(F.col("ate") > _date(date), F.struct(_date(after).alias("de"), F.col("ate")))
        kept = F.when(covers, F.array_compact(F.array(left, right))).otherwise(F.array(whole))
        pieces = pieces.unionByName(versions.select("chave", F.explode(kept).alias("p"), *VALUES).select("chave", "p.de", "p.ate", *VALUES))
    number = lambda c: F.array_position(F.array(*map(_date, known)), F.col(c))
    in_order = Window.partitionBy("chave").orderBy("de")
    values = F.struct(*VALUES)
    goes_on = (number("de") == F.lag(number("ate")).over(in_order) + 1) & values.eqNullSafe(F.lag(values).over(in_order))
    numbered = pieces.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_version", F.sum("_new").over(in_order))
    return numbered.groupBy("chave", "_version").agg(F.min("de").alias("de"), F.max("ate").alias("ate"), *[F.first(c).alias(c) for c in VALUES]).drop("_version")


class DeliveryHistory:
    """The stored history of one creditor in a folder that all machines share.

    Every change is a new state beside the earlier ones; the newest complete
    state counts. A delivery that is refused or interrupted changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _state(self) -> tuple[int, str | None, list[dt.date]]:
        """Number, folder and delivery dates of the newest complete state."""
        fs, folder = filesystem(self.spark, f"{self.root}/complete")
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
        if not names:
            return 0, None, []
        marker = self.spark.read.text(f"{self.root}/complete/{names[-1]}").first()
        found = json.loads(marker["value"])
        return int(names[-1]), found["versions"], [dt.date.fromisoformat(d) for d in found["dates"]]

    def versions(self) -> DataFrame | None:
        """All versions (chave, de, ate, values); None before the first delivery."""
        _, path, _ = self._state()
        return self.spark.read.parquet(path) if path else None

    def extend(self, treated: DataFrame, date: dt.date, strict: bool = False) -> None:
        """Add the delivery of ``date``, as ``mail.treat_creditor`` gives it.

        With ``strict`` a delivery without a valid line, or one that repeats a
        key, is refused and the history stays as it was.
        """
        state, path, dates = self._state()
        new, seen = f"{self.root}/states/{uuid.uuid4().hex}", Observation()
        counted = treated.observe(seen, *[c.alias(k) for k, c in runs.treated_counts().items()])
        counted.filter("outcome = 'kept'").select("chave", *VALUES).write.parquet(f"{new}/items")
        if strict:
            runs.refuse_unless_whole(seen.get, f"delivery of {date}")
        items = self.spark.read.parquet(f"{new}/items")
        add_delivery(self.spark.read.parquet(path) if path else None, items, date, dates).write.parquet(f"{new}/versions")
        marker = json.dumps({"versions": f"{new}/versions", "dates": sorted({str(d) for d in (*dates, date)})})
        fs, target = filesystem(self.spark, f"{self.root}/complete/{state + 1:09d}")
        _, draft = filesystem(self.spark, f"{new}/marker")
        out = fs.create(draft, False)
        out.write(bytearray(marker.encode()))
        out.close()
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another delivery was added at the same time as that of {date}; add it again")

    def events(self) -> DataFrame:
        """Each version with ``evento``: ``novo`` for an item's first, ``alterado`` right after another one, else ``voltou``."""
        _, path, dates = self._state()
        if path is None:
            raise RuntimeError("the history holds no delivery")
        before = Window.partitionBy("chave").orderBy("de")
        number = lambda c: F.array_position(F.array(*map(_date, dates)), F.col(c))
        last = F.lag(number("ate")).over(before)
        event = F.when(last.isNull(), "novo").when(number("de") == last + 1, "alterado").otherwise("voltou")
        return self.spark.read.parquet(path).select("chave", "de", "ate", event.alias("evento"), *VALUES)

    def compare(self, date: dt.date | None = None) -> DataFrame:
        """One row: items of the delivery of ``date`` (by default the last) and of the one before, and how their keys differ."""
        _, path, dates = self._state()
        date = date or max(dates, default=None)
        if date not in dates:
            raise ValueError(f"no delivery of {date}")
        previous = max((d for d in dates if d < date), default=None)
        lists = lambda d: F.coalesce((F.col("de") <= _date(d)) & (F.col("ate") >= _date(d)), F.lit(False))
        rows = self.spark.read.parquet(path).withColumns({"now": lists(date), "then": lists(previous)}).filter("now or then")
        keys = rows.groupBy("chave").agg(F.max("now").alias("now"), F.max("then").alias("then"), F.count(F.lit(1)).alias("versions"))
        both = F.col("now") & F.col("then")
        return keys.agg(
            F.count_if("now").alias("current_items"), F.count_if("then").alias("previous_items"), F.count_if(both).alias("shared_keys"),
            F.count_if(F.col("now") & ~F.col("then")).alias("new_keys"), F.count_if(~F.col("now") & F.col("then")).alias("dropped_keys"),
            F.count_if(both & (F.col("versions") > 1)).alias("changed_keys"))
