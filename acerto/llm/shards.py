"""Even shards that keep linked documents together.

Balanced label propagation: documents start in shards drawn from their id.
Round by round, documents move to the shard that holds most of the documents
they are linked with (those of equal text), as far as that shard has room or
others leave it. Ties are drawn for each group, so that all shards are chosen
alike. When more want to move than fit, a draw from the id decides, so no shard
has to be sorted for it. Rounds go on while they bring groups together. At the end, the few rows above a shard's quota fill the
shards below theirs, and every row gets a gapless slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.llm.shared import table, written

SLICES = 256
#: Groups of more rows than this are dealt out row by row.
TOGETHER = 100


def _draw(salt: int, key: str = "pick") -> F.Column:
    """A value in [0, 1) drawn from a row's key."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)


def _propagate(linked: DataFrame, single: dict[int, int], shards: int, quota: float, salt: int) -> tuple[DataFrame, int]:
    """``linked`` (pick, group, mates, shard and n, its rows) after one round of moves, and how many rows were away from home before.

    ``single`` counts the rows without links by shard.
    """
    counts = linked.groupBy("group", "shard").agg(F.sum("n").alias("n"))
    home = counts.groupBy("group").agg(F.max(F.struct("n", F.xxhash64("group", "shard"), "shard"))["shard"].alias("home"))
    asked = counts.join(home, "group")
    size, wants, leaves = dict(single), {}, {}
    for r in asked.groupBy("shard", "home").agg(F.sum("n").alias("n")).collect():  # at most shards x shards rows
        size[r.shard] = size.get(r.shard, 0) + r.n
        if r.shard != r.home:
            wants[r.home] = wants.get(r.home, 0) + r.n
            leaves[r.shard] = leaves.get(r.shard, 0) + r.n
    # rows without links can make room, so a shard may fill up with linked rows
    room = [max(0.0, quota - size.get(s, 0) + single.get(s, 0) + leaves.get(s, 0)) for s in range(shards)]
    share = F.array(*[F.lit(min(1.0, room[s] / wants[s]) if wants.get(s) else 1.0) for s in range(shards)])
    moves = (F.col("home") != F.col("shard")) & (_draw(salt) < share[F.col("home")])
    moved = linked.join(home, "group").select("pick", "group", "mates", "n", F.when(moves, F.col("home")).otherwise(F.col("shard")).alias("shard"))
    return moved, sum(wants.values())


def shard_rows(docs: DataFrame, shards: int = 24, gain: float = 0.01) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard for each row of ``docs`` (doc_id, text).

    Row counts of the shards differ by one at most (law ``rows``). Documents
    of equal text are linked; null texts count as empty. A group larger than
    a shard spreads over several. Rounds end when one brings fewer than ``gain``
    of the rows apart from their group home. Repeated ids are rows of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.lit(1)).alias("group"),
    )
    rows = written(rows.withColumn("pick", F.xxhash64("doc_id", "group")))
    start = F.pmod(F.xxhash64("pick", F.lit(-1)), F.lit(shards)).cast("int")
    groups = rows.groupBy("group").agg(F.count("*").alias("n"))
    # rows of one value of mates stay side by side; large groups are dealt out, so no task gets a whole one
    shared = groups.where("n > 1").select("group", (F.col("n") > TOGETHER).alias("large"))
    mates = F.when(F.col("large"), F.col("pick")).otherwise(F.col("group"))
    linked = written(rows.join(shared, "group").groupBy("pick", "group", mates.alias("mates"), start.alias("shard")).agg(F.count("*").alias("n")))
    total = {r.shard: r.n for r in rows.groupBy(start.alias("shard")).agg(F.count("*").alias("n")).collect()}
    held = {r.shard: r.n for r in linked.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    single = {s: max(0, total.get(s, 0) - held.get(s, 0)) for s in range(shards)}
    n = sum(total.values())
    last, k = float("inf"), 0
    while True:
        after, apart = _propagate(linked, single, shards, n / shards, k)
        if apart >= last * (1 - gain) or not apart:
            break
        linked, last, k = written(after), apart, k + 1
    moved = linked.select("pick", "mates", F.col("shard").alias("moved"))
    placed = rows.join(moved, "pick", "left").withColumn("shard", F.coalesce("moved", start))
    # rows without links come last in a shard: they are the ones that give way
    placed = placed.withColumn("mates", F.coalesce("mates", "pick"))
    place = F.when(F.col("moved").isNull(), SLICES).otherwise(0) + F.pmod(F.xxhash64("mates", F.lit(-2)), F.lit(SLICES))
    placed = written(placed.withColumn("slice", place.cast("int")).drop("moved", "pick", "group"))
    return _fill(placed, n, shards)


def _fill(placed: DataFrame, n: int, shards: int) -> DataFrame:
    """Slots for all rows, after those beyond a shard's quota have filled the gaps of the others."""
    slices = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    size = {r.shard: r.n for r in slices.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    spare, gaps, over, gap = [], [], 0, 0
    for s in range(shards):
        quota, has = n // shards + (s < n % shards), size.get(s, 0)
        spare.append((quota, over))
        over += max(0, has - quota)
        if has < quota:
            gaps.append((gap, gap + quota - has, s, has))
            gap += quota - has
    order = Window.partitionBy("shard", "slice").orderBy("mates", "doc_id", "text_crc32", "size")
    rank = F.col("offset") + F.row_number().over(order) - 1
    ranked = placed.join(offsets, ["shard", "slice"]).withColumn("rank", rank)
    quotas = F.array(*[F.lit(q).cast("long") for q, _ in spare])[F.col("shard")]
    firsts = F.array(*[F.lit(o).cast("long") for _, o in spare])[F.col("shard")]
    extra = F.when(F.col("rank") >= quotas, firsts + F.col("rank") - quotas)
    shard, slot = F.col("shard"), F.col("rank")
    for low, high, s, has in gaps:
        here = (F.col("extra") >= low) & (F.col("extra") < high)
        shard, slot = F.when(here, s).otherwise(shard), F.when(here, F.col("extra") - low + has).otherwise(slot)
    return ranked.withColumn("extra", extra).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.cast("int").alias("shard"), slot.cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def shard_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder in 24 shards of equal row counts."""
    return shard_rows(table(spark, folder, "documents"))
