"""Sharding by fixed virtual slots: a record's hash picks one of 4,096 slots, and a stored, versioned map
gives each slot its shard. Rebalancing edits the map: it moves single slots until the shards' bytes are
even, and all other slots stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.sources.tables import materialize

SLOTS = 4096
#: Parts into which the rows of one slot are dealt before they are numbered.
LANES = 16
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def rebalanced(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """The map with as few slots moved as it takes to even out the bytes over ``shards`` shards.

    A slot goes from the fullest shard to the emptiest as long as that brings the two closer."""
    shard_of = list(shard_of)
    slots: list[dict[int, int]] = [{} for _ in range(shards)]
    total = [0] * shards
    homeless = []
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            slots[shard][slot] = sizes[slot]
            total[shard] += sizes[slot]
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: -sizes[s]):
        shard = min(range(shards), key=total.__getitem__)
        shard_of[slot], slots[shard][slot] = shard, sizes[slot]
        total[shard] += sizes[slot]
    while shards > 1:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        fitting = [s for s, size in slots[full].items() if 0 < size < gap]
        if not fitting:
            break
        slot = min(fitting, key=lambda s: abs(gap - 2 * sizes[s]))
        size = slots[full].pop(slot)
        slots[empty][slot], shard_of[slot] = size, empty
        total[full] -= size
        total[empty] += size
    return shard_of


def save_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Store the map as a new version; earlier ones stay readable."""
    spark.createDataFrame([*enumerate(shard_of)], "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest map under ``path``, 0 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [str(found.getPath().getName()) for found in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(name.removeprefix("version=")) for name in names if name.startswith("version=")), default=0)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The slot and shard columns of one version."""
    return spark.read.parquet(f"{path}/version={version}")


def slotted(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Key, size, text checksum, slot and lane of each row; the slot depends on key and text alone.

    A null text has no bytes. Rows of one slot are dealt over lanes so that many equal rows are never numbered in one task."""
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return docs.select(F.col(key).alias("key"), (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("bigint").alias("size"), crc.alias("crc"),
                       F.pmod(F.xxhash64(F.col(key), crc), F.lit(slots)).cast("int").alias("slot"), F.pmod(F.monotonically_increasing_id(), F.lit(LANES)).cast("int").alias("lane"))


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes of each slot."""
    sizes = [0] * slots
    for slot, size in rows.groupBy("slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def placed(rows: DataFrame, shard_of: DataFrame) -> DataFrame:
    """``rows`` with ``shard`` and with ``position``, which counts a shard's rows from 0 without gaps.

    Only counts of slot and lane are summed up within a shard, at most slots x lanes of them, and only they are broadcast."""
    before = Window.partitionBy("shard").orderBy("slot", "lane").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("slot", "lane").count().join(F.broadcast(shard_of), "slot").withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy("slot", "lane").orderBy("key", "crc"))
    return rows.withColumn("within", within).join(F.broadcast(parts), ["slot", "lane"]).withColumn("position", F.col("base") + F.col("within") - 1).drop("base", "within")


def sharded(docs: DataFrame, shards: int, map_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` placed in shards of near equal bytes.

    The newest version of the map under ``map_path`` is edited by the slots' bytes and stored as the next one, so that few
    slots move when the rows or the number of shards have changed. The first version deals the slots out in turn."""
    spark = docs.sparkSession
    rows = materialize(slotted(docs, key, text), "slots")
    version = latest_version(spark, map_path)
    if not version:
        version = 1
        save_map(spark, map_path, version, [slot % shards for slot in range(SLOTS)])
    present = [r.shard for r in load_map(spark, map_path, version).orderBy("slot").collect()]
    edited = rebalanced(present, slot_sizes(rows), shards)
    if edited != present:
        version += 1
        save_map(spark, map_path, version, edited)
    return placed(rows, load_map(spark, map_path, version))
