"""Row numbers of stored tables, and picking rows by number without moving the table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.words import release_memory
from donorlens.sources.tables import materialize

#: Bytes of rows that go to Python at once, unless a single row is longer.
BATCH_BYTES = 8 << 20


def steady_scans(session: SparkSession) -> None:
    """Make repeated scans of a stored table give the same partitions and batches for the rest of the session.

    Spark cuts small files by the number of cores at hand, which changes as executors come and go, so that number is
    held. Batches for Python are limited by bytes: thousands of long texts do not fit into memory at once."""
    least = "spark.sql.files.minPartitionNum"
    if session.conf.get(least, None) is None:
        session.conf.set(least, session.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def mapped(table: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``table.mapInArrow`` with steady scans, whose workers keep no memory once a task has ended."""

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    steady_scans(table.sparkSession)
    return table.mapInArrow(tidy, schema)


def numbered(table: DataFrame, *columns: Column) -> DataFrame:
    """The columns, or all of them as ``document``, with ``row``; scans of the same stored table number it alike."""
    steady_scans(table.sparkSession)
    return table.select(F.monotonically_increasing_id().alias("row"), *(columns or [F.struct("*").alias("document")]))


def picked(table: DataFrame, wanted: DataFrame, inside: bool = True) -> DataFrame:
    """The rows of ``table`` whose ``row`` is in ``wanted``, or is not.

    The wanted numbers travel as bitmaps, one bit for each row of the table. They are stored first, without the
    zeros at their ends, so that Spark knows their size and broadcasts them while they are small."""
    place = F.bitmap_bit_position("row")
    bits = wanted.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"), F.max(place).alias("last"))
    bits = materialize(bits.select("bucket", F.substring("bits", F.lit(1), (F.col("last") / 8).cast("int") + 1).alias("bits")), "bitmaps")
    joined = table.join(bits, F.bitmap_bucket_number("row") == F.col("bucket"), "inner" if inside else "left")
    octet = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, 1)), 16, 10).cast("bigint")
    has = F.coalesce(F.floor(octet / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))
    return joined.where(has if inside else ~has).drop("bucket", "bits")
