"""Places of rows within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.rows import steady_scans
from donorlens.sources.tables import materialize


def placed(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The stored rows with their ``place`` (from 0) in their group, and the groups' pieces, with ``size``.

    The first column of ``order``, ``kin``, names the group, null being a group; the others order its rows, null
    first. Sorted parts are counted and their counts added up, so that a large group is numbered by many tasks."""
    steady_scans(rows.sparkSession)
    # Rows that are equal in all of these are dealt out by their number.
    by = [*order, "tie"]
    rows = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    rows = materialize(rows.drop("tie").withColumn("row", F.monotonically_increasing_id()), "sorted").withColumn("part", F.shiftright("row", 33))
    pieces = rows.groupBy("part", "kin").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("kin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = materialize(pieces.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))), "pieces")
    own = pieces.select(F.col("part").alias("its_part"), F.col("kin").alias("its_kin"), "first", "before")
    rows = rows.join(own, (F.col("part") == F.col("its_part")) & F.col("kin").eqNullSafe(F.col("its_kin")))
    return rows.withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "its_part", "its_kin", "first", "before"), pieces
