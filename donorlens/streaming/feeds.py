"""Streaming versions of the annual table and feed monitors.

Records arrive as Parquet files of raw contribution rows (one or more per
weekly export). Each query keeps its progress and aggregation state in a
checkpoint location, so a stopped query resumes without losing or
double-counting records. Results reach catalog tables through
``foreachBatch``: the annual table is rewritten from the complete state
each batch; monitors replace only the keys a batch updated. Both writes are
idempotent per batch, so a batch replayed after a failure changes nothing.

No watermark is set: records arrive up to years after their contribution
date and every one must count, so state is kept for every group. That state
is bounded by the number of groups (years, provinces, districts, parties or
export dates), not by the number of records.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from donorlens.domain import RAW_CONTRIBUTION_FIELDS
from donorlens.functions import utc_date
from donorlens.plans.models import annual_contributions, contribution_records
from donorlens.sources.tables import materialize, replace_table, table as catalog_table, table_exists


def read_feed(spark: SparkSession, path: str, schema: T.StructType,
              files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """A stream of raw rows from Parquet files arriving in folder ``path``
    (only files named like ``glob`` when given), oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_annual_contributions(feed: DataFrame, checkpoint: str, table: str = "contributions",
                                wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the annual contributions of every record
    received so far. The running sums live in the query's state store; each
    batch rewrites the table from the complete aggregate, which is small
    (one row per year, province, district and party)."""
    agg = annual_contributions(feed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    query = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())
    return _run(query, wait)


def replace_keys(updates: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Replace the rows of ``table`` whose keys appear in ``updates`` with
    the updated rows (null keys match), inserting new keys."""
    spark = updates.sparkSession
    if not table_exists(spark, table):
        replace_table(updates, table)
        return
    current = catalog_table(spark, table)
    cond = [current[k].eqNullSafe(updates[k]) for k in keys]
    kept = current.join(updates.select(*keys), cond, "left_anti")
    merged = materialize(kept.unionByName(updates.select(*current.columns)))
    replace_table(merged, table)


def export_totals(records: DataFrame) -> DataFrame:
    """Per export date (UTC date of publication): records, readable money,
    unreadable amounts and unreadable years."""
    return records.groupBy(utc_date("published_at").alias("export_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast("decimal(38,2)").alias("monetary_amount"),
        F.count_if(F.col("monetary_amount").isNotNull() & F.col("amount").isNull()).alias("unreadable_amounts"),
        F.count_if(F.col("year").isNull()).alias("null_years"),
    )


def future_alerts(records: DataFrame) -> DataFrame:
    """Per export date with future records (derived year after the year of
    publication): their number and the largest such year."""
    future = records.where(F.col("year") > F.year(utc_date("published_at")))
    return future.groupBy(utc_date("published_at").alias("export_date")).agg(
        F.count(F.lit(1)).alias("future_rows"), F.max("year").alias("max_year"))


def stream_export_totals(feed: DataFrame, checkpoint: str, table: str = "weekly_export_totals",
                         wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-export volume and money totals as records arrive."""
    agg = export_totals(contribution_records(feed))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_keys(materialize(batch), table, ["export_date"])

    query = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())
    return _run(query, wait)


def stream_future_year_alerts(feed: DataFrame, checkpoint: str, table: str = "future_year_alerts",
                              wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-export future-record counts and warn once per export
    and batch in which new future records arrive."""
    agg = future_alerts(contribution_records(feed))

    def publish(batch: DataFrame, batch_id: int) -> None:
        updated = materialize(batch)
        for r in updated.collect():
            warnings.warn(f"export {r['export_date']} has {r['future_rows']} records dated after "
                          f"their publication year (latest {r['max_year']})", UserWarning, stacklevel=2)
        replace_keys(updated, table, ["export_date"])

    query = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())
    return _run(query, wait)


def first_publications(feed: DataFrame) -> DataFrame:
    """The records of a stream that it has not brought before, with the
    time they were first published.

    Records are the same if all fields but ``published_at`` are equal, null
    equalling null. The state holds each record with its first publication
    and with the start time of the batch that brought it, which a restarted
    batch keeps. So a batch passes on just the records that it brought first,
    however many years later a repeat arrives."""
    arrived = feed.withColumn("_batch", F.current_timestamp())
    known = arrived.groupBy(*RAW_CONTRIBUTION_FIELDS).agg(
        F.min("published_at").alias("first_published"), F.min("_batch").alias("_batch"))
    return known.where(F.col("_batch") == F.current_timestamp()).drop("_batch")


def stream_first_publications(feed: DataFrame, checkpoint: str, folder: str, wait: bool = True,
                              trigger: dict | None = None) -> StreamingQuery:
    """Write each record of the feed once, as it is first published, under
    ``folder``. Every batch has a part of its own there, which it writes anew
    when it is repeated after a failure."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    query = (first_publications(feed).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())
    return _run(query, wait)
