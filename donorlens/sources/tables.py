"""Catalog tables: typed creation, replacement and partitioned storage.

Replacement always computes first and writes second. Results are cut from
their lineage by writing them to the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) before a table is overwritten, so a table can be
rebuilt from its own content and a failed computation never empties it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the session's checkpoint location, shared by all
    executors. When the session names none (local tests), one is set under
    the warehouse location."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), "donorlens", *parts, uuid.uuid4().hex])


_stored: ContextVar[list | None] = ContextVar("stored", default=None)


@contextmanager
def last_result_kept() -> Iterator[None]:
    """Delete, at the end, the files of all that ``materialize`` stored
    within the block, but for the last result."""
    outer, own = _stored.get(), []
    token = _stored.set(own)
    try:
        yield
    finally:
        _stored.reset(token)
        for files, folder in own[:-1]:
            files.delete(folder, True)
        if outer is not None:
            outer.extend(own[-1:])


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Compute ``df`` once into Parquet files in the shared checkpoint
    folder and return a frame that reads them, independent of the inputs'
    lineage. (``DataFrame.checkpoint`` would evaluate an unpersisted plan
    twice: once to count it and once to write it.) The shuffle
    files of the computation go at once, the result's files when the
    session's process ends."""
    spark = df.sparkSession
    path = shared_dir(spark, label)
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(folder)
    if _stored.get() is not None:
        _stored.get().append((files, folder))
    return spark.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, name: str) -> str:
    """``name`` qualified with the current database, so that a temporary
    view of the same name never stands in for the catalog table."""
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def table(spark: SparkSession, name: str) -> DataFrame:
    """The catalog table ``name`` (never a temporary view)."""
    return spark.table(qualified(spark, name))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(qualified(spark, name))


def recreate_table(spark: SparkSession, name: str, schema: T.StructType,
                   partition_by: str | None = None, folder: str | None = None) -> None:
    """Drop ``name`` if present and create it typed, as Parquet, over a new
    folder or the given one."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(spark, name)}")
    create_table(spark, name, schema, partition_by, folder)


def _new_version(spark: SparkSession, name: str) -> str:
    """A fresh folder for the rows of ``name``, beside those of its earlier versions."""
    db, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(db or spark.catalog.currentDatabase()).locationUri
    return f"{location.rstrip('/')}/{table}_versions/{uuid.uuid4().hex}"


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: str | None = None, folder: str | None = None) -> None:
    """Create ``name`` typed as Parquet in a folder of its own unless it exists."""
    if partition_by:
        cols = [f for f in schema.fields if f.name != partition_by] + \
               [f for f in schema.fields if f.name == partition_by]
        schema = T.StructType(cols)
    part = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    name = qualified(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{part} "
              f"LOCATION '{folder or _new_version(spark, name)}'")


def replace_table(df: DataFrame, name: str, schema: T.StructType | None = None,
                  partition_by: str | None = None) -> DataFrame:
    """Replace the rows of table ``name`` with ``df`` (never append) and
    return the table. The table is created typed when absent.

    The rows go to a new folder, to which the table then points. So a
    replacement shows at once or not at all, and frames that read the table
    before keep the rows they had. Old versions are for the operator of the
    warehouse to delete, once nothing reads them."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        create_table(spark, name, schema or df.schema, partition_by)
    name = qualified(spark, name)
    version = _new_version(spark, name)
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(name).schema.fields])
    if partition_by:
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(version)
    else:
        rows.write.parquet(version)
    if partition_by:
        # The catalog keeps a folder for each partition, so the table is registered anew.
        recreate_table(spark, name, rows.schema, partition_by, version)
        spark.catalog.recoverPartitions(name)
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def rebuild_table(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Drop ``name`` if present, create it with the types of ``schema`` and
    the rows of ``df``, and return it. The rows are written first, so a
    failure leaves the old table as it was."""
    spark = df.sparkSession
    version = _new_version(spark, qualified(spark, name))
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(version)
    recreate_table(spark, name, schema, folder=version)
    return fresh_table(spark, name)


def version(spark: SparkSession, name: str) -> str:
    """The folder that holds the present rows of ``name``."""
    return _details(spark, name)[0]


def _details(spark: SparkSession, name: str) -> tuple[str, str]:
    name = qualified(spark, name)
    location = next(r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] == "Location")
    properties = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return location, properties.get("maintained_version", "")


def mark_maintained(spark: SparkSession, name: str, source: str = "") -> None:
    """Note that the present version of ``name`` was written by an incremental job over ``source``."""
    value = f"{_details(spark, name)[0]} {source}".replace("'", "%27")
    spark.sql(f"ALTER TABLE {qualified(spark, name)} SET TBLPROPERTIES ('maintained_version' = '{value}')")


def is_maintained(spark: SparkSession, name: str, source: str = "") -> bool:
    """Whether nothing has replaced ``name`` since ``mark_maintained`` with the same source."""
    location, mark = _details(spark, name)
    return mark == f"{location} {source}".replace("'", "%27")


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Table ``name`` with its file listing refreshed, for reading a table
    that another session (such as a streaming batch) has rewritten."""
    name = qualified(spark, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_partitioned(df: DataFrame, name: str, partition_by: str) -> DataFrame:
    """Store ``df`` as table ``name`` with one folder per ``partition_by``
    value (a null value gets its own), replacing the whole table; returns
    the table read back in ``df``'s column order."""
    spark = df.sparkSession
    if table_exists(spark, name) and partition_by not in table(spark, name).columns[-1:]:
        raise ValueError(f"table {name} exists and is not partitioned by {partition_by}")
    replace_table(df, name, df.schema, partition_by)
    return table(spark, name).select(*df.columns)
