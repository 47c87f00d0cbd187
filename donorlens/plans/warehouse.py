"""Tables for others to use: directories and daily facts of single donations, and public yearly files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens.functions import trim_spaces
from donorlens.operators.relational import most_frequent
from donorlens.plans.audits import record_key
from donorlens.sources.tables import materialize, replace_table, shared_dir

RECIPIENT_FIELDS = ("recipient_type", "recipient_party", "electoral_district")
PLACE_FIELDS = ("contributor_city", "contributor_province_code", "contributor_postal_code")


def recipient_directory(records: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """One row per recipient with its usual type, party and district: of each the value that most of its records have."""
    parties = materialize(reconciliation.select("political_party_of_recipient", F.col("canonical_party").alias("party")))
    # Equal values are counted before the party's spelling is looked up.
    counts = records.groupBy("recipient_id", "recipient_type", "political_party_of_recipient", trim_spaces("electoral_district").alias("electoral_district")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.join(parties, "political_party_of_recipient", "left").withColumn("recipient_party", F.col("party")))
    out = counts.select("recipient_id").distinct()
    for field in RECIPIENT_FIELDS:
        out = out.join(most_frequent(counts, ["recipient_id"], field, F.col("n")), "recipient_id", "left")
    return out


def donation_warehouse(records: DataFrame, reconciliation: DataFrame,
                       tables: tuple[str, str, str] = ("recipients", "places", "donations")) -> DataFrame:
    """Replace the tables ``recipients``, ``places`` and ``donations`` and
    return the donations with the columns of their recipient and place.

    A donation row holds the money of one day, recipient and place. A place's
    key is the digest of its fields, so it stays the same from load to load."""
    def tidy(field: str, inner: bool) -> Column:
        pattern = r"(?U)\s+" if inner else r"(?U)^\s+|\s+\z"
        return F.upper(F.regexp_replace(field, pattern, "")).alias(field)

    daily = records.groupBy(
        "contribution_date", "recipient_id", tidy("contributor_city", False), "contributor_province_code",
        tidy("contributor_postal_code", True)).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast("decimal(38,2)").alias("monetary_amount"))
    daily = materialize(daily.withColumn("place_key", record_key(*PLACE_FIELDS)))
    recipients = replace_table(recipient_directory(records, reconciliation), tables[0])
    places = replace_table(daily.select("place_key", *PLACE_FIELDS).distinct(), tables[1])
    donations = replace_table(daily.select("contribution_date", "recipient_id", "place_key", "row_count", "monetary_amount"), tables[2])
    return donations.join(recipients, "recipient_id").join(places, "place_key").select(
        "contribution_date", "recipient_id", *RECIPIENT_FIELDS, *PLACE_FIELDS, "row_count", "monetary_amount")


def _csv_record(schema: T.StructType) -> Column:
    """A row as CSV: text in quotes, numbers bare, null as nothing."""
    fields = [F.concat(F.lit('"'), F.replace(F.col(f.name), F.lit('"'), F.lit('""')), F.lit('"'))
              if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string") for f in schema.fields]
    return F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])


def _yearly_files(table: DataFrame, name: str, folder: str) -> DataFrame:
    """Write one CSV file per year of ``table`` and return their manifest.

    The records of a year are few enough for one task: they are totals."""
    rows = table.select("year", F.lit(1).alias("_part"), _csv_record(table.schema).alias("value"))
    header = F.lit(",".join(table.columns)).alias("value")
    lines = rows.unionByName(table.select("year").distinct().select("year", F.lit(0).alias("_part"), header))
    files = lines.repartition("year").sortWithinPartitions("year", "_part", "value").select("year", "value")
    files.write.partitionBy("year").option("lineSep", "\n").text(f"{folder}/{name}")
    spark = table.sparkSession
    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(f"{folder}/{name}")
    year = F.regexp_extract("path", r"/year=(\d+)/", 1).try_cast("int")
    stored = written.select(year.alias("year"), "path", F.col("length").alias("byte_count"), F.sha2("content", 256).alias("sha256"))
    counts = table.groupBy(F.col("year").alias("its_year")).agg(F.count(F.lit(1)).alias("row_count"))
    return stored.join(counts, F.col("year").eqNullSafe(F.col("its_year"))).select(F.lit(name).alias("table_name"), "year", "row_count", "byte_count", "sha256", "path")


def public_release(tables: dict[str, DataFrame], folder: str | None = None, release: str = "public_release") -> DataFrame:
    """Publish tables as yearly CSV files with a manifest of their sizes and checksums, and return the manifest.

    A release has a new folder of its own, under ``folder`` if given. Once all files and the manifest beside them are
    complete, the table ``release`` points to them; until then it shows the release before. Records stand in
    the order of their bytes, so a year with the same rows has the same checksum."""
    spark = next(iter(tables.values())).sparkSession
    fresh = shared_dir(spark, "public_release")
    folder = f"{folder.rstrip('/')}/{fresh.rpartition('/')[2]}" if folder else fresh
    parts = [_yearly_files(materialize(rows), name, folder) for name, rows in tables.items()]
    reduce(DataFrame.unionByName, parts).repartition(1).sortWithinPartitions("table_name", "year").write.option("header", "true").csv(f"{folder}/manifest")
    manifest = spark.read.option("header", "true").schema("table_name string, year int, row_count bigint, byte_count bigint, sha256 string, path string").csv(f"{folder}/manifest")
    return replace_table(manifest, release).drop("path")
