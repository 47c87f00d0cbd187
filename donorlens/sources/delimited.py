"""Delimited text: header CSV scans, and headerless tab-separated staging
files that round-trip nulls, empty strings, padding, quotes and
backslashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null marker of the staging format; an empty string is written as "".
NULL_TOKEN = "\\N"

STAGING_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None,
             **options) -> DataFrame:
    """Header CSV files as nullable string columns, with doubled quotes as
    the escape; select ``columns`` by header name when given. Large files are
    split between tasks; pass ``multiLine=True`` where fields hold line
    breaks, which makes each file one task."""
    opts = {"header": "true", "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **options}
    df = spark.read.options(**opts).csv(list(paths) if not isinstance(paths, str) else paths)
    return df.select(*columns) if columns else df


# Header CSV written so that a header read gives back the same text: padding
# kept, quotes doubled, an empty string quoted and a null left empty.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Replace ``folder`` with header CSV files of ``df``, one per partition."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder)


def _escaped(text: Column) -> Column:
    """Backslashes doubled and line breaks as \\n and \\r, so that no text
    equals the null marker or breaks a line."""
    for plain, marked in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(marked))
    return text


def _unescaped(text: Column) -> Column:
    def part(x: Column) -> Column:
        return F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), part), "\\")


def _on_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
                       for f in df.schema.fields])


def write_staged_tsv(df: DataFrame, folder: str, single_file_by: Sequence[str] | None = None) -> None:
    """Replace ``folder`` with headerless tab-separated files of ``df`` in
    column order, one file per partition. With ``single_file_by`` one file
    holds all rows, ordered by those columns, nulls first."""
    if single_file_by:
        df = df.repartition(1).sortWithinPartitions(*single_file_by)
    _on_text(df, _escaped).write.mode("overwrite").options(**STAGING_OPTIONS).csv(folder)


def read_staged_tsv(spark: SparkSession, folder: str, schema: T.StructType,
                    failfast: bool = True) -> DataFrame:
    """A staged folder bound to ``schema`` by column position; with
    ``failfast`` a field that does not convert fails the read."""
    mode = "FAILFAST" if failfast else "PERMISSIVE"
    return _on_text(spark.read.options(**STAGING_OPTIONS, mode=mode).schema(schema).csv(folder), _unescaped)
