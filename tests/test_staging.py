"""Round trips through staged TSV, table reloads, JDBC and partitioned tables."""

import os
from decimal import Decimal

import pytest

from donorlens.domain import CONTRIBUTIONS_SCHEMA
from donorlens.sources.tables import replace_table

# Values that a lossy format would change: null, empty, tab, quotes, backslash, padding.
NASTY = [
    (2016, None, "", "Party A", Decimal("1.00")),
    (2016, "", None, " padded ", Decimal("-2.50")),
    (None, "on", 'quo"te', "tab\there", None),
    (2015, "bc", "back\\slash", '"quoted"', Decimal("3.00")),
    (2015, "\\N?", "trailing ", "  ", Decimal("0.00")),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_a_result_keeps_its_rows_when_the_table_is_replaced(spark):
    first = replace_table(spark.range(5).toDF("n"), "kept_rows")
    second = replace_table(spark.range(7).toDF("n"), "kept_rows")
    assert (first.count(), second.count(), spark.table("kept_rows").count()) == (5, 7, 7)


def test_replace_table_over_a_forgotten_folder(spark):
    from donorlens.sources.tables import replace_table
    # Files left in the warehouse by an earlier session whose catalog is gone.
    location = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri.rstrip("/")
    old = spark.createDataFrame(NASTY[:2], CONTRIBUTIONS_SCHEMA)
    old.write.mode("overwrite").parquet(f"{location}/forgotten_test")
    assert not spark.catalog.tableExists("forgotten_test")
    df = spark.createDataFrame(NASTY, CONTRIBUTIONS_SCHEMA)
    back = replace_table(df, "forgotten_test")
    assert _sorted(back.collect()) == _sorted(NASTY)


def test_temporary_view_never_stands_in_for_the_table(spark):
    from donorlens.sources.tables import replace_table
    df = spark.createDataFrame(NASTY, CONTRIBUTIONS_SCHEMA)
    replace_table(df, "shadowed_test")
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("shadowed_test")
    back = replace_table(df.limit(3), "shadowed_test")
    assert back.count() == 3 and back.columns == df.columns
    spark.catalog.dropTempView("shadowed_test")
