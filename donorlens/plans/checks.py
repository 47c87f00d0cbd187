"""Checks, profiles and the preview of the two warehouse tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.domain import CONTRIBUTIONS_ORDER, RAW_CONTRIBUTION_FIELDS
from donorlens.operators.quality import (
    enforce_checks,
    preview,
    profile_columns,
    profile_text_columns,
    table_checks,
)
from donorlens.plans.models import CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, POPULATION_SQL, with_sql
from donorlens.plans.reports import as_of_year

log = logging.getLogger(__name__)


def warehouse_checks(contributions: DataFrame, population: DataFrame,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Row count and future-year count of both tables."""
    return table_checks({"contributions": contributions, "population": population}, as_of_year(as_of))


def check_has_rows(contributions: DataFrame, population: DataFrame) -> list:
    """Count both tables; raise naming an empty one, log the counts otherwise.
    Returns the two check rows."""
    rows = warehouse_checks(contributions, population).select("table_name", "row_count").collect()
    enforce_checks(rows)
    return rows


def check_future_years(contributions: DataFrame, population: DataFrame,
                       as_of: dt.date | str | None = None) -> list:
    """Count rows of both tables with years after the as-of year and warn;
    no row is removed. Returns the two check rows."""
    rows = warehouse_checks(contributions, population, as_of).select("table_name", "future_rows").collect()
    enforce_checks(rows)
    return rows


def raw_contributions_profile(raw: DataFrame) -> DataFrame:
    """Statistics of the thirteen text columns of raw contribution records."""
    return profile_text_columns(raw, list(RAW_CONTRIBUTION_FIELDS))


def contributions_profile(contributions: DataFrame) -> DataFrame:
    """Statistics of every column of the contributions table."""
    return profile_columns(contributions)


def contributions_preview(contributions: DataFrame, n: int = 5) -> DataFrame:
    """First rows of the contributions table in export order."""
    return preview(contributions, CONTRIBUTIONS_ORDER, n)


# A number without exponent, outer white space allowed.
PLAIN_NUMBER = r"^\s*[+-]?\d+(\.\d+)?\s*\z"


def population_inspection(raw: DataFrame, population: DataFrame) -> DataFrame:
    """Statistics of every column of the raw estimates and of the population
    table made from them. Logs the table's columns and its first five rows."""
    log.info("population has columns %s", ", ".join(f"{name} {kind}" for name, kind in population.dtypes))
    for row in preview(population, ("year", "province_code")).drop("rank").collect():
        log.info("population row %s", tuple(row))
    numeric = ["year", "population"]
    typed = profile_columns(population.select(*numeric)).withColumn("numeric_count", F.col("value_count"))
    stages = {"raw": profile_text_columns(raw, raw.columns, PLAIN_NUMBER),
              "table": profile_text_columns(population, ["province_code"], PLAIN_NUMBER)}
    out = typed.withColumn("stage", F.lit("table"))
    for stage, profile in stages.items():
        profile = profile.withColumnsRenamed({"numeric_mean": "mean", "numeric_stddev": "stddev"})
        out = out.unionByName(profile.withColumn("stage", F.lit(stage)))
    return out.select("stage", "column_name", "value_count", "numeric_count", "mean", "stddev", "min_value", "max_value")


CHECK_HAS_ROWS_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, POPULATION_SQL, query="""
SELECT 'contributions' AS table_name, count(*) AS row_count FROM contributions
UNION ALL SELECT 'population', count(*) FROM population""")

CHECK_FUTURE_YEARS_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, POPULATION_SQL, query="""
SELECT 'contributions' AS table_name, count(*) FILTER (WHERE year > year(current_date)) AS future_rows
FROM contributions
UNION ALL SELECT 'population', count(*) FILTER (WHERE year > year(current_date)) FROM population""")


def _profile_sql(c: str) -> str:
    num = f"CAST(try_cast({c} AS DECIMAL(38, 10)) AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, count({c}) AS value_count, count({num}) AS numeric_count, "
            f"avg({num}) AS numeric_mean, stddev_samp({num}) AS numeric_stddev, "
            f"min({c}) AS min_value, max({c}) AS max_value FROM contribution_rows")


RAW_CONTRIBUTIONS_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in RAW_CONTRIBUTION_FIELDS)

CONTRIBUTIONS_PROFILE_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, query="""
SELECT 'year' AS column_name, count(year) AS value_count, avg(year) AS mean, stddev_samp(year) AS stddev,
       CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM contributions
UNION ALL SELECT 'contributor_province_code', count(contributor_province_code), NULL, NULL,
       min(contributor_province_code), max(contributor_province_code) FROM contributions
UNION ALL SELECT 'electoral_district', count(electoral_district), NULL, NULL,
       min(electoral_district), max(electoral_district) FROM contributions
UNION ALL SELECT 'recipient_party', count(recipient_party), NULL, NULL,
       min(recipient_party), max(recipient_party) FROM contributions
UNION ALL SELECT 'monetary_amount', count(monetary_amount), avg(CAST(monetary_amount AS DOUBLE)),
       stddev_samp(CAST(monetary_amount AS DOUBLE)),
       CAST(min(monetary_amount) AS VARCHAR), CAST(max(monetary_amount) AS VARCHAR) FROM contributions""")

CONTRIBUTIONS_PREVIEW_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, query="""
SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, electoral_district NULLS FIRST,
            recipient_party NULLS FIRST, contributor_province_code NULLS FIRST) AS INTEGER) AS rank, *
FROM contributions
ORDER BY year NULLS FIRST, electoral_district NULLS FIRST, recipient_party NULLS FIRST,
         contributor_province_code NULLS FIRST
LIMIT 5""")


def _inspection_sql(stage: str, table: str, c: str, typed: bool = False) -> str:
    num = f"CAST({c} AS DOUBLE)" if typed else (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?\\d+(\\.\\d+)?\\s*') THEN try_cast({c} AS DOUBLE) END")
    return (f"SELECT '{stage}' AS stage, '{c}' AS column_name, count({c}) AS value_count, count({num}) AS numeric_count, "
            f"avg({num}) AS mean, stddev_samp({num}) AS stddev, CAST(min({c}) AS VARCHAR) AS min_value, "
            f"CAST(max({c}) AS VARCHAR) AS max_value FROM {table}")


POPULATION_COLUMNS = ("ref_date", "geo", "dguid", "uom", "uom_id", "scalar_factor", "scalar_id", "vector", "coordinate",
                      "value", "status", "symbol", "terminated", "decimals")
POPULATION_INSPECTION_SQL = with_sql(POPULATION_SQL, query="\nUNION ALL\n".join(
    [_inspection_sql("raw", "population_rows", c) for c in POPULATION_COLUMNS]
    + [_inspection_sql("table", "population", c, c != "province_code") for c in ("year", "province_code", "population")]))
