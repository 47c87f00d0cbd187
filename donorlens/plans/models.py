"""The two warehouse tables and the record readers they are built from.

``contribution_records`` reads raw contribution rows the way every job reads
them (date fallback, year, province code, trimmed labels, exact amount);
``annual_contributions`` and ``annual_population`` reduce the raw inputs to
the ``contributions`` and ``population`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.domain import NATIONAL_TOTAL, PROVINCE_CODES, ContributionColumns
from donorlens.functions import (
    fallback,
    iso_date,
    month_part,
    normalize_code,
    parse_amount,
    parse_int,
    trim_spaces,
    year_part,
)

RAW = ContributionColumns()


def contribution_records(raw: DataFrame, names: ContributionColumns = RAW) -> DataFrame:
    """Raw contribution rows with the derived fields every job uses.

    Keeps all input columns and adds ``contribution_date`` (received date,
    else the fiscal/election date, chosen before parsing), ``year``,
    ``contributor_province_code``, ``district`` and ``recipient_party``
    (outer spaces trimmed) and ``amount`` (DECIMAL(18,2), null when the text
    does not read). Unused columns are pruned by the optimizer.
    """
    date = iso_date(fallback(names.received_date, names.fiscal_date))
    return raw.select(
        "*",
        date.alias("contribution_date"),
        F.year(date).alias("year"),
        normalize_code(names.province).alias("contributor_province_code"),
        trim_spaces(names.district).alias("district"),
        trim_spaces(names.party).alias("recipient_party"),
        parse_amount(names.amount).alias("amount"),
    )


def reduce_contributions(records: DataFrame) -> DataFrame:
    """One exact total per (year, province code, district, party) of read
    records, null keys being values; null when no amount in a group reads."""
    return (
        records.groupBy(
            "year",
            "contributor_province_code",
            F.col("district").alias("electoral_district"),
            "recipient_party",
        )
        .agg(F.sum("amount").cast("decimal(28,2)").alias("monetary_amount"))
    )


def annual_contributions(raw: DataFrame, names: ContributionColumns = RAW) -> DataFrame:
    """Raw contribution rows to the annual ``contributions`` table.

    Every row counts, repeated rows included; no row is filtered out. The
    sum is one partial (map-side) and one final hash aggregate, so a hot key
    such as a busy party office never concentrates raw rows in one task.
    """
    return reduce_contributions(contribution_records(raw, names))


def recode_geo(c: Column | str) -> Column:
    """Exact, case- and space-sensitive recoding of region names to codes;
    unmapped names pass through unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for name, code in PROVINCE_CODES.items():
        expr = (F.when if expr is None else expr.when)(c == name, F.lit(code))
    return expr.otherwise(c)


def population_records(raw: DataFrame, ref_date: str = "ref_date", geo: str = "geo",
                       value: str = "value") -> DataFrame:
    """Quarterly estimates without the national total or a null geography,
    with ``province_code``, integer ``year``, text ``month`` and integer
    ``population`` (null when the value does not read)."""
    return (
        raw.where(F.col(geo) != NATIONAL_TOTAL)
        .select(
            "*",
            recode_geo(geo).alias("province_code"),
            year_part(ref_date).alias("year"),
            month_part(ref_date).alias("month"),
            parse_int(value).alias("population"),
        )
    )


def latest_estimates(records: DataFrame) -> DataFrame:
    """Every row holding the greatest month of its (year, province_code),
    ties kept (rank, not row_number)."""
    w = Window.partitionBy("year", "province_code").orderBy(F.col("month").desc())
    return records.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def annual_population(raw: DataFrame, ref_date: str = "ref_date", geo: str = "geo",
                      value: str = "value") -> DataFrame:
    """Quarterly estimates to the ``population`` table: the latest estimate
    per year and province code, one output row per kept input row."""
    latest = latest_estimates(population_records(raw, ref_date, geo, value))
    return latest.select("year", "province_code", "population")


# DuckDB SQL stating what the readers above return, over the raw tables
# registered under their names. Shared by the SQL of every query below.
CONTRIBUTION_RECORDS_SQL = r"""
records AS (
  SELECT r.*,
         year(parsed_date) AS year,
         month(parsed_date) AS month,
         CAST(parsed_date AS DATE) AS contribution_date,
         contributor_province_code, district, recipient_party, amount
  FROM (
    SELECT *,
           try_strptime(
             nullif(d.y, '') || '-' || coalesce(nullif(d.m, ''), '1') || '-' || coalesce(nullif(d.d, ''), '1'),
             '%Y-%m-%d') AS parsed_date,
           trim(regexp_replace(lower(contributor_province), '[^a-z0-9_ \t\n\x0B\f\r]', '', 'g'), ' ')
             AS contributor_province_code,
           trim(electoral_district, ' ') AS district,
           trim(political_party_of_recipient, ' ') AS recipient_party,
           try_cast(monetary_amount AS DECIMAL(18, 2)) AS amount
    FROM (
      SELECT *,
             regexp_extract(coalesce(contribution_received_date, fiscal_election_date),
                            '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$',
                            ['y', 'm', 'd']) AS d
      FROM contribution_rows
    )
  ) r
)"""

CONTRIBUTIONS_SQL = r"""
contributions AS (
  SELECT CAST(year AS INTEGER) AS year, contributor_province_code,
         district AS electoral_district, recipient_party,
         CAST(sum(amount) AS DECIMAL(28, 2)) AS monetary_amount
  FROM records
  GROUP BY ALL
)"""

POPULATION_SQL = r"""
population_records AS (
  SELECT *,
         CASE geo
           WHEN 'Newfoundland and Labrador' THEN 'nl' WHEN 'Nova Scotia' THEN 'ns'
           WHEN 'New Brunswick' THEN 'nb' WHEN 'Prince Edward Island' THEN 'pe'
           WHEN 'Quebec' THEN 'qc' WHEN 'Ontario' THEN 'on' WHEN 'Saskatchewan' THEN 'sk'
           WHEN 'Manitoba' THEN 'mb' WHEN 'Alberta' THEN 'ab' WHEN 'British Columbia' THEN 'bc'
           WHEN 'Yukon' THEN 'yt' WHEN 'Northwest Territories' THEN 'nt'
           WHEN 'Northwest Territories including Nunavut' THEN 'nt' WHEN 'Nunavut' THEN 'nu'
           ELSE geo END AS province_code,
         CASE WHEN regexp_full_match(substr(ref_date, 1, 4), '\s*[+-]?\d+\s*')
              THEN try_cast(substr(ref_date, 1, 4) AS INTEGER) END AS year,
         substr(ref_date, 6, 2) AS month,
         CASE WHEN regexp_full_match(value, '\s*[+-]?\d+\s*')
              THEN try_cast(value AS INTEGER) END AS population
  FROM population_rows
  WHERE geo <> 'Canada'
),
population AS (
  SELECT year, province_code, population
  FROM (
    SELECT *, rank() OVER (PARTITION BY year, province_code ORDER BY month DESC) AS rk
    FROM population_records
  )
  WHERE rk = 1
)"""


def with_sql(*ctes: str, query: str) -> str:
    """A DuckDB statement from shared CTE definitions and a final query."""
    return "WITH " + ",".join(ctes) + "\n" + query


ANNUAL_CONTRIBUTIONS_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL,
                                    query="SELECT * FROM contributions")
ANNUAL_POPULATION_SQL = with_sql(POPULATION_SQL, query="SELECT * FROM population")

# The thirteen text fields as a header CSV read returns them: an empty
# field, quoted or not, reads as null.
RAW_TEXT_FIELDS_SQL = """
SELECT nullif(recipient_id, '') AS recipient_id,
       nullif(recipient_type, '') AS recipient_type,
       nullif(political_party_of_recipient, '') AS political_party_of_recipient,
       nullif(electoral_district, '') AS electoral_district,
       nullif(electoral_event, '') AS electoral_event,
       nullif(fiscal_election_date, '') AS fiscal_election_date,
       nullif(contributor_type, '') AS contributor_type,
       nullif(contributor_city, '') AS contributor_city,
       nullif(contributor_province, '') AS contributor_province,
       nullif(contributor_postal_code, '') AS contributor_postal_code,
       nullif(contribution_received_date, '') AS contribution_received_date,
       nullif(monetary_amount, '') AS monetary_amount,
       nullif(non_monetary_amount, '') AS non_monetary_amount
FROM contribution_rows"""

CONTRIBUTION_RECORDS_VIEW_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, query="""
SELECT recipient_id, timezone('UTC', published_at) AS published_at, contribution_date, CAST(year AS INTEGER) AS year, contributor_province_code,
       district AS electoral_district, recipient_party, amount
FROM records""")

POPULATION_RECORDS_VIEW_SQL = with_sql(POPULATION_SQL, query="""
SELECT ref_date, geo, province_code, year, month, population FROM population_records""")
