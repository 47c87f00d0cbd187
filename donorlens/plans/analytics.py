"""Reports over the annual contributions table.

Every input here is the aggregated ``contributions`` table (one row per year,
province code, district and party), which is orders of magnitude smaller than
the raw records; windows below partition that table, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.operators.relational import null_safe_join, per_1000, rank_within, top_per_group
from donorlens.plans.models import (
    CONTRIBUTION_RECORDS_SQL,
    CONTRIBUTIONS_SQL,
    POPULATION_SQL,
    with_sql,
)

D38 = "decimal(38,2)"


def _ratio(num, den):
    """num / den as a double; null when den is zero or null."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def party_province_year_totals(contributions: DataFrame) -> DataFrame:
    """Totals per year, province code and party across districts."""
    return contributions.groupBy("year", "contributor_province_code", "recipient_party").agg(
        F.sum("monetary_amount").cast(D38).alias("monetary_amount"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def _party_year(contributions: DataFrame, known_year: bool) -> DataFrame:
    c = contributions.where(F.col("year").isNotNull()) if known_year else contributions
    return c.groupBy("year", "recipient_party").agg(
        F.sum("monetary_amount").cast(D38).alias("monetary_amount"))


def party_share_by_year(contributions: DataFrame) -> DataFrame:
    """Each party's share of all contributions of its year."""
    totals = _party_year(contributions, known_year=False)
    year_total = F.sum("monetary_amount").over(Window.partitionBy("year"))
    return totals.select("year", "recipient_party", "monetary_amount",
                         _ratio(F.col("monetary_amount"), year_total).alias("share"))


def party_year_over_year(contributions: DataFrame) -> DataFrame:
    """Each party's annual total against its total of the previous year."""
    totals = _party_year(contributions, known_year=True)
    prev = totals.select((F.col("year") + 1).alias("year"), "recipient_party",
                         F.col("monetary_amount").alias("previous_amount"))
    joined = null_safe_join(totals, prev, ["year", "recipient_party"], "left")
    change = (F.col("monetary_amount") - F.col("previous_amount")).cast(D38)
    return joined.select(
        "year", "recipient_party", "monetary_amount", "previous_amount",
        change.alias("change"),
        (_ratio(change, F.col("previous_amount")) * 100).alias("pct_change"),
    )


def party_rank_by_year(contributions: DataFrame) -> DataFrame:
    """Parties ranked by total within each year; ties share a rank."""
    return rank_within(_party_year(contributions, known_year=True), ["year"], "monetary_amount",
                       "party_rank")


def top_parties_per_province(contributions: DataFrame, k: int = 3) -> DataFrame:
    """The k parties with the largest totals per year and province code."""
    totals = contributions.groupBy("year", "contributor_province_code", "recipient_party").agg(
        F.sum("monetary_amount").cast(D38).alias("monetary_amount"))
    return top_per_group(totals, ["year", "contributor_province_code"], "monetary_amount",
                         "party_rank", k)


def top_districts_per_year(contributions: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the largest totals in every year."""
    totals = contributions.where(F.col("year").isNotNull()).groupBy("year", "electoral_district").agg(
        F.sum("monetary_amount").cast(D38).alias("monetary_amount"))
    return top_per_group(totals, ["year"], "monetary_amount", "district_rank", k)


def district_leading_party(contributions: DataFrame) -> DataFrame:
    """Per district and year: the party with the largest total (smallest
    name among equal totals) and its share of the district total."""
    c = contributions.where(F.col("year").isNotNull() & F.col("electoral_district").isNotNull())
    party = c.groupBy("year", "electoral_district", "recipient_party").agg(
        F.sum("monetary_amount").alias("total"))
    district = party.groupBy("year", "electoral_district").agg(
        F.sum("total").cast(D38).alias("district_amount"),
        F.count("recipient_party").alias("party_count"),
    )
    w = Window.partitionBy("year", "electoral_district").orderBy(F.col("total").desc(),
                                                                 F.col("recipient_party").asc())
    leading = (
        party.where(F.col("recipient_party").isNotNull() & F.col("total").isNotNull())
        .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select("year", "electoral_district", F.col("recipient_party").alias("leading_party"),
                F.col("total").cast(D38).alias("leading_amount"))
    )
    out = district.join(leading, ["year", "electoral_district"], "left")
    return out.select(
        "year", "electoral_district", "leading_party", "leading_amount", "district_amount",
        _ratio(F.col("leading_amount"), F.col("district_amount")).alias("leading_share"),
        "party_count",
    )


def cumulative_party_totals(contributions: DataFrame) -> DataFrame:
    """Running total of each party's contributions over the years."""
    totals = _party_year(contributions, known_year=True)
    w = Window.partitionBy("recipient_party").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn("cumulative_amount", F.sum("monetary_amount").over(w).cast(D38))


def rolling_three_year_party_totals(contributions: DataFrame) -> DataFrame:
    """Three-calendar-year moving total of each party's contributions."""
    totals = _party_year(contributions, known_year=True)
    w = Window.partitionBy("recipient_party").orderBy("year").rangeBetween(-2, 0)
    return totals.select(
        "year", "recipient_party",
        F.sum("monetary_amount").over(w).cast(D38).alias("rolling_amount"),
        F.count(F.lit(1)).over(w).cast("int").alias("years_present"),
    )


def party_concentration(contributions: DataFrame) -> DataFrame:
    """Herfindahl index of party shares per year."""
    c = contributions.where(F.col("year").isNotNull() & F.col("monetary_amount").isNotNull())
    party = c.groupBy("year", "recipient_party").agg(F.sum("monetary_amount").alias("total"))
    year_total = F.sum("total").over(Window.partitionBy("year"))
    shares = party.select("year", "total", _ratio(F.col("total"), year_total).alias("share"))
    return shares.groupBy("year").agg(
        F.sum("total").cast(D38).alias("year_amount"),
        F.count(F.lit(1)).alias("parties"),
        F.sum(F.col("share") * F.col("share")).alias("concentration"),
    )


def _population_keys(population: DataFrame) -> DataFrame:
    return population.groupBy("year", F.col("province_code").alias("contributor_province_code")).agg(
        F.sum("population").alias("_pop"), F.count(F.lit(1)).alias("_pop_rows"))


def _per_capita(totals: DataFrame, population: DataFrame, keys: list[str]) -> DataFrame:
    """Pair per-key totals with every population row of the same year and
    code; sums over pairs follow from per-key sums and counts."""
    joined = totals.join(_population_keys(population), ["year", "contributor_province_code"], "inner")
    amount = (F.col("_total") * F.col("_pop_rows")).cast(D38)
    return joined.select(
        *keys, amount.alias("monetary_amount"), F.col("_pop").cast("bigint").alias("population"),
        per_1000(amount, F.col("_pop")).alias("monetary_amount_per_1000"),
    )


def province_per_capita_by_year(contributions: DataFrame, population: DataFrame) -> DataFrame:
    """Contributions per 1,000 people per year and province, each
    population counted once."""
    keys = ["year", "contributor_province_code"]
    totals = contributions.groupBy(*keys).agg(F.sum("monetary_amount").alias("_total"))
    return _per_capita(totals, population, keys)


def party_per_capita_by_province(contributions: DataFrame, population: DataFrame) -> DataFrame:
    """Each party's contributions per 1,000 people of the contributors'
    province, per year."""
    keys = ["year", "contributor_province_code", "recipient_party"]
    totals = contributions.groupBy(*keys).agg(F.sum("monetary_amount").alias("_total"))
    return _per_capita(totals, population, keys)


def unmatched_province_years(contributions: DataFrame, population: DataFrame) -> DataFrame:
    """Contribution totals no population estimate matches; null keys never
    match, so they are always listed."""
    keys = ["year", "contributor_province_code"]
    totals = contributions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("monetary_amount").cast(D38).alias("monetary_amount"))
    pop_keys = population.select("year", F.col("province_code").alias("contributor_province_code")).distinct()
    return totals.join(pop_keys, keys, "left_anti")


_C = (CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL)
_CP = (CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, POPULATION_SQL)
_PARTY_YEAR = """party_year AS (
  SELECT year, recipient_party, CAST(sum(monetary_amount) AS DECIMAL(38, 2)) AS monetary_amount
  FROM contributions WHERE year IS NOT NULL GROUP BY ALL)"""

PARTY_PROVINCE_YEAR_TOTALS_SQL = with_sql(*_C, query="""
SELECT year, contributor_province_code, recipient_party,
       CAST(sum(monetary_amount) AS DECIMAL(38, 2)) AS monetary_amount, count(*) AS fact_rows
FROM contributions GROUP BY ALL""")

PARTY_SHARE_BY_YEAR_SQL = with_sql(*_C, query="""
SELECT year, recipient_party, monetary_amount,
       CAST(monetary_amount AS DOUBLE) / nullif(CAST(sum(monetary_amount) OVER (PARTITION BY year) AS DOUBLE), 0) AS share
FROM (SELECT year, recipient_party, CAST(sum(monetary_amount) AS DECIMAL(38, 2)) AS monetary_amount
      FROM contributions GROUP BY ALL)""")

PARTY_YEAR_OVER_YEAR_SQL = with_sql(*_C, _PARTY_YEAR, query="""
SELECT a.year, a.recipient_party, a.monetary_amount, b.monetary_amount AS previous_amount,
       CAST(a.monetary_amount - b.monetary_amount AS DECIMAL(38, 2)) AS change,
       CAST(a.monetary_amount - b.monetary_amount AS DOUBLE) / nullif(CAST(b.monetary_amount AS DOUBLE), 0) * 100 AS pct_change
FROM party_year a LEFT JOIN party_year b
  ON b.year = a.year - 1 AND b.recipient_party IS NOT DISTINCT FROM a.recipient_party""")

PARTY_RANK_BY_YEAR_SQL = with_sql(*_C, _PARTY_YEAR, query="""
SELECT year, recipient_party, monetary_amount,
       CASE WHEN monetary_amount IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY year ORDER BY monetary_amount DESC NULLS LAST) AS INTEGER) END AS party_rank
FROM party_year""")

TOP_PARTIES_PER_PROVINCE_SQL = with_sql(*_C, query="""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year, contributor_province_code ORDER BY monetary_amount DESC) AS INTEGER) AS party_rank
  FROM (SELECT year, contributor_province_code, recipient_party,
               CAST(sum(monetary_amount) AS DECIMAL(38, 2)) AS monetary_amount
        FROM contributions GROUP BY ALL) WHERE monetary_amount IS NOT NULL)
WHERE party_rank <= 3""")

TOP_DISTRICTS_PER_YEAR_SQL = with_sql(*_C, query="""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY monetary_amount DESC) AS INTEGER) AS district_rank
  FROM (SELECT year, electoral_district, CAST(sum(monetary_amount) AS DECIMAL(38, 2)) AS monetary_amount
        FROM contributions WHERE year IS NOT NULL GROUP BY ALL) WHERE monetary_amount IS NOT NULL)
WHERE district_rank <= 10""")

DISTRICT_LEADING_PARTY_SQL = with_sql(*_C, """party AS (
  SELECT year, electoral_district, recipient_party, sum(monetary_amount) AS total
  FROM contributions WHERE year IS NOT NULL AND electoral_district IS NOT NULL GROUP BY ALL)""",
  """lead AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY year, electoral_district
                                              ORDER BY total DESC, recipient_party) AS rn
                 FROM party WHERE recipient_party IS NOT NULL AND total IS NOT NULL) WHERE rn = 1)""",
  query="""
SELECT d.year, d.electoral_district, l.recipient_party AS leading_party,
       CAST(l.total AS DECIMAL(38, 2)) AS leading_amount, d.district_amount,
       CAST(l.total AS DOUBLE) / nullif(CAST(d.district_amount AS DOUBLE), 0) AS leading_share,
       d.party_count
FROM (SELECT year, electoral_district, CAST(sum(total) AS DECIMAL(38, 2)) AS district_amount,
             count(recipient_party) AS party_count
      FROM party GROUP BY ALL) d
LEFT JOIN lead l ON l.year = d.year AND l.electoral_district = d.electoral_district""")

CUMULATIVE_PARTY_TOTALS_SQL = with_sql(*_C, _PARTY_YEAR, query="""
SELECT year, recipient_party, monetary_amount,
       CAST(sum(monetary_amount) OVER (PARTITION BY recipient_party ORDER BY year
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative_amount
FROM party_year""")

ROLLING_THREE_YEAR_PARTY_TOTALS_SQL = with_sql(*_C, _PARTY_YEAR, query="""
SELECT year, recipient_party,
       CAST(sum(monetary_amount) OVER w AS DECIMAL(38, 2)) AS rolling_amount,
       CAST(count(*) OVER w AS INTEGER) AS years_present
FROM party_year
WINDOW w AS (PARTITION BY recipient_party ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)""")

PARTY_CONCENTRATION_SQL = with_sql(*_C, query="""
SELECT year, CAST(sum(total) AS DECIMAL(38, 2)) AS year_amount, count(*) AS parties,
       sum(share * share) AS concentration
FROM (SELECT year, total,
             CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY year) AS DOUBLE), 0) AS share
      FROM (SELECT year, recipient_party, sum(monetary_amount) AS total FROM contributions
            WHERE year IS NOT NULL AND monetary_amount IS NOT NULL GROUP BY ALL))
GROUP BY year""")

PROVINCE_PER_CAPITA_BY_YEAR_SQL = with_sql(*_CP, query="""
SELECT t.year, t.code AS contributor_province_code,
       CAST(sum(t.total) AS DECIMAL(38, 2)) AS monetary_amount,
       CAST(sum(p.population) AS BIGINT) AS population,
       CAST(round(sum(t.total) * 1000 / nullif(sum(p.population), 0), 1) AS DECIMAL(38, 1)) AS monetary_amount_per_1000
FROM (SELECT year, contributor_province_code AS code, sum(monetary_amount) AS total
      FROM contributions GROUP BY ALL) t
JOIN population p ON p.year = t.year AND p.province_code = t.code
GROUP BY t.year, t.code""")

PARTY_PER_CAPITA_BY_PROVINCE_SQL = with_sql(*_CP, query="""
SELECT t.year, t.code AS contributor_province_code, t.recipient_party,
       CAST(sum(t.total) AS DECIMAL(38, 2)) AS monetary_amount,
       CAST(sum(p.population) AS BIGINT) AS population,
       CAST(round(sum(t.total) * 1000 / nullif(sum(p.population), 0), 1) AS DECIMAL(38, 1)) AS monetary_amount_per_1000
FROM (SELECT year, contributor_province_code AS code, recipient_party, sum(monetary_amount) AS total
      FROM contributions GROUP BY ALL) t
JOIN population p ON p.year = t.year AND p.province_code = t.code
GROUP BY t.year, t.code, t.recipient_party""")

UNMATCHED_PROVINCE_YEARS_SQL = with_sql(*_CP, query="""
SELECT year, contributor_province_code, count(*) AS fact_rows,
       CAST(sum(monetary_amount) AS DECIMAL(38, 2)) AS monetary_amount
FROM contributions c
WHERE NOT EXISTS (SELECT 1 FROM population p WHERE p.year = c.year AND p.province_code = c.contributor_province_code)
GROUP BY ALL""")
