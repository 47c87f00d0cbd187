"""Population series: typed quarterly estimates, gap filling, growth and
shares. The population input is a fixed-size table (one row per quarter and
region), so its windows are small whatever the contribution volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.domain import KNOWN_CODES
from donorlens.plans.models import POPULATION_SQL, population_records, with_sql


def quarterly_population_series(raw: DataFrame) -> DataFrame:
    """Distinct typed quarterly estimates per province code, with a
    revision flag; exact repeats collapse, everything else is kept."""
    recs = population_records(raw)
    return recs.select(
        "year",
        F.col("month").try_cast("int").alias("month"),
        "province_code",
        "population",
        F.col("status").eqNullSafe("r").alias("revised"),
    ).distinct()


def population_gap_fill(series: DataFrame) -> DataFrame:
    """Quarters whose every estimate is null, filled by straight-line
    interpolation between the nearest earlier and later known quarters of
    the same code (the greatest value where a quarter has several)."""
    quarters = series.groupBy("year", "month", "province_code").agg(
        F.max("population").alias("known"))
    q = (F.col("year") * 4 + F.floor((F.col("month") - 1) / 3)).cast("bigint")
    quarters = quarters.withColumn("q", q)
    before = Window.partitionBy("province_code").orderBy("q").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("province_code").orderBy("q").rowsBetween(1, Window.unboundedFollowing)
    known_q = F.when(F.col("known").isNotNull(), F.col("q"))
    with_nb = quarters.select(
        "year", "month", "province_code", "known", "q",
        F.last("known", ignorenulls=True).over(before).alias("v0"),
        F.last(known_q, ignorenulls=True).over(before).alias("q0"),
        F.first("known", ignorenulls=True).over(after).alias("v1"),
        F.first(known_q, ignorenulls=True).over(after).alias("q1"),
    )
    gaps = with_nb.where(F.col("known").isNull() & F.col("q").isNotNull())
    span = (F.col("q1") - F.col("q0")).cast("decimal(20,0)")
    filled = F.col("v0").cast("decimal(20,0)") + (F.col("v1") - F.col("v0")).cast("decimal(20,0)") * \
        (F.col("q") - F.col("q0")).cast("decimal(20,0)") / span
    return gaps.select("year", "month", "province_code",
                       F.round(filled, 0).cast("bigint").alias("filled_population"))


def _peak(population: DataFrame, known_only: bool) -> DataFrame:
    p = population.where(F.col("population").isNotNull())
    if known_only:
        p = p.where(F.col("province_code").isin(*KNOWN_CODES))
    return p.groupBy("year", "province_code").agg(F.max("population").alias("population"))


def population_growth(population: DataFrame) -> DataFrame:
    """Change of each code's latest estimate against the previous year."""
    cur = _peak(population, known_only=False)
    prev = cur.select((F.col("year") + 1).alias("year"), "province_code",
                      F.col("population").alias("previous_population"))
    j = cur.join(prev, ["year", "province_code"], "left")
    change = (F.col("population").cast("bigint") - F.col("previous_population")).alias("change")
    pct = F.try_divide(change.cast("double") * 100,
                       F.when(F.col("previous_population") != 0, F.col("previous_population")).cast("double"))
    return j.select("year", "province_code", "population", "previous_population", change,
                    pct.alias("pct_change"))


def population_share_by_year(population: DataFrame) -> DataFrame:
    """Each known code's share of the year's summed population."""
    cur = _peak(population, known_only=True)
    total = F.sum("population").over(Window.partitionBy("year")).cast("bigint")
    return cur.select("year", "province_code", "population", total.alias("year_total")).withColumn(
        "share", F.col("population").cast("double") / F.col("year_total").cast("double"))


_P = (POPULATION_SQL,)

QUARTERLY_POPULATION_SERIES_SQL = with_sql(*_P, query="""
SELECT DISTINCT year, try_cast(month AS INTEGER) AS month, province_code, population,
       coalesce(status = 'r', false) AS revised
FROM population_records""")

POPULATION_GAP_FILL_SQL = with_sql(*_P, """quarters AS (
  SELECT year, CAST(month AS INTEGER) AS month, province_code, max(population) AS known,
         year * 4 + (CAST(month AS INTEGER) - 1) // 3 AS q
  FROM population_records GROUP BY year, month, province_code)""", query="""
SELECT g.year, g.month, g.province_code,
       CAST(round(CAST(a.known AS DECIMAL(20, 0)) + CAST(b.known - a.known AS DECIMAL(20, 0)) * (g.q - a.q)
                  / CAST(b.q - a.q AS DECIMAL(20, 0))) AS BIGINT) AS filled_population
FROM quarters g
LEFT JOIN LATERAL (SELECT q, known FROM quarters k WHERE k.province_code IS NOT DISTINCT FROM g.province_code
                   AND k.q < g.q AND k.known IS NOT NULL ORDER BY k.q DESC LIMIT 1) a ON true
LEFT JOIN LATERAL (SELECT q, known FROM quarters k WHERE k.province_code IS NOT DISTINCT FROM g.province_code
                   AND k.q > g.q AND k.known IS NOT NULL ORDER BY k.q LIMIT 1) b ON true
WHERE g.known IS NULL AND g.q IS NOT NULL""")

POPULATION_GROWTH_SQL = with_sql(*_P, """peak AS (
  SELECT year, province_code, max(population) AS population FROM population
  WHERE population IS NOT NULL GROUP BY ALL)""", query="""
SELECT a.year, a.province_code, a.population, b.population AS previous_population,
       CAST(a.population AS BIGINT) - b.population AS change,
       CAST(CAST(a.population AS BIGINT) - b.population AS DOUBLE) * 100 / nullif(CAST(b.population AS DOUBLE), 0) AS pct_change
FROM peak a LEFT JOIN peak b ON b.year = a.year - 1 AND b.province_code = a.province_code""")

POPULATION_SHARE_BY_YEAR_SQL = with_sql(*_P, query="""
SELECT year, province_code, population, CAST(sum(population) OVER (PARTITION BY year) AS BIGINT) AS year_total,
       CAST(population AS DOUBLE) / CAST(sum(population) OVER (PARTITION BY year) AS DOUBLE) AS share
FROM (SELECT year, province_code, max(population) AS population FROM population
      WHERE population IS NOT NULL
        AND province_code IN ('nl','ns','nb','pe','qc','on','sk','mb','ab','bc','yt','nt','nu')
      GROUP BY ALL)""")
