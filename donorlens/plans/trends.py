"""How years end and how supporters stay: estimates of final totals, and retention of giving places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions import utc_date
from donorlens.operators.relational import regroup_sum
from donorlens.plans.models import CONTRIBUTION_RECORDS_SQL, with_sql
from donorlens.sources.tables import materialize

FIRST_YEAR = 2004


def annual_total_nowcast(records: DataFrame) -> DataFrame:
    """Per year the total so far and an estimate of where it will end.

    Years are compared at the same age: ``age`` counts the turns of the year, on the
    day and time of the latest export, from the year itself to a record's publication.
    The growth of each age is that of all years that have got beyond it, and
    a year is expected to grow as they did at the ages it has yet to reach."""
    spark = records.sparkSession
    latest = records.select(F.unix_micros(F.max("published_at"))).first()[0]
    if latest is None:
        return spark.createDataFrame([], "year int, published_amount decimal(38,2), expected_growth double, expected_amount double")
    day_micros = 86_400_000_000
    last_day = F.date_from_unix_date(F.lit(latest // day_micros))
    last_year = spark.range(1).select(F.year(last_day)).first()[0]
    published = utc_date("published_at")
    # The same moment in the record's year of publication; 29 February becomes the 28th.
    turn = F.unix_date(F.add_months(last_day, 12 * (F.year(published) - last_year))) * F.lit(day_micros) + latest % day_micros
    late = (F.unix_micros("published_at") > turn).cast("int")
    age = F.greatest(F.lit(0), F.year(published) - F.col("year") + late)
    known = records.where(F.col("year").between(FIRST_YEAR, last_year) & F.col("amount").isNotNull())
    added = materialize(known.groupBy("year", age.alias("age")).agg(F.sum("amount").alias("added")))

    # From here on a row for each year and age at most.
    ages = F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("year"))).alias("age")
    grid = added.select("year").distinct().select("year", ages).join(added, ["year", "age"], "left")
    so_far = Window.partitionBy("year").orderBy("age")
    totals = grid.withColumn("total", F.coalesce(F.sum("added").over(so_far), F.lit(0)).cast("decimal(38,2)"))
    totals = totals.withColumn("next", F.lead("total").over(so_far))
    before, after = F.sum("total").cast("double"), F.sum("next").cast("double")
    growth = totals.where(F.col("next").isNotNull()).groupBy("age").agg(F.when(before > 0, after / before).otherwise(1.0).alias("growth"))
    ahead = growth.select("age", F.product("growth").over(Window.orderBy(F.col("age").desc())).alias("expected_growth"))
    now = totals.where(F.col("next").isNull()).join(ahead, "age", "left")
    expected = F.coalesce("expected_growth", F.lit(1.0))
    return now.select("year", F.col("total").alias("published_amount"), expected.alias("expected_growth"),
                      (F.col("total").cast("double") * expected).alias("expected_amount"))


def supporter_retention(records: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """How many of the places (postal codes) that start giving to a party
    still give in later years, by the year they started, with what they give.

    Records count if their amount is above zero and their year is not after
    their publication. ``reconciliation`` names each party as usual."""
    parties = materialize(reconciliation.select("political_party_of_recipient", F.col("canonical_party").alias("party")))
    code = F.upper(F.regexp_replace("contributor_postal_code", r"(?U)\s+", ""))
    real = (F.col("amount") > 0) & (F.col("year") <= F.year(utc_date("published_at"))) & (code != "")
    used = records.where(real).select("political_party_of_recipient", "year", "amount", code.alias("code"))
    given = regroup_sum(used.join(parties, "political_party_of_recipient"), ["party", "code", "year"], "amount")
    first = F.min("year").over(Window.partitionBy("party", "code"))
    active = materialize(given.withColumn("cohort_year", first).groupBy("party", "cohort_year", "year").agg(
        F.count(F.lit(1)).alias("active_codes"), F.sum("amount").cast("decimal(38,2)").alias("monetary_amount")))
    last = active.agg(F.max("year")).first()[0]
    cohorts = active.where("year = cohort_year").select("party", "cohort_year", F.col("active_codes").alias("cohort_size"))
    years = cohorts.withColumn("year", F.explode(F.sequence("cohort_year", F.lit(last).cast("int"))))
    codes = F.coalesce("active_codes", F.lit(0).cast("bigint"))
    return years.join(active, ["party", "cohort_year", "year"], "left").select(
        F.col("party").alias("recipient_party"), "cohort_year", "year", "cohort_size", codes.alias("active_codes"),
        (codes / F.col("cohort_size")).alias("retention"),
        F.coalesce("monetary_amount", F.lit(0)).cast("decimal(38,2)").alias("monetary_amount"))


ANNUAL_TOTAL_NOWCAST_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, """
latest AS (SELECT max(timezone('UTC', published_at)) AS moment, CAST(year(moment) AS INTEGER) AS last_year FROM contribution_rows),
totals AS (
  SELECT of_year, age, last_year,
         coalesce(sum(amount) FILTER (WHERE timezone('UTC', published_at) <= moment + to_years(CAST(of_year + age - last_year AS INTEGER))), 0) AS total
  FROM latest, range(2004, 2100) AS years(of_year), range(0, 100) AS ages(age), records
  WHERE of_year + age <= last_year AND records.year = of_year AND amount IS NOT NULL
  GROUP BY ALL
), growths AS (
  SELECT a.age, CASE WHEN sum(a.total) > 0 THEN CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) ELSE 1 END AS growth
  FROM totals a JOIN totals b ON a.of_year = b.of_year AND b.age = a.age + 1 GROUP BY a.age
)""", query="""
SELECT *, CAST(published_amount AS DOUBLE) * expected_growth AS expected_amount
FROM (SELECT CAST(of_year AS INTEGER) AS year, CAST(total AS DECIMAL(38, 2)) AS published_amount,
             coalesce((SELECT product(growth) FROM growths WHERE growths.age >= totals.age), 1) AS expected_growth
      FROM totals WHERE of_year + age = last_year)""")
