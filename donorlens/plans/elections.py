"""Money on its way: to parties before an election, and between provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.domain import KNOWN_CODES
from donorlens.functions import iso_date
from donorlens.operators.relational import most_frequent
from donorlens.plans.models import CONTRIBUTION_RECORDS_SQL, with_sql
from donorlens.sources.tables import materialize

# Days of the run-up to an election, its own day included.
RUN_UP_DAYS = 182


def election_dates(raw: DataFrame) -> DataFrame:
    """Each election with the date that most of its records give, the earliest of equals."""
    given = raw.where(F.col("electoral_event").isNotNull()).select(
        "electoral_event", iso_date("fiscal_election_date").alias("election_date"))
    return most_frequent(given, ["electoral_event"], "election_date")


def election_run_up(records: DataFrame) -> DataFrame:
    """Per election and party, contributions by full weeks before the
    election, and their sum so far. A contribution counts for every election
    in whose run-up it was received; one without a readable date for none.

    Records are first added up per day and party. A day meets elections by
    equal blocks of days, of which a run-up touches two at most, so that the
    join is a hash join and only then looks at the distance."""
    day = F.unix_date("day")
    daily = records.select(iso_date("contribution_received_date").alias("day"), "recipient_party", "amount").where(
        F.col("day").isNotNull()).groupBy("day", "recipient_party").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")).withColumn("block", F.floor(day / RUN_UP_DAYS))
    last = F.unix_date("election_date")
    blocks = F.sequence(F.floor((last - RUN_UP_DAYS + 1) / RUN_UP_DAYS), F.floor(last / RUN_UP_DAYS))
    elections = election_dates(records).withColumn("block", F.explode(blocks))
    ahead = F.datediff("election_date", "day")
    weeks = daily.join(elections, "block").where(ahead.between(0, RUN_UP_DAYS - 1)).groupBy(
        "electoral_event", "recipient_party", F.floor(ahead / 7).cast("int").alias("weeks_before"), "election_date").agg(
        F.sum("rows").alias("row_count"), F.sum("amount").cast("decimal(38,2)").alias("monetary_amount"))
    so_far = Window.partitionBy("electoral_event", "recipient_party").orderBy(F.col("weeks_before").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    return weeks.withColumn("cumulative_amount", F.sum("monetary_amount").over(so_far).cast("decimal(38,2)"))


def interprovincial_flows(records: DataFrame) -> DataFrame:
    """Per year, contributions to the districts of each home province by the
    contributors' province. A district's home is the province that most of its
    records come from. Records without a district or a known province are left out."""
    known = records.where(F.col("district").isNotNull() & F.col("contributor_province_code").isin(*KNOWN_CODES))
    flows = materialize(known.groupBy("year", "district", "contributor_province_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")))
    homes = most_frequent(flows, ["district"], "contributor_province_code", F.col("rows")).withColumnRenamed(
        "contributor_province_code", "home_province_code")
    keys = ["year", "home_province_code", "contributor_province_code"]
    out = flows.join(homes, "district").groupBy(*keys).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("districts"),
        F.sum("amount").cast("decimal(38,2)").alias("monetary_amount"))
    whole = F.sum("monetary_amount").over(Window.partitionBy("year", "home_province_code"))
    return out.withColumn("share", F.try_divide(F.col("monetary_amount").cast("double"), whole.cast("double")))


ELECTION_RUN_UP_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, r"""
dated AS (
  SELECT electoral_event, recipient_party, amount,
         CAST(try_strptime(nullif(f.y, '') || '-' || coalesce(nullif(f.m, ''), '1') || '-' || coalesce(nullif(f.d, ''), '1'), '%Y-%m-%d') AS DATE) AS fiscal,
         CAST(try_strptime(nullif(r.y, '') || '-' || coalesce(nullif(r.m, ''), '1') || '-' || coalesce(nullif(r.d, ''), '1'), '%Y-%m-%d') AS DATE) AS received
  FROM (
    SELECT *,
           regexp_extract(fiscal_election_date, '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', ['y', 'm', 'd']) AS f,
           regexp_extract(contribution_received_date, '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', ['y', 'm', 'd']) AS r
    FROM records
  )
), elections AS (
  SELECT electoral_event, fiscal AS election_date
  FROM (SELECT electoral_event, fiscal, count(*) AS n FROM dated
        WHERE electoral_event IS NOT NULL AND fiscal IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY electoral_event ORDER BY n DESC, fiscal) = 1
), weeks AS (
  SELECT e.electoral_event, recipient_party, CAST(floor((election_date - received) / 7) AS INTEGER) AS weeks_before,
         election_date, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary_amount
  FROM dated JOIN elections e ON election_date - received BETWEEN 0 AND 181
  GROUP BY ALL
)""", query="""
SELECT *, CAST(sum(monetary_amount) OVER (PARTITION BY electoral_event, recipient_party ORDER BY weeks_before DESC) AS DECIMAL(38, 2))
FROM weeks""")

INTERPROVINCIAL_FLOWS_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, """
known AS (
  SELECT * FROM records WHERE district IS NOT NULL AND contributor_province_code IN
    ('nl', 'ns', 'nb', 'pe', 'qc', 'on', 'sk', 'mb', 'ab', 'bc', 'yt', 'nt', 'nu')
), homes AS (
  SELECT district, contributor_province_code AS home
  FROM (SELECT district, contributor_province_code, count(*) AS n FROM known GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, contributor_province_code) = 1
)""", query="""
SELECT CAST(year AS INTEGER), home, contributor_province_code, count(*), count(DISTINCT district),
       CAST(sum(amount) AS DECIMAL(38, 2)),
       CAST(sum(amount) AS DOUBLE) / nullif(CAST(sum(sum(amount)) OVER (PARTITION BY year, home) AS DOUBLE), 0)
FROM known JOIN homes USING (district) GROUP BY year, home, contributor_province_code""")
