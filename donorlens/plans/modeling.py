"""Models over the contribution data: a straight-line forecast of party
totals, clusters of districts by party mix, anomaly scores of single
contributions, and a district-by-party grid."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.domain import KNOWN_CODES
from donorlens.functions import utc_date
from donorlens.operators.relational import null_safe_join
from donorlens.plans.models import CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, with_sql
from donorlens.plans.reports import as_of_year
from donorlens.sources.tables import materialize

FIRST_YEAR = 2004


def party_trend_forecast(contributions: DataFrame, as_of: dt.date | str | None = None,
                         min_points: int = 3) -> DataFrame:
    """Per party: ordinary least squares of annual total on year over the
    years 2004 to year(as_of) - 1, and the fitted total for year(as_of).

    The fit uses the closed form over exact sums (n, sum x, sum x^2, sum y,
    sum xy with y in cents), aggregated with partial aggregation like any
    sum; only the two final quotients are floating point, so the result does
    not depend on summation order or partitioning."""
    target = as_of_year(as_of)
    totals = (
        contributions.where(F.col("recipient_party").isNotNull()
                            & F.col("year").between(FIRST_YEAR, target - 1))
        .groupBy("recipient_party", "year").agg(F.sum("monetary_amount").alias("total"))
        .where(F.col("total").isNotNull())
    )
    x = F.col("year").cast("decimal(38,0)")
    y = (F.col("total") * 100).cast("decimal(38,0)")
    sums = totals.groupBy("recipient_party").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
        F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
    ).where(F.col("n") >= min_points)
    n = F.col("n").cast("decimal(38,0)")
    den = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double") / den / 100.0
    intercept = (F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")).cast("double") / den / 100.0
    fit = sums.select("recipient_party", F.col("n").cast("int").alias("points"),
                      F.when(den != 0, slope).alias("slope"), F.when(den != 0, intercept).alias("intercept"))
    return fit.withColumn("forecast", F.col("intercept") + F.col("slope") * F.lit(float(target)))


def _unique_labels(labels: list[str]) -> list[str]:
    """Column labels made unique without regard to case (Spark resolves
    column names case-insensitively), by numbering later repeats."""
    seen: dict[str, int] = {}
    out = []
    for label in labels:
        key = label.lower()
        seen[key] = seen.get(key, 0) + 1
        out.append(label if seen[key] == 1 else f"{label} ({seen[key]})")
    return out


# Places of the sparse vectors that party shares are spread over by hash.
SHARE_PLACES = 1 << 14


def _party() -> Column:
    return F.coalesce("recipient_party", F.lit("(no party)")).alias("party")


def district_party_shares(contributions: DataFrame) -> DataFrame:
    """Per district and party: the district's total and the party's share of it."""
    c = contributions.where(F.col("electoral_district").isNotNull() & F.col("monetary_amount").isNotNull())
    cells = c.groupBy("electoral_district", _party()).agg(F.sum("monetary_amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("electoral_district"))
    share = F.coalesce(F.try_divide(F.col("amount").cast("double"), total.cast("double")), F.lit(0.0))
    return cells.select("electoral_district", "party", total.cast("decimal(38,2)").alias("monetary_amount"),
                        share.alias("share"))


def district_clusters(contributions: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Districts grouped by their party mix with k-means on party shares.
    Returns each district's cluster, total and leading party share.

    A district's shares are one sparse vector whose places follow from the
    parties' names, so the number of parties is not limited."""
    lead = F.max(F.struct("share", F.col("party"))).alias("lead")
    place = F.pmod(F.xxhash64("party"), F.lit(SHARE_PLACES)).cast("int")
    shares = district_party_shares(contributions)
    places = shares.groupBy("electoral_district", "monetary_amount", place.alias("place")).agg(
        F.sum("share").alias("share"), lead)
    districts = places.groupBy("electoral_district", "monetary_amount").agg(
        F.sort_array(F.collect_list(F.struct("place", "share"))).alias("shares"), F.max("lead").alias("lead"))
    vector = F.udf(lambda shares: Vectors.sparse(SHARE_PLACES, [(s["place"], s["share"]) for s in shares]), VectorUDT())
    # One row per district: computed once, so k-means iterations reread a
    # small file instead of re-running the aggregation.
    features = materialize(districts.withColumn("features", vector("shares")).drop("shares"), "district_shares")
    if features.isEmpty():
        return features.selectExpr("electoral_district", "0 cluster", "monetary_amount", "lead.party leading_party", "lead.share leading_share")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select(
        "electoral_district", F.col("cluster").cast("int").alias("cluster"), "monetary_amount",
        F.col("lead.party").alias("leading_party"), F.col("lead.share").alias("leading_share"))


def district_party_matrix(contributions: DataFrame, year: int = 2016) -> DataFrame:
    """A district-by-party grid of one year's exact totals, one column per
    party ('(no party)' for a null party), for spreadsheet export.

    The parties' names become columns, so they pass through the Spark driver."""
    c = contributions.where(F.col("year") == year).groupBy("electoral_district", _party()).agg(
        F.sum("monetary_amount").cast("decimal(38,2)").alias("amount"))
    parties = sorted(r[0] for r in c.select("party").distinct().collect())
    # Pivoted by number, as names that differ only in case are one column to Spark.
    numbers = c.sparkSession.createDataFrame(list(enumerate(parties)), "number int, party string")
    grid = c.join(numbers, "party").groupBy("electoral_district").pivot("number", list(range(len(parties)))).agg(F.first("amount"))
    return grid.select("electoral_district", *[F.col(f"`{i}`").alias(l) for i, l in enumerate(_unique_labels(parties))]) \
        .orderBy(F.col("electoral_district").asc_nulls_last())


def contribution_anomaly_scores(records: DataFrame) -> DataFrame:
    """Score each readable contribution for unusual amount (against its
    year and party and against its recipient), late or future dating and
    an unknown province. Statistics are aggregated per group and joined
    back, so hot groups are never gathered in one task; both statistics
    tables come from one pass over the records (grouping sets)."""
    r = records.where(F.col("amount").isNotNull()).withColumn("_a", F.col("amount").cast("double"))
    stats = materialize(
        r.groupingSets([["year", "recipient_party"], ["recipient_id"]], "year", "recipient_party",
                       "recipient_id")
        .agg(F.grouping_id().alias("_set"), F.avg("_a").alias("_m"), F.stddev_samp("_a").alias("_s")),
        "anomaly_statistics")
    # grouping_id is 1 for the (year, party) set (recipient_id aggregated away), 6 for recipients.
    g = stats.where(F.col("_set") == 1).select(
        "year", "recipient_party", F.col("_m").alias("_gm"), F.col("_s").alias("_gs"))
    rc = stats.where(F.col("_set") == 6).select(
        "recipient_id", F.col("_m").alias("_rm"), F.col("_s").alias("_rs"))
    j = null_safe_join(r, materialize(g), ["year", "recipient_party"], "left").join(
        materialize(rc), "recipient_id", "left")
    z_group = F.coalesce(F.try_divide(F.col("_a") - F.col("_gm"), F.when(F.col("_gs") > 0, F.col("_gs"))),
                         F.lit(0.0))
    z_rec = F.coalesce(F.try_divide(F.col("_a") - F.col("_rm"), F.when(F.col("_rs") > 0, F.col("_rs"))),
                       F.lit(0.0))
    lag = F.datediff(utc_date("published_at"), F.col("contribution_date"))
    late = F.coalesce(lag > 365, F.lit(False))
    future = F.coalesce(F.col("year") > F.year(utc_date("published_at")), F.lit(False))
    unknown = ~F.coalesce(F.col("contributor_province_code").isin(*KNOWN_CODES), F.lit(False))
    score = (F.greatest(z_group, F.lit(0.0)) + F.greatest(z_rec, F.lit(0.0))
             + F.when(late, 1.0).otherwise(0.0) + F.when(future, 2.0).otherwise(0.0)
             + F.when(unknown, 1.0).otherwise(0.0))
    return j.select(
        "recipient_id", "published_at", "year", "recipient_party", "contributor_province_code", "amount",
        z_group.alias("amount_z"), z_rec.alias("recipient_amount_z"), lag.alias("lag_days"),
        late.alias("late"), future.alias("future_year"), unknown.alias("unknown_province"),
        score.alias("score"))


PARTY_TREND_FORECAST_SQL = with_sql(CONTRIBUTION_RECORDS_SQL, CONTRIBUTIONS_SQL, """sums AS (
  SELECT recipient_party, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy, sum(x * y) AS sxy
  FROM (SELECT recipient_party, CAST(year AS HUGEINT) AS x, CAST(sum(monetary_amount) * 100 AS HUGEINT) AS y
        FROM contributions
        WHERE recipient_party IS NOT NULL AND year BETWEEN 2004 AND year(current_date) - 1
        GROUP BY ALL HAVING sum(monetary_amount) IS NOT NULL)
  GROUP BY recipient_party HAVING count(*) >= 3)""", query="""
SELECT recipient_party, CAST(n AS INTEGER) AS points, slope, intercept,
       intercept + slope * CAST(year(current_date) AS DOUBLE) AS forecast
FROM (SELECT recipient_party, n,
             CASE WHEN den <> 0 THEN CAST(n * sxy - sx * sy AS DOUBLE) / den / 100.0 END AS slope,
             CASE WHEN den <> 0 THEN CAST(sy * sxx - sx * sxy AS DOUBLE) / den / 100.0 END AS intercept
      FROM (SELECT *, CAST(n * sxx - sx * sx AS DOUBLE) AS den FROM sums))""")
