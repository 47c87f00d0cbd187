"""Breakdowns of single contribution records, read the way the annual table
reads them (``models.contribution_records``): by month, recipient, kind of
recipient or contributor, city, postal area, size band, election, and
size statistics and outliers.

All of these are hash aggregates with map-side partial aggregation; the
few that need a per-row comparison with group statistics aggregate the
statistics first and join them back, so no raw group is ever gathered in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.domain import KNOWN_CODES
from donorlens.functions import parse_amount, postal_area
from donorlens.operators.quantiles import approx_quantiles, lower_quantile_of_counts, value_counts
from donorlens.operators.relational import null_safe_join, rank_within
from donorlens.plans.models import CONTRIBUTION_RECORDS_SQL, with_sql
from donorlens.sources.tables import materialize


D38 = "decimal(38,2)"


def _count_and_sum(records: DataFrame, *keys) -> DataFrame:
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(D38).alias("monetary_amount"))


def monthly_contributions(records: DataFrame) -> DataFrame:
    """Counts and totals per year, month of the contribution date and party."""
    return _count_and_sum(records.withColumn("month", F.month("contribution_date")),
                          "year", "month", "recipient_party")


def recipient_totals(records: DataFrame) -> DataFrame:
    """Totals, activity span and distinct party labels per recipient."""
    return records.groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast(D38).alias("monetary_amount"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("recipient_party").alias("party_labels"),
    )


def recipient_type_totals(records: DataFrame) -> DataFrame:
    """Counts and totals per year and kind of recipient."""
    return _count_and_sum(records, "year", "recipient_type")


def contributor_type_totals(records: DataFrame) -> DataFrame:
    """Counts and totals per year and kind of contributor."""
    return _count_and_sum(records, "year", "contributor_type")


def top_cities_per_province(records: DataFrame, k: int = 10) -> DataFrame:
    """The k cities giving the most in each known province, over all years."""
    city = F.upper(F.regexp_replace("contributor_city", r"^\s+|\s+$", ""))
    rows = records.where(F.col("contributor_province_code").isin(*KNOWN_CODES)
                         & F.col("contributor_city").isNotNull())
    totals = rows.groupBy("contributor_province_code", city.alias("city")).agg(
        F.sum("amount").cast(D38).alias("monetary_amount"), F.count(F.lit(1)).alias("row_count"))
    ranked = rank_within(totals.where(F.col("monetary_amount").isNotNull()),
                         ["contributor_province_code"], "monetary_amount", "city_rank")
    return ranked.where(F.col("city_rank") <= k)


def postal_area_totals(records: DataFrame) -> DataFrame:
    """Counts and totals per year and postal area (first three characters)."""
    return _count_and_sum(records.withColumn("postal_area", postal_area("contributor_postal_code")),
                          "year", "postal_area")


# Size bands of single contributions: (label, lower bound inclusive).
AMOUNT_BANDS: tuple[tuple[str, int], ...] = (
    ("0-19.99", 0), ("20-99.99", 20), ("100-199.99", 100), ("200-499.99", 200),
    ("500-999.99", 500), ("1000+", 1000),
)


def amount_band(amount) -> F.Column:
    """Size band label of an amount; 'negative' below zero, 'unreadable' for null."""
    a = F.col(amount) if isinstance(amount, str) else amount
    expr = F.when(a.isNull(), F.lit("unreadable")).when(a < 0, F.lit("negative"))
    for label, lower in reversed(AMOUNT_BANDS):
        expr = expr.when(a >= lower, F.lit(label))
    return expr


def amount_band_counts(records: DataFrame) -> DataFrame:
    """Distribution of single contributions by size band and year."""
    return _count_and_sum(records.withColumn("band", amount_band("amount")), "year", "band")


def election_campaign_totals(records: DataFrame) -> DataFrame:
    """Contributions per general election and party, with distinct
    recipients and districts."""
    return records.where(F.col("electoral_event").isNotNull()).groupBy(
        "electoral_event", "recipient_party").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast(D38).alias("monetary_amount"),
        F.count_distinct("recipient_id").alias("recipients"),
        F.count_distinct("district").alias("districts"),
    )


def non_monetary_totals(records: DataFrame) -> DataFrame:
    """Value of goods and services per year and party, beside the money."""
    nm = parse_amount("non_monetary_amount")
    return records.groupBy("year", "recipient_party").agg(
        F.sum(nm).cast(D38).alias("non_monetary_amount"),
        F.count_if(nm > 0).alias("in_kind_rows"),
        F.sum("amount").cast(D38).alias("monetary_amount"),
    )


def refund_summary(records: DataFrame) -> DataFrame:
    """Refunds (negative amounts) per year and party against gross giving."""
    r = records.where(F.col("amount").isNotNull())
    out = r.groupBy("year", "recipient_party").agg(
        F.count_if(F.col("amount") < 0).alias("refund_rows"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).cast(D38).alias("refund_amount"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(D38)
        .alias("gross_amount"),
    ).where(F.col("refund_rows") > 0)
    ratio = F.try_divide(-F.col("refund_amount").cast("double"),
                         F.when(F.col("gross_amount") != 0, F.col("gross_amount")).cast("double"))
    return out.withColumn("refund_ratio", ratio)


def contribution_size_stats(records: DataFrame) -> DataFrame:
    """Count, mean, exact lower median and extremes of single amounts per
    year and party. One pass over the records counts rows per (group,
    amount); every statistic is then derived from that table, whose size is
    the number of distinct amounts per group, not the number of rows."""
    keys = ["year", "recipient_party"]
    counts = value_counts(records, keys, "amount")
    stats = counts.groupBy(*keys).agg(
        F.sum("_n").alias("contributions"),
        (F.sum(F.col("amount") * F.col("_n")).cast("double") / F.sum("_n")).alias("mean_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    median = lower_quantile_of_counts(counts, keys, "amount", 0.5, "median_amount")
    joined = null_safe_join(stats, median, keys, "left")
    return joined.select(*keys, "contributions", "mean_amount", "median_amount", "min_amount",
                         "max_amount")


def approx_amount_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per party."""
    return approx_quantiles(records, ["recipient_party"], "amount", [0.5, 0.9, 0.99],
                            ["p50", "p90", "p99"], accuracy)


def amount_outliers(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Single amounts above mean + ``sigmas`` sample deviations of their
    year and party. Group statistics are aggregated first and joined back
    (one row per year and party, broadcast after a size check)."""
    keys = ["year", "recipient_party"]
    r = records.where(F.col("amount").isNotNull())
    stats = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("amount").cast("double")).alias("group_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("group_stddev"),
    ).where(F.col("_n") >= 2)
    joined = null_safe_join(r, materialize(stats), keys, "inner")
    return joined.where(
        F.col("amount").cast("double") > F.col("group_mean") + sigmas * F.col("group_stddev")
    ).select("recipient_id", "published_at", "year", "recipient_party", "amount",
             "group_mean", "group_stddev")


def approx_distinct_recipients_by_year(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct recipients per year."""
    return records.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("recipient_id", rsd).cast("double").alias("approx_recipients"),
    )


def approx_postal_codes_per_district(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct normalised
    postal codes per trimmed district."""
    code = F.upper(F.regexp_replace("contributor_postal_code", r"\s+", ""))
    rows = records.where(F.col("electoral_district").isNotNull()
                         & F.col("contributor_postal_code").isNotNull())
    return rows.groupBy(F.col("district")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(code, rsd).cast("double").alias("approx_postal_codes"),
    )


#: Recipients that one sketch of frequent recipients tracks.
TRACKED_RECIPIENTS = 100_000


def heavy_recipients(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Recipients with at least ``min_share`` of all records, in one pass and
    with bounded memory: each task keeps a sketch of the most frequent ones.
    A share is never too low, and too high by less than 0.0001."""
    top = F.expr(f"approx_top_k(recipient_id, {int(2 / min_share)}, {TRACKED_RECIPIENTS})")
    found = raw.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.inline("top"))
    return found.select(F.col("item").alias("recipient_id"), (F.col("count") / F.col("n")).alias("approx_share")) \
        .where(F.col("approx_share") >= min_share)


_R = (CONTRIBUTION_RECORDS_SQL,)


def _cs(keys: str, source: str = "records") -> str:
    return with_sql(*_R, query=f"""
SELECT {keys}, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary_amount
FROM {source} GROUP BY ALL""")


MONTHLY_CONTRIBUTIONS_SQL = _cs("CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, recipient_party")
RECIPIENT_TYPE_TOTALS_SQL = _cs("CAST(year AS INTEGER) AS year, recipient_type")
CONTRIBUTOR_TYPE_TOTALS_SQL = _cs("CAST(year AS INTEGER) AS year, contributor_type")

POSTAL_AREA_TOTALS_SQL = _cs(
    "CAST(year AS INTEGER) AS year, CASE WHEN regexp_full_match(substr(upper(regexp_replace(contributor_postal_code, "
    "'\\s+', '', 'g')), 1, 3), '[A-Z][0-9][A-Z]') THEN substr(upper(regexp_replace(contributor_postal_code, "
    "'\\s+', '', 'g')), 1, 3) END AS postal_area")

AMOUNT_BAND_COUNTS_SQL = _cs("""CAST(year AS INTEGER) AS year, CASE
  WHEN amount IS NULL THEN 'unreadable' WHEN amount < 0 THEN 'negative'
  WHEN amount >= 1000 THEN '1000+' WHEN amount >= 500 THEN '500-999.99'
  WHEN amount >= 200 THEN '200-499.99' WHEN amount >= 100 THEN '100-199.99'
  WHEN amount >= 20 THEN '20-99.99' ELSE '0-19.99' END AS band""")

RECIPIENT_TOTALS_SQL = with_sql(*_R, query="""
SELECT recipient_id, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary_amount,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       count(DISTINCT recipient_party) AS party_labels
FROM records GROUP BY ALL""")

TOP_CITIES_PER_PROVINCE_SQL = with_sql(*_R, query="""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY contributor_province_code ORDER BY monetary_amount DESC) AS INTEGER) AS city_rank
  FROM (SELECT contributor_province_code, upper(regexp_replace(contributor_city, '^\\s+|\\s+$', '', 'g')) AS city,
               CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary_amount, count(*) AS row_count
        FROM records
        WHERE contributor_province_code IN ('nl','ns','nb','pe','qc','on','sk','mb','ab','bc','yt','nt','nu')
          AND contributor_city IS NOT NULL
        GROUP BY ALL)
  WHERE monetary_amount IS NOT NULL)
WHERE city_rank <= 10""")

ELECTION_CAMPAIGN_TOTALS_SQL = with_sql(*_R, query="""
SELECT electoral_event, recipient_party, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary_amount,
       count(DISTINCT recipient_id) AS recipients, count(DISTINCT district) AS districts
FROM records WHERE electoral_event IS NOT NULL GROUP BY ALL""")

NON_MONETARY_TOTALS_SQL = with_sql(*_R, query="""
SELECT CAST(year AS INTEGER) AS year, recipient_party,
       CAST(sum(try_cast(non_monetary_amount AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS non_monetary_amount,
       count(*) FILTER (WHERE try_cast(non_monetary_amount AS DECIMAL(18, 2)) > 0) AS in_kind_rows,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary_amount
FROM records GROUP BY ALL""")

REFUND_SUMMARY_SQL = with_sql(*_R, query="""
SELECT *, -CAST(refund_amount AS DOUBLE) / nullif(CAST(gross_amount AS DOUBLE), 0) AS refund_ratio
FROM (SELECT CAST(year AS INTEGER) AS year, recipient_party,
             count(*) FILTER (WHERE amount < 0) AS refund_rows,
             CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(38, 2)) AS refund_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38, 2)) AS gross_amount
      FROM records WHERE amount IS NOT NULL GROUP BY ALL)
WHERE refund_rows > 0""")

CONTRIBUTION_SIZE_STATS_SQL = with_sql(*_R, query="""
SELECT CAST(year AS INTEGER) AS year, recipient_party, count(*) AS contributions,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean_amount,
       CAST(quantile_disc(amount, 0.5) AS DECIMAL(18, 2)) AS median_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM records WHERE amount IS NOT NULL GROUP BY ALL""")

AMOUNT_OUTLIERS_SQL = with_sql(*_R, """stats AS (
  SELECT year, recipient_party, avg(CAST(amount AS DOUBLE)) AS group_mean,
         stddev_samp(CAST(amount AS DOUBLE)) AS group_stddev
  FROM records WHERE amount IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)""", query="""
SELECT r.recipient_id, timezone('UTC', r.published_at) AS published_at, CAST(r.year AS INTEGER) AS year, r.recipient_party, r.amount,
       s.group_mean, s.group_stddev
FROM records r JOIN stats s
  ON r.year IS NOT DISTINCT FROM s.year AND r.recipient_party IS NOT DISTINCT FROM s.recipient_party
WHERE r.amount IS NOT NULL AND CAST(r.amount AS DOUBLE) > s.group_mean + 3 * s.group_stddev""")

HEAVY_RECIPIENTS_SQL = """
SELECT recipient_id, count(*) / (SELECT count(*) FROM contribution_rows) AS approx_share
FROM contribution_rows GROUP BY ALL
HAVING count(*) / (SELECT count(*) FROM contribution_rows) >= 0.01"""
