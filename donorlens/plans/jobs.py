"""Job entry points: each takes a Spark session and the folder that holds the
raw tables (``contribution_rows``, ``population_rows``, ``source_archives``
as Parquet) and returns the job's result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.domain import CONTRIBUTIONS_SCHEMA, EXPORT_HEADERS, POPULATION_SCHEMA, RAW_CONTRIBUTION_FIELDS
from donorlens.plans import (
    analytics,
    audits,
    breakdowns,
    checks,
    elections,
    history,
    modeling,
    models,
    population,
    refresh,
    repairs,
    reports,
    staging,
    trends,
    warehouse,
)
from donorlens.sources.archives import zip_csv_records
from donorlens.sources.delimited import read_csv, write_csv, write_staged_tsv
from donorlens.sources.tables import fresh_table, replace_table, shared_dir
from donorlens.streaming import feeds


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def contribution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contribution_rows")


def population_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "population_rows")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.contribution_records(contribution_rows(spark, data_dir))


def contributions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.annual_contributions(contribution_rows(spark, data_dir))


def population_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.annual_population(population_rows(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Expose the two warehouse tables, built from the raw tables under
    ``data_dir``, as temporary views ``contributions`` and ``population``
    for ``spark.sql`` queries."""
    contributions_table(spark, data_dir).createOrReplaceTempView("contributions")
    population_table(spark, data_dir).createOrReplaceTempView("population")


def annual_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``contributions`` with the raw contribution records reduced to annual totals."""
    return replace_table(contributions_table(spark, data_dir), "contributions", CONTRIBUTIONS_SCHEMA)


def annual_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly estimates reduced to the population table (latest estimate per year and code, ties kept), stored as table ``population``."""
    return history.store_population(models.latest_estimates(models.population_records(population_rows(spark, data_dir))))


def party_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded total per year and recipient party, ordered by party, year."""
    return reports.party_trend(contributions_table(spark, data_dir))


def top_districts(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The k districts with the largest totals in the year before the as-of date."""
    return reports.top_districts(contributions_table(spark, data_dir), as_of, k)


def province_per_1000(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Per province for one year: total, population and rate per 1,000 by the published method."""
    return reports.province_per_1000(contributions_table(spark, data_dir), population_table(spark, data_dir),
                                     year)


def trend_per_1000(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Overall rate per 1,000 per year from four years before the as-of year, by the published method."""
    return reports.trend_per_1000(contributions_table(spark, data_dir), population_table(spark, data_dir),
                                  as_of)


def province_per_capita(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Per province for one year: total, population and rate per 1,000, each population counted once."""
    return reports.province_per_capita(contributions_table(spark, data_dir), population_table(spark, data_dir),
                                       year)


def trend_per_capita(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Overall rate per 1,000 per year from four years before the as-of year, each population counted once."""
    return reports.trend_per_capita(contributions_table(spark, data_dir), population_table(spark, data_dir),
                                    as_of)


def _on_contributions(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(contributions_table(spark, data_dir), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _on_both(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(contributions_table(spark, data_dir), population_table(spark, data_dir), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _on_records(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(records(spark, data_dir), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _on_raw(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(contribution_rows(spark, data_dir), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _on_population_rows(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(population_rows(spark, data_dir), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _on_population(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(population_table(spark, data_dir), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


party_province_year_totals = _on_contributions(analytics.party_province_year_totals)
party_share_by_year = _on_contributions(analytics.party_share_by_year)
party_year_over_year = _on_contributions(analytics.party_year_over_year)
party_rank_by_year = _on_contributions(analytics.party_rank_by_year)
top_parties_per_province = _on_contributions(analytics.top_parties_per_province)
top_districts_per_year = _on_contributions(analytics.top_districts_per_year)
district_leading_party = _on_contributions(analytics.district_leading_party)
cumulative_party_totals = _on_contributions(analytics.cumulative_party_totals)
rolling_three_year_party_totals = _on_contributions(analytics.rolling_three_year_party_totals)
party_concentration = _on_contributions(analytics.party_concentration)
province_per_capita_by_year = _on_both(analytics.province_per_capita_by_year)
party_per_capita_by_province = _on_both(analytics.party_per_capita_by_province)
unmatched_province_years = _on_both(analytics.unmatched_province_years)

monthly_contributions = _on_records(breakdowns.monthly_contributions)
recipient_totals = _on_records(breakdowns.recipient_totals)
recipient_type_totals = _on_records(breakdowns.recipient_type_totals)
contributor_type_totals = _on_records(breakdowns.contributor_type_totals)
top_cities_per_province = _on_records(breakdowns.top_cities_per_province)
postal_area_totals = _on_records(breakdowns.postal_area_totals)
amount_band_counts = _on_records(breakdowns.amount_band_counts)
election_campaign_totals = _on_records(breakdowns.election_campaign_totals)
non_monetary_totals = _on_records(breakdowns.non_monetary_totals)
refund_summary = _on_records(breakdowns.refund_summary)
contribution_size_stats = _on_records(breakdowns.contribution_size_stats)
approx_amount_quantiles = _on_records(breakdowns.approx_amount_quantiles)
amount_outliers = _on_records(breakdowns.amount_outliers)
approx_distinct_recipients_by_year = _on_records(breakdowns.approx_distinct_recipients_by_year)
approx_postal_codes_per_district = _on_records(breakdowns.approx_postal_codes_per_district)
heavy_recipients = _on_raw(breakdowns.heavy_recipients)
election_run_up = _on_records(elections.election_run_up)
annual_total_nowcast = _on_records(trends.annual_total_nowcast)
interprovincial_flows = _on_records(elections.interprovincial_flows)
repaired_contributions = _on_raw(repairs.repaired_contributions)

quarterly_population_series = _on_population_rows(population.quarterly_population_series)
population_growth = _on_population(population.population_growth)
population_share_by_year = _on_population(population.population_share_by_year)


def population_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters with only null estimates, filled by straight-line interpolation."""
    return population.population_gap_fill(quarterly_population_series(spark, data_dir))


province_code_audit = _on_raw(audits.province_code_audit)
unmapped_geographies = _on_population_rows(audits.unmapped_geographies)
population_ties = _on_population(audits.population_ties)
future_year_records = _on_records(audits.future_year_records)
repeated_records = _on_raw(audits.repeated_records)
amount_format_audit = _on_raw(audits.amount_format_audit)
population_completeness = _on_population_rows(audits.population_completeness)
record_quarantine = _on_records(audits.set_apart_records)
party_label_reconciliation = _on_raw(audits.party_label_reconciliation)
district_name_variants = _on_raw(audits.district_name_variants)


def party_totals_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual counts and totals per canonical party after merging spelling variants."""
    return audits.party_totals_reconciled(records(spark, data_dir),
                                          audits.party_label_reconciliation(contribution_rows(spark, data_dir)))


def supporter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the places that start giving to a party keep giving, by the year they started."""
    return trends.supporter_retention(records(spark, data_dir),
                                      audits.party_label_reconciliation(contribution_rows(spark, data_dir)))


def donation_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of recipients, places and daily donations, stored and joined again."""
    return warehouse.donation_warehouse(records(spark, data_dir),
                                        audits.party_label_reconciliation(contribution_rows(spark, data_dir)))


def public_release(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Both tables as yearly CSV files with a manifest of sizes and checksums."""
    return warehouse.public_release({"contributions": contributions_table(spark, data_dir),
                                     "population": population_table(spark, data_dir)}, folder)


def population_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every column of the raw estimates and of the population table."""
    return checks.population_inspection(population_rows(spark, data_dir), population_table(spark, data_dir))


raw_contributions_profile = _on_raw(checks.raw_contributions_profile)
contributions_profile = _on_contributions(checks.contributions_profile)
contributions_preview = _on_contributions(checks.contributions_preview)


def check_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both tables and raise naming an empty one."""
    rows = checks.check_has_rows(contributions_table(spark, data_dir), population_table(spark, data_dir))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def check_future_years(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Count future-year rows of both tables and warn."""
    rows = checks.check_future_years(contributions_table(spark, data_dir), population_table(spark, data_dir),
                                     as_of)
    return spark.createDataFrame(rows, "table_name string, future_rows bigint")


party_trend_forecast = _on_contributions(modeling.party_trend_forecast)
district_clusters = _on_contributions(modeling.district_clusters)
district_party_matrix = _on_contributions(modeling.district_party_matrix)
contribution_anomaly_scores = _on_records(modeling.contribution_anomaly_scores)


# ---------------------------------------------------------------------------
# Refreshes, staging and publishing. These write catalog tables in the
# session's current database and working files under the session's shared
# checkpoint location.

def source_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_archives")


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the contribution CSV members of the archives, with its
    archive path; unreadable archives are left to ``archive_quarantine``."""
    scan = zip_csv_records(source_archives(spark, data_dir), refresh.CONTRIBUTIONS_MEMBER, EXPORT_HEADERS)
    return scan.where(F.col("error").isNull()).drop("error")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records' thirteen text fields written as header CSV and read
    back by header name: a round trip of the CSV rules (quotes doubled,
    padding kept; an empty field, quoted or not, reads as null)."""
    folder = shared_dir(spark, "csv_scan")
    rows = contribution_rows(spark, data_dir).select(*RAW_CONTRIBUTION_FIELDS)
    write_csv(rows, folder)
    breaks = not rows.where(F.concat_ws("", *RAW_CONTRIBUTION_FIELDS).rlike(r"[\r\n]")).isEmpty()
    return read_csv(spark, folder, list(RAW_CONTRIBUTION_FIELDS), multiLine=breaks)


def contribution_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw record with the fields every job derives from it."""
    recs = records(spark, data_dir)
    return recs.select("recipient_id", "published_at", "contribution_date", "year",
                       "contributor_province_code", F.col("district").alias("electoral_district"),
                       "recipient_party", "amount")


def population_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per regional estimate with its code, year, month and value."""
    return models.population_records(population_rows(spark, data_dir)).select(
        "ref_date", "geo", "province_code", "year", "month", "population")


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives that cannot be opened or decompressed."""
    return refresh.archive_quarantine(source_archives(spark, data_dir))


def contributions_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild table ``contributions`` from the zipped exports."""
    return refresh.contributions_refresh(source_archives(spark, data_dir), as_of)


def population_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild table ``population`` from the zipped estimates."""
    return refresh.population_refresh(source_archives(spark, data_dir), as_of)


def full_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild and check both tables; returns the check rows."""
    rows = refresh.full_refresh(source_archives(spark, data_dir), as_of)
    return refresh.check_rows_frame(spark, rows)


def analyst_report_refresh(spark: SparkSession, data_dir: str, as_of="2019-11-20") -> DataFrame:
    """Rebuild both tables from the archives, then answer the analysts' four questions from them."""
    return refresh.analyst_report_refresh(source_archives(spark, data_dir), as_of)


def archive_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each contribution archive brings to the refresh."""
    return refresh.archive_load_log(source_archives(spark, data_dir))


def staged_tsv_export(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Stage the contributions table as headerless TSV and read it back."""
    folder = shared_dir(spark, "staged_tsv_export")
    return staging.staged_tsv_export(contributions_table(spark, data_dir), folder, single_file)


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate both tables, load them from staged text files and report what their columns hold."""
    tables = {"contributions": (contributions_table(spark, data_dir), CONTRIBUTIONS_SCHEMA),
              "population": (population_table(spark, data_dir), POPULATION_SCHEMA)}
    staged = {}
    for name, (rows, schema) in tables.items():
        staged[name] = shared_dir(spark, "warehouse_reload", name), schema
        write_staged_tsv(rows, staged[name][0])
    return staging.warehouse_reload(spark, staged)


def table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the contributions table, then load it into table ``contributions``."""
    folder = shared_dir(spark, "table_reload")
    staging.staged_tsv_export(contributions_table(spark, data_dir), folder)
    return staging.table_reload(spark, folder, "contributions")


# An in-process database that only this JVM sees.
EMBEDDED_DB_URL = "jdbc:derby:memory:donorlens;create=true"
EMBEDDED_DB_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def jdbc_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rows of database table CONTRIBUTIONS with the contributions table."""
    return staging.jdbc_reload(contributions_table(spark, data_dir), EMBEDDED_DB_URL, "CONTRIBUTIONS",
                               EMBEDDED_DB_PROPERTIES)


def contributions_by_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contributions table partitioned by year and read it back."""
    return staging.contributions_by_year_partitions(contributions_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Streams over the raw records, with a fresh checkpoint unless one is given.

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of part files.
    return feeds.read_feed(spark, f"{data_dir}/contribution_rows.parque[t]", contribution_rows(spark, data_dir).schema)


def stream_annual_contributions(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Build table ``contributions`` from the records read as a stream.
    With the ``checkpoint`` folder of an earlier call, only records that have
    arrived since are read and added."""
    feeds.stream_annual_contributions(_feed(spark, data_dir), checkpoint or shared_dir(spark, "stream_annual"))
    return fresh_table(spark, "contributions")


def stream_first_publications(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each record once, with the time it was first published, from the
    records read as a stream. With the ``folder`` of an earlier call, only
    records that have arrived since are read; the result has all so far."""
    folder = folder or shared_dir(spark, "first_publications")
    feeds.stream_first_publications(_feed(spark, data_dir), f"{folder}/checkpoint", f"{folder}/records")
    return spark.read.parquet(f"{folder}/records").drop("batch")


def weekly_export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-export volume and money, maintained from the record stream."""
    feed = _feed(spark, data_dir)
    empty = feeds.export_totals(models.contribution_records(contribution_rows(spark, data_dir))).limit(0)
    replace_table(empty, "weekly_export_totals")
    feeds.stream_export_totals(feed, shared_dir(spark, "weekly_export_totals"))
    return fresh_table(spark, "weekly_export_totals")


def future_year_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-export future-record counts, maintained from the record stream."""
    feed = _feed(spark, data_dir)
    empty = feeds.future_alerts(models.contribution_records(contribution_rows(spark, data_dir))).limit(0)
    replace_table(empty, "future_year_alerts")
    feeds.stream_future_year_alerts(feed, shared_dir(spark, "future_year_alerts"))
    return fresh_table(spark, "future_year_alerts")


late_arrival_totals = _on_records(history.late_arrival_totals)

# Default snapshot times of the history jobs (UTC).
AS_OF_CUTOFF = "2016-01-01T00:00:00Z"
CHANGES_BEFORE = "2015-01-01T00:00:00Z"
CHANGES_AFTER = "2016-01-01T00:00:00Z"


def contributions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annual total with the period of export days during which it stood."""
    return history.contributions_history(contribution_rows(spark, data_dir))


def contributions_as_of(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The contributions table as it stood at ``cutoff`` (default: the start of 2016)."""
    return history.contributions_as_of(contribution_rows(spark, data_dir), cutoff)


def snapshot_change_report(spark: SparkSession, data_dir: str, before: str = CHANGES_BEFORE,
                           after: str = CHANGES_AFTER) -> DataFrame:
    """Annual totals changed between two export times (default: during 2015)."""
    return history.snapshot_change_report(contribution_rows(spark, data_dir), before, after)


def weekly_upsert_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the weekly exports that table ``contributions`` does not have yet into it."""
    return history.apply_exports(contribution_rows(spark, data_dir), source=data_dir)


def population_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the decades of estimates that table ``population`` does not have yet into it."""
    raw = population_rows(spark, data_dir)
    decade = F.substring("ref_date", 1, 3)
    decades = [r[0] for r in raw.select(decade).distinct().collect()]
    return history.apply_population_batches(raw, {f"{d}0s": decade == d for d in decades}, source=data_dir)
