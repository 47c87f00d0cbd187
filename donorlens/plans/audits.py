"""Data audits of the raw inputs: how province values clean up, which
geographies stay unmapped, latest-estimate ties, future years, repeated
records, amount formats, population completeness, records set apart for
repair, and spelling variants of party and district names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.domain import KNOWN_CODES, NATIONAL_TOTAL, PROVINCE_CODES, RAW_CONTRIBUTION_FIELDS
from donorlens.functions import amount_shape, fold_text, normalize_code
from donorlens.plans.models import (
    CONTRIBUTION_RECORDS_SQL,
    POPULATION_SQL,
    population_records,
    with_sql,
)
from donorlens.plans.reports import as_of_year
from donorlens.sources.tables import materialize, replace_table


def province_code_audit(raw: DataFrame) -> DataFrame:
    """Each distinct raw province value, its cleaned code, its frequency and
    whether the code is one of the thirteen known ones."""
    counts = raw.groupBy("contributor_province").agg(F.count(F.lit(1)).alias("row_count"))
    code = normalize_code("contributor_province")
    return counts.select(
        "contributor_province", code.alias("province_code"), "row_count",
        F.coalesce(code.isin(*KNOWN_CODES), F.lit(False)).alias("known"),
    )


def unmapped_geographies(raw: DataFrame) -> DataFrame:
    """Geography names the province dictionary does not recode (exact
    comparison), with their frequency and the period they cover."""
    rows = raw.where(F.col("geo").isNotNull() & (F.col("geo") != NATIONAL_TOTAL)
                     & ~F.col("geo").isin(*PROVINCE_CODES))
    return rows.groupBy("geo").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ref_date").alias("first_ref_date"),
        F.max("ref_date").alias("last_ref_date"),
    )


def population_ties(population: DataFrame) -> DataFrame:
    """Keys of the population table with more than one latest estimate."""
    return population.groupBy("year", "province_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("population").alias("distinct_populations"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
    ).where(F.col("row_count") > 1)


def future_year_records(records: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Raw records whose derived year lies after the as-of year."""
    return records.where(F.col("year") > as_of_year(as_of)).select(
        "recipient_id", "contribution_received_date", "fiscal_election_date", "monetary_amount",
        "published_at", "year")


def record_key(*cols: str) -> F.Column:
    """Text equal for equal field tuples and different for different ones:
    SHA-256 of an unambiguous encoding in which each field is written as
    its UTF-8 byte length, ':' and the text, and a null as '~'."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("~"))
             for c in cols]
    return F.sha2(F.concat(*parts), 256)


def repeated_records(raw: DataFrame) -> DataFrame:
    """Records occurring more than once (all thirteen source fields equal,
    null equal to null), with their copies and export span.

    Two passes keep the shuffle small and the grouping exact: first every
    record is reduced to a 64-bit hash of its fields and counted per hash
    (16 bytes per record cross the network, not the record's text); then
    only records whose hash occurs more than once are grouped by the
    fields themselves. Equal records always share a hash, so no repeat is
    missed; records that merely collide are told apart by the second pass."""
    fields = list(RAW_CONTRIBUTION_FIELDS)
    h = F.xxhash64(*fields)
    repeated_hashes = raw.groupBy(h.alias("_h")).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("_h")
    candidates = raw.withColumn("_h", h).join(materialize(repeated_hashes), "_h", "left_semi")
    groups = candidates.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("published_at").alias("exports"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    ).where(F.col("copies") > 1)
    return groups.select(
        record_key(*fields).alias("record_key"), "recipient_id", "contribution_received_date",
        "monetary_amount", "contributor_postal_code", "copies", "exports", "first_published",
        "last_published")


def amount_format_audit(raw: DataFrame) -> DataFrame:
    """Raw amount texts by shape, whether the strict reading accepts the
    shape, and the money a lenient repair would recover."""
    shape = amount_shape("monetary_amount")
    repaired = F.regexp_replace(F.regexp_replace("monetary_amount", r"^\s+|\s+$", ""), r"[$,]", "")
    rows = raw.select(shape.alias("shape"), repaired.alias("_repaired"))
    value = F.when(~F.col("shape").isin("null", "other"), F.col("_repaired").try_cast("decimal(38,10)"))
    return rows.groupBy("shape").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(value).cast("decimal(38,3)").alias("amount_if_repaired"),
    ).select("shape", "row_count", F.col("shape").isin("plain", "padded", "sub_cent").alias("readable"),
             "amount_if_repaired")


def population_completeness(raw: DataFrame) -> DataFrame:
    """Per year and code: distinct quarters present, rows, unreadable
    values, latest month and whether the year is complete."""
    recs = population_records(raw)
    out = recs.groupBy("year", "province_code").agg(
        F.count_distinct("month").cast("int").alias("quarters"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("population").isNull()).alias("null_values"),
        F.max("month").alias("latest_month"),
    )
    return out.withColumn("complete", (F.col("quarters") == 4) & (F.col("null_values") == 0))


def set_apart_records(records: DataFrame, table: str = "contribution_quarantine") -> DataFrame:
    """Write the records of :func:`record_quarantine` to their own table,
    apart from the clean load, replacing its rows; returns the table."""
    return replace_table(record_quarantine(records), table)


def record_quarantine(records: DataFrame) -> DataFrame:
    """Raw records whose amount or year cannot be read, with both flags;
    all input columns are copied unchanged."""
    bad_amount = F.col("monetary_amount").isNotNull() & F.col("amount").isNull()
    bad_year = F.col("year").isNull()
    fields = list(RAW_CONTRIBUTION_FIELDS) + ["published_at"]
    return records.where(bad_amount | bad_year).select(
        *fields, bad_amount.alias("bad_amount"), bad_year.alias("bad_year"))


def party_label_reconciliation(raw: DataFrame) -> DataFrame:
    """Each raw party spelling with its folded form and the canonical name
    of its fold group: the trimmed spelling with the most rows, ties to the
    smallest text. Works on distinct spellings, a small table."""
    labels = raw.where(F.col("political_party_of_recipient").isNotNull()).groupBy(
        "political_party_of_recipient").agg(F.count(F.lit(1)).alias("row_count"))
    labels = labels.withColumn("folded", fold_text("political_party_of_recipient"))
    trimmed = F.regexp_replace("political_party_of_recipient", r"^[\s ]+|[\s ]+$", "")
    cands = labels.groupBy("folded", trimmed.alias("cand")).agg(F.sum("row_count").alias("n"))
    w = Window.partitionBy("folded").orderBy(F.col("n").desc(), F.col("cand").asc())
    canon = cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "folded", F.col("cand").alias("canonical_party"))
    return labels.join(canon, "folded").select(
        "political_party_of_recipient", "folded", "canonical_party", "row_count")


def party_totals_reconciled(records: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Annual counts and totals per canonical party; null party stays null."""
    mapping = materialize(reconciliation.select("political_party_of_recipient", "canonical_party"))
    joined = records.join(mapping, "political_party_of_recipient", "left")
    return joined.groupBy("year", "canonical_party").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast("decimal(38,2)").alias("monetary_amount"))


def district_name_variants(raw: DataFrame) -> DataFrame:
    """Each district spelling with its folded form (case, accents, dash
    style and spacing removed) and the number of spellings sharing it."""
    names = raw.where(F.col("electoral_district").isNotNull()).groupBy("electoral_district").agg(
        F.count(F.lit(1)).alias("row_count"))
    names = names.withColumn("folded_name", fold_text("electoral_district", dashes=True))
    w = Window.partitionBy("folded_name")
    return names.select("electoral_district", "folded_name", "row_count",
                        F.count(F.lit(1)).over(w).alias("variants"))


_R = (CONTRIBUTION_RECORDS_SQL,)

PROVINCE_CODE_AUDIT_SQL = """
SELECT contributor_province,
       trim(regexp_replace(lower(contributor_province), '[^a-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g'), ' ') AS province_code,
       count(*) AS row_count,
       coalesce(trim(regexp_replace(lower(contributor_province), '[^a-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g'), ' ')
         IN ('nl','ns','nb','pe','qc','on','sk','mb','ab','bc','yt','nt','nu'), false) AS known
FROM contribution_rows GROUP BY contributor_province"""

UNMAPPED_GEOGRAPHIES_SQL = """
SELECT geo, count(*) AS row_count, min(ref_date) AS first_ref_date, max(ref_date) AS last_ref_date
FROM population_rows
WHERE geo IS NOT NULL AND geo <> 'Canada' AND geo NOT IN (
  'Newfoundland and Labrador', 'Nova Scotia', 'New Brunswick', 'Prince Edward Island', 'Quebec',
  'Ontario', 'Saskatchewan', 'Manitoba', 'Alberta', 'British Columbia', 'Yukon',
  'Northwest Territories', 'Northwest Territories including Nunavut', 'Nunavut')
GROUP BY geo"""

POPULATION_TIES_SQL = with_sql(POPULATION_SQL, query="""
SELECT year, province_code, count(*) AS row_count, count(DISTINCT population) AS distinct_populations,
       min(population) AS min_population, max(population) AS max_population
FROM population GROUP BY ALL HAVING count(*) > 1""")

FUTURE_YEAR_RECORDS_SQL = with_sql(*_R, query="""
SELECT recipient_id, contribution_received_date, fiscal_election_date, monetary_amount,
       timezone('UTC', published_at) AS published_at,
       CAST(year AS INTEGER) AS year
FROM records WHERE year > year(current_date)""")

REPEATED_RECORDS_SQL = """
SELECT sha256(concat(
         coalesce(strlen(recipient_id) || ':' || recipient_id, '~'),
         coalesce(strlen(recipient_type) || ':' || recipient_type, '~'),
         coalesce(strlen(political_party_of_recipient) || ':' || political_party_of_recipient, '~'),
         coalesce(strlen(electoral_district) || ':' || electoral_district, '~'),
         coalesce(strlen(electoral_event) || ':' || electoral_event, '~'),
         coalesce(strlen(fiscal_election_date) || ':' || fiscal_election_date, '~'),
         coalesce(strlen(contributor_type) || ':' || contributor_type, '~'),
         coalesce(strlen(contributor_city) || ':' || contributor_city, '~'),
         coalesce(strlen(contributor_province) || ':' || contributor_province, '~'),
         coalesce(strlen(contributor_postal_code) || ':' || contributor_postal_code, '~'),
         coalesce(strlen(contribution_received_date) || ':' || contribution_received_date, '~'),
         coalesce(strlen(monetary_amount) || ':' || monetary_amount, '~'),
         coalesce(strlen(non_monetary_amount) || ':' || non_monetary_amount, '~'))) AS record_key,
       recipient_id, contribution_received_date, monetary_amount, contributor_postal_code,
       count(*) AS copies, count(DISTINCT published_at) AS exports,
       timezone('UTC', min(published_at)) AS first_published, timezone('UTC', max(published_at)) AS last_published
FROM contribution_rows
GROUP BY recipient_id, recipient_type, political_party_of_recipient, electoral_district, electoral_event,
         fiscal_election_date, contributor_type, contributor_city, contributor_province,
         contributor_postal_code, contribution_received_date, monetary_amount, non_monetary_amount
HAVING count(*) > 1"""

AMOUNT_FORMAT_AUDIT_SQL = """
SELECT shape, count(*) AS row_count, shape IN ('plain', 'padded', 'sub_cent') AS readable,
       CAST(sum(CASE WHEN shape NOT IN ('null', 'other')
                     THEN try_cast(regexp_replace(regexp_replace(monetary_amount, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g')
                                   AS DECIMAL(38, 10)) END) AS DECIMAL(38, 3)) AS amount_if_repaired
FROM (SELECT monetary_amount, CASE
        WHEN monetary_amount IS NULL THEN 'null'
        WHEN regexp_full_match(monetary_amount, '-?\\d+(\\.\\d{1,2})?') THEN 'plain'
        WHEN regexp_full_match(monetary_amount, '\\s*-?\\d+(\\.\\d{1,2})?\\s*') THEN 'padded'
        WHEN regexp_full_match(monetary_amount, '\\s*-?\\d+\\.\\d{3,}\\s*') THEN 'sub_cent'
        WHEN regexp_full_match(monetary_amount, '-?\\d{1,3}(,\\d{3})+(\\.\\d+)?') THEN 'thousands'
        WHEN regexp_full_match(monetary_amount, '\\$(-?\\d+(\\.\\d{1,2})?|-?\\d{1,3}(,\\d{3})+(\\.\\d+)?)') THEN 'currency'
        ELSE 'other' END AS shape
      FROM contribution_rows)
GROUP BY shape"""

POPULATION_COMPLETENESS_SQL = with_sql(POPULATION_SQL, query="""
SELECT year, province_code, CAST(count(DISTINCT month) AS INTEGER) AS quarters, count(*) AS row_count,
       count(*) FILTER (WHERE population IS NULL) AS null_values, max(month) AS latest_month,
       count(DISTINCT month) = 4 AND count(*) FILTER (WHERE population IS NULL) = 0 AS complete
FROM population_records GROUP BY ALL""")

RECORD_QUARANTINE_SQL = with_sql(*_R, query="""
SELECT recipient_id, recipient_type, political_party_of_recipient, electoral_district, electoral_event,
       fiscal_election_date, contributor_type, contributor_city, contributor_province, contributor_postal_code,
       contribution_received_date, monetary_amount, non_monetary_amount, timezone('UTC', published_at) AS published_at,
       monetary_amount IS NOT NULL AND amount IS NULL AS bad_amount, year IS NULL AS bad_year
FROM records WHERE (monetary_amount IS NOT NULL AND amount IS NULL) OR year IS NULL""")
