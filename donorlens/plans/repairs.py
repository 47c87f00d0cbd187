"""The annual table from repaired records: oddly written but readable values
are mended, and a record that was published again counts once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.domain import KNOWN_CODES, PROVINCE_CODES, RAW_CONTRIBUTION_FIELDS
from donorlens.functions import fold_label, fold_text, iso_date, parse_amount, slashed_date, trim_white, utc_date
from donorlens.plans.audits import party_label_reconciliation
from donorlens.sources.tables import materialize

FIELDS = list(RAW_CONTRIBUTION_FIELDS)


def single_records(raw: DataFrame) -> DataFrame:
    """Each record once, with its earliest ``published_at``.

    Most records occur once. Only those whose 64-bit hash occurs again are
    grouped by their fields, so that the others' text is never shuffled."""
    tagged = raw.select(*FIELDS, "published_at", F.xxhash64(*FIELDS).alias("_h"))
    again = materialize(tagged.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h"))
    single = tagged.join(again, "_h", "left_anti").select(*FIELDS, "published_at")
    grouped = tagged.join(again, "_h", "left_semi").groupBy(*FIELDS).agg(F.min("published_at").alias("published_at"))
    return single.unionByName(grouped)


def _letters(text: Column) -> Column:
    return F.regexp_replace(text, "[^a-z]", "")


def province_repairs(raw: DataFrame) -> DataFrame:
    """The code of each distinct ``contributor_province`` that is a code or the
    name of a province, whatever its case, accents and punctuation."""
    names = {"".join(c for c in fold_label(name) if c.isalpha()): code for name, code in PROVINCE_CODES.items()}
    names |= {code: code for code in KNOWN_CODES}
    codes = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    texts = raw.where(F.col("contributor_province").isNotNull()).select("contributor_province").distinct()
    found = texts.select("contributor_province", F.try_element_at(codes, _letters(fold_text("contributor_province"))).alias("contributor_province_code"))
    return found.where(F.col("contributor_province_code").isNotNull())


def repaired_records(raw: DataFrame) -> DataFrame:
    """Each record once, with its fields read leniently:

    * amount: dollar signs and commas are ignored;
    * date: texts with slashes read too, and a received date that is missing,
      does not read, or lies in a year after the record's first publication
      gives way to the fiscal or election date;
    * province: see ``province_repairs``; anything else is null;
    * party: the usual spelling of its name;
    * district: outer white space of any kind is removed."""
    received, fiscal = (F.coalesce(iso_date(c), slashed_date(c)) for c in ("contribution_received_date", "fiscal_election_date"))
    possible = F.when(F.year(received) <= F.year(utc_date("published_at")), received)
    parties = materialize(party_label_reconciliation(raw).select(
        "political_party_of_recipient", F.col("canonical_party").alias("recipient_party")))
    provinces = materialize(province_repairs(raw))
    records = single_records(raw).select(
        F.year(F.coalesce(possible, fiscal)).alias("year"), "contributor_province", "political_party_of_recipient",
        trim_white("electoral_district").alias("electoral_district"),
        parse_amount(F.regexp_replace("monetary_amount", "[$,]", "")).alias("amount"))
    return records.join(provinces, "contributor_province", "left").join(parties, "political_party_of_recipient", "left")


def repaired_contributions(raw: DataFrame) -> DataFrame:
    """Records and their exact total per year, province, district and party of repaired records."""
    return repaired_records(raw).groupBy(
        "year", "contributor_province_code", "electoral_district", "recipient_party").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("amount").cast("decimal(38,2)").alias("monetary_amount"))
