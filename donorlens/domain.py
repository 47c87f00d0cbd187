"""Domain constants: source column names, the province dictionary and the
schemas of the two warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Region names of the population estimates and the two-letter province or
# territory code each is recoded to (14 names, 13 codes; the two names of the
# Northwest Territories share one code). Matching is exact.
PROVINCE_CODES: dict[str, str] = {
    "Newfoundland and Labrador": "nl",
    "Nova Scotia": "ns",
    "New Brunswick": "nb",
    "Prince Edward Island": "pe",
    "Quebec": "qc",
    "Ontario": "on",
    "Saskatchewan": "sk",
    "Manitoba": "mb",
    "Alberta": "ab",
    "British Columbia": "bc",
    "Yukon": "yt",
    "Northwest Territories": "nt",
    "Northwest Territories including Nunavut": "nt",
    "Nunavut": "nu",
}

# The thirteen known province and territory codes.
KNOWN_CODES: tuple[str, ...] = (
    "nl", "ns", "nb", "pe", "qc", "on", "sk", "mb", "ab", "bc", "yt", "nt", "nu",
)

# Geography label of the national total in the population estimates.
NATIONAL_TOTAL = "Canada"


@dataclass(frozen=True)
class ContributionColumns:
    """Names of the raw contribution fields the jobs read.

    The defaults are the snake-case names of the stored raw table; ``EXPORT``
    holds the header names of the published CSV export.
    """

    received_date: str = "contribution_received_date"
    fiscal_date: str = "fiscal_election_date"
    province: str = "contributor_province"
    district: str = "electoral_district"
    party: str = "political_party_of_recipient"
    amount: str = "monetary_amount"


# Header names of the CSV export, mapped to the stored raw table's names.
EXPORT_HEADERS: dict[str, str] = {
    "Recipient ID": "recipient_id",
    "Recipient type": "recipient_type",
    "Political Party of Recipient": "political_party_of_recipient",
    "Electoral District": "electoral_district",
    "Electoral event": "electoral_event",
    "Fiscal/Election date": "fiscal_election_date",
    "Contributor type": "contributor_type",
    "Contributor City": "contributor_city",
    "Contributor Province": "contributor_province",
    "Contributor Postal code": "contributor_postal_code",
    "Contribution Received date": "contribution_received_date",
    "Monetary amount": "monetary_amount",
    "Non-Monetary amount": "non_monetary_amount",
}

# The thirteen text fields of a raw contribution record, in table order.
RAW_CONTRIBUTION_FIELDS: tuple[str, ...] = tuple(EXPORT_HEADERS.values())

# Header names of the population CSV, mapped to the stored raw table's names.
POPULATION_HEADERS: dict[str, str] = {"REF_DATE": "ref_date", "GEO": "geo", "VALUE": "value"}

CONTRIBUTIONS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("contributor_province_code", T.StringType()),
    T.StructField("electoral_district", T.StringType()),
    T.StructField("recipient_party", T.StringType()),
    T.StructField("monetary_amount", T.DecimalType(28, 2)),
])

POPULATION_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("population", T.IntegerType()),
])

CONTRIBUTIONS_KEY = ("year", "contributor_province_code", "electoral_district", "recipient_party")

# Export order of the contributions table.
CONTRIBUTIONS_ORDER = ("year", "electoral_district", "recipient_party", "contributor_province_code")
