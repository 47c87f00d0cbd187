"""Every repair of raw records, worked out by hand on made-up rows."""

from decimal import Decimal

import pytest

from donorlens.plans import repairs
from rows import raw_records

GOOD = {"recipient_id": "1", "contribution_received_date": "2016-03-05", "fiscal_election_date": "2015-12-31",
        "contributor_province": "ON", "electoral_district": "Halton", "political_party_of_recipient": "Party",
        "monetary_amount": "5", "published": "2016-06-01"}


def repaired(spark, **changed):
    row = repairs.repaired_contributions(raw_records(spark, GOOD | changed)).first()
    return row.year, row.contributor_province_code, row.electoral_district, row.recipient_party, row.monetary_amount


@pytest.mark.parametrize("received,fiscal,year", [
    ("2014/03/05", "2015", 2014), ("05/03/2014", "2015", 2014), (None, "31/12/2015", 2015), ("n/a", "2015/12/31", 2015),
    ("31/02/2014", "2015", 2015), ("2017-01-01", "2015", 2015), ("2016-12-31 00:00:00", "2015", 2016), ("", "?", None),
    ("2061-01-01", "2062", 2062), ("2014/3/5", "2015", 2015)])
def test_dates(spark, received, fiscal, year):
    assert repaired(spark, contribution_received_date=received, fiscal_election_date=fiscal)[0] == year


def test_amounts(spark):
    texts = ["$5", "1,250.00", " $1,000.005 ", "-$5", "n/a", None]
    rows = raw_records(spark, *(GOOD | {"monetary_amount": t, "recipient_id": str(k)} for k, t in enumerate(texts)))
    assert [r.monetary_amount for r in repairs.repaired_contributions(rows).collect()] == [Decimal("2250.01")]


@pytest.mark.parametrize("text,code", [
    ("Québec", "qc"), (" O.N. ", "on"), ("british columbia", "bc"), ("N_S", "ns"), ("Yukon", "yt"), ("ZZ", None), ("?", None),
    (None, None), ("Northwest Territories including Nunavut", "nt"), ("\tNT", "nt")])
def test_provinces(spark, text, code):
    assert repaired(spark, contributor_province=text)[1] == code


def test_labels(spark):
    assert repaired(spark, electoral_district="\u00a0 Halton \t", political_party_of_recipient=None)[2:4] == ("Halton", None)
    rows = raw_records(spark, GOOD, GOOD | {"recipient_id": "2"}, GOOD | {"political_party_of_recipient": " PARTY"})
    got = repairs.repaired_contributions(rows).collect()
    assert [(r.recipient_party, r.record_count) for r in got] == [("Party", 3)]


def test_republished_records_count_once(spark):
    # The second time it appears, the date is no longer in the future; the first time decides.
    late = GOOD | {"contribution_received_date": "2017-01-01"}
    rows = raw_records(spark, GOOD, GOOD | {"published": "2019-01-02"}, late, late | {"published": "2018-01-03"},
                       GOOD | {"contributor_city": ""}, GOOD)
    got = {r.year: (r.record_count, r.monetary_amount) for r in repairs.repaired_contributions(rows).collect()}
    assert got == {2016: (2, Decimal("10.00")), 2015: (1, Decimal("5.00"))}
