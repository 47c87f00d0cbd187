"""Nowcasts and retention, worked out by hand on made-up records."""

from decimal import Decimal

import pytest

from donorlens.plans import audits, models, trends
from rows import raw_records


def gift(received, published, amount, code="K1A 0B1", party="A"):
    return {"contribution_received_date": received, "published": published, "monetary_amount": amount,
            "contributor_postal_code": code, "political_party_of_recipient": party}


def nowcast(spark, *records):
    rows = trends.annual_total_nowcast(models.contribution_records(raw_records(spark, *records))).collect()
    return {r.year: (r.published_amount, pytest.approx(r.expected_growth), pytest.approx(r.expected_amount)) for r in rows}


def test_years_are_compared_at_the_same_age(spark):
    # The latest export is of 1 July 2006, 12:00, so that years turn at that moment.
    got = nowcast(
        spark, gift("2004", "2004-03-01", "100"), gift("2004", "2004-07-01T12:00:00", "20"), gift("2004", "2004-07-01T12:00:01", "30"),
        gift("2004", "2006-06-30", "90"), gift("2005", "2005-01-01", "80"), gift("2005", "2006-07-01T12:00:00", "40"),
        gift("2006", "2006-02-01", "10"), gift("2006", "2006-02-01", "?"), gift("2003", "2006-02-01", "5"), gift("2007", "2006-02-01", "5"))
    # From age 0 to 1: (150 + 120) / (120 + 80); from 1 to 2: 240 / 150.
    assert got == {2004: (240, 1.0, 240.0), 2005: (120, 1.6, 192.0), 2006: (10, 1.35 * 1.6, 21.6)}


def test_nowcast_on_a_leap_day_and_without_earlier_money(spark):
    got = nowcast(spark, gift("2007", "2007-02-28", "-5"), gift("2007", "2007-03-01", "6"), gift("2008", "2008-02-29", "2"))
    # The sum at age 0 is not above zero, so nothing is known about its growth.
    assert got == {2007: (1, 1.0, 1.0), 2008: (2, 1.0, 2.0)}
    assert nowcast(spark) == {}


def test_retention(spark):
    raw = raw_records(
        spark, gift("2010", "2011-01-01", "5"), gift("2010", "2011-01-01", "5", " k1a0b1"), gift("2010", "2011-01-01", "7", "V5U 8D9"),
        gift("2012", "2013-01-01", "1", "V5U8D9", " a "), gift("2012", "2013-01-01", "2", "X"), gift("2011", "2012-01-01", "9", "X", "B"),
        # None of these counts: no code, no money, no party, not yet published, unreadable.
        gift("2010", "2011-01-01", "5", " "), gift("2009", "2011-01-01", "-5"), gift("2009", "2011-01-01", "0"), gift("2009", "2011-01-01", "5", party=None),
        gift("2020", "2011-01-01", "5"), gift("?", "2011-01-01", "5"), gift("2009", "2011-01-01", "5", None))
    rows = trends.supporter_retention(models.contribution_records(raw), audits.party_label_reconciliation(raw)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("A", 2010, 2010, 2, 2, 1.0, Decimal("17.00")), ("A", 2010, 2011, 2, 0, 0.0, Decimal("0.00")), ("A", 2010, 2012, 2, 1, 0.5, Decimal("1.00")),
        ("A", 2012, 2012, 1, 1, 1.0, Decimal("2.00")), ("B", 2011, 2011, 1, 1, 1.0, Decimal("9.00")), ("B", 2011, 2012, 1, 0, 0.0, Decimal("0.00"))]
