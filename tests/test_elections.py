"""Run-ups to elections and flows between provinces, worked out by hand."""

from decimal import Decimal

from donorlens.operators.relational import most_frequent
from donorlens.plans import elections, models
from rows import raw_records


def given(event, election, received, amount, party="A"):
    """A made-up record."""
    return {"electoral_event": event, "fiscal_election_date": election, "contribution_received_date": received,
            "monetary_amount": amount, "political_party_of_recipient": party}


def run_up(spark, *records):
    rows = elections.election_run_up(models.contribution_records(raw_records(spark, *records))).collect()
    return sorted((r.electoral_event, r.recipient_party, r.weeks_before, str(r.election_date), r.row_count,
                   r.monetary_amount, r.cumulative_amount) for r in rows)


def test_weeks_add_up_towards_the_election(spark):
    got = run_up(
        spark,
        given("E", "2015-10-19", "2015-10-19", "1"), given("E", "2015-10-19", "2015-10-13", "2"),
        given("E", "2015-10-20", "2015-10-12", "4"), given(None, "2015-12-31", "2015-04-21", "8"),
        given(None, "2015-12-31", "2015-04-20", "16"), given(None, None, "2015-10-20", "32"),
        given("E", "2015-10-19", None, "64"), given("E", "2015-10-19", "soon", "128"))
    day = "2015-10-19"
    assert got == [("E", "A", 0, day, 2, Decimal(3), Decimal(15)), ("E", "A", 1, day, 1, Decimal(4), Decimal(12)),
                   ("E", "A", 25, day, 1, Decimal(8), Decimal(8))]


def test_a_record_counts_for_every_election_ahead(spark):
    got = run_up(spark, given("first", "2008-10-14", "2008-09-30", "n/a"), given("second", "2009-01-27", "2009-01-01", "5"),
                 given("no date", "?", "2008-09-30", None))
    assert got == [("first", "A", 2, "2008-10-14", 2, None, None), ("second", "A", 3, "2009-01-27", 1, Decimal(5), Decimal(5)),
                   ("second", "A", 17, "2009-01-27", 2, None, None)]


def test_days_meet_elections_by_hash(spark, sf_dir):
    from donorlens.plans import jobs
    plan = jobs.election_run_up(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_most_frequent_value_with_ties_and_nulls(spark):
    rows = [("a", "y"), ("a", "x"), ("a", None), ("a", None), ("b", None), (None, "z"), ("c", "q"), ("c", "r"), ("c", "r")]
    got = most_frequent(spark.createDataFrame(rows, "k string, v string"), ["k"], "v").collect()
    assert {tuple(r) for r in got} == {("a", "x"), (None, "z"), ("c", "r")}


def test_flows_between_provinces(spark):
    def gift(district, province, amount, year="2016"):
        return {"contribution_received_date": year, "contributor_province": province, "electoral_district": district,
                "monetary_amount": amount}

    # Halton's records come from on and bc alike, so the first in the alphabet is its home.
    raw = raw_records(spark, gift("Halton", "ON", "30"), gift(" Halton", "B.C.", "10"), gift("Laval", "qc", "5"),
                      gift("Laval", "qc", None), gift("Laval", "on", "15", "2017"), gift("Surrey", "bc", "60"),
                      gift(None, "on", "99"), gift("Surrey", "ZZ", "99"), gift("Laval", "qc", "0", "?"))
    got = elections.interprovincial_flows(models.contribution_records(raw)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (2016, "bc", "on", 1, 1, Decimal("30.00"), 0.3), (2016, "bc", "bc", 2, 2, Decimal("70.00"), 0.7),
        (2016, "qc", "qc", 2, 1, Decimal("5.00"), 1.0), (2017, "qc", "on", 1, 1, Decimal("15.00"), 1.0),
        (None, "qc", "qc", 1, 1, Decimal("0.00"), None)]))
