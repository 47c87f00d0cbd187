"""Reports over a few made-up rows, with results worked out by hand."""

from decimal import Decimal

import pytest

from donorlens.domain import CONTRIBUTIONS_SCHEMA, POPULATION_SCHEMA
from donorlens.plans import analytics, population
from rows import raw_population


def table(df):
    """The rows as text, in order, so that nulls and decimals compare exactly."""
    return sorted(" ".join("-" if v is None else str(v) for v in row) for row in df.collect())


@pytest.fixture(scope="module")
def totals(spark):
    """Party A: 30 in 2010, 60 in 2012; B: 30 and -10 in 2010, nothing readable in 2011; null party: 50 in 2010."""
    rows = [(2010, "on", "Halton", "A", "10"), (2010, "bc", "Surrey", "A", "20"), (2010, "on", "Halton", "B", "30"), (2010, None, "Halton", "B", "-10"),
            (2010, "on", "Halton", None, "50"), (2011, "on", "Halton", "B", None), (2012, "on", "Surrey", "A", "60"), (None, "on", "Surrey", "A", "7")]
    return spark.createDataFrame([(*r[:4], r[4] and Decimal(r[4])) for r in rows], CONTRIBUTIONS_SCHEMA)


def test_party_reports(totals):
    assert table(analytics.party_share_by_year(totals)) == [
        "- A 7.00 1.0", "2010 - 50.00 0.5", "2010 A 30.00 0.3", "2010 B 20.00 0.2", "2011 B - -", "2012 A 60.00 1.0"]
    assert table(analytics.party_year_over_year(totals)) == [
        "2010 - 50.00 - - -", "2010 A 30.00 - - -", "2010 B 20.00 - - -", "2011 B - 20.00 - -", "2012 A 60.00 - - -"]
    assert table(analytics.party_rank_by_year(totals)) == ["2010 - 50.00 1", "2010 A 30.00 2", "2010 B 20.00 3", "2011 B - -", "2012 A 60.00 1"]
    assert table(analytics.cumulative_party_totals(totals)) == [
        "2010 - 50.00 50.00", "2010 A 30.00 30.00", "2010 B 20.00 20.00", "2011 B - 20.00", "2012 A 60.00 90.00"]
    assert table(analytics.rolling_three_year_party_totals(totals)) == [
        "2010 - 50.00 1", "2010 A 30.00 1", "2010 B 20.00 1", "2011 B 20.00 2", "2012 A 90.00 2"]


def test_concentration_and_leaders(totals):
    rows = {r.year: (r.year_amount, r.parties, pytest.approx(r.concentration)) for r in analytics.party_concentration(totals).collect()}
    assert rows == {2010: (100, 3, 0.25 + 0.09 + 0.04), 2012: (60, 1, 1.0)}
    assert table(analytics.district_leading_party(totals)) == [
        "2010 Halton B 20.00 80.00 0.25 2", "2010 Surrey A 20.00 20.00 1.0 1", "2011 Halton - - - - 1", "2012 Surrey A 60.00 60.00 1.0 1"]


def test_population_reports(spark):
    people = spark.createDataFrame([(2015, "on", 100), (2016, "on", 110), (2016, "on", 120), (2016, "qc", 80), (2016, "Atlantis", 5), (2017, "qc", None)], POPULATION_SCHEMA)
    assert table(population.population_growth(people)) == ["2015 on 100 - - -", "2016 Atlantis 5 - - -", "2016 on 120 100 20 20.0", "2016 qc 80 - - -"]
    assert table(population.population_share_by_year(people)) == ["2015 on 100 100 1.0", "2016 on 120 200 0.6", "2016 qc 80 200 0.4"]


def test_gaps_between_quarters_are_filled(spark):
    cases = [("2015-01", "Ontario", "", "100"), ("2015-04", "Ontario", "", None), ("2015-07", "Ontario", "", None), ("2015-10", "Ontario", "", "201"),
             ("2016-01", "Ontario", "last", None), ("2015-01", "Quebec", "", "x"), ("2015-01", "Quebec", "read after all", "7")]
    series = population.quarterly_population_series(raw_population(spark, cases).selectExpr("*", "'' status"))
    assert table(population.population_gap_fill(series)) == ["2015 4 on 134", "2015 7 on 167", "2016 1 on -"]
