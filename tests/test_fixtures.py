"""Hand-worked edge cases of the two transforms, the reports and checks."""

import warnings

import pytest
from donorlens.plans import checks, models
from rows import D, raw_contributions, raw_population

AS_OF = "2017-06-01"


@pytest.fixture()
def tables(spark):
    con = models.annual_contributions(raw_contributions(spark))
    pop = models.annual_population(raw_population(spark))
    return con, pop


def test_annual_contributions(tables):
    got = sorted(tables[0].collect(), key=lambda r: (r[0] is None, r[0] or 0, str(r[1]), str(r[2])))
    want = {
        (2015, "bc", "Victoria", "Party B", D("40.00")),
        (2016, "", "Halton", "Party B", None),
        (2016, "on", "Halton", "Party B", D("180.00")),
        (2016, None, "Halton", "Party B", D("5.00")),
        (2016, "nt", 'Nord "X", Est', "Party A", D("9.00")),
        (2016, "on", "Ottawa Centre", "Party A", D("150.50")),
        (2016, "qubec", "Outremont", "Party B", D("75.00")),
        (2016, "bc", None, "Party A", D("300.00")),
        (2061, "on", "Halton", "Party B", D("1.00")),
        (None, "on", "Halton", "Party B", D("10.00")),
    }
    assert len(got) == 10
    assert {tuple(r) for r in got} == want


def test_annual_population_keeps_ties(tables):
    got = sorted(tuple(r) for r in tables[1].collect())
    assert got == [(1990, "nt", 38), (1990, "nt", 59), (1991, "nt", 39), (2015, "bc", 4000),
                   (2016, "Atlantis", 7), (2016, "bc", 5000), (2016, "on", 10000)]


def test_result_independent_of_partitioning(spark, sf_dir):
    from donorlens.plans import jobs
    raw = jobs.contribution_rows(spark, sf_dir)
    a = models.annual_contributions(raw.repartition(1)).collect()
    b = models.annual_contributions(raw.repartition(13)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_total_of_readable_amounts_is_preserved(spark, sf_dir):
    from pyspark.sql import functions as F

    from donorlens.plans import jobs
    recs = jobs.records(spark, sf_dir)
    raw_total = recs.agg(F.sum("amount")).first()[0]
    table_total = jobs.contributions_table(spark, sf_dir).agg(F.sum("monetary_amount")).first()[0]
    assert raw_total == table_total


def test_province_code_is_idempotent(spark):
    from pyspark.sql import functions as F

    from donorlens.functions import normalize_code
    df = spark.createDataFrame([(" B.C. ",), ("Québec",), ("\tON",), ("N_S",), ("?",), (None,)], "p string")
    once = df.select(normalize_code("p").alias("p"))
    twice = once.select(normalize_code("p").alias("p"))
    assert once.collect() == twice.collect()
    assert [r[0] for r in once.collect()] == ["bc", "qubec", "\ton", "n_s", "", None]
    assert df.select(F.lit(1)).count() == 6


def test_views_answer_sql(spark, sf_dir):
    from donorlens.plans import jobs
    jobs.register_views(spark, sf_dir)
    got = spark.sql("SELECT count(*) FROM contributions").first()[0]
    assert got == jobs.contributions_table(spark, sf_dir).count()
    assert spark.sql("SELECT count(*) FROM population").first()[0] == jobs.population_table(spark, sf_dir).count()
