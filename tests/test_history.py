"""Snapshots, change reports and incremental maintenance against
brute-force rebuilds."""

from donorlens.plans import jobs, models
from donorlens.sources.tables import  version

CUT_A = "2012-01-01T00:00:00Z"
CUT_B = "2016-01-01T00:00:00Z"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_population_job_goes_on_from_its_table(spark, sf_dir):
    want = _sorted(models.annual_population(jobs.population_rows(spark, sf_dir)))
    jobs.annual_population(spark, sf_dir)
    assert _sorted(jobs.population_upsert(spark, sf_dir)) == want
    kept = version(spark, "population")
    assert _sorted(jobs.population_upsert(spark, sf_dir)) == want
    assert version(spark, "population") == kept
