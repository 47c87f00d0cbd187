"""Models and grids against brute-force reconstructions."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from donorlens.plans import jobs, modeling


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_matrix_cells_are_district_party_totals(spark, folder):
    con = jobs.contributions_table(spark, folder)
    grid = modeling.district_party_matrix(con, 2016)
    want = defaultdict(lambda: None)
    for r in con.where("year = 2016").collect():
        key = (r["electoral_district"], r["recipient_party"] or "(no party)")
        if r["monetary_amount"] is not None:
            want[key] = (want[key] or Decimal(0)) + r["monetary_amount"]
        else:
            want.setdefault(key, None)
    # Column labels are the party names in sorted order, numbered where they differ only in case.
    parties = sorted({p for _, p in want})
    party_of = dict(zip(modeling._unique_labels(parties), parties))
    assert grid.columns[1:] == list(party_of)
    got = {}
    for row in grid.collect():
        for label, party in party_of.items():
            if row[label] is not None:
                got[(row["electoral_district"], party)] = row[label]
    assert {k: v for k, v in want.items() if v is not None} == got
    districts = [r[0] for r in grid.collect()]
    assert len(districts) == len(set(districts))


def test_clusters_cover_each_district_once(spark, sf_dir):
    con = jobs.contributions_table(spark, sf_dir)
    out = modeling.district_clusters(con, k=4).collect()
    expected = {r[0] for r in con.where(F.col("electoral_district").isNotNull()
                                        & F.col("monetary_amount").isNotNull())
                .select("electoral_district").distinct().collect()}
    assert sorted(r["electoral_district"] for r in out) == sorted(expected)
    assert {r["cluster"] for r in out} <= set(range(4))
    assert all(0.0 <= r["leading_share"] <= 1.0 for r in out if r["leading_share"] is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_anomaly_scores_follow_their_definition(spark, folder):
    recs = jobs.records(spark, folder)
    scored = modeling.contribution_anomaly_scores(recs)
    assert scored.count() == recs.where(F.col("amount").isNotNull()).count()
    bad = scored.where(
        (F.col("score") < 0)
        | (F.col("late") != F.coalesce(F.col("lag_days") > 365, F.lit(False)))
        | (F.col("score") < F.when(F.col("future_year"), 2.0).otherwise(0.0)
           + F.when(F.col("late"), 1.0).otherwise(0.0) + F.when(F.col("unknown_province"), 1.0).otherwise(0.0)))
    assert bad.count() == 0
    top = scored.orderBy(F.col("score").desc()).first()
    assert top["score"] >= scored.agg(F.avg("score")).first()[0]


def test_districts_with_the_same_mix_share_a_cluster(spark):
    # Made-up totals: three districts give to A alone, two to B and C alike.
    rows = [(2016, "on", d, p, a) for d, p, a in [
        ("one", "A", "5"), ("two", "A", "900"), ("three", "A", "70"), ("four", "B", "10"), ("four", "C", "10"), ("five", "B", "3"), ("five", "C", "3")]]
    table = spark.createDataFrame(rows, "year int, contributor_province_code string, electoral_district string, recipient_party string, monetary_amount string")
    table = table.withColumn("monetary_amount", F.col("monetary_amount").cast("decimal(28,2)"))
    got = {r.electoral_district: r for r in modeling.district_clusters(table, k=2).collect()}
    assert len({got[d].cluster for d in ("one", "two", "three")}) == 1 and got["four"].cluster == got["five"].cluster != got["one"].cluster
    assert (got["two"].leading_party, got["two"].leading_share, got["two"].monetary_amount) == ("A", 1.0, 900)
    assert modeling.district_clusters(table.limit(0)).collect() == []
