"""Approximate queries against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from donorlens.plans import breakdowns, jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_distinct_recipients_within_three_percent(spark, folder):
    recs = jobs.records(spark, folder)
    got = {r["year"]: (r["row_count"], r["approx_recipients"])
           for r in breakdowns.approx_distinct_recipients_by_year(recs).collect()}
    exact = {r["year"]: (r[1], r[2]) for r in recs.groupBy("year").agg(
        F.count(F.lit(1)), F.count_distinct("recipient_id")).collect()}
    assert set(got) == set(exact)
    for y, (n, approx) in got.items():
        assert n == exact[y][0]
        assert abs(approx - exact[y][1]) <= 0.03 * exact[y][1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_postal_codes_per_district_error_bounds(spark, folder):
    recs = jobs.records(spark, folder)
    got = {r["district"]: r["approx_postal_codes"]
           for r in breakdowns.approx_postal_codes_per_district(recs).collect()}
    code = F.upper(F.regexp_replace("contributor_postal_code", r"\s+", ""))
    exact = {r[0]: r[1] for r in recs.where(F.col("electoral_district").isNotNull()
                                            & F.col("contributor_postal_code").isNotNull())
             .groupBy("district").agg(F.count_distinct(code)).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_quantiles_rank_within_one_percent(spark, folder):
    recs = jobs.records(spark, folder)
    got = breakdowns.approx_amount_quantiles(recs).collect()
    amounts = {}
    for r in recs.where(F.col("amount").isNotNull()).select("recipient_party", "amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    for row in got:
        vals = sorted(amounts[row["recipient_party"]])
        n = len(vals)
        assert row["contributions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            import bisect
            exact_rank = next(i for i in range(n) if i + 1 >= q * n)
            lo, hi = bisect.bisect_left(vals, row[col]), bisect.bisect_right(vals, row[col]) - 1
            assert row[col] in vals
            assert min(abs(lo - exact_rank), abs(hi - exact_rank), 0 if lo <= exact_rank <= hi else n) \
                <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_heavy_recipients_shares(spark, folder):
    raw = jobs.contribution_rows(spark, folder)
    n = raw.count()
    exact = {r[0]: r[1] / n for r in raw.groupBy("recipient_id").count().collect()}
    got = {r[0]: r[1] for r in breakdowns.heavy_recipients(raw).collect()}
    for rid, share in exact.items():
        if share >= 0.01:
            assert rid in got
        if share < 0.009:
            assert rid not in got
    for rid, share in got.items():
        assert abs(share - exact[rid]) <= 0.001
