"""Spelling reconciliation of party and district labels."""

import pytest
from collections import Counter

from donorlens.functions import fold_label
from donorlens.plans import audits, jobs


def test_fold_is_idempotent_and_merges_variants():
    # Made-up labels with case, accent, no-break space and dash variants.
    labels = ["Parti Québécois", " PARTI QUEBECOIS ", "Parti  Quebecois ", "Nord—Est", "nord - est",
              "Nord – Est"]
    for lab in labels:
        once = fold_label(lab)
        assert fold_label(once) == once
        once = fold_label(lab, dashes=True)
        assert fold_label(once, dashes=True) == once
    assert len({fold_label(v) for v in labels[:3]}) == 1
    assert len({fold_label(v, dashes=True) for v in labels[3:]}) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_party_reconciliation_against_python(spark, folder):
    raw = jobs.contribution_rows(spark, folder)
    got = {r[0]: tuple(r[1:]) for r in audits.party_label_reconciliation(raw).collect()}
    counts = Counter(r[0] for r in raw.select("political_party_of_recipient").collect() if r[0] is not None)
    groups = {}
    for v, n in counts.items():
        groups.setdefault(fold_label(v), Counter())[v.strip(" \t\n\r\x0b\f ")] += n
    for v, n in counts.items():
        g = groups[fold_label(v)]
        best = max(g.values())
        canon = min(k for k, c in g.items() if c == best)
        assert got[v] == (fold_label(v), canon, n)
    assert set(got) == set(counts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_reconciled_totals_keep_grand_total(spark, folder):
    from pyspark.sql import functions as F
    recon = jobs.party_totals_reconciled(spark, folder)
    total = recon.agg(F.sum("monetary_amount")).first()[0]
    assert total == jobs.contributions_table(spark, folder).agg(F.sum("monetary_amount")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_district_variants_against_python(spark, folder):
    raw = jobs.contribution_rows(spark, folder)
    got = {r[0]: tuple(r[1:]) for r in audits.district_name_variants(raw).collect()}
    counts = Counter(r[0] for r in raw.select("electoral_district").collect() if r[0] is not None)
    folded = {v: fold_label(v, dashes=True) for v in counts}
    per_fold = Counter(folded.values())
    assert got == {v: (folded[v], counts[v], per_fold[folded[v]]) for v in counts}
