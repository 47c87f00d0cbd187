"""Donation tables and the public release, worked out by hand on made-up records."""

import hashlib
from decimal import Decimal

from donorlens.domain import CONTRIBUTIONS_SCHEMA
from donorlens.plans import audits, models, warehouse
from donorlens.sources.tables import fresh_table
from rows import raw_records

BASE = {"recipient_id": "7", "recipient_type": "Candidate", "contribution_received_date": "2016-03", "contributor_province": "ON",
        "contributor_city": " Ottawa ", "contributor_postal_code": "k1a 0b1", "monetary_amount": "5",
        "political_party_of_recipient": "Green", "electoral_district": "Laval"}


def test_donations_point_to_directories(spark):
    raw = raw_records(
        spark, BASE, BASE | {"contributor_city": "OTTAWA", "contributor_postal_code": "K1A0B1 ", "political_party_of_recipient": "GREEN "},
        BASE | {"electoral_district": " Halton", "recipient_type": None}, BASE | {"electoral_district": "Halton", "contributor_city": None, "monetary_amount": "n/a"},
        BASE | {"recipient_id": "8", "recipient_type": None, "political_party_of_recipient": None, "electoral_district": None, "contribution_received_date": "?"})
    names = ("test_recipients", "test_places", "test_donations")
    for _ in range(2):
        got = warehouse.donation_warehouse(models.contribution_records(raw), audits.party_label_reconciliation(raw), names).collect()
        assert sorted(tuple(map(str, r)) for r in got) == [
            ("2016-03-01", "7", "Candidate", "Green", "Halton", "None", "on", "K1A0B1", "1", "None"),
            ("2016-03-01", "7", "Candidate", "Green", "Halton", "OTTAWA", "on", "K1A0B1", "3", "15.00"),
            ("None", "8", "None", "None", "None", "OTTAWA", "on", "K1A0B1", "1", "5.00")]
        assert [fresh_table(spark, name).count() for name in names] == [2, 2, 3]
    assert fresh_table(spark, names[2]).columns == ["contribution_date", "recipient_id", "place_key", "row_count", "monetary_amount"]


def test_release_has_exact_files_and_checksums(spark, scratch_dir):
    rows = [(2016, "on", 'Nord "X", Est', "é", Decimal("1250.50")), (2016, "", None, "A", None), (2016, None, "line\nbreak", "A", Decimal("-0.5")),
            (None, "on", "B", "A", Decimal("0")), (2015, "on", "B", "A", Decimal("7")), (2015, "on", "B", "A", Decimal("7"))]
    head = "year,contributor_province_code,electoral_district,recipient_party,monetary_amount\n"
    want = {
        2016: head + '2016,"",,"A",\n2016,"on","Nord ""X"", Est","é",1250.50\n2016,,"line\nbreak","A",-0.50\n',
        2015: head + '2015,"on","B","A",7.00\n' * 2, None: head + ',"on","B","A",0.00\n'}
    table = spark.createDataFrame(rows, CONTRIBUTIONS_SCHEMA).repartition(3)
    got = warehouse.public_release({"contributions": table}, scratch_dir, "test_release").collect()
    assert {r.year: (r.row_count, r.byte_count, r.sha256) for r in got} == {
        year: (sum(r[0] == year for r in rows), len(text.encode()), hashlib.sha256(text.encode()).hexdigest()) for year, text in want.items()}
    # The next release changes one year only; the files of the one before stay as they were.
    before = {r.year: r.path for r in fresh_table(spark, "test_release").collect()}
    again = warehouse.public_release({"contributions": table.where("year is null or year != 2015")}, scratch_dir, "test_release").collect()
    assert {r.year: r.sha256 for r in again} == {r.year: r.sha256 for r in got if r.year != 2015}
    assert spark.read.text(before[2015]).count() == 3
