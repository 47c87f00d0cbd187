"""Small raw inputs built by the tests (made-up names and amounts)."""

from decimal import Decimal

from pyspark.sql import types as T

from donorlens.domain import RAW_CONTRIBUTION_FIELDS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_CONTRIBUTION_FIELDS]
                          + [T.StructField("published_at", T.TimestampType())])

POP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("ref_date", "geo", "note", "value")])

# (fiscal date, received date, province, district, party, amount); made up for the tests.
CONTRIBUTION_CASES = [
    ("2016-12-31", "2016-03-05", "ON", "Ottawa Centre", "Party A", "100.10"),
    ("2016-12-31", None, "On.", " Ottawa Centre ", " Party A ", "  50.40"),
    ("2016-12-31", "2016-06-01", " on ", "Halton", "Party B", "200.00"),
    ("2016-12-31", "2016-10-01", "ON", "Halton", "Party B", "-20.00"),
    ("2016-12-31", "2016-07-01", "B.C.", None, "Party A", "300.00"),
    ("2016-12-31", "2015-12-30", "BC", "Victoria", "Party B", "40.00"),
    ("2016-12-31", "2016-08-01", "Québec", "Outremont", "Party B", "75.00"),
    ("2016-12-31", "n/a", "ON", "Halton", "Party B", "10.00"),
    ("2016-12-31", "2016-09-01", None, "Halton", "Party B", "5.00"),
    ("2016-12-31", "2016-09-02", "?", "Halton", "Party B", "1,000.00"),
    ("2016-12-31", "2061-01-01", "ON", "Halton", "Party B", "1.00"),
    ("2016-12-31", "2016-11-01", "NT", 'Nord "X", Est', "Party A", "9.00"),
]

POPULATION_CASES = [
    ("2016-10", "Canada", "total dropped", "36000"),
    ("2016-01", "Ontario", "superseded", "9000"),
    ("2016-10", "Ontario", "latest", "10000"),
    ("2016-07", "British Columbia", "latest of a partial year", "5000"),
    ("2015-10", "British Columbia", "other year", "4000"),
    ("1991-04", "Northwest Territories including Nunavut", "superseded across aliases", "60"),
    ("1991-10", "Northwest Territories", "latest across aliases", "39"),
    ("1990-10", "Northwest Territories including Nunavut", "tie", "59"),
    ("1990-10", "Northwest Territories", "tie", "38"),
    ("2016-10", "Atlantis", "unmapped name kept", "7"),
    ("2016-10", None, "null geography dropped", "1"),
]


def raw_contributions(spark, cases=CONTRIBUTION_CASES, published=None):
    import datetime as dt
    ts = published or dt.datetime(2017, 1, 2, 6, 0, 0)
    rows = []
    for i, (fiscal, received, prov, district, party, amount) in enumerate(cases):
        rec = {c: None for c in RAW_CONTRIBUTION_FIELDS}
        rec.update(recipient_id=str(1000 + i), fiscal_election_date=fiscal, contribution_received_date=received,
                   contributor_province=prov, electoral_district=district,
                   political_party_of_recipient=party, monetary_amount=amount)
        rows.append(tuple(rec[c] for c in RAW_CONTRIBUTION_FIELDS) + (ts,))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def raw_records(spark, *records):
    """Raw rows from dicts; fields that are not given are null, ``published`` is a UTC day or time."""
    import datetime as dt
    rows = []
    for number, record in enumerate(records):
        published = dt.datetime.fromisoformat(record.get("published", "2017-01-04"))
        given = {"recipient_id": str(number), **record}
        rows.append(tuple(given.get(c) for c in RAW_CONTRIBUTION_FIELDS) + (published,))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def raw_population(spark, cases=POPULATION_CASES):
    return spark.createDataFrame(cases, POP_SCHEMA)


def D(x):
    return None if x is None else Decimal(x)
