"""Zip archive scan against Spark's own CSV reader on the same bytes."""

import io
import os
import zipfile

from donorlens.domain import EXPORT_HEADERS

# Made-up export rows: quoted commas and quotes, a quoted line break, empty fields.
HEADER = ["Recipient ID", "Fiscal/Election date", "Contribution Received date", "Contributor Province",
          "Electoral District", "Political Party of Recipient", "Monetary amount", "Extra"]
ROWS = [
    ["1", "2016-12-31", "2016-03-05", "ON", "Ottawa Centre", "Party A", "100.10", "x"],
    ["2", "2016-12-31", "", "On.", " Ottawa Centre ", " Party A ", "  50.40", ""],
    ["3", "2016-12-31", "2016-11-01", "NT", 'Nord "X", Est', "Party A", "9.00", "y"],
    ["4", "2016-12-31", "2016-11-02", "BC", "Line\nBreak", "Party B", "1,000.00", "z"],
]


def _csv(header, rows, bom=False, crlf=False):
    def q(v):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v
    nl = "\r\n" if crlf else "\n"
    text = nl.join(",".join(q(v) for v in r) for r in [header] + rows) + nl
    return (("﻿" if bom else "") + text).encode("utf-8")


def _zip(path, members):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)


def test_scan_equals_python_parse_of_the_archives(spark, sf_dir):
    import csv as pycsv
    from collections import Counter

    from donorlens.plans import jobs
    want = Counter()
    for row in jobs.source_archives(spark, sf_dir).select("path", "content").collect():
        try:
            zf = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = [m for m in zf.namelist() if m.endswith("contributions_full.csv")]
            texts = [zf.read(m).decode("utf-8-sig") for m in members]
        except zipfile.BadZipFile:
            continue
        for text in texts:
            for rec in pycsv.DictReader(io.StringIO(text, newline="")):
                want[(row["path"],) + tuple(rec.get(h) or None for h in EXPORT_HEADERS)] += 1
    got = Counter(tuple(r) for r in jobs.zip_csv_scan(spark, sf_dir).collect())
    assert got == want and sum(got.values()) > 0
