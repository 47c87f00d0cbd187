"""Streams over several export files: restart safety and equality with the
batch jobs."""

import os

from pyspark.sql import functions as F

from donorlens.plans import jobs, models
from donorlens.streaming import feeds
from rows import raw_records


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split_feed(spark, sf_dir, folder, parts=4):
    raw = jobs.contribution_rows(spark, sf_dir)
    year = F.year("published_at")
    bounds = [2004, 2008, 2012, 2016, 2100]
    for i in range(parts):
        chunk = raw.where((year >= bounds[i]) & (year < bounds[i + 1]))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"export-{i}"))
    return raw


def test_stream_resumes_without_loss_or_double_count(spark, sf_dir, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    raw = _split_feed(spark, sf_dir, feed_dir)
    ckpt = os.path.join(scratch_dir, "ckpt")
    table = "stream_test_contributions"
    schema = raw.schema
    # First run sees only the first two exports (one file per batch).
    first = feeds.read_feed(spark, os.path.join(feed_dir, "export-*"), schema, files_per_batch=1)
    q = feeds.stream_annual_contributions(first, ckpt, table, wait=False, trigger={"processingTime": "1 second"})
    import time
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1):
        time.sleep(0.5)
    q.stop()
    # Restart on the same checkpoint and drain everything.
    again = feeds.read_feed(spark, os.path.join(feed_dir, "export-*"), schema, files_per_batch=1)
    feeds.stream_annual_contributions(again, ckpt, table)
    spark.catalog.refreshTable(table)
    assert _sorted(spark.table(table)) == _sorted(models.annual_contributions(raw))


def test_monitors_equal_batch_aggregates(spark, sf_dir, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed2")
    raw = _split_feed(spark, sf_dir, feed_dir)
    recs = models.contribution_records(raw)
    feed = feeds.read_feed(spark, os.path.join(feed_dir, "export-*"), raw.schema, files_per_batch=1)
    feeds.stream_export_totals(feed, os.path.join(scratch_dir, "c1"), "export_totals_test")
    spark.catalog.refreshTable("export_totals_test")
    assert _sorted(spark.table("export_totals_test")) == _sorted(feeds.export_totals(recs))
    feed = feeds.read_feed(spark, os.path.join(feed_dir, "export-*"), raw.schema, files_per_batch=1)
    import warnings
    with warnings.catch_warnings(record=True) as seen:
        warnings.simplefilter("always")
        feeds.stream_future_year_alerts(feed, os.path.join(scratch_dir, "c2"), "future_alerts_test")
    spark.catalog.refreshTable("future_alerts_test")
    want = _sorted(feeds.future_alerts(recs))
    assert _sorted(spark.table("future_alerts_test")) == want
    assert len(want) == 0 or any("dated after" in str(w.message) for w in seen)


def test_annual_job_goes_on_from_its_checkpoint(spark, sf_dir, scratch_dir):
    raw = jobs.contribution_rows(spark, sf_dir)
    early = F.col("published_at") < F.lit("2012-01-01T00:00:00Z").cast("timestamp")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for batches, part in enumerate((early, ~early), 1):
        raw.where(part).write.mode("append").parquet(f"{scratch_dir}/contribution_rows.parquet")
        got = jobs.stream_annual_contributions(spark, scratch_dir, checkpoint)
        done = [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()]
        assert len(done) >= batches
    assert sorted(map(str, got.collect())) == sorted(map(str, jobs.contributions_table(spark, sf_dir).collect()))


def test_first_publications_survive_restarts_and_any_split(spark, scratch_dir):
    # Made-up records: repeats in the same export, a week later and eight years later; null is not the empty text.
    def record(day, amount, party=None):
        return {"recipient_id": "1", "published": day, "monetary_amount": amount, "political_party_of_recipient": party}

    weeks = [
        [record("2008-01-02T06:00:00", "5"), record("2008-01-02T07:00:00", "5"), record("2008-01-02T06:00:00", "5", "")],
        [record("2008-01-09", "5"), record("2008-01-09", "5 ")],
        [record("2016-03-02", "5"), record("2016-03-02", "6"), record("2016-03-02", "5 ")],
    ]
    want = [("5", "None", "2008-01-02 06:00:00"), ("5", "", "2008-01-02 06:00:00"),
            ("5 ", "None", "2008-01-09 00:00:00"), ("6", "None", "2016-03-02 00:00:00")]
    for name, split in (("weekly", [[0], [1], [2]]), ("late", [[0], [1, 2]]), ("once", [[0, 1, 2]])):
        folder = os.path.join(scratch_dir, name)
        for new in split:
            # Each call starts a query anew from the checkpoint of the one before.
            raw_records(spark, *(r for k in new for r in weeks[k])).coalesce(1).write.mode("append").parquet(f"{folder}/contribution_rows.parquet")
            got = jobs.stream_first_publications(spark, folder, f"{folder}/out")
        found = got.select("monetary_amount", "political_party_of_recipient", "first_published").collect()
        assert sorted(tuple(map(str, r)) for r in found) == sorted(want)


def test_a_repeated_batch_brings_no_record_twice(spark, sf_dir, scratch_dir):
    raw = _split_feed(spark, sf_dir, os.path.join(scratch_dir, "feed3"))
    feed = feeds.read_feed(spark, os.path.join(scratch_dir, "feed3", "export-*"), raw.schema, files_per_batch=1)
    checkpoint, out = os.path.join(scratch_dir, "c3"), os.path.join(scratch_dir, "out3")
    feeds.stream_first_publications(feed, checkpoint, out)
    # As after a stop between writing the last batch and noting that it is done.
    last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")
    feeds.stream_first_publications(feed, checkpoint, out)
    fields = [c for c in raw.columns if c != "published_at"]
    want = raw.groupBy(*fields).agg(F.min("published_at"))
    assert _sorted(spark.read.parquet(out).drop("batch")) == _sorted(want)
