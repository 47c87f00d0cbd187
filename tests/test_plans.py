"""Physical plan shapes that matter at scale."""

from pyspark.sql import functions as F

from donorlens.operators.relational import per_1000
from donorlens.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_annual_table_is_jvm_only_with_one_shuffle(spark, sf_dir):
    plan = _plan(jobs.contributions_table(spark, sf_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    df = jobs.contributions_table(spark, sf_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert text.count("Exchange (") == 1 and "hashpartitioning" in text
    assert "HashAggregate" in text and "ReadSchema" in text
    assert "published_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_take_ordered(spark, sf_dir):
    text = jobs.top_districts(spark, sf_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "TakeOrderedAndProject" in text


def test_per_capita_join_is_a_broadcast(spark, sf_dir):
    df = jobs.province_per_capita(spark, sf_dir)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_rates_are_rounded_once(spark):
    rows = [("4999.99", 100_000_000), ("5000.00", 100_000_000), ("-5000.00", 100_000_000), ("1.00", 0), (None, 5)]
    df = spark.createDataFrame(rows, "money string, people bigint")
    rates = df.select(per_1000(F.col("money").cast("decimal(28,2)"), F.col("people"))).collect()
    assert [None if r[0] is None else float(r[0]) for r in rates] == [0.0, 0.1, -0.1, None, None]
