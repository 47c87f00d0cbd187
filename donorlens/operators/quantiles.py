"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float,
                   alias: str) -> DataFrame:
    """Per group: the smallest value with at least ``q`` of the group's
    values less than or equal to it (SQL ``percentile_disc``), exact.

    Rows are first counted per (group, value) with a partial aggregate, so
    the window that accumulates the counts sees each distinct value once;
    a hot group costs its number of distinct values, not its rows.
    """
    counts = value_counts(df, keys, value)
    return lower_quantile_of_counts(counts, keys, value, q, alias)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (group, non-null value) as ``_n``: a partial aggregate, so
    its size is the number of distinct values per group."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def lower_quantile_of_counts(counts: DataFrame, keys: Sequence[str], value: str, q: float,
                             alias: str) -> DataFrame:
    """:func:`lower_quantile` from a :func:`value_counts` table."""
    w_group = Window.partitionBy(*keys)
    w_cum = w_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = counts.select(
        *keys, value,
        F.sum("_n").over(w_cum).alias("_cum"),
        F.sum("_n").over(w_group).alias("_total"),
    )
    reached = acc.where(F.col("_cum") >= F.lit(q) * F.col("_total"))
    return reached.groupBy(*keys).agg(F.min(value).alias(alias))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     qs: Sequence[float], aliases: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: approximate quantiles from a bounded-memory summary; each
    result is a value of the group whose rank error is at most
    1/``accuracy`` of the group's count."""
    arr = F.percentile_approx(F.col(value).cast("double"), list(qs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contributions"), arr.alias("_q"))
    return out.select(*keys, "contributions",
                      *[F.col("_q")[i].alias(a) for i, a in enumerate(aliases)])
