"""Grouping, ratio, ranking and ordering operators."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def regroup_sum(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None,
                digits: int | None = None, out_type: str | None = None) -> DataFrame:
    """Re-aggregate to fewer keys; optionally round after summing and cast."""
    total = F.sum(value)
    if digits is not None:
        total = F.round(total, digits)
    if out_type:
        total = total.cast(out_type)
    return df.groupBy(*keys).agg(total.alias(alias or value))


def per_1000(numerator: Column, denominator: Column, digits: int = 1,
             out_type: str = "decimal(38,1)") -> Column:
    """Rate per 1,000 of two sums, in exact whole numbers and rounded once,
    half away from zero; null for a zero or null divisor. The numerator
    counts to the cent."""
    cents = (numerator.cast("decimal(28,2)") * F.lit(100)).cast("decimal(28,0)")
    doubled = F.abs(cents) * F.lit(2 * 1000 * 10**digits)
    divisor = F.nullif(denominator.cast("decimal(20,0)") * F.lit(100), F.lit(0))
    steps = F.call_function("div", doubled + F.abs(divisor), 2 * F.abs(divisor))
    sign = F.signum(cents).cast("int") * F.signum(divisor).cast("int")
    return (sign * steps * F.lit(Decimal(1).scaleb(-digits))).cast(out_type)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (``<=>``), keeping the
    left side's key columns. Spark plans ``<=>`` keys as an ordinary
    equi-join (hash or broadcast), not a nested loop."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None) -> DataFrame:
    """One row per ``keys`` with the ``value`` that most of its rows have, or
    that has the largest sum of ``weight``; among equals the smallest one.
    Nulls do not compete, so keys without any other value are left out."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_n"))
    return counts.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("_n"), value)).alias(value))


def rank_within(df: DataFrame, partition: Sequence[str], value: str, alias: str) -> DataFrame:
    """1 + number of rows of the same partition with a strictly larger
    non-null value (SQL ``rank`` by value descending); null for a null value."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(alias, F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("int"))


def top_per_group(df: DataFrame, partition: Sequence[str], value: str, alias: str,
                  k: int) -> DataFrame:
    """Rows whose rank by ``value`` within their partition is at most ``k``;
    ties at the boundary are kept. Null values are left out. Spark plans
    the rank filter as a window group limit, so each partition keeps at most
    k rows (plus ties) before the window is evaluated."""
    ranked = rank_within(df.where(F.col(value).isNotNull()), partition, value, alias)
    return ranked.where(F.col(alias) <= k)
