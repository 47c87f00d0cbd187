"""Comparison of a Spark result with DuckDB rows as multisets or sequences.

Doubles are compared with a relative tolerance (different summation orders
differ in the last bits); every other value must be equal."""

import datetime as dt
import decimal
import math
from collections import defaultdict

REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def _split(row):
    """Exact part (floats masked) and the floats of a row."""
    exact = tuple("<float>" if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)


def _floats_match(xs, ys):
    return len(xs) == len(ys) and all(_close(a, b) for a, b in zip(xs, ys))


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    a = [_split(r) for r in spark_rows]
    b = [_split(r) for r in duck_rows]
    if ordered:
        assert len(a) == len(b), _diff(a, b)
        for x, y in zip(a, b):
            assert x[0] == y[0] and _floats_match(x[1], y[1]), _diff([x], [y])
        return
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for exact, floats in a:
        groups_a[exact].append(floats)
    for exact, floats in b:
        groups_b[exact].append(floats)
    assert set(groups_a) == set(groups_b), _diff(
        [k for k in groups_a if k not in groups_b], [k for k in groups_b if k not in groups_a])
    for k in groups_a:
        xs, ys = sorted(groups_a[k]), sorted(groups_b[k])
        assert len(xs) == len(ys) and all(_floats_match(x, y) for x, y in zip(xs, ys)), (k, xs[:5], ys[:5])


def _diff(a, b):
    return f"only in spark ({len(a)}): {a[:10]}\nonly in duckdb ({len(b)}): {b[:10]}"
