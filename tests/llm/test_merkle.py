"""Merkle trees and proofs against a plain version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from donorlens.llm import merkle


def node(*below):
    return sha256("".join(below).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([node(*levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def beside(levels, at):
    for level in levels[:-1]:
        yield at & 1, level[at ^ 1] if at ^ 1 < len(level) else None
        at >>= 1


def plain(rows):
    """``(key, group, leaf, claimed)`` to what is expected of each key."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted((r for r in rows if r[1] == g), key=lambda r: r[0])]) for g in groups}
    top = tree([trees[g][-1][0] for g in groups])
    out = {}
    for place, g in enumerate(groups):
        for at, (key, _, leaf, claimed) in enumerate(sorted((r for r in rows if r[1] == g), key=lambda r: r[0])):
            steps = [*beside(trees[g], at), *beside(top, place)]
            folded = claimed
            for right, other in steps:
                folded = node(folded) if other is None else node(other, folded) if right else node(folded, other)
            out[key] = (leaf, trees[g][-1][0], top[-1][0], node(*(d for _, d in steps if d)), folded, folded == top[-1][0])
    return out


@pytest.mark.parametrize("sizes", [(1,), (1, 1), (9, 1, 4), (70, 33, 2, 17, 5)])
def test_proofs_of_small_runs(spark, sizes):
    # Runs of four leaves, so that these few rows make trees of several storeys.
    names = [None, "", "é", "z", "Z"]
    rows = [(g * 1000 + k, names[g], node(f"{g} {k}"), node(f"{g} {k + (k % 5 == 3)}")) for g, n in enumerate(sizes) for k in range(n)]
    table = spark.createDataFrame(rows, "id int, place string, tree string, digest string").repartition(5)
    got = merkle.proved(table, "place", "id", F.col("tree"), F.col("digest"), levels=2)
    assert got.columns == ["id", "place", "tree", "digest", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r)[4:] for r in got.collect()} == plain(rows)


def test_field_digests(spark):
    row = spark.createDataFrame([(5, None, "é", "")], "a int, b string, c string, d string")
    assert row.select(merkle.digest("a", "b", "c", "d")).first()[0] == node("1:5", "-", "2:é", "0:")


def test_repeated_rows_and_an_empty_table(spark):
    leaf = F.col("leaf_text")
    same = spark.createDataFrame([(None, "en", node("x"))] * 7, "id int, lang string, leaf_text string")
    got = merkle.proved(same, "lang", "id", leaf, leaf, levels=1).collect()
    assert len(got) == 7 and all(r.verified for r in got) and {r.subroot for r in got} == {tree([node("x")] * 7)[-1][0]}
    assert merkle.proved(same.limit(0), "lang", "id", leaf, leaf).collect() == []
