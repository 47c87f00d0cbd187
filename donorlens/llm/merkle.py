"""Merkle trees over the rows of a table, with a proof for each row.

Every group of rows has a tree of its own, and the roots of the groups, in order, have a tree above them. Leaves
lie in runs of consecutive places. A run lacks only the nodes beside its way to the root: it works out their
coordinates, fetches them once for all of its leaves, derives the nodes within from the leaves, and writes each
leaf's own proof from both (an octopus multiproof)."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.places import placed
from donorlens.sources.tables import materialize

#: Levels of a tree that one task derives from its leaves; a run has two to the power of this many places.
LEVELS = 12
#: The tree above the groups' trees.
TOP = -1

NODE = "tree bigint, n bigint, level int, place bigint, digest string"


def digest(*columns: Column | str) -> Column:
    """SHA-256 of the values as text, each with its number of bytes before it and ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined(left: str, right: str = "") -> str:
    """The node above two nodes, or above one without a neighbour."""
    return sha256((left + right).encode()).hexdigest()


def _height(n: Column) -> Column:
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def levels_of(digests: list[str], height: int) -> list[list[str]]:
    """The nodes above consecutive ones that begin at an even place, level by level, with the given ones first."""
    out = [digests]
    for _ in range(height):
        below = out[-1]
        out.append([joined(*below[k : k + 2]) for k in range(0, len(below), 2)])
    return out


def _climber(base: int, whole: bool, levels: int) -> Callable[[pa.Table], pa.Table]:
    """Makes the nodes above a run of nodes of level ``base``: all of them with ``whole``, else only the last."""

    def climb(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        tree, n, first = (run.column(c)[0].as_py() for c in ("tree", "n", "place"))
        storey = levels_of(run.column("digest").to_pylist(), min(levels, (n - 1).bit_length() - base))
        made = [(base + k, (first >> k) + i, node) for k, nodes in enumerate(storey) if (k or not base) and (whole or k == len(storey) - 1) for i, node in enumerate(nodes)]
        level, place, nodes = zip(*made)
        return pa.table([pa.array([tree] * len(made), pa.int64()), pa.array([n] * len(made), pa.int64()), pa.array(level, pa.int32()), pa.array(place, pa.int64()), pa.array(nodes)], ["tree", "n", "level", "place", "digest"])

    return climb


def _nodes(leaves: DataFrame, largest: int, whole: bool, levels: int) -> DataFrame:
    """All nodes of the trees from the runs' own roots up, and with ``whole`` those within the runs too.

    ``leaves`` has ``tree``, its number of leaves ``n``, ``place`` and ``digest``."""
    found, storey = [], 0
    below = leaves.select("tree", "n", F.lit(0).alias("level"), "place", "digest")
    while True:
        run = F.shiftright("place", levels)
        found.append(materialize(below.groupBy("tree", run).applyInArrow(_climber(storey * levels, whole or storey > 0, levels), NODE), "nodes"))
        storey += 1
        if largest <= 1 << (storey * levels):
            break
        below = found[-1].where((F.col("level") == storey * levels) & (_height(F.col("n")) > storey * levels))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _paths(trees: DataFrame, nodes: DataFrame, top: DataFrame, groups: int, levels: int) -> DataFrame:
    """For each run the nodes beside its way to the root, from below; one without digest is missing in the tree as well."""
    runs = trees.select("tree", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.shiftright(F.col("n") - 1, levels))).alias("run"))
    height = _height(F.col("n"))
    inner = runs.where(height > levels).select("tree", "run", F.col("tree").alias("its_tree"), F.explode(F.sequence(F.lit(levels), height - 1)).alias("its_level"))
    inner = inner.withColumn("at", F.expr(f"shiftright(run, its_level - {levels})"))
    outer = runs.select("tree", "run", F.lit(TOP).cast("bigint").alias("its_tree"), F.explode(F.sequence(F.lit(0), F.lit((groups - 1).bit_length()))).alias("its_level"))
    outer = outer.where(F.col("its_level") < (groups - 1).bit_length()).withColumn("at", F.expr("shiftright(tree, its_level)"))
    wanted = inner.unionByName(outer).withColumn("beside", F.col("at").bitwiseXOR(F.lit(1)))
    all_nodes = nodes.unionByName(top).select(F.col("tree").alias("node_tree"), "level", "place", "digest")
    got = wanted.join(all_nodes, (F.col("its_tree") == F.col("node_tree")) & (F.col("its_level") == F.col("level")) & (F.col("beside") == F.col("place")), "left")
    step = F.struct((F.col("its_tree") == TOP).alias("top"), F.col("its_level").alias("level"), (F.col("at") % 2 == 1).alias("right"), "digest")
    steps = got.groupBy("tree", "run").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    roots = nodes.where(F.col("level") == _height(F.col("n"))).select("tree", F.col("digest").alias("subroot"))
    root = top.where(F.col("level") == _height(F.col("n"))).first()["digest"]
    return runs.join(roots, "tree").join(steps, ["tree", "run"], "left").select("tree", "run", "n", "subroot", F.lit(root).alias("root"), "steps")


def fold(leaf: str, steps: list[tuple[bool, str | None]]) -> str:
    """The root that a leaf leads to. A step says whether the node is the right one of two, and its neighbour, if any."""
    for right, beside in steps:
        leaf = joined(leaf) if beside is None else joined(beside, leaf) if right else joined(leaf, beside)
    return leaf


def proved(table: DataFrame, group: str, order: str, leaf: Column, claimed: Column, levels: int = LEVELS) -> DataFrame:
    """``table`` with its rows' digests and proofs: ``leaf``, ``subroot`` of the group's tree, ``root`` of all,
    ``proof_sha256`` of the neighbours on the way up, ``folded_root`` that these give for the digest ``claimed``, and
    whether it is the root (``verified``).

    Leaves stand in order of the column ``order``, null first; equal ones by their digest. A null group is a group.
    ``levels`` sets the size of a run. Repeated rows are leaves of their own. An empty table gives an empty result. Columns with the new names are replaced."""
    new = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    kept = [c for c in table.columns if c not in new]
    rows = table.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("document"), F.col(f"`{group}`").alias("kin"), F.col(f"`{order}`").alias("rank"), leaf.alias("leaf"), claimed.alias("claimed"))
    rows, pieces = placed(rows, ["kin", "rank", "leaf"])
    # One row for each group, which are few enough for one task.
    trees = materialize(pieces.groupBy("kin").agg(F.sum("size").alias("n")).withColumn("tree", F.row_number().over(Window.orderBy("kin")).cast("bigint") - 1), "trees")
    own = trees.select(F.col("kin").alias("its_kin"), F.col("tree").alias("tree"), F.col("n").alias("n"))
    rows = rows.join(own, F.col("kin").eqNullSafe(F.col("its_kin")))
    kind = f"document {rows.schema['document'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    groups, largest = trees.agg(F.count(F.lit(1)), F.max("n")).first()
    if not groups:
        return table.sparkSession.createDataFrame([], kind).select("document.*", *new)
    nodes = _nodes(rows.withColumnRenamed("leaf", "digest"), largest, False, levels)
    subroots = nodes.where(F.col("level") == _height(F.col("n")))
    top = _nodes(subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(groups).cast("bigint").alias("n"), F.col("tree").alias("place"), "digest"), groups, True, levels)

    def expand(leaves: pa.Table, path: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        n, subroot, root, steps = (path.column(c)[0].as_py() for c in ("n", "subroot", "root", "steps"))
        above = [(s["right"], s["digest"]) for s in steps or []]
        rest = "".join(d for _, d in above if d)
        inside = levels_of(leaves.column("leaf").to_pylist(), min(levels, (n - 1).bit_length()))[:-1]
        proofs, folded = [], []
        for k, own in enumerate(leaves.column("claimed").to_pylist()):
            beside = [(k >> level) ^ 1 for level in range(len(inside))]
            steps = [(b & 1 == 0, nodes[b] if b < len(nodes) else None) for b, nodes in zip(beside, inside)]
            proofs.append(joined("".join(d for _, d in steps if d), rest))
            folded.append(fold(own, steps + above))
        size = len(folded)
        columns = [leaves.column("document"), leaves.column("leaf"), pa.array([subroot] * size), pa.array([root] * size), pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])]
        return pa.Table.from_arrays(columns, ["document", *new])

    leaves = rows.select("document", "leaf", "claimed", "tree", "place", F.shiftright("place", levels).alias("run"))
    paths = _paths(trees, nodes, top, groups, levels)
    return leaves.groupBy("tree", "run").cogroup(paths.groupBy("tree", "run")).applyInArrow(expand, kind).select("document.*", *new)
