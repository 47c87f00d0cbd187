"""Removal of lines that other documents repeat, also where copies differ in up to two characters.

The similarity join cuts each line into three segments. Two edits leave one segment whole, so a line within
two edits has it as a substring at nearly the same place. Segments and substrings meet by hash, and a banded
bit-parallel edit distance checks the pairs that meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.clusters import components
from donorlens.llm.rows import mapped, numbered, picked
from donorlens.llm.words import CHUNK, _DOWN, _STEP, _UP, _powers, mix, slices
from donorlens.sources.tables import last_result_kept, materialize

EDITS = 2
#: Shorter lines must be equal: two edits would turn many into each other.
SHORTEST = 20
#: Documents that a short line must be found in to be boilerplate; it may recur by chance.
COMMON = 10
#: Characters from which on a line does not recur by chance, so that two documents are enough.
LONG = 50


def within(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    ``reach[e]`` has a bit for each diagonal of the band that ``e`` edits reach; one step moves all of them on by a character of ``b``."""
    if abs(len(a) - len(b)) > edits:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a.startswith(b[:middle]) else (low, middle - 1)
    a, b = a[low:], b[low:]
    band = (1 << 2 * edits + 1) - 1
    reach = [(2 ** (e + 1) - 1) << edits for e in range(edits + 1)]
    for i, c in enumerate(b):
        same = sum(1 << o for o in range(2 * edits + 1) if 0 <= i + o - edits < len(a) and a[i + o - edits] == c)
        before, reach = reach, [reach[0] & same]
        for e in range(1, edits + 1):
            reach.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & band)
        if not reach[edits]:
            return False
    return bool(reach[edits] >> (len(a) - len(b) + edits) & 1)


def segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and size of each of ``edits`` + 1 even segments; the last ones take what is left over."""
    size, rest = length // (edits + 1), length % (edits + 1)
    out, at = [], np.zeros_like(length)
    for k in range(edits + 1):
        own = size + (k > edits - rest)
        out.append((at, own))
        at = at + own
    return out


def segment_keys(lines: pa.Array, edits: int = EDITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line the keys of its segments, the keys of the substrings that can equal a segment of a line
    that is as long or up to ``edits`` characters shorter, and how often, odd or even, it has characters of 32
    classes (low bits) and pairs of neighbouring characters of 32 more (high bits)."""
    texts = lines.to_pylist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(length) - length
    up, down = (_UP, _DOWN) if len(codes) <= CHUNK else (_powers(_STEP, len(codes) + 1), _powers(pow(_STEP, -1, 1 << 64), len(codes) + 1))
    value = mix(codes + np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * up[: len(codes)], dtype=np.uint64)])
    one, zero = np.uint64(1), np.zeros(1, np.uint64)
    single = np.concatenate([zero, np.bitwise_xor.accumulate(one << (value >> np.uint64(59)))])
    double = np.concatenate([zero, np.bitwise_xor.accumulate(one << (np.uint64(32) + (mix(value[:-1] * np.uint64(_STEP) + value[1:]) >> np.uint64(59))))])
    parity = single[first + length] ^ single[first] ^ double[np.maximum(first, first + length - 1)] ^ double[np.minimum(first, len(double) - 1)]

    def key(start: np.ndarray, size: np.ndarray, partner: np.ndarray, segment: int) -> np.ndarray:
        at = first + start
        return mix((sums[at + size] - sums[at]) * down[at] + mix(partner.astype(np.uint64) * np.uint64(edits + 1) + np.uint64(segment)))

    own = [key(start, size, length, k) for k, (start, size) in enumerate(segments(length, edits))]
    probes = []
    for shorter in range(edits + 1):
        for k, (start, size) in enumerate(segments(length - shorter, edits)):
            for shift in range(max(-k, shorter - edits + k), min(k, shorter + edits - k) + 1):
                probes.append(key(start + shift, size, length - shorter, k))
    return np.stack(own, 1).view(np.int64), np.stack(probes, 1).view(np.int64), parity.view(np.int64)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """All pairs ``a`` and ``b`` of different lines within ``edits`` edits; ``lines`` has distinct ``id`` and ``line``.

    Lines that meet must also have nearly the same parities; one edit changes two of characters and four of pairs at most."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "line", CHUNK):
            own, probes, parity = segment_keys(batch.column("line"), edits)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(parity), _lists(own), _lists(probes)], ["id", "parity", "own", "probes"])

    keyed = mapped(lines.where(F.length("line") >= SHORTEST).select("id", "line"), keys, "id bigint, parity bigint, own array<bigint>, probes array<bigint>")
    left = keyed.select(F.explode("own").alias("key"), F.col("id").alias("a"), F.col("parity").alias("parity_a"))
    right = keyed.select(F.explode("probes").alias("key"), F.col("id").alias("b"), F.col("parity").alias("parity_b"))
    changed = F.col("parity_a").bitwiseXOR(F.col("parity_b"))
    near = (F.bit_count(changed.bitwiseAND(F.lit(0xFFFFFFFF))) <= 2 * edits) & (F.bit_count(F.shiftrightunsigned(changed, 32)) <= 4 * edits)
    pairs = left.join(right, (left.key == right.key) & (F.col("a") != F.col("b")) & near).select("a", "b").distinct()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [within(x, y, edits) for x, y in zip(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    texts = lines.select("id", "line")
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    found = mapped(both.select("a", "b", "line_a", "line_b"), check, "a bigint, b bigint")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _places(docs: DataFrame, text: str) -> DataFrame:
    """Row, number and hash of each line that is not blank, without the spaces around it."""
    lines = numbered(docs, F.col(text).alias("text")).select("row", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return lines.withColumn("line", F.trim("line")).where("line != ''").withColumn("id", F.xxhash64("line"))


def line_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``id``, ``class`` and ``links`` of each different line: equal lines have one id, similar ones are linked and share a class."""
    lines = _places(docs, text).groupBy("id").agg(F.first("line").alias("line"))
    links = materialize(similar_lines(lines), "lines")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    return components(links).join(degree, "id").select("id", F.col("root").alias("class"), "links")


def line_verdicts(docs: DataFrame, text: str = "text", common: int = COMMON) -> DataFrame:
    """``row``, ``number``, ``class``, ``links`` and ``repeated`` of each line that is not blank.

    A line is repeated if another one of its class comes before it and at least ``common`` documents have the class, or two if it is long."""
    places = materialize(_places(docs, text).select("row", "number", "id", (F.length("line") >= LONG).alias("long")), "places")
    known = materialize(line_classes(docs, text), "classes")
    placed = places.join(known, "id", "left").select("row", "number", "long", F.coalesce("class", "id").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    spread = placed.groupBy("class", "row").agg(F.min("number").alias("number"), F.bool_or("long").alias("long")).groupBy("class").agg(F.count("*").alias("n"), F.min(F.struct("row", "number")).alias("first"), F.bool_or("long").alias("any_long"))
    spread = spread.where(F.col("n") >= F.when(F.col("any_long"), min(common, 2)).otherwise(common))
    verdict = F.col("first").isNotNull() & (F.struct("row", "number") != F.col("first"))
    return placed.join(spread, "class", "left").select("row", "number", "class", "links", verdict.alias("repeated"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the number of its lines that are not blank, their classes and links, and the numbers of the repeated ones.

    Null, empty and blank texts have no lines."""
    line = F.struct("number", "class", "links", "repeated")
    lists = line_verdicts(docs, text).groupBy("row").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    keys = numbered(docs, F.col(key).alias(key)).join(lists, "row", "left")
    lines = F.coalesce("lines", F.array().cast("array<struct<number:int,class:bigint,links:bigint,repeated:boolean>>"))
    removed = F.transform(F.filter(lines, lambda x: x.repeated), lambda x: x.number)
    return keys.select(key, F.size(lines).cast("bigint").alias("n_lines"), F.transform(lines, lambda x: x["class"]).alias("classes"), F.transform(lines, lambda x: x.links).alias("links"), removed.alias("repeated"))


def without_repeated_lines(docs: DataFrame, text: str = "text", common: int = COMMON) -> DataFrame:
    """``docs`` without repeated lines in ``text``. All rows stay; one that had nothing else has an empty text."""
    with last_result_kept():
        gone = materialize(line_verdicts(docs, text, common).where("repeated").groupBy("row").agg(F.collect_set("number").alias("gone")), "repeated")
    # Texts that stay as they are do not meet the line numbers, and so are not shuffled.
    whole = picked(numbered(docs), gone.select("row"), inside=False).select("document.*")
    cut = picked(numbered(docs), gone.select("row")).join(gone, "row")
    lines = F.filter(F.split(F.col(f"document.`{text}`"), "\n"), lambda _, k: ~F.array_contains("gone", k))
    return whole.unionByName(cut.select(*(F.array_join(lines, "\n").alias(c) if c == text else F.col(f"document.`{c}`") for c in docs.columns)))
