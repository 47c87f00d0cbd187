"""Near-duplicate documents by DartMinHash signatures of five-word shingles, joined in bands.

Each shingle's weight is a row of regions of doubling width. Darts fall on a region at random but equal
times in every document; each dart hits one coordinate, and a coordinate keeps its earliest dart. Two
documents agree in a coordinate with the probability of their weighted Jaccard similarity, and the number
of darts hardly depends on a document's length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.clusters import components
from donorlens.llm.rows import mapped, numbered, picked
from donorlens.llm.words import ALPHANUMERIC_FOLDED, Tokens, mix, slices, text_bytes, tokenize, windows
from donorlens.sources.tables import last_result_kept, materialize

SHINGLE, SIMILAR = 5, 0.8
#: At a similarity of 0.8, one in 20,000 pairs shares no band.
BANDS, BAND_ROWS = 25, 5
#: Texts of one side, and their bytes, that are compared with each other at once.
BLOCK_ROWS, BLOCK_BYTES = 500, 1 << 20


def shingles(words: Tokens, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a shorter text is one shingle, one without words has none."""
    runs, at = windows(words, size)
    text = words.text_of
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = words.counts[short] > k
        whole[has] = mix(whole[has] + words.hashes[words.first[short[has]] + k])
    return np.concatenate([runs, whole]), np.concatenate([text[at], short])


def dart_signatures(elements: np.ndarray, owner: np.ndarray, sets: int, coordinates: int, weights: np.ndarray | None = None) -> np.ndarray:
    """For each set and coordinate the time of the earliest dart, infinity for sets without weight.

    Without ``weights`` each element weighs 1 and may be given more than once; with them, it is given once a set."""
    level = np.zeros(len(elements), np.int64)
    if weights is not None:
        levels = np.ceil(np.log2(weights + 1)).astype(np.int64)
        chosen = np.repeat(np.arange(len(elements)), levels)
        level = np.arange(len(chosen)) - np.repeat(np.cumsum(levels) - levels, levels)
        elements, owner, weights = elements[chosen], owner[chosen], weights[chosen]
    width = 2.0**level
    total = np.bincount(owner, width if weights is None else np.minimum(width, weights - width + 1), sets)
    seeds = mix(elements + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = np.full(sets * coordinates, np.inf)
    until = coordinates * (np.log(coordinates) + 4) / np.maximum(total, 1e-12)
    open_sets = total > 0
    while open_sets.any():
        rows = np.flatnonzero(open_sets[owner])
        time, dart = np.zeros(len(rows)), seeds[rows]
        while len(rows):
            dart = mix(dart + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[rows]
            going = time <= until[owner[rows]]
            rows, time, dart = rows[going], time[going], dart[going]
            spot = mix(dart)
            hit = np.ones(len(rows), bool)
            if weights is not None:
                hit = (width[rows] - 1) + width[rows] * ((spot >> np.uint64(40)).astype(np.float64) * 2.0**-24) < weights[rows]
            np.minimum.at(out, owner[rows[hit]] * coordinates + (spot[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % coordinates, time[hit])
        open_sets &= np.isinf(out.reshape(sets, coordinates)).any(1)
        until = np.where(open_sets, 2 * until, until)
    return out.reshape(sets, coordinates)


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each set and band."""
    parts = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _signed(rows: DataFrame) -> DataFrame:
    """``row``, ``copy``, bytes and band keys of each text; the keys are null where it has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            words = tokenize(*text_bytes(batch.column("text")), ALPHANUMERIC_FOLDED)
            elements, owner = shingles(words)
            keys = band_keys(dart_signatures(elements, owner, batch.num_rows, BANDS * BAND_ROWS))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * BANDS, pa.int32()), pa.array(keys.ravel()), mask=pa.array(words.counts == 0))
            size = pa.array(np.diff(text_bytes(batch.column("text"))[1]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("copy"), size, lists], ["row", "copy", "size", "bands"])

    return mapped(rows, run, "row bigint, copy bigint, size bigint, bands array<bigint>")


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text and the text of each, in order of texts."""
    elements, owner = shingles(tokenize(*text_bytes(column), ALPHANUMERIC_FOLDED))
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    return elements[new], owner[new]


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingles of each pair of texts."""
    elements, owner = (np.concatenate(x) for x in zip(_sets(left), _sets(right)))
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    shared = np.bincount(owner[1:][(elements[1:] == elements[:-1]) & (owner[1:] == owner[:-1])], minlength=len(left))
    return shared / np.maximum(1, np.bincount(owner, minlength=len(left)) - shared)


def all_similar(elements: np.ndarray, owner: np.ndarray, sets: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``sets`` sets that are similar enough; each element is given once for each of its sets."""
    _, which, times = np.unique(elements, return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    common = times[which] > 1
    column, row = place[which[common]], owner[common]
    order = np.argsort(column)
    column, row = column[order], row[order]
    shared = np.zeros((sets, sets), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((sets, int(column[b - 1]) - low + 1), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    size = np.bincount(owner, minlength=sets)
    left, right = np.nonzero(np.triu(shared, 1))
    both = shared[left, right].astype(np.float64)
    near = both / (size[left] + size[right] - both) >= SIMILAR
    return left[near], right[near]


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (rows ``a`` and ``b``) whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 4 << 20):
            linked = pa.array(similarity(batch.column("text_a"), batch.column("text_b")) >= SIMILAR)
            yield batch.select(["a", "b"]).filter(linked)

    both = pairs.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    return mapped(both.select("a", "b", "text_a", "text_b"), run, "a bigint, b bigint")


def _links_of_groups(banded: DataFrame, heads: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of groups that have similar texts in a band whose first row is in neither or only one of them.

    Of two texts in different groups at least one is not in the group of the band's first row. So these, the rest, are
    compared with all of the band, block by block: a large group costs no pairs of its own rows."""
    group = F.coalesce("root", "a").alias("group")
    hubs = heads.join(groups, F.col("b") == F.col("id"), "left").select("band", "b", F.coalesce("root", "b").alias("hub"))
    members = materialize(banded.join(hubs, "band").join(groups, F.col("a") == F.col("id"), "left").select("band", "a", "size", group, (F.col("a") == F.col("b")).alias("head"), (F.coalesce("root", "a") != F.col("hub")).alias("rest")), "members")
    later, rest = F.when(~F.col("head"), F.col("group")), F.when(F.col("rest"), F.col("size"))

    def blocks(size):
        return F.greatest(F.lit(1), F.ceil(F.count(size) / BLOCK_ROWS), F.ceil(F.sum(size) / BLOCK_BYTES)).cast("int")

    open_bands = members.groupBy("band").agg(F.min(later).alias("low"), F.max(later).alias("high"), blocks(rest).alias("down"), blocks(F.col("size")).alias("across")).where("low != high").drop("low", "high")
    down, across = F.pmod(F.xxhash64("a"), "down").cast("int"), F.pmod(F.xxhash64("a", F.lit(1)), "across").cast("int")
    column = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda k: F.struct(k.alias("down"), across.alias("across")))
    line = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda k: F.struct(down.alias("down"), k.alias("across")))
    tiles = members.join(open_bands, "band").select("band", "a", "group", F.explode(F.when(F.col("rest"), F.array_union(column, line)).otherwise(column)).alias("tile"))
    packed = tiles.join(texts, F.col("a") == F.col("row")).groupBy("band", "tile").agg(F.collect_list("group").alias("groups"), F.collect_list("text").alias("texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                group, column = (batch.column(c).slice(k, 1).flatten() for c in ("groups", "texts"))
                group = group.to_numpy()
                left, right = (group[x] for x in all_similar(*_sets(column), len(group)))
                found = np.unique(np.stack([np.maximum(left, right), np.minimum(left, right)])[:, left != right], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return mapped(packed.select("groups", "texts"), run, "a bigint, b bigint").distinct()


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """``row`` and ``first`` of each text: the first row of its group of near duplicates, itself if there is no other.

    ``rows`` has ``row`` and ``text``. Equal texts form a group at once, and one of each goes on. Within a band, all are
    first checked against its first row, so that a large group makes no pairs of all its rows. Texts of a band that are
    in different groups after that are all compared with each other. Texts without words are only alike if they are
    equal, and null ones stand alone."""
    signed = materialize(_signed(rows.select("row", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("copy"), F.coalesce("text", F.lit("")).alias("text"))), "signatures")
    copies = signed.where("copy is not null").groupBy("copy").agg(F.min("row").alias("a"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    banded = copies.select("a", "size", F.explode("bands").alias("band"))
    heads = materialize(banded.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1"), "heads")
    pairs = materialize(banded.join(heads, "band").where("a != b").select("a", "b").distinct(), "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "row")
    texts = materialize(picked(rows, wanted), "texts")
    groups = components(_linked(pairs, texts))
    joined = components(_links_of_groups(banded, heads.where("n > 2"), groups, texts)).toDF("group", "joined")
    of_copy = copies.select("copy", "a").join(groups, F.col("a") == F.col("id"), "left").select("copy", F.coalesce("root", "a").alias("group"))
    of_copy = of_copy.join(joined, "group", "left").select("copy", F.coalesce("joined", "group").alias("first"))
    return signed.select("row", "copy").join(of_copy, "copy", "left").select("row", F.coalesce("first", "row").alias("first"))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``group_id`` of each document, the latter the key of its group's first document."""
    keys = numbered(docs, F.col(key).alias(key))
    found = duplicate_rows(numbered(docs, F.col(text).alias("text")))
    heads = keys.select(F.col("row").alias("first"), F.col(key).alias("group_id"))
    return keys.join(found, "row").join(heads, "first").select(key, "group_id")


def without_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """The first document of each group of near duplicates, with all columns."""
    with last_result_kept():
        extra = materialize(duplicate_rows(numbered(docs, F.col(text).alias("text"))).where("row != first").select("row"), "duplicates")
    return picked(numbered(docs), extra, inside=False).select("document.*")
