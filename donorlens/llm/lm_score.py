"""Language-model scores: a word-pair model of the training documents gives each text its probability.

Texts are read in blocks. Each block sends the counts of its distinct words and pairs to the shards that
own them; a shard adds up what all blocks send, builds its trie and answers each block's own words and
pairs. The blocks then turn the answers into scores. So neither the driver nor any task holds the model
as a whole, and what moves are distinct words and pairs of blocks, not texts.

The probability of a word after another is (pairs + PRIOR * p) / (context + PRIOR), where p is the word's
smoothed share of all tokens. An end closes each text and counts as a token."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.ngram_trie import PRIOR, Trie, share_of
from donorlens.llm.rows import mapped
from donorlens.llm.words import BY_SPACE_FOLDED, slices, sums_by_text, text_bytes, tokenize
from donorlens.sources.tables import materialize

#: Hashes of a text's end and of the place before its first word.
END, START = np.uint64(1), np.uint64(2)
BLOCK_BYTES = 16 << 20
#: Bytes of text for each shard of the model.
SHARD_BYTES = 16 << 20
SMOOTHING = 0.1


class Block(NamedTuple):
    """Tokens of several texts by the number of their word; words are in the order of shard and hash."""

    words: np.ndarray
    shard_ends: np.ndarray
    tokens: np.ndarray
    first: np.ndarray

    def pairs(self, **options: bool) -> tuple[np.ndarray, ...]:
        """The distinct pairs as context * number of words + word, and more as numpy's ``unique`` gives it."""
        context = np.concatenate([[0], self.tokens[:-1]])
        context[self.first[:-1]] = np.flatnonzero(self.words == START)[0]
        return np.unique(context * len(self.words) + self.tokens, **options)


def _block(column: pa.Array, shards: int) -> Block:
    found = tokenize(*text_bytes(column), BY_SPACE_FOLDED)
    hashes = np.insert(found.hashes, found.first[1:], END)
    words, tokens = np.unique(np.append(hashes, START), return_inverse=True)
    shard = (words % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    return Block(words[order], np.cumsum(np.bincount(shard, minlength=shards)), place[tokens[:-1]], found.first + np.arange(len(found.first)))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Blocks of rows with a number that a second scan of the same files gives them again."""
    context = TaskContext.get()
    base = (context.partitionId() if context else 0) << 32
    for k, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
        yield base + k, batch


COUNTS = "block bigint, shard int, words binary, counts binary, sizes binary, followers binary, pairs binary"
ANSWERS = "block bigint, shard int, counts binary, shares binary, tokens bigint, kinds bigint"


def _counts(docs: DataFrame, shards: int) -> DataFrame:
    """What each block tells each shard: its words with their training counts, and under each the words that follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in _numbered(batches):
            block = _block(batch.column("text"), shards)
            n = len(block.words)
            learns = np.repeat(np.asarray(batch.column("learns").to_numpy(zero_copy_only=False), bool), np.diff(block.first)).astype(float)
            counts = np.bincount(block.tokens, learns, n).astype(np.uint32)
            counts[block.words == START] = np.count_nonzero(batch.column("learns").to_numpy(zero_copy_only=False))
            pairs, which = block.pairs(return_inverse=True)
            times = np.bincount(which, learns, len(pairs)).astype(np.uint32)
            sizes = np.bincount(pairs // n, minlength=n)
            followers = block.words[pairs % n].astype(np.uint32)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            rows, low = [], 0
            for shard, high in enumerate(block.shard_ends.tolist()):
                own = slice(ends[low], ends[high])
                rows.append((number, shard, block.words[low:high].tobytes(), counts[low:high].tobytes(), sizes[low:high].astype(np.uint32).tobytes(), followers[own].tobytes(), times[own].tobytes()))
                low = high
            kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], [c.split()[0] for c in COUNTS.split(", ")])

    return mapped(docs, run, COUNTS)


def _joined(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows in one, and where each row's part begins and ends."""
    parts = [np.frombuffer(v, kind) for v in table.column(name).to_pylist()]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _answers(table: pa.Table) -> pa.Table:
    """One shard: add up all blocks' counts, build the trie and look up each block's words and pairs in it."""
    words, word_ends = _joined(table, "words", np.uint64)
    counts = _joined(table, "counts", np.uint32)[0].astype(np.int64)
    followers, pair_ends = _joined(table, "followers", np.uint32)
    times = _joined(table, "pairs", np.uint32)[0].astype(np.int64)
    sizes = _joined(table, "sizes", np.uint32)[0].astype(np.int64)
    contexts, at = np.unique(words, return_inverse=True)
    total = np.bincount(at, counts, len(contexts)).astype(np.int64)
    seen = times > 0
    codes, which = np.unique((np.repeat(at, sizes)[seen] << 32) | followers[seen], return_inverse=True)
    trie = Trie.of(contexts, total, codes >> 32, codes & 0xFFFFFFFF, np.bincount(which, times[seen], len(codes)))
    tokens = contexts != START
    rows = []
    for k, (block, shard) in enumerate(zip(table.column("block").to_pylist(), table.column("shard").to_pylist())):
        own = slice(word_ends[k], word_ends[k + 1])
        parents = trie.find(words[own])
        shares = trie.share(np.repeat(parents, sizes[own]), followers[pair_ends[k] : pair_ends[k + 1]])
        once = k == 0
        rows.append((block, shard, trie.counts[parents].tobytes(), shares.tobytes(), int(total[tokens].sum()) * once, int(np.count_nonzero(total[tokens])) * once))
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.table([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in ANSWERS.split(", ")])


def scored(docs: DataFrame, learns: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``learns``, token counts and log10 probabilities of each row, from a model of the rows in which ``learns`` is true.

    ``docs`` is scanned twice and must give the same rows in the same order, as stored tables do. A null or empty text is one end."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(learns), F.lit(False)).alias("learns"))
    shards = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    answers = materialize(_counts(rows, shards).groupBy("shard").applyInArrow(_answers, ANSWERS), "lm")
    tokens, kinds = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    kind = docs.schema[key].dataType.simpleString()
    layout = f"block bigint, shard int, counts binary, shares binary, keys array<{kind}>, learns array<boolean>, ends binary"

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in _numbered(batches):
            block = _block(batch.column("text"), shards)
            start = int(np.flatnonzero(block.words == START)[0])
            lists = [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(c)) for c in ("key", "learns")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([-1 - start], pa.int32()), pa.array([block.tokens.astype(np.uint32).tobytes()]), pa.array([None], pa.binary()), *lists, pa.array([block.first.tobytes()])],
                [c.split()[0] for c in layout.split(", ")])

    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        (head, *rest), n = table.slice(0, 1).to_pylist(), table.num_rows
        if n != 1 + shards or head["shard"] >= 0:
            raise ValueError("the two scans of the documents differ; store the documents first")
        count = _joined(table.slice(1), "counts", np.int64)[0]
        share = share_of(_joined(table.slice(1), "shares", np.uint8)[0])
        words = np.zeros(len(count), np.uint64)
        words[-1 - head["shard"]] = START
        block = Block(words, np.zeros(0), np.frombuffer(head["counts"], np.uint32).astype(np.int64), np.frombuffer(head["ends"], np.int64))
        alone = (count + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1))
        pairs, which = block.pairs(return_inverse=True)
        context, word = pairs // len(count), pairs % len(count)
        value = np.log10(share + PRIOR / (count[context] + PRIOR) * alone[word])
        sums = [sums_by_text(v, block.first) for v in ((count > 0)[block.tokens], np.log10(alone)[block.tokens], value[which])]
        return pa.table([pa.array(head["keys"], table.schema.field("keys").type.value_type), pa.array(head["learns"]), pa.array(np.diff(block.first)), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(block.first) - 1, tokens)), pa.array(sums[1]), pa.array(sums[2])],
                        names=[key, learns, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    both = mapped(rows, texts, layout).unionByName(answers.select("block", "shard", "counts", "shares"), allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(finish, f"`{key}` {kind}, `{learns}` boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
