"""Byte-level BPE encoding and decoding that merges each distinct word of a whole table once.

Texts are cut into words before white space, and each block of documents asks for the ids of its distinct
words. The questions are dealt by word, so that one task answers all that ask for the same word; the answers
go back to the blocks, which put the ids in the places of the words. Every move is of distinct words or of
word numbers, never of texts."""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.rows import mapped, steady_scans
from donorlens.llm.words import release_memory

#: How the vocabulary's makers cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts, but only those beside white space.
WORDS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
#: White space other than the space and the line feed, and the mark that stands between words.
RARE = regex.compile(r"[[\s\0]--[ \n]]", regex.V1)
#: Bytes of text that share one table of distinct words, unless a single text is longer.
BLOCK_BYTES = 32 << 20
#: Groups that words are dealt into; a task holds the distinct words of one group at a time.
GROUPS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def words_of(text: str) -> list[str]:
    """The text in parts that encode alike wherever they stand: words with the space or line feed before them."""
    if "  " in text or " \n" in text or "\n " in text or "\n\n\n" in text or text.endswith("\n\n") or RARE.search(text):
        return WORDS.findall(text)
    parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return parts if parts[0] else parts[1:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.Array], list[np.ndarray], list[str]]]:
    """Blocks of rows: their number, documents, word numbers of each text, and distinct words by number.

    Two scans of the same stored table give the same blocks."""
    block = TaskContext.get().partitionId() << 32
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    documents, places, size = [], [], 0
    for batch in batches:
        low = 0
        for k, text in enumerate(batch.column("text")):
            text = text.as_py() or ""
            places.append(np.fromiter(map(numbers.__getitem__, words_of(text)), np.int32))
            size += len(text)
            if size >= BLOCK_BYTES:
                documents.append(batch.column("document").slice(low, k + 1 - low))
                yield block, documents, places, list(numbers)
                numbers = defaultdict(count().__next__)
                block, low, documents, places, size = block + 1, k + 1, [], [], 0
        documents.append(batch.column("document").slice(low))
    if places:
        yield block, documents, places, list(numbers)


def _packed(values: np.ndarray | list[str]) -> bytes:
    """Small numbers or strings in few bytes, for moving them between tasks."""
    plain = json.dumps(values) if isinstance(values, list) else values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(plain.encode() if isinstance(plain, str) else plain)


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with their numbers, a row for each group of words."""
    for block, _, _, words in _blocks(batches):
        group = np.fromiter((crc32(w.encode()) % GROUPS for w in words), np.int32, len(words))
        order = np.argsort(group, kind="stable")
        found, first = np.unique(group[order], return_index=True)
        parts = np.split(order, first[1:]) if len(words) else []
        columns = [np.full(len(found), block), found, pa.array([_packed(p) for p in parts], pa.binary()), pa.array([_packed([words[k] for k in p.tolist()]) for p in parts], pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "group", "numbers", "words"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its block and the numbers of its words in order."""
    for block, documents, places, _ in _blocks(batches):
        low = 0
        for own in documents:
            if len(own):
                packed = pa.array([_packed(p) for p in places[low : low + len(own)]], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), block)), own, packed], ["block", "document", "places"])
            low += len(own)


def encoded(docs: DataFrame, text: str = "text", ranks: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids in place of ``text``; a null or empty text has none.

    Rows keep all other columns; one named like ``ids`` is replaced. Repeated rows stay. ``docs`` must be a stored
    table, as it is scanned twice; the job fails if the second scan brings a word that the first did not."""
    path = ranks or _default_ranks()
    kept = [c for c in docs.columns if c not in (text, ids)]
    steady_scans(docs.sparkSession)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("document"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["document"].dataType.simpleString()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
        known: dict[str, list[int]] = {}
        last = None
        for batch in batches:
            found, sizes = [], []
            for group, words in zip(batch.column("group").to_pylist(), batch.column("words")):
                if group != last:
                    known, last = {}, group
                own = json.loads(zstandard.decompress(words.as_py()))
                for word in own:
                    if word not in known:
                        known[word] = coder.encode_ordinary(word)
                own = [known[word] for word in own]
                found.append(_packed(np.fromiter(chain.from_iterable(own), np.int32)))
                sizes.append(_packed(np.fromiter(map(len, own), np.int32, len(own))))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("numbers"), pa.array(found, pa.binary()), pa.array(sizes, pa.binary())], ["block", "numbers", "ids", "sizes"])

    def assemble(answers: pa.Table, documents: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int32)
        numbers, sizes, found = (np.concatenate([none, *(_numbers(x.as_py()) for x in answers.column(c))]) for c in ("numbers", "sizes", "ids"))
        first, length = np.zeros(len(numbers), np.int64), np.full(len(numbers), -1)
        first[numbers], length[numbers] = np.cumsum(sizes) - sizes, sizes
        out = [none]
        for places in documents.column("places"):
            own = _numbers(places.as_py())
            if len(own) and (own.max() >= len(length) or length[own].min() < 0):
                raise ValueError("the documents changed between two scans; store them first")
            size = length[own]
            out.append(found[np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())])
        ends = pa.array(np.cumsum([*map(len, out)]).astype(np.int32))
        ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(out)))
        release_memory()
        return pa.Table.from_arrays([documents.column("document"), ids], ["document", "ids"])

    asked = mapped(rows.select("document", "text"), _ask, "block bigint, `group` int, numbers binary, words binary")
    answers = mapped(asked.repartition("group").sortWithinPartitions("group"), answer, "block bigint, numbers binary, ids binary, sizes binary")
    places = mapped(rows, _places, f"block bigint, document {kind}, places binary")
    found = answers.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(assemble, f"document {kind}, ids array<int>")
    return found.select("document.*", F.col("ids").alias(ids))


def decoded(docs: DataFrame, ids: str = "token_ids", ranks: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with one more column, the bytes that ``ids`` stand for: each id joined with the table of tokens, in order.

    Null or no ids give no bytes. An id that the table does not have fails the job."""
    path = ranks or _default_ranks()
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(path)
        table = pa.array(sorted(tokens, key=tokens.get), pa.binary())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy()
            parts = table.take(batch.column(ids).flatten())
            # The tokens lie one after another, so that only the ends of the texts are new.
            ends = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset + np.cumsum([0, *sizes])] if len(parts) else np.zeros(len(sizes) + 1, np.int32)
            whole = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), parts.buffers()[2] or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), whole], [*kept, text])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), f"`{text}` binary"])
    return mapped(docs, run, schema)
