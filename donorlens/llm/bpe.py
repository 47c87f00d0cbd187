"""Byte-pair encoding and decoding with the vocabulary file of a public tokeniser.

Each distinct piece of text is merged in a segment tree over the ranks of its adjacent pairs: the root
holds the leftmost pair of lowest rank, and a merge updates the two neighbouring pairs in logarithmic
time. All distinct pieces of a batch are merged side by side in numpy."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from donorlens.llm.rows import mapped
from donorlens.llm.words import BY_SPACE, slices, text_bytes, tokenize

#: The word parts that the vocabulary was built on; everything between them is dropped.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
NO_PAIR = np.int64(1) << 60
#: Bytes of text whose distinct words are encoded together; more text repeats more of them.
SLICE_BYTES = 8 << 20
#: The same where the ids themselves are returned, which take more memory than the text.
LIST_SLICE_BYTES = 3 << 20
#: Distinct words merged side by side.
BLOCK = 1 << 15


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable in Latin-1, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Vocabulary:
    """Tokens, merges and special strings of a tokeniser file, with the merges as sorted arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids: dict[str, int] = content["model"]["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.texts = np.empty(max([*ids.values(), *self.special.values()]) + 1, object)
        for text, number in [*ids.items(), *self.special.items()]:
            self.texts[number] = text
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.last = np.array([ids[s + WORD_END] for s in symbols])
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in content["model"]["merges"]]
        keys = np.array([a << 32 | b for a, b, _ in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, np.array([c for *_, c in pairs])
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NO_PAIR."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The token ids of each piece (not empty)."""
        sizes = np.array([len(p) for p in pieces])
        widths = np.maximum(2, 2 ** np.ceil(np.log2(sizes)).astype(int))
        out: list[np.ndarray] = [np.zeros(0, int)] * len(pieces)
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            step = max(1, (1 << 17) // width)
            for low in range(0, len(chosen), step):
                own = chosen[low : low + step]
                for k, ids in zip(own.tolist(), self._merge_rows([pieces[k] for k in own.tolist()], sizes[own], width)):
                    out[k] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> list[np.ndarray]:
        """``merge`` for pieces of at most ``width`` bytes, a power of two.

        A leaf holds rank * width + position of the pair that begins there, so that the least value is the leftmost
        pair of lowest rank. ``after`` and ``before`` link the symbols that are left."""
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        place = np.arange(width)
        ids = np.where(place == sizes[:, None] - 1, self.last[raw], self.inner[raw])
        after, before = np.tile(place + 1, (n, 1)), np.tile(place - 1, (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR)
        real = place[:-1] < sizes[:, None] - 1
        rank = np.where(real, self.rank(ids[:, :-1], ids[:, 1:]), NO_PAIR)
        tree[:, width:-1] = np.where(rank < NO_PAIR, rank % NO_PAIR * width + place[:-1], NO_PAIR)
        for level in (width >> k for k in range(1, width.bit_length())):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        alive = place < sizes[:, None]
        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            at = best % width
            gone = after[rows, at]
            beyond = after[rows, gone]
            ids[rows, at] = self.merged[best // width]
            alive[rows, gone] = False
            after[rows, at] = beyond
            inside = beyond < sizes[rows]
            before[rows[inside], beyond[inside]] = at[inside]
            previous = before[rows, at]
            rank = np.where(inside, self.rank(ids[rows, at], ids[rows, np.minimum(beyond, width - 1)]), NO_PAIR)
            self._update(tree, rows, at, rank, width)
            self._update(tree, rows, gone, np.full(len(rows), NO_PAIR), width)
            first = previous >= 0
            some = rows[first]
            self._update(tree, some, previous[first], self.rank(ids[some, previous[first]], ids[some, at[first]]), width)
            rows = rows[tree[rows, 1] < NO_PAIR]
        return np.split(ids[alive], np.cumsum(alive.sum(1))[:-1])

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, rank: np.ndarray, width: int) -> None:
        node = at + width
        tree[rows, node] = np.where(rank < NO_PAIR, rank % NO_PAIR * width + at, NO_PAIR)
        while width > 1:
            node >>= 1
            width >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """The token ids of each word (text without ASCII white space)."""
        pieces: dict[bytes, int] = {}
        plans: list[list[int]] = []
        for word in words:
            plan: list[int] = []
            for k, part in enumerate(self.splitter.split(word) if self.splitter and "<|" in word else [word]):
                if k % 2:
                    plan.append(-1 - self.special[part])
                    continue
                folded = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                plan += [pieces.setdefault(p.encode(), len(pieces)) for p in PARTS.findall(folded)]
            plans.append(plan)
        merged = self.merge(list(pieces))
        none = np.zeros(0, int)
        return [merged[p[0]] if len(p) == 1 and p[0] >= 0 else np.concatenate([none, *(merged[k] if k >= 0 else [-1 - k] for k in p)]).astype(int) for p in plans]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings with a space between them, as this kind of vocabulary file prescribes."""
        return " ".join(self.texts[ids])


def encoded(docs: DataFrame, text: str = "text", vocabulary: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``docs`` with one more column, the token ids of ``text``; a null or empty text has none."""
    return _coded(docs, text, vocabulary, [(ids, "array<int>")], _id_lists, LIST_SLICE_BYTES)


def encoding_digests(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` without ``text`` and with the number of its tokens and the digests of the ids and of the decoded text."""
    columns = [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    return _coded(docs, text, vocabulary, columns, _digests, SLICE_BYTES, drop=[text])


class Coded:
    """The ids of distinct words, one after another, with the number of ids of each word."""

    def __init__(self) -> None:
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def add(self, words: list[np.ndarray]) -> None:
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, words), np.int64, len(words))])
        self.ids = np.concatenate([self.ids, *words], dtype=np.int32, casting="unsafe")

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def of(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The ids of a sequence of words, given where those of each distinct word start."""
        size = self.sizes[words]
        return self.ids[np.repeat(starts[words] - np.cumsum(size) + size, size) + np.arange(size.sum())]


def _id_lists(vocabulary: Vocabulary, words: Coded, which: np.ndarray, first: np.ndarray) -> list:
    starts = words.starts
    lists = [words.of(which[a:b], starts) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *lists])))]


def _digests(vocabulary: Vocabulary, words: Coded, which: np.ndarray, first: np.ndarray) -> list:
    sizes = words.sizes
    numbers, texts = np.empty(len(sizes), object), np.empty(len(sizes), object)
    each, decoded = list(map(str, words.ids.tolist())), vocabulary.texts[words.ids].tolist()
    for k, (start, size) in enumerate(zip(words.starts.tolist(), sizes.tolist())):
        numbers[k], texts[k] = " ".join(each[start : start + size]), " ".join(decoded[start : start + size])
    counts, id_digests, text_digests = [], [], []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        own = which[a:b]
        own = own[sizes[own] > 0]
        counts.append(int(sizes[own].sum()))
        id_digests.append(sha256(" ".join(numbers[own].tolist()).encode()).hexdigest())
        text_digests.append(sha256(" ".join(texts[own].tolist()).encode()).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]


def _coded(docs: DataFrame, text: str, vocabulary: str | None, columns: list[tuple], finish, slice_bytes: int, drop: list[str] = ()) -> DataFrame:
    """Encode the distinct words of each slice of rows once and let ``finish`` make the new columns of them."""
    path = vocabulary or _default_vocabulary()
    kept = [c for c in docs.columns if c not in drop and c not in [name for name, *_ in columns]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Vocabulary(path)
        for batch in slices(batches, text, slice_bytes):
            data, offsets = text_bytes(batch.column(text))
            words = tokenize(data, offsets, BY_SPACE)
            _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            raw = data.tobytes()
            coded = Coded()
            for low in range(0, len(example), BLOCK):
                own = example[low : low + BLOCK]
                coded.add(table.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[own].tolist(), words.ends[own].tolist())]))
            del raw
            new = finish(table, coded, which, words.first)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *(name for name, _ in columns)])

    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"`{name}` {ddl}" for name, ddl in columns]
    return mapped(docs, run, ", ".join(schema))
