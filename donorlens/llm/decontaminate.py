"""Benchmark decontamination: finds the passages of test items that occur in training documents.

The items form a generalised suffix automaton over their words. Documents are streamed through it with
the length of the longest match that ends at each word; every stretch that holds a whole window of an
item (``window`` consecutive words, or all words of a shorter item) is a hit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.rows import mapped
from donorlens.llm.words import ALPHANUMERIC_FOLDED, Tokens, slices, text_bytes, tokenize

WINDOW = 10
#: Bytes of test items in one automaton. A larger benchmark is split, and the documents pass through one automaton after the other.
PART_BYTES = 8 << 20
#: A document with a greater share of its words in hits is dropped whole.
MAX_SHARE = 0.5

FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int) -> None:
        items = [(name, words) for name, words in items if words]
        self.window = window
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.vocabulary = np.array(sorted({w for _, words in items for w in words}), np.uint64)
        number = {int(w): k for k, w in enumerate(self.vocabulary)}
        coded = [(name, [number[w] for w in words]) for name, words in items]
        self.pairs = np.unique(np.array([a * len(number) + b for _, words in coded for a, b in zip(words, words[1:])], np.int64))
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.full: list[set[str]] = [set() for _ in self.link]
        self.short: list[tuple[tuple[int, str | None], ...]] = [()] * len(self.link)
        for name, words in coded:
            state = 0
            for k, word in enumerate(words):
                state = self.moves[state][word]
                if k + 1 >= window and name is not None:
                    self.full[self._window_state(state)].add(name)
            if len(words) < window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.short[state] += ((len(words), name),)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short[state] += self.short[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence that ends in ``last`` with one more word."""
        known = self.moves[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at != -1 and word not in self.moves[at]:
            self.moves[at][word] = new
            at = self.link[at]
        if at != -1:
            target = self.moves[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter sequences that reach it from ``at``."""
        copy = self._state(self.length[at] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        while at != -1 and self.moves[at].get(word) == target:
            self.moves[at][word] = copy
            at = self.link[at]
        return copy

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a match of at least so many."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words (start, end; disjoint and in order) and the items that they come from."""
        state = matched = 0
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for end, word in enumerate(words, 1):
            while state and word not in self.moves[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.moves[state]:
                continue
            state = self.moves[state][word]
            matched += 1
            reach = 0
            if matched >= self.window:
                reach = self.window
                found |= self.full[self._window_state(state)]
            for size, name in self.short[state]:
                if size <= matched:
                    reach = max(reach, size)
                    if name is not None:
                        found.add(name)
            if reach:
                start = end - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, found

    def scan(self, words: Tokens) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """``find`` for each text that has a hit, by its position.

        A match moves from word to word along pairs that the items have, so only unbroken runs of such pairs are streamed."""
        if not len(self.vocabulary) or not len(words.hashes):
            return {}
        ids = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == words.hashes
        text = words.text_of
        joined = known[1:] & known[:-1] & (text[1:] == text[:-1])
        at = np.flatnonzero(joined)
        joined[at] = np.isin(ids[at] * len(self.vocabulary) + ids[at + 1], self.pairs)
        starts = np.flatnonzero(known & np.concatenate([[True], ~joined]))
        ends = np.flatnonzero(known & np.concatenate([~joined, [True]])) + 1
        out: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        long = ends - starts >= self.shortest
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            spans, found = self.find(ids[start:end].tolist())
            if spans:
                own = out.setdefault(int(text[start]), ([], set()))
                base = start - int(words.first[text[start]])
                own[0].extend((a + base, b + base) for a, b in spans)
                own[1].update(found)
        return out


def automata(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata of the test items, each over about ``PART_BYTES`` of their text at most."""
    rows = items.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64(text), F.lit(parts)) == part).collect()
        tokens = tokenize(*text_bytes(pa.array([r[1] for r in own], pa.string())), ALPHANUMERIC_FOLDED)
        yield ItemAutomaton([(r[0], tokens.hashes[a:b].tolist()) for r, a, b in zip(own, tokens.first, tokens.first[1:])], window)


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _searches(docs: DataFrame, items: DataFrame, text: str, name: str, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> list[Callable]:
    """Steps over batches of documents, one for each automaton, which add what they find to column ``name``."""
    steps = []
    for automaton in [*automata(items, item_id, item_text, window)] or [ItemAutomaton([], window)]:
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                words = tokenize(*text_bytes(batch.column(text)), ALPHANUMERIC_FOLDED)
                hits = shared.value.scan(words)
                before = batch.column(name).to_pylist()
                rows = []
                for k, (n, old) in enumerate(zip(words.counts.tolist(), before)):
                    spans, found = hits.get(k, ((), ()))
                    if old:
                        spans, found = [*spans, *((s["start"], s["end"]) for s in old["spans"])], {*found, *old["items"]}
                    rows.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in _union(spans)], "items": sorted(found)})
                yield batch.set_column(batch.schema.get_field_index(name), name, pa.array(rows, _FOUND))

        steps.append(search)
    return steps


def _in_one_pass(docs: DataFrame, name: str, steps: list[Callable], schema: str) -> DataFrame:
    """All steps in the same Python worker, over ``docs`` with an empty column ``name``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        yield from batches

    return mapped(docs.withColumn(name, F.lit(None).cast(FOUND)), run, schema)


def _ddl(docs: DataFrame) -> str:
    return ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in docs.columns)


def with_hits(docs: DataFrame, items: DataFrame, text: str = "text", name: str = "found", **options: object) -> DataFrame:
    """``docs`` with one more column, ``name``: the number of words, the spans of hit words (end exclusive) and the ids of
    the items found, sorted as strings. Null texts have no words; items without an id hit words but are not listed.

    Options: columns ``item_id`` and ``item_text`` of the items, and ``window``."""
    return _in_one_pass(docs, name, _searches(docs, items, text, name, **options), f"{_ddl(docs)}, `{name}` {FOUND}")


def without_benchmarks(docs: DataFrame, items: DataFrame, text: str = "text", max_share: float = MAX_SHARE, **options: object) -> DataFrame:
    """``docs`` with all hit spans cut out of ``text``, and without the rows in which hits cover more than ``max_share`` of the words."""
    columns = docs.columns
    name = "found_" + "_".join(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found, texts = batch.column(name).to_pylist(), batch.column(text)
            keep = pa.array([sum(s["end"] - s["start"] for s in f["spans"]) <= max_share * f["n_words"] for f in found])
            if any(f["spans"] for f in found):
                data, offsets = text_bytes(texts)
                words, new = tokenize(data, offsets, ALPHANUMERIC_FOLDED), texts.to_pylist()
                for k, f in enumerate(found):
                    if f["spans"]:
                        first, raw, at, parts = int(words.first[k]), data, int(offsets[k]), []
                        for s in f["spans"]:
                            parts.append(raw[at : words.starts[first + s["start"]]].tobytes())
                            at = int(words.ends[first + s["end"] - 1])
                        new[k] = b"".join([*parts, raw[at : offsets[k + 1]].tobytes()]).decode()
                batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(new, texts.type))
            yield batch.filter(keep).select(columns)

    return _in_one_pass(docs, name, [*_searches(docs, items, text, name, **options), cut], _ddl(docs))
