"""Personal data: fixed patterns for certain cases, and a linear-chain conditional random field for the rest.

The field labels words by their shapes and by what stands next to them. It learns from a small labelled
table of made-up forms, some of which the patterns miss, such as a phone number without a country code, and of
what ``labelled`` finds in the documents: pattern matches, and numbers that can't be personal data. Only words with a digit or an at sign can be personal data,
so each unbroken run of them is a sequence of its own, and all sequences of a length are decoded at once."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.rows import mapped
from donorlens.llm.words import BY_SPACE, Tokens, slices, text_bytes, tokenize

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Sequences that the field is trained on, and the words that a training sequence is cut to.
TRAINING_ROWS, TRAINING_WORDS = 5000, 12
SPANS = "array<struct<start:bigint,order:bigint,end:bigint,kind:string,known:boolean>>"

#: How personal data and other numbers are written, by kind: d is any digit, x any letter, c a digit that makes a card number valid.
FORMS = {
    "email": ["xxxx@xxxxx.xxx", "xxx.xxxxx@xxxx.xx", "xxxdd@xxxxxx.xxx", "xxxxx@xxx.xxxxx.xx"],
    "ip": ["1dd.1dd.d.d", "dd.d.1dd.dd", "1dd.1dd.1dd.1dd"],
    "card": ["dddd dddd dddd dddc", "dddd-dddd-dddd-dddc", "dddddddddddddddc"],
    "phone": ["ddd-ddd-dddd", "(ddd) ddd-dddd", "ddd.ddd.dddd", "ddd ddd dddd", "1-ddd-ddd-dddd", "(0dd) dddd dddd", "0dd dddd dddd", "+d ddd ddd dddd", "+dd dd dddd dddd"],
    "": ["@", "@xxxxx", "d", "dd", "ddd", "dddd", "dddddd", "dddddddd", "dddd-dd-dd", "dd/dd/dddd", "dd.dd.dddd", "d.d", "d.dd", "ddd.dd", "d.d.d", "vd.d.d", "dd:dd",
         "dd:dd:dd", "$dd.dd", "$d,ddd", "d,ddd,ddd", "dd%", "ddd-dd-dddd", "dddd-dddd", "dd-dd", "(dddd)", "[dd]", "#dddd", "xxdd", "dxx", "xx-dddd", "ddd-d-dd-dddddd-d",
         "dddddddddddddddd", "dddd dddd", "dd dd dd", "ddd ddd", "dddd dddd dddd", "dd ddd dddd dd", "d d d d d", "dddd dd dd dddd"],
}
#: Made-up rows of each form.
ROWS_OF_FORM = 40

_SHAPES = str.maketrans({**{chr(c): "x" for c in [*range(65, 91), *range(97, 123)]}, **{chr(c): "d" for c in range(48, 58)}})


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of all pattern matches, in order. Matches that fail their kind's check are dropped, not retried."""
    out = [(a, 0, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def features(word: str) -> list[str]:
    """Seven properties of a word's shape, where letters and digits are x and d, and whether a card-length number has a valid check digit."""
    shape = word.translate(_SHAPES)
    core = shape.strip(".,;:!?\"'#$%&*")
    short = re.sub(r"(.)\1+", r"\1", core)
    digits = core.count("d")
    valid = 14 <= digits <= 19 and _passes_luhn("".join(c for c in word if c in "0123456789"))
    return ["s" + short[:24], "l" + re.sub(r"x+", "x", core)[:24], f"n{min(digits, 20)}{valid}", "a" + core[:1], "z" + core[-1:], f"m{'x' in core}{'@' in core}{digits > 0}", f"p{core.count('.')}{core.count('-')}"[:6]]


class Field:
    """A linear-chain conditional random field; label 0 is no personal data."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        size = len(KINDS) + 1
        self.weights, self.steps, self.borders = np.zeros((1, size)), np.zeros((size, size)), np.zeros((2, size))

    def emissions(self, words: list[str]) -> np.ndarray:
        """A score for each word and label; unknown properties count nothing."""
        rows = np.array([[self.number.get(f, 0) for f in features(w)] for w in words], np.int64).reshape(len(words), 7)
        return self.weights[rows].sum(1)

    def fit(self, sequences: list[tuple[list[str], list[int]]], rounds: int = 300, rate: float = 0.2, decay: float = 1e-3) -> Field:
        """Maximise the likelihood of the labels by adaptive gradient steps over all sequences."""
        sequences = [(w[k : k + TRAINING_WORDS], y[k : k + TRAINING_WORDS]) for w, y in sequences for k in range(0, len(w), TRAINING_WORDS)]
        if not sequences:
            return self
        for words, _ in sequences:
            for w in words:
                for f in features(w):
                    self.number.setdefault(f, len(self.number) + 1)
        self.weights = np.zeros((len(self.number) + 1, len(KINDS) + 1))
        n, longest = len(sequences), max(len(w) for w, _ in sequences)
        at, labels, real = np.zeros((n, longest, 7), int), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for k, (words, y) in enumerate(sequences):
            at[k, : len(words)] = [[self.number[f] for f in features(w)] for w in words]
            labels[k, : len(words)], real[k, : len(words)] = y, True
        parts = [self.weights, self.steps, self.borders]
        seen = [np.full(p.shape, 1e-8) for p in parts]
        for _ in range(rounds):
            for part, total, slope in zip(parts, seen, self._slopes(at, labels, real)):
                slope = slope / n - decay * part
                total += slope**2
                part += rate * slope / np.sqrt(total)
            self.weights[0] = 0
        return self

    def _slopes(self, at: np.ndarray, labels: np.ndarray, real: np.ndarray) -> list[np.ndarray]:
        """Observed less expected counts of the properties, steps and borders (forward and backward sums)."""
        n, longest = labels.shape
        size, each = len(KINDS) + 1, np.arange(n)
        score, last = self.weights[at].sum(2), real.sum(1) - 1
        ahead, back = np.zeros((n, longest, size)), np.zeros((n, longest, size))
        ahead[:, 0] = self.borders[0] + score[:, 0]
        for k in range(1, longest):
            ahead[:, k] = np.logaddexp.reduce(ahead[:, k - 1, :, None] + self.steps, axis=1) + score[:, k]
        back[each, last] = self.borders[1]
        for k in range(longest - 2, -1, -1):
            value = np.logaddexp.reduce(self.steps + (score[:, k + 1] + back[:, k + 1])[:, None, :], axis=2)
            back[:, k] = np.where((k < last)[:, None], value, back[:, k])
        total = np.logaddexp.reduce(ahead[each, last] + self.borders[1], axis=1)
        chance = np.exp(ahead + back - total[:, None, None]) * real[:, :, None]
        truth = np.eye(size)[labels] * real[:, :, None]
        properties = np.zeros_like(self.weights)
        np.add.at(properties, at[real], np.repeat((truth - chance)[real][:, None, :], 7, axis=1))
        inner = real[:, 1:]
        pair = ahead[:, :-1, :, None] + self.steps + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None]
        steps = np.einsum("nka,nkb->ab", truth[:, :-1] * inner[:, :, None], truth[:, 1:]) - np.exp(pair[inner]).sum(0)
        borders = np.stack([(truth - chance)[:, 0].sum(0), (truth - chance)[each, last].sum(0)])
        return [properties, steps, borders]

    def decode(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The best label of each word by Viterbi; sequence k has ``sizes[k]`` words from ``starts[k]`` on."""
        out = np.zeros(len(scores), np.int64)
        for size in np.unique(sizes).tolist():
            rows = starts[sizes == size][:, None] + np.arange(size)
            best = scores[rows[:, 0]] + self.borders[0]
            origin = np.zeros((size, len(rows), best.shape[1]), np.int8)
            for k in range(1, size):
                options = best[:, :, None] + self.steps
                origin[k] = options.argmax(1)
                best = options.max(1) + scores[rows[:, k]]
            label = (best + self.borders[1]).argmax(1)
            for k in range(size - 1, -1, -1):
                out[rows[:, k]] = label
                label = origin[k, np.arange(len(rows)), label]
        return out


_MARKED = np.zeros(256, bool)
_MARKED[[*range(48, 58), 64]] = True


def _runs(data: np.ndarray, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with a digit or an at sign, and the first of them and their number in each unbroken run within a text."""
    marks = np.concatenate([[0], np.cumsum(_MARKED[data])])
    chosen = np.flatnonzero(marks[words.ends] > marks[words.starts])
    text = words.text_of[chosen]
    new = np.ones(len(chosen), bool)
    new[1:] = (np.diff(chosen) > 1) | (np.diff(text) > 0)
    starts = np.flatnonzero(new)
    return chosen, starts, np.diff(np.append(starts, len(chosen)))


def _scan(column: pa.Array) -> Iterator[tuple]:
    """For each slice of texts: the words, their runs, the strings of the chosen words, and the known spans and characters before each byte of texts with a mark."""
    data, offsets = text_bytes(column)
    words = tokenize(data, offsets, BY_SPACE)
    chosen, starts, sizes = _runs(data, words)
    raw = data.tobytes()
    strings = [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())]
    known = {k: known_spans(raw[offsets[k] : offsets[k + 1]].decode("utf-8", "replace")) for k in np.unique(words.text_of[chosen]).tolist()}
    return data, offsets, words, chosen, starts, sizes, strings, known


def _places(data: np.ndarray, offsets: np.ndarray, words: Tokens, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last (exclusive) character of the chosen words."""
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = words.text_of[chosen]
    base = characters[offsets[text]]
    return text, characters[words.starts[chosen]] - base, characters[words.ends[chosen]] - base


def made_up(seed: int = 1) -> Iterator[tuple[list[str], list[int]]]:
    """Words and labels of rows filled into ``FORMS`` by chance, some with a punctuation mark behind."""
    pick = random.Random(seed)
    for label, kind in enumerate(["", *KINDS]):
        for form in FORMS[kind]:
            for _ in range(ROWS_OF_FORM):
                text = "".join(pick.choice("0123456789") if c == "d" else pick.choice("aeionrstl") if c == "x" else c for c in form)
                if "c" in form:
                    digits = re.sub(r"[^0-9c]", "", text)
                    text = text.replace("c", next(d for d in "0123456789" if _passes_luhn(digits.replace("c", d))))
                words = [w for w in (text + pick.choice(["", "", ".", ","])).split() if _MARKED[list(w.encode())].any()]
                yield words, [label] * len(words)


def _unclear(word: str) -> bool:
    """Whether a word that no pattern matches may still belong to personal data."""
    return "@" in word[1:] or sum(c.isdigit() for c in word) >= 3


def labelled(docs: DataFrame, text: str = "text") -> DataFrame:
    """Runs of marked words with a label for each, the kind of the pattern match that it touches or 0.

    Runs with an unmatched word that may be personal data in another form are left out, as their label isn't known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, offsets, words, chosen, starts, sizes, strings, known = _scan(batch.column(text))
            owner, first, last = _places(data, offsets, words, chosen)
            labels = [next((kind + 1 for a, kind, b in known[o] if a < y and x < b), 0) for o, x, y in zip(owner.tolist(), first.tolist(), last.tolist())]
            bounds = [(a, a + n) for a, n in zip(starts.tolist(), sizes.tolist())]
            bounds = [(a, b) for a, b in bounds if not any(label == 0 and _unclear(word) for word, label in zip(strings[a:b], labels[a:b]))]
            yield pa.RecordBatch.from_arrays([pa.array([strings[a:b] for a, b in bounds], pa.list_(pa.string())), pa.array([labels[a:b] for a, b in bounds], pa.list_(pa.int32()))], ["words", "labels"])

    return mapped(docs.select(text), run, "words array<string>, labels array<int>")


def train(table: DataFrame, rows: int = TRAINING_ROWS) -> Field:
    """A field that learned from made-up rows and at most ``rows`` different ones of a labelled table, picked by hash."""
    sample = table.where(F.size("words") <= 4 * TRAINING_WORDS).distinct().orderBy(F.xxhash64("words"), "words", "labels").limit(rows)
    return Field().fit([*made_up(), *((r.words, r.labels) for r in sample.collect())])


def personal_data(docs: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` of each row: pattern matches (``known``) and, where they leave room, what the field finds.

    Positions are code points, the end exclusive. A null or empty text has no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("order", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("known", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            data, offsets, words, chosen, starts, sizes, strings, known = _scan(batch.column("text"))
            spans = [[(a, k, b, True) for a, k, b in known.get(n, ())] for n in range(batch.num_rows)]
            if strings:
                labels = model.decode(model.emissions(strings), starts, sizes)
                owner, first, last = _places(data, offsets, words, chosen)
                new = np.ones(len(chosen), bool)
                new[1:] = np.diff(labels) != 0
                new[starts] = True
                begins = np.flatnonzero(new)
                for a, b in zip(begins.tolist(), np.append(begins[1:], len(chosen)).tolist()):
                    if labels[a]:
                        x, y, own = int(first[a]), int(last[b - 1]), known[int(owner[a])]
                        if not any(s < y and x < e for s, _, e in own):
                            spans[int(owner[a])].append((x, int(labels[a]) - 1, y, False))
            rows = [[{"start": a, "order": k, "end": b, "kind": KINDS[k], "known": sure} for a, k, b, sure in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(rows, kind)], [key, "spans"])

    return mapped(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), run, f"`{key}` {docs.schema[key].dataType.simpleString()}, spans {SPANS}")
