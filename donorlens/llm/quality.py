"""Quality rules for documents: repetition and length on words, and tokeniser fertility.

A public sentencepiece vocabulary with byte fallback measures how well a text fits it: characters a
token, the share of byte-fallback tokens, and the entropy of the text's tokens. What is normal differs
between languages, so each language has its own rejection band, taken from all of its documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.rows import mapped, numbered, picked
from donorlens.llm.words import BY_LINE, BY_SPACE, Tokens, mix, slices, sums_by_text, text_bytes, tokenize, windows
from donorlens.sources.tables import last_result_kept, materialize

MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,n_tokens:bigint,chars_per_token:double,byte_share:double,evenness:double>"
#: Words a text must have, and the percentage of its words that may stand in repeated three-word runs.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Interquartile ranges that a measure may lie beyond its language's quartiles, and what byte share is always allowed.
FENCE, FREE_BYTES = 1.5, 0.1
#: The band of a language with n texts is wider by this many times its lower quartile / n, as few texts say little.
DOUBT = 2


def _default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fertility(model, data: np.ndarray, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte-fallback tokens and evenness of the token distribution (0 to 1) of each text.

    Each distinct word is encoded once and on its own. Evenness is the entropy over its greatest value for so many distinct tokens."""
    texts = len(words.first) - 1
    _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    coded = model.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[example].tolist(), words.ends[example].tolist())], num_threads=1)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    flat = np.fromiter((t for ids in coded for t in ids), np.int64, int(sizes.sum()))
    begin = np.cumsum(sizes) - sizes
    each = sizes[which]
    at = np.repeat(begin[which] - (np.cumsum(each) - each), each) + np.arange(int(each.sum()))
    ids, text = flat[at], np.repeat(words.text_of, each)
    lowest = model.piece_to_id("<0x00>")
    is_byte = (ids >= lowest) & (ids < lowest + 256)
    total = np.bincount(text, minlength=texts)
    pairs, times = np.unique(text * (model.get_piece_size() + 1) + ids, return_counts=True)
    owner = pairs // (model.get_piece_size() + 1)
    share = times / total[owner]
    entropy = np.bincount(owner, -share * np.log2(share), texts)
    kinds = np.bincount(owner, minlength=texts)
    return total, np.bincount(text[is_byte], minlength=texts), np.where(kinds > 1, entropy / np.log2(np.maximum(kinds, 2)), 0.0)


def _repeated_words(words: Tokens, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a run of ``size`` words which the text has twice or more."""
    runs, at = windows(words, size)
    _, which, times = np.unique(runs ^ mix(words.text_of[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again, covered = at[times[which] > 1], np.zeros(len(words.hashes), np.int64)
    for k in range(size):
        covered[again + k] = 1
    return sums_by_text(covered, words.first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    lines = tokenize(data, offsets, BY_LINE)
    solid = np.concatenate([[0], np.cumsum(BY_SPACE[0][data])])
    full = solid[lines.ends] > solid[lines.starts]
    text = lines.text_of[full]
    _, first = np.unique(lines.hashes[full] ^ mix(text.astype(np.uint64)), return_index=True)
    n = len(offsets) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def measure_texts(column: pa.Array, model) -> pa.StructArray:
    """The measures of each text (see ``MEASURES``); a null or empty text has zeros."""
    data, offsets = text_bytes(column)
    words = tokenize(data, offsets, BY_SPACE)
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    word_chars = sums_by_text(BY_SPACE[0][data] & ((data & 0xC0) != 0x80), offsets)
    tokens, in_bytes, evenness = _fertility(model, data, words)
    some = np.maximum(tokens, 1)
    values = [words.counts, word_chars, sums_by_text(symbol[data], offsets), _repeated_lines(data, offsets), _repeated_words(words), tokens, word_chars / some, in_bytes / some, evenness]
    names = [x.split(":")[0] for x in MEASURES[7:-1].split(",")]
    return pa.StructArray.from_arrays([pa.array(v, pa.float64() if v.dtype.kind == "f" else pa.int64()) for v in values], names)


def measured(docs: DataFrame, text: str = "text", model_path: str | None = None, name: str = "measures", keep_text: bool = True) -> DataFrame:
    """``docs`` with one more column, ``name``, that holds the measures of ``text``."""
    path = model_path or _default_model()
    kept = [c for c in docs.columns if keep_text or c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), measure_texts(batch.column(text), model)], [*kept, name])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return mapped(docs, run, f"{schema}, `{name}` {MEASURES}")


def _quartiles(name: str) -> list:
    return [F.percentile_approx(f"{name}.{m}", [0.25, 0.75], 1000).alias(m) for m in ("chars_per_token", "byte_share", "evenness")]


def judged(table: DataFrame, language: str | None = "lang", name: str = "measures") -> DataFrame:
    """A table of measures with ``base_failed`` (too short or too repetitive) and ``kept`` (not failed, and within the bands).

    A text is outside its language's band when it needs far more tokens for its characters than usual and spreads them
    unevenly (symbols and markup between the words do both, one long key in a short text only the first), or when many
    more of its tokens are bytes. Bands come from all texts of the language that passed the base rules. Null languages have one band."""
    n = F.col(f"{name}.n_words")
    table = table.withColumn("base_failed", (n < MIN_WORDS) | (100 * F.col(f"{name}.n_repeat_words") > MAX_REPEATED * n))
    of = F.coalesce(F.col(language).cast("string"), F.lit("")) if language else F.lit("")
    own = table.where(~F.col("base_failed")).groupBy(of.alias("language")).agg(F.count("*").alias("n"), *_quartiles(name))
    bands = materialize(own.select(F.struct("*").alias("band")), "bands")
    (low, high), most, even = (F.col("band.chars_per_token")[k] for k in (0, 1)), F.col("band.byte_share")[1], F.col("band.evenness")[0]
    costly = F.col(f"{name}.chars_per_token") < low - FENCE * (high - low) - DOUBT * low / F.col("band.n")
    outside = (costly & (F.col(f"{name}.evenness") < even)) | (F.col(f"{name}.byte_share") > most + FREE_BYTES)
    judged = table.join(bands, of == F.col("band.language"), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).drop("band")


def keep_good(docs: DataFrame, text: str = "text", language: str = "lang", model_path: str | None = None) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    inner = numbered(docs, F.col(text).alias("text"), F.col(language).alias("lang"))
    with last_result_kept():
        table = materialize(measured(inner, model_path=model_path, keep_text=False), "quality")
        good = materialize(judged(table).where("kept").select("row"), "good")
    return picked(numbered(docs), good).select("document.*")
