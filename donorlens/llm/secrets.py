"""Secret scan on built-in functions alone: known shapes of credentials, and strings that look random.

Long unbroken strings pass three tests of randomness in the alphabet of their inferred encoding: a
chi-squared test of uniformity, a runs test about the middle of the alphabet, and lag-one serial
correlation. For each encoding and length class, the combined p-value must reach a threshold at which
few of the accepted strings are estimated not to be random, or a fixed one where there are too few to tell."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.sources.tables import materialize

#: Kinds in the order of a tie, each with its pattern and the fewest characters of its last group.
#: A run of a class that is long enough as a whole needs no separate length check.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"(AKIA[A-Z0-9]{16,})"
HEX_KEY = r"([0-9a-f]{24,})"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}=*)"
KINDS = [("assign", ASSIGNMENT, 2, 6), ("access", ACCESS_KEY, 1, 20), ("hex", HEX_KEY, 1, 24)]

#: Encodings from the smallest alphabet on, with what their strings match.
ENCODINGS = [
    ("0123456789", "^[0-9]+$"),
    ("0123456789abcdef", "^([0-9a-f]+|[0-9A-F]+)$"),
    ("abcdefghijklmnopqrstuvwxyz", "^([a-z]+|[A-Z]+)$"),
    ("abcdefghijklmnopqrstuvwxyz234567", "^[A-Z2-7]+$"),
    ("abcdefghijklmnopqrstuvwxyz0123456789", "^([a-z0-9]+|[A-Z0-9]+)$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", ""),
]
#: Share of accepted strings that may not be random, and the steps in which thresholds are tried.
FALSE_SHARE, STEPS = 0.1, 20
#: The lowest accepted p-value where no string looks random beyond doubt; it falls as more do.
ALONE = 0.1


def matches(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost matches that do not overlap, with their code point range; those whose group is too short are left out."""
    found = F.zip_with(
        F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                   lambda gap, whole: F.struct(F.length(gap).alias("gap"), F.length(whole).alias("size"))),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda place, value: F.struct(place.gap.alias("gap"), place.size.alias("size"), value.alias("value")))
    span = "struct<start:int,order:int,end:int,kind:string,value:string>"
    placed = F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.lit([]).cast(f"array<{span}>").alias("spans")),
        lambda done, m: F.struct(
            (done.at + m.gap + m.size).alias("at"),
            F.when(F.length(m.value) < least, done.spans).otherwise(F.concat(done.spans, F.array(F.struct(
                (done.at + m.gap).alias("start"), F.lit(order).alias("order"), (done.at + m.gap + m.size).alias("end"), F.lit(kind).alias("kind"), m.value.alias("value"))))).alias("spans")),
        lambda done: done.spans)
    return F.when(text.rlike(pattern), placed).otherwise(F.lit([]).cast(f"array<{span}>"))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (a logistic approximation, off by less than 0.0002)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column) -> Column:
    """The encoding of a string (its alphabet's size) and the p-value of the three tests together.

    Near 0 for words, paths and repeated patterns; even between 0 and 1 for random strings."""
    plain = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    alphabet = F.lit(ENCODINGS[-1][0])
    for letters, shape in reversed(ENCODINGS[:-1]):
        alphabet = F.when(plain.rlike(shape), F.lit(letters)).otherwise(alphabet)
    inner = F.transform(F.array(F.struct(alphabet.alias("alphabet"), F.when(F.length(alphabet) < 64, F.lower(plain)).otherwise(plain).alias("plain"))), _tests)
    return F.element_at(inner, 1)


def _tests(own: Column) -> Column:
    size, n = F.length(own.alphabet).cast("double"), F.length(own.plain).cast("double")
    squares = F.aggregate(F.split(own.alphabet, ""), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(own.plain, c, F.lit(""))), F.lit(2.0)))
    codes = F.transform(F.split(own.plain, ""), lambda c: F.instr(own.alphabet, c) - (size + 1) / 2)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def total(items: Column, term) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda done, x: done + term(x))

    free = size - 1
    uneven = (F.pow((squares * size / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    high = total(codes, lambda x: (x > 0).cast("double"))
    expected = 2 * high * (n - high) / n + 1
    runs = 1 + total(pairs, lambda p: ((p.a > 0) != (p.b > 0)).cast("double"))
    spread = F.sqrt(F.greatest(F.lit(0.25), (expected - 1) * (expected - 2) / (n - 1)))
    serial = total(pairs, lambda p: p.a * p.b) / F.greatest(F.lit(1e-9), total(codes, lambda x: x * x)) * F.sqrt(n)
    p_values = [_upper_tail(uneven), 2 * _upper_tail(F.abs(runs - expected) / spread), 2 * _upper_tail(F.abs(serial))]
    half = -sum((F.log(F.greatest(F.lit(1e-12), p)) for p in p_values), F.lit(0.0))
    return F.struct(size.cast("int").alias("encoding"), (F.exp(-half) * (1 + half + half * half / 2)).alias("p"))


def _thresholds(found: DataFrame) -> dict[tuple[int, int], float]:
    """The lowest accepted p-value of each encoding and length class.

    Random strings have even p-values, so those over one half tell how many there are at all. Whatever is accepted beyond
    their expected number is counted as false. The fewer there are over one half, the less is known: up to two more are
    then allowed for, so that a lone key is found as well, but only from ``ALONE`` on. Equal strings count once. At most 6 x 32 classes of ``STEPS`` counts reach the driver."""
    step = F.least(F.lit(STEPS - 1), F.floor(F.col("c.p") * STEPS)).alias("step")
    strings = found.select(F.explode("candidates").alias("c")).select("c.encoding", "c.length_class", step, F.xxhash64("c.span.value").alias("string")).distinct()
    rows = strings.groupBy("encoding", "length_class", "step").count().collect()
    counts: dict[tuple[int, int], list[int]] = {}
    for row in rows:
        counts.setdefault((row.encoding, row.length_class), [0] * STEPS)[row.step] += row["count"]
    out = {}
    for key, own in counts.items():
        upper = sum(own[STEPS // 2 :])
        random = min(sum(own), 2 * upper) + 2 / (1 + upper)
        for step in range(max(1, ceil(STEPS * ALONE / (1 + upper))), STEPS):
            accepted = sum(own[step:])
            if accepted and accepted - random * (1 - step / STEPS) <= FALSE_SHARE * accepted:
                out[key] = step / STEPS
                break
    return out


def secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` of each row: start, end (exclusive, in code points), kind and value, in order.

    ``assign``, ``access`` and ``hex`` are known shapes; ``random`` strings touch none of them. A null or empty text has no spans."""
    content = F.coalesce(F.col(text), F.lit(""))
    shapes = F.array_sort(F.concat(*(matches(content, kind, k, pattern, group, least) for k, (kind, pattern, group, least) in enumerate(KINDS))))
    tested = F.transform(matches(content, "random", len(KINDS), CANDIDATE, 1, 20), lambda s: F.struct(s.alias("span"), randomness(s.value).alias("test")))
    found = docs.select(F.col(key).alias("key"), shapes.alias("known"), tested.alias("tested"))
    free = F.filter("tested", lambda t: ~F.exists("known", lambda k: (k.start < t.span.end) & (t.span.start < k.end)))
    found = materialize(found.select("key", "known", F.transform(free, lambda t: F.struct(
        t.span.alias("span"), t.test.encoding.alias("encoding"), F.floor(F.log2(F.length(t.span.value))).cast("int").alias("length_class"), t.test.p.alias("p"))).alias("candidates")), "secrets")
    least = F.lit(2.0)
    limits = _thresholds(found)

    def accepted(c: Column) -> Column:
        limit = least
        for (encoding, length), p in limits.items():
            limit = F.when((c.encoding == encoding) & (c.length_class == length), F.lit(p)).otherwise(limit)
        return c.p >= limit

    added = F.transform(F.filter("candidates", accepted), lambda c: c.span)
    return found.select(F.col("key").alias(key), F.array_sort(F.concat("known", added)).alias("spans"))
