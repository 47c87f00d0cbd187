"""Each document operator against a plain version, and on null, empty and repeated rows.

All texts, keys and addresses here are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from donorlens.llm import bpe, decontaminate, html_text, line_dedup, lm_score, near_duplicates, pii, quality, secrets, sharding
from donorlens.llm.clusters import components
from donorlens.llm.ngram_trie import EliasFano, Trie
from donorlens.llm.rows import numbered
from donorlens.llm.words import BY_SPACE, Tokens, text_bytes, tokenize

ODD = "doc_id bigint, text string, lang string, row bigint, measures string, spans string"


def words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("aeioulnrst") for _ in range(chance.randrange(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null key and text, blank and repeated texts, a long one, and columns that clash with the operators' own."""
    base = " ".join(words(1, 120))
    texts = [None, "", " \n ", base, base, base + " end", "one", "é " * 3, " ".join(words(2, 30_000)), "x" * 5000]
    rows = [(k if k else None, t, None if k % 2 else "en", 7, "m", "s") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], ODD).repartition(1)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], ODD)


def test_words_match_a_plain_split():
    texts = ["a b  c", "", None, "b", "C déjà b\n", " x ", "longer" * 200_000 + " a"]
    data, offsets = text_bytes(pa.array(texts))
    found = tokenize(data, offsets, BY_SPACE)
    plain = [w for t in texts for w in (t or "").split()]
    assert [data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == plain
    assert len(set(found.hashes.tolist())) == len(set(plain)) and found.counts.tolist() == [3, 0, 0, 1, 3, 1, 2]


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <div id="cookie-notice"><p>We use cookies</p></div><article><h1>A &amp; B</h1><p>First  <b>line</b>.<br><p>Second.
      <div class="ad">Buy this</div><ul><li>one<li>two</ul><div class="comments"><p>nice</p></div></article>
      <script>"</p>"</script><aside>Side</aside><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst line.\nSecond.\none\ntwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_automaton_finds_what_a_search_finds():
    chance = random.Random(3)
    for _ in range(500):
        kinds, window = chance.choice([2, 3, 6]), chance.choice([2, 3, 4])
        items = [(str(i), [chance.randrange(kinds) for _ in range(chance.choice([0, 1, 2, 5, 8]))]) for i in range(4)]
        text = [chance.randrange(kinds + 1) for _ in range(25)]
        hit, names = [0] * 25, set()
        for name, item in items:
            for a in range(max(1, len(item) - window + 1)) if item else ():
                part = item[a : a + window]
                for p in range(26 - len(part)):
                    if text[p : p + len(part)] == part:
                        names.add(name)
                        hit[p : p + len(part)] = [1] * len(part)
        found = decontaminate.ItemAutomaton(items, window).scan(Tokens(None, None, np.array(text, np.uint64), np.array([0, 25])))
        spans, own = found.get(0, ([], set()))
        assert own == names and [int(any(a <= k < b for a, b in spans)) for k in range(25)] == hit


def test_benchmark_passages_are_cut(spark, docs, none):
    item = " ".join(words(5, 15))
    texts = [" ".join(words(6, 40)) + f" {item.upper()}! " + " ".join(words(7, 40)), item, None]
    items = spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string")
    left = decontaminate.without_benchmarks(spark.createDataFrame([(t,) for t in texts], "text string"), items).collect()
    assert sorted(r.text or "" for r in left) == ["", " ".join(words(6, 40)) + " ! " + " ".join(words(7, 40))]
    assert decontaminate.without_benchmarks(docs, items).count() == docs.count()
    assert decontaminate.with_hits(none, items.limit(0)).count() == 0


def test_edit_join_finds_all_similar_lines(spark, docs, none):
    chance, lines = random.Random(1), set()
    for _ in range(60):
        base = [chance.choice("abcé") for _ in range(chance.randrange(19, 40))]
        lines.add("".join(base))
        for _ in range(4):
            other = list(base)
            for _ in range(chance.randrange(1, 4)):
                k = chance.randrange(len(other))
                other[k : k + chance.randrange(2)] = chance.choice(["", "a", "é"])
            lines.add("".join(other))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    lines = sorted(lines)
    near = {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines)) if min(len(lines[i]), len(lines[j])) >= line_dedup.SHORTEST and distance(lines[i], lines[j]) <= 2}
    found = line_dedup.similar_lines(spark.createDataFrame([*enumerate(lines)], "id bigint, line string")).collect()
    assert near and {(r.a, r.b) for r in found} == near
    cut = line_dedup.without_repeated_lines(docs, common=3)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert sum(bool(r.text) and len(r.text) > 400 for r in cut.collect()) == 4
    assert line_dedup.repeated_lines(none).count() == 0


def test_long_lines_are_cut_from_the_second_document_on(spark):
    long, short = " ".join(words(60, 30)), "Read more"
    texts = ["\n".join([" ".join(words(61 + k, 30)), long, short]) for k in range(2)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(1)
    assert sorted(r.repeated for r in line_dedup.repeated_lines(rows).collect()) == [[], [1]]


def test_secrets_match_the_patterns(spark, docs, none):
    # Invented credentials.
    texts = ["api-key api_key = 'abcdef12' é token:\"xyz\" secret=a.b-c_d", "AKIA" + "A1" * 8 + " AKIAX", "0123456789abcdef" * 2 + "zz deadbeef", None, ""]
    found = secrets.secrets(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found}
    assert spans == {0: [("assign", "api_key = 'abcdef12"), ("assign", "secret=a.b-c_d")], 1: [("access", "AKIA" + "A1" * 8)], 2: [("hex", "0123456789abcdef" * 2)], 3: [], 4: []}
    assert secrets.secrets(docs).count() == docs.count() and secrets.secrets(none).count() == 0


def test_random_strings_are_told_from_words(spark):
    chance = random.Random(4)
    letters = secrets.ENCODINGS[-1][0]
    rows = [(k, "id " + "".join(chance.choice(letters) for _ in range(40)) + " then") for k in range(300)] + [(k, "path " + "/".join(words(k, 8))) for k in range(300, 600)]
    found = {r.doc_id: len(r.spans) for r in secrets.secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(found[k] for k in range(300)) > 250 and sum(found[k] for k in range(300, 600)) < 30


def test_a_lone_key_is_found(spark):
    # Invented keys.
    chance = random.Random(8)
    keys = ["".join(chance.choice(letters) for _ in range(n)) for letters, n in (("0123456789ABCDEF", 40), (secrets.ENCODINGS[-1][0], 88))]
    rows = [*enumerate([*keys, "/".join(words(3, 8)), "=" * 3 + "-" * 40])]
    found = {r.doc_id: [s.value for s in r.spans] for r in secrets.secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {0: [keys[0]], 1: [keys[1]], 2: [], 3: []}


def test_shards_are_even_and_numbered(spark, docs, none, scratch_dir):
    rows = spark.createDataFrame([(k, "x" * (k % 97) * 9) for k in range(3000)], "doc_id bigint, text string")
    placed = sharding.sharded(rows, 7, os.path.join(scratch_dir, "map")).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("position").alias("last"), F.countDistinct("position").alias("places")).collect()
    sizes = [r["size"] for r in placed]
    assert len(placed) == 7 and max(sizes) < 1.02 * min(sizes) and all(r.n == r.last + 1 == r.places for r in placed)
    old, bytes_of = [s % 4 for s in range(64)], [100] * 64
    grown = sharding.rebalanced(old, bytes_of, 5)
    assert all(b == 4 for a, b in zip(old, grown) if a != b) and 12 <= grown.count(4) <= 13
    assert sharding.sharded(docs, 3, os.path.join(scratch_dir, "odd")).count() == docs.count()
    assert sharding.sharded(none, 3, os.path.join(scratch_dir, "none")).count() == 0


def test_dart_signatures_estimate_similarity():
    chance = np.random.default_rng(0)
    left = chance.integers(0, 2**62, 1000).astype(np.uint64)
    right = np.concatenate([left[:800], chance.integers(0, 2**62, 200).astype(np.uint64)])
    a, b = near_duplicates.dart_signatures(np.concatenate([left, right]), np.repeat([0, 1], 1000), 2, 4000)
    assert abs((a == b).mean() - 2 / 3) < 0.03
    one = chance.random(50) * 20
    two = one * chance.choice([0.5, 1, 2], 50)
    a, b = near_duplicates.dart_signatures(np.tile(left[:50], 2), np.repeat([0, 1], 50), 2, 4000, np.concatenate([one, two]))
    assert abs((a == b).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03


def test_near_duplicates_keep_one_of_each_group(spark, docs, none):
    base = words(8, 300)
    texts = [" ".join(base), " ".join([*base[:150], "changed", *base[151:]]), " ".join(base).upper(), " ".join(words(9, 300)), "short one", "short one"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(1)
    groups: dict = {}
    for r in near_duplicates.duplicate_groups(rows).collect():
        groups.setdefault(r.group_id, set()).add(r.doc_id)
    assert sorted(map(sorted, groups.values())) == [[0, 1, 2], [3], [4, 5]]
    assert near_duplicates.without_duplicates(docs).count() == docs.count() - 3
    assert near_duplicates.duplicate_groups(none).count() == 0


def test_near_duplicates_are_found_among_texts_of_one_template(spark):
    template = words(10, 254)
    texts = [template + words(1000 + k // 2, 14) + words(5000 + k, 30) for k in range(400)]
    chance = random.Random(6)
    chance.shuffle(texts)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    near = {(a, b) for a in range(400) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string").repartition(1)
    group = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(rows).collect()}
    assert len(near) >= 200 and [(a, b) for a, b in near if group[a] != group[b]] == []


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (8, 7), (9, 7), (6, 6)], "a bigint, b bigint")
    assert {(r.id, r.root) for r in components(links).collect()} == {(2, 2), (3, 2), (4, 2), (5, 2), (7, 7), (8, 7), (9, 7)}


def test_tokens_equal_the_library(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["It's <|endoftext|>x ΟΔΟΣ don't I'LL İstanbul 中文字 😀 12,5", "", None, "ab" * 300 + "'S\x85y ́z", *map(" ".join, (words(k, 50) for k in range(20)))]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    want = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert {r.doc_id: r.token_ids for r in bpe.encoded(rows).collect()} == want
    digests = {r.doc_id: r.decoded_sha256 for r in bpe.encoding_digests(rows).collect()}
    assert digests == {k: hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest() for k, ids in want.items()}
    assert bpe.encoded(docs).count() == docs.count() and bpe.encoded(none).count() == 0


def test_elias_fano_and_trie(scratch_dir):
    values = np.unique(np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)) * np.uint64(2)
    level = EliasFano.of(values)
    wanted = np.concatenate([values, values + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)])
    assert (level.at(np.arange(len(values))) == values).all() and (level.successor(wanted) == np.searchsorted(values, wanted)).all()
    Trie.of(values[:3], np.array([5, 2, 9]), np.array([0, 0, 2]), np.array([4, 8, 4]), np.array([3, 2, 9])).save(scratch_dir)
    trie = Trie.open(scratch_dir)
    assert trie.find(np.append(values[:3], np.uint64(1))).tolist() == [0, 1, 2, -1]
    assert (trie.share(np.array([0, 0, 1, 2, -1]), np.array([8, 5, 4, 4, 4])) > 0).tolist() == [True, False, False, True, False]


def test_the_model_beats_single_words_on_held_out_text(spark, docs, none):
    def text(seed):
        chance, out = random.Random(seed), []
        for _ in range(60):
            out += chance.choice(["the cat sat", "a dog ran off", "we all know that"]).split()
        return " ".join(out)

    rows = spark.createDataFrame([(k, text(k), k % 5 > 0) for k in range(100)], "doc_id int, text string, learns boolean")
    held = lm_score.scored(rows, "learns").where("not learns").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]
    assert lm_score.scored(docs.withColumn("learns", F.lit(True)), "learns").count() == docs.count()
    assert lm_score.scored(none.withColumn("learns", F.lit(True)), "learns").count() == 0


def test_personal_data(spark, docs, none):
    # Invented addresses and numbers.
    texts = {0: "Write to a.b@mail.example.com, or 10.0.0.256 and 10.0.0.25", 1: "card 4111 1111 1111 1111 é +1 (555) 555-0100.", 2: None, 3: "a@b x@y.z_q@r.st"}
    table = spark.createDataFrame([*texts.items()], "doc_id int, text string")
    found = pii.personal_data(table, pii.train(pii.labelled(table))).collect()
    known = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans if s.known] for r in found}
    assert known == {0: [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25")], 1: [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")], 2: [], 3: [("email", "x@y.z"), ("email", "_q@r.st")]}
    assert pii.personal_data(docs, pii.Field()).count() == docs.count() and pii.personal_data(none, pii.train(pii.labelled(none))).count() == 0


def test_the_field_learns_labels():
    chance = random.Random(5)
    rows = [([f"{chance.randrange(100, 999)}-{chance.randrange(1000, 9999)}", f"{chance.randrange(9)}"], [4, 0]) for _ in range(200)]
    field = pii.Field().fit(rows[:150])
    tested = [w for words, _ in rows[150:] for w in words]
    labels = field.decode(field.emissions(tested), np.arange(0, 100, 2), np.full(50, 2))
    assert (labels == np.tile([4, 0], 50)).mean() > 0.95


def test_quality_measures(spark, docs, none):
    text = "a b c d a b c x\nsame line\n\n same\nsame line\n#|é"
    row = quality.measured(spark.createDataFrame([(text,)], "text string")).first().measures
    found = text.split()
    runs = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
    covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(found), sum(map(len, found)), 2, 1, len(covered))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.where("text is null or length(text) < 50").count() == 0 and kept.count() >= 4
    assert quality.keep_good(none).count() == 0



def test_rare_languages_have_their_own_bands(spark):
    language = F.expr("case when id < 30 then 'ko' when id = 30 then 'am' else 'en' end")
    share = F.expr("case when id = 0 then 0.9D when id < 30 then 0.21D when id = 30 then 0.81D when id = 31 then 0.5D else 0.0D end")
    measures = F.struct(F.lit(100).alias("n_words"), F.lit(0).alias("n_repeat_words"), F.lit(4.0).alias("chars_per_token"), share.alias("byte_share"), F.lit(0.9).alias("evenness"))
    table = spark.range(40_000).select("id", language.alias("lang"), measures.alias("measures"))
    assert sorted(r.id for r in quality.judged(table).where("not kept").collect()) == [0, 31]


def test_row_numbers_do_not_depend_on_the_cores_at_hand(spark, scratch_dir):
    path, cores = f"{scratch_dir}/numbered", "spark.sql.leafNodeDefaultParallelism"
    spark.range(800).repartition(8).write.parquet(path)
    spark.conf.unset("spark.sql.files.minPartitionNum")
    found = []
    for n in ("1", "16"):
        spark.conf.set(cores, n)
        found.append(sorted(map(tuple, numbered(spark.read.parquet(path), F.col("id")).collect())))
    spark.conf.unset(cores)
    assert found[0] == found[1]
