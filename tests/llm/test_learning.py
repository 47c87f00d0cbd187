"""Personal data in forms that the patterns miss, shard maps that are edited, and bands of small languages. All texts are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from donorlens.llm import bpe, pii, quality, secrets, sharding

#: Written in ways that the training rows do not have.
PRIVATE = [("phone", "call 416 555 0199, please", "416 555 0199,"), ("phone", "Fax: (905) 555-0142.", "(905) 555-0142."), ("phone", "ring 613.555.0187!", "613.555.0187!"),
           ("phone", "'647-555-0123'", "'647-555-0123'"), ("phone", "or 020 7946 0958;", "020 7946 0958;"), ("phone", "1-800-555-0100", "1-800-555-0100")]
CLEAN = ["a lone @ here", "on 2016-03-05 at 12:30", "version v1.2.3 of 3.14", "in 1999, 2000 and 2001", "$1,250.00 for 12 days", "ISBN 978-3-16-148410-0", "pages 100-120",
         "order #1234567", "ask @someone", "id 123-45-6789", "no. 12/2016", "from 10% to 20%", "a 4x4 at 7am"]


@pytest.fixture(scope="module")
def field(spark):
    texts = ["mail ann@example.org or bob@example.com", "from 192.0.2.7 to 198.51.100.20", "+1 (416) 555-0199 or +44 20 7946 0958", "card 4111 1111 1111 1111", "room 12 on floor 3"]
    return pii.train(pii.labelled(spark.createDataFrame([(t,) for t in texts], "text string")))


def test_the_field_finds_what_patterns_miss(spark, field):
    rows = [(k, text) for k, (_, text, _) in enumerate(PRIVATE)] + [(100 + k, text) for k, text in enumerate(CLEAN)]
    found = {r.doc_id: r.spans for r in pii.personal_data(spark.createDataFrame(rows, "doc_id int, text string"), field).collect()}
    right = sum([(s.kind, text[s.start : s.end]) for s in found[k]] == [(kind, want)] for k, (kind, text, want) in enumerate(PRIVATE))
    assert right >= len(PRIVATE) - 1
    assert {text: found[100 + k] for k, text in enumerate(CLEAN) if found[100 + k]} == {}


def test_training_rows_have_true_labels():
    rows = [*pii.made_up()]
    assert len(rows) == pii.ROWS_OF_FORM * sum(map(len, pii.FORMS.values()))
    for words, labels in rows:
        assert words and len(words) == len(labels) and len(set(labels)) == 1
        if labels[0] == 3:
            assert [kind for _, kind, _ in pii.known_spans(" ".join(words))] == [2]


def test_a_stored_map_is_edited(spark, scratch_dir):
    docs = spark.createDataFrame([(k, "x" * (k % 700)) for k in range(6000)], "doc_id int, text string")
    path = f"{scratch_dir}/map"
    four = sharding.sharded(docs, 4, path).select("key", "slot", "shard", "size").collect()
    version = sharding.latest_version(spark, path)
    again = sharding.sharded(docs, 4, path).select("key", "slot", "shard", "size").collect()
    assert sorted(again) == sorted(four) and sharding.latest_version(spark, path) == version
    five = sharding.sharded(docs, 5, path).select("key", "slot", "shard", "size").collect()
    assert sharding.latest_version(spark, path) == version + 1
    total = [sum(r.size for r in five if r.shard == shard) for shard in range(5)]
    assert max(total) < 1.01 * min(total)
    # One more shard takes about a fifth of the rows; the others keep nearly all of theirs.
    old = {r.key: r.shard for r in four}
    moved = [r for r in five if old[r.key] != r.shard]
    assert 0.15 < len(moved) / len(five) < 0.25
    sharding.sharded(docs, 3, path)
    assert {r.shard for r in sharding.load_map(spark, path, sharding.latest_version(spark, path)).collect()} == {0, 1, 2}


@pytest.mark.parametrize("texts,rejected", [(1, 0), (2, 0), (19, 1), (20, 1), (500, 1)])
def test_bands_do_not_begin_at_a_number_of_texts(spark, texts, rejected):
    def measures(cost, evenness):
        return (100, 500, 0, 0, 0, 200, cost, 0.0, evenness)

    rows = [("ko", measures(4.0 + k % 2 / 10, 0.9)) for k in range(texts - 1)] + [("ko", measures(1.0, 0.1))]
    table = spark.createDataFrame(rows, f"lang string, measures {quality.MEASURES}")
    assert quality.judged(table).where(~F.col("kept")).count() == rejected


def test_few_random_strings_are_told_from_many_doubtful_ones(spark):
    def limits(values):
        span = "struct(0 start, 0 `order`, 1 end, 'random' kind, concat('s', id) value)"
        rows = spark.createDataFrame(list(enumerate(values)), "id int, p double")
        return secrets._thresholds(rows.selectExpr(f"array(named_struct('span', {span}, 'encoding', 64, 'length_class', 5, 'p', p)) candidates"))

    lone = limits([0.3])[64, 5]
    assert 0.05 <= lone <= 0.3
    # Forty strings below one half and none above it are no random strings, but two of them might be.
    doubtful = [0.1 + k / 100 for k in range(40)]
    assert sum(p >= limits(doubtful).get((64, 5), 1) for p in doubtful) <= 3
    even = [(k + 0.5) / 200 for k in range(200)]
    assert sum(p >= limits(even)[64, 5] for p in even) >= 190


def test_ids_decode_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.Vocabulary(path)
    for text in ("It's ONE Ünïcode test, no. 42!", "ΑΣ ΟΔΟΣ", ""):
        ids = library.encode(text, add_special_tokens=False).ids
        assert [i for word in own.encode(text.split()) for i in word.tolist()] == ids
        assert own.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)
