"""Byte-level BPE against the library that reads the same rank file."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from donorlens.llm import byte_bpe

TEXTS = ["", None, "It's  odd\n\n\n text.\t\n", "a\n\nb\n\n", " lead", "tail ", "x   y　", "a\0b \0", "naïve café 日本語 42!!", "word " * 5000 + "end",
         "😀😀 \r\n", "It's  odd\n\n\n text.\t\n", "\n", "  "]


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(" \n\t\r \u0085 ab'sé1.!日\0\x1c"), max_size=12))
def test_words_encode_alike_wherever_they_stand(library, text):
    words = byte_bpe.words_of(text)
    assert "".join(words) == text
    assert [i for word in words for i in library.encode_ordinary(word)] == library.encode_ordinary(text)


def test_tables_are_encoded_and_decoded(spark, library, scratch_dir):
    # The columns have names that the operator uses itself.
    rows = [(k, t, "b", k * 2, [k]) for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id int, text string, block string, places int, document array<int>").repartition(3).write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    coded = byte_bpe.encoded(docs)
    assert coded.columns == ["doc_id", "block", "places", "document", "token_ids"]
    got = {r.doc_id: r for r in byte_bpe.decoded(coded).collect()}
    for k, text, *others in rows:
        assert list(got[k].token_ids) == library.encode_ordinary(text or "")
        assert bytes(got[k].text).decode() == (text or "") and [got[k].block, got[k].places, list(got[k].document)] == others


def test_an_empty_table_and_missing_ids(spark, scratch_dir):
    spark.createDataFrame([], "doc_id int, text string").write.parquet(f"{scratch_dir}/none")
    assert byte_bpe.decoded(byte_bpe.encoded(spark.read.parquet(f"{scratch_dir}/none"))).collect() == []
    ids = spark.createDataFrame([(1, None), (2, []), (3, [64])], "k int, token_ids array<int>")
    assert [bytes(r.text) for r in byte_bpe.decoded(ids).orderBy("k").collect()] == [b"", b"", b"a"]
