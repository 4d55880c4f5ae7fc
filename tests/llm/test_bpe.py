import base64
import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartvec.llm import bpe


@pytest.fixture(scope="module")
def tokens(spark):
    return bpe.read_vocabulary(spark)


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_ids_equal_the_tiktoken_library_and_decode_back(tokens, library):
    codec = bpe.Codec(tokens, memo=50)

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=st.characters(exclude_categories=["Cs", "Cn"]), max_size=60) | st.text("abc'sdt re12\n\t  é漢😀<|endoftext|>", max_size=60))
    def check(text):
        ids = codec.encode(text)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()

    check()


def test_perfect_hash_finds_each_key_and_nothing_else():
    keys = [f"k{i}".encode() for i in range(5000)]
    table = bpe.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(5000))
    assert table.find(b"other") == -1
    assert bpe.PerfectHash([]).find(b"x") == -1


def test_columns_for_null_empty_long_and_repeated_texts(spark, tokens, library):
    long_text = "über die Brücke 123 " * 20_000
    texts = [None, "", "a b", "a b", long_text]
    df = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    enc = df.select("*", bpe.encode(spark, "text", tokens).alias("e")).select("doc_id", "text", bpe.decode(spark, "e.ids", tokens).alias("back"), "e.n_tokens")
    for r in enc.collect():
        assert r.back == (r.text or "") and r.n_tokens == len(library.encode_ordinary(r.text or ""))
    out = {r.doc_id: r.d for r in df.select("doc_id", bpe.round_trip_digests(spark, "text", tokens).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert out[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
        packed = b"".join(x.to_bytes(4, "little") for x in library.encode_ordinary(t or ""))
        assert (out[i].ids_sha256, out[i].n_tokens) == (hashlib.sha256(packed).hexdigest(), len(packed) // 4)
    assert df.limit(0).select(bpe.round_trip_digests(spark, "text", tokens)).count() == 0


def test_vocabulary_with_gaps_is_refused(spark, tmp_path):
    path = tmp_path / "gap.tiktoken"
    path.write_text("\n".join(f"{base64.b64encode(bytes([i])).decode()} {i + (i > 9)}" for i in range(256)))
    with pytest.raises(ValueError):
        bpe.read_vocabulary(spark, os.fspath(path))


def test_merging_looks_up_only_parts_longer_than_two_bytes():
    codec = bpe.Codec([bytes([b]) for b in range(256)] + [b"ab", b"cd", b"abcd"])
    asked, find = [], codec.lookup.find
    codec.lookup.find = lambda key: asked.append(key) or find(key)
    assert codec._merge(b"abcdxab") == [258, ord("x"), 256]
    assert asked and all(len(key) > 2 for key in asked)
