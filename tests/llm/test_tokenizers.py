"""Tests for encoding, decoding and cached token counts against unchunked reference tokenizers."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthwise.llm import byte_bpe
from monthwise.llm.queries import RANK_FILE, TOKENIZER_FILE
from monthwise.llm.token_counts import TokenCountCache
from monthwise.llm.vocabulary import vocabulary_path
from tests.helpers import frame
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TEXTS = [
    *EDGE_CASE_TEXTS,
    "one",
    "a  b \n c\xa0 d　 e 's x<|endoftext|> <|endoftext|>  y é .",
]


@pytest.fixture(scope="module")
def rank_file():
    return Path(vocabulary_path(RANK_FILE)).read_bytes()


@pytest.fixture(scope="module")
def whole(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def chopping(rank_file):
    return byte_bpe.ByteBpe(rank_file, chunk_chars=3)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=st.text("astl1 \t\n\r\x1c\x85\xa0　'.,-_é中。🙂", max_size=40))
def test_chunking_at_safe_boundaries_preserves_token_ids(whole, chopping, text):
    packed = chopping.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == whole.encode_ordinary(text)
    assert chopping.decode(packed) == text.encode()


def test_long_whitespace_run_round_trips(rank_file):
    codec = byte_bpe.ByteBpe(rank_file)
    text = "a" + " " * 1_200_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_document_encoding_matches_tiktoken_and_round_trips(spark, whole):
    rank_path = vocabulary_path(RANK_FILE)
    docs = corpora.with_clashing_columns(documents(spark, TEXTS, [None, 1] * 6))
    encoded_df = byte_bpe.encode(docs.withColumn("n_tokens", F.lit("old")), rank_path)
    rows = (
        byte_bpe.decode(encoded_df, rank_path)
        .withColumn("ids", byte_bpe.unpack_token_ids())
        .collect()
    )
    corpora.assert_clashing_columns_unchanged(rows)
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == whole.encode_ordinary(row.text or "") and row.n_tokens == len(
            row.ids
        )
        assert row.decoded == (row.text or "").encode()
    assert byte_bpe.encode(documents(spark, []), rank_path).collect() == []


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, whole):
    partial_char_ids = whole.encode_ordinary("🙂")[:1]
    packed = [
        np.array(partial_char_ids, "<u4").tobytes(),
        np.array([2**31], "<u4").tobytes(),
        b"abc",
        None,
    ]
    encoded_df = frame(spark, "at int, token_ids binary", list(enumerate(packed)))
    decoded = (
        byte_bpe.decode(encoded_df, vocabulary_path(RANK_FILE)).orderBy("at").collect()
    )
    assert [row.decoded for row in decoded] == [
        whole.decode_bytes(partial_char_ids),
        None,
        None,
        None,
    ]


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, output, name):
    path = vocabulary_path(name)
    docs = corpora.with_clashing_columns(documents(spark, TEXTS, [None, 1] * 6))
    result = TokenCountCache(spark, output, path).count(docs)
    encode = load_reference_encoder(path)
    corpora.assert_clashing_columns_unchanged(rows := result.docs.collect())
    assert len(rows) == len(TEXTS) and result.encoded == len(
        {text or "" for text in TEXTS}
    )
    assert [row.n_tokens for row in rows] == [
        len(encode(row.text or "")) for row in rows
    ]


def test_chunking_preserves_token_counts(spark, output):
    rng = random.Random(0)
    path = vocabulary_path(TOKENIZER_FILE)
    parts = [*"asZ1  \n\n\t\r.,'!é\x85\xa0\u2003中", "<|endoftext|>", "the"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(5000)]
    rows = (
        TokenCountCache(spark, output, path)
        .count(documents(spark, texts))
        .docs.collect()
    )
    encode = load_reference_encoder(path)
    assert [row.text for row in rows if row.n_tokens != len(encode(row.text))] == []


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, output, large_data_plans
):
    cache = TokenCountCache(spark, output, vocabulary_path(TOKENIZER_FILE))
    assert cache.count(documents(spark, [])).docs.collect() == []
    assert cache.count(documents(spark, ["a b"] * 40 + ["c"])).encoded == 2
    result = cache.count(documents(spark, ["A B", "c", "d e f"]), normalise=F.lower)
    assert (result.encoded, cache.entries().count()) == (1, 3)
    assert [row.n_tokens for row in sorted(result.docs.collect())] == [2, 1, 3]
    other_cache = TokenCountCache(spark, output, vocabulary_path("piece_bpe_32k.model"))
    assert other_cache.entries().count() == 0
