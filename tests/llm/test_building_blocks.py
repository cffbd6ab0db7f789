"""Test tokenization, shared keys, sparse products and components against naive implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthwise.llm import shared_keys
from monthwise.llm.arrays import merge_spans, parent_indices, ranges, decompress_records
from monthwise.llm.components import connected_components, local_components
from monthwise.llm.corpus import sample_labels
from monthwise.llm.sparse_product import overlap_counts
from monthwise.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpora import documents, generate_text

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
byte_texts = st.lists(
    st.text("aB1 \t\n\x00-é中", max_size=50).map(str.encode), max_size=6
)


@fast_settings
@given(byte_texts)
def test_tokenization_matches_regex(texts):
    for tokenized, pattern, reference_texts in (
        (TokenizedTexts(texts), rb"[^\x20\x09-\x0D]+", texts),
        (
            TokenizedTexts(texts, LOWER_ALPHANUMERIC, True),
            rb"[0-9a-z\x80-\xff]+",
            map(bytes.lower, texts),
        ),
    ):
        codes, vocabulary = tokenized.codes()
        actual = [
            vocabulary.take(text_codes).to_pylist()
            for text_codes in tokenized.per_text(codes)
        ]
        assert actual == [re.findall(pattern, text) for text in reference_texts]


def test_word_hashes_are_consistent_and_distinct_across_lengths():
    base_words = [b"a" * size for size in range(1, 50)]
    words = base_words + [
        word + suffix for word in base_words for suffix in (b"b", b"\0")
    ]
    hashes = (
        TokenizedTexts([b" ".join(words), b"\n".join(words)]).hashes().reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(words)


@fast_settings
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_without_overlap(spans):
    doc_ids, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    merged = zip(*merge_spans(doc_ids, starts, starts + sizes))
    covered = [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ]
    assert covered == sorted(
        {(doc_id, pos) for doc_id, start, n in spans for pos in range(start, start + n)}
    )


@pytest.mark.parametrize("rows", [1, 5, 120])
def test_overlap_counts_match_set_intersection_sizes(rows):
    rng = random.Random(rows)
    left, right = (
        [
            {int(5000 ** rng.random()) for _ in range(rng.randrange(80))}
            for _ in range(rows)
        ]
        for _ in range(2)
    )
    sides = ([np.array([*row], np.int64) for row in side] for side in (left, right))
    actual = overlap_counts(*sides)
    assert actual.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_find_shared_keys_returns_count_and_first_occurrence(spark):
    rng = random.Random(1)
    texts = [f"hot {generate_text(rng, rng.randrange(40))} hot" for _ in range(60)] + [
        None,
        "",
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))

    def extract_keys(text_batch):
        tokenized = TokenizedTexts(text_batch)
        return (
            parent_indices(tokenized.counts),
            ranges(0, tokenized.counts),
            tokenized.hashes(),
        )

    occurrences = sorted(
        (doc_id, pos, word)
        for doc_id, text in zip(ids, texts)
        for pos, word in enumerate((text or "").split())
    )
    counts = Counter(word for *_, word in occurrences)
    first_seen = {word: (doc_id, pos) for doc_id, pos, word in reversed(occurrences)}
    rows = shared_keys.find_shared_keys(
        documents(spark, texts, ids), extract_keys, 10**7
    ).collect()
    actual = [
        record
        for row in rows
        for record in decompress_records(row.shared, shared_keys.OCCURRENCE).tolist()
    ]
    assert sorted(actual) == [
        (*location, counts[w], *first_seen[w])
        for *location, w in occurrences
        if counts[w] > 1
    ]


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(7, 50)),
        (3, 3),
        (1, 2),
        (2, 1),
    ]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys(range(7, 51), 7),
        1: 1,
        2: 1,
    }
    assert (
        dict(connected_components(frame(spark, "a bigint, b bigint", edges)).collect())
        == expected
    )
    roots = local_components(160, *np.array(edges).T)
    assert roots.tolist() == [expected.get(node, node) for node in range(160)]


@pytest.mark.parametrize("size", [1, 300, 9000])
def test_sample_labels_selects_smallest_hashes(spark, size):
    labels_df = spark.range(6000).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    docs_df = labels_df.filter("doc_id < 5000")
    expected_df = docs_df.orderBy(F.xxhash64("doc_id")).limit(size)
    assert collect_sorted_rows(
        sample_labels(docs_df, labels_df, "toxic", size)
    ) == collect_sorted_rows(expected_df)
