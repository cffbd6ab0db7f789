"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from monthwise.llm import jaccard_join as module
from monthwise.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.helpers import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def brute_force_jaccard_join(texts, similarity):
    """Return the expected join rows for a mapping of document ID to text."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.ngram + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + similarity.ngram]) for i in starts}
    components, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        intersection_size = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    }


def assert_join_matches_brute_force(spark, texts, similarity, **options):
    ids = random.Random(0).sample(range(-1000, 2**50), len(texts))
    actual = collect_sorted_rows(
        jaccard_join(documents(spark, texts, ids), similarity, **options)
    )
    n_columns = 4 if options.get("count_links", True) else 3
    expected = (
        row[:n_columns]
        for row in brute_force_jaccard_join(dict(zip(ids, texts)), similarity)
    )
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("similarity", "strip_entries"),
    [
        (SimilarityConfig(4, 85), 2**19),
        (SimilarityConfig(5, 80), 4000),
        (SimilarityConfig(1, 45), 20_000),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, similarity, strip_entries):
    texts = (
        corpora.generate_texts_with_duplicates(similarity.ngram)
        + EDGE_CASE_TEXTS
        + [corpora.LONG_TEXT[900:]]
    )
    assert_join_matches_brute_force(
        spark, texts, similarity, strip_entries=strip_entries
    )


def test_handles_skewed_components_without_broadcast(spark, large_data_plans):
    texts = (
        corpora.generate_texts_with_duplicates(9, originals=4)
        + ["the very same five words"] * 50
    )
    assert_join_matches_brute_force(
        spark, texts, SimilarityConfig(), strip_entries=6000
    )


def test_components_match_brute_force_without_link_counts(spark):
    texts = corpora.generate_texts_with_duplicates(4)
    options = {"count_links": False, "strip_entries": 1000}
    assert_join_matches_brute_force(spark, texts, SimilarityConfig(4, 85), **options)


def test_large_component_skips_most_tile_multiplications(spark, monkeypatch):
    original_multiply = module._multiply
    tile_counts = []

    def multiply_spy(df, *args):
        tile_counts.append(df.select("block", "tile").distinct().count())
        return original_multiply(df, *args)

    monkeypatch.setattr(module, "_multiply", multiply_spy)
    base_text = corpora.generate_text(random.Random(0), 90)
    docs = documents(spark, [f"{base_text} copy{i}" for i in range(1000)])
    components_df = jaccard_join(docs, count_links=False, strip_entries=30_000)
    assert set(collect_sorted_rows(components_df, "component_id")) == {(0,)}
    # The component spans 20 strips, giving 400 tiles in total.
    assert tile_counts[0] == 20 and sum(tile_counts) <= 100


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    texts = [
        make_text("a", 0, 20),
        make_text("a", 3, 20),
        make_text("b", 0, 19),
        make_text("b", 3, 19),
    ]
    texts += [make_text("c", 0, 18), make_text("c", 1, 20)]
    components_df = jaccard_join(documents(spark, texts), SimilarityConfig(1, 85))
    assert [row.component_id for row in sorted(components_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_drop_near_duplicates_handles_null_and_duplicate_ids(spark):
    texts = ["same", "Same", "same", "other", "same", "", "", None]
    docs = corpora.with_clashing_columns(
        documents(spark, texts, [None, 1, 1, 2, 2, 3, 4, 5])
    )
    corpora.assert_clashing_columns_unchanged(
        rows := drop_near_duplicates(docs).collect()
    )
    assert sorted((row.doc_id for row in rows), key=str) == [1, 1, 3, 4, 5, None]


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
