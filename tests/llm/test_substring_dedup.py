"""Tests for the FM-index and substring deduplication against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from monthwise.llm.fm_index import FMIndex
from monthwise.llm.substring_dedup import ShardingConfig, drop_repeats, remove_repeats
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(texts, window):
    """Return the words remaining in each text after deduplication, keyed by document ID."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


def flatten_sequences(sequences):
    return np.array(sum(sequences, []), np.int32), np.array(
        list(map(len, sequences)), np.int64
    )


@pytest.mark.parametrize(
    ("alphabet", "depth"), [(1, 4), (2, 7), (3, 20), (40, 1), (70_000, 20)]
)
def test_matching_statistics_returns_longest_matches(alphabet, depth):
    rng = random.Random(alphabet)
    sequences = [
        [rng.randrange(alphabet) for _ in range(size)] for size in (0, 3, 150, 40, 150)
    ]
    mutated = [
        symbol if rng.random() > 0.04 else rng.randrange(alphabet)
        for symbol in sequences[4]
    ]
    queries = [
        [],
        sequences[1] + sequences[2],
        mutated + sequences[3][5:],
        [alphabet - 1] * 30,
    ]
    first_source = {}
    for sequence_id, sequence in enumerate(sequences):
        for start in range(len(sequence)):
            for size in range(depth + 1):
                first_source.setdefault(
                    tuple(sequence[start : start + size]), sequence_id
                )

    index = FMIndex(*flatten_sequences(sequences), alphabet, depth)
    suffixes = [query[i : i + depth] for query in queries for i in range(len(query))]
    for suffix, length, source in zip(
        suffixes, *index.matching_statistics(*flatten_sequences(queries))
    ):
        assert length == max(
            n for n in range(len(suffix) + 1) if tuple(suffix[:n]) in first_source
        )
        assert length < depth or source == first_source[tuple(suffix)]


def test_index_is_smaller_than_text_plus_suffix_array():
    symbols = np.random.default_rng(0).integers(0, 4000, 50_000, dtype=np.int32)
    index = FMIndex(symbols, np.full(100, 500), 4000, 20)
    assert index.nbytes < 0.6 * 2 * symbols.nbytes


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (20, ShardingConfig()),
        (20, ShardingConfig(shard_words=3000, frequent=3, crowded=20)),
        (3, ShardingConfig(shard_words=3000, frequent=2, crowded=5)),
        (1, ShardingConfig(crowded=50)),
    ],
)
def test_remove_repeats_matches_brute_force(spark, window, sharding):
    rng = random.Random(window)
    repetitive_texts = [
        "a b c " * 40,
        corpora.generate_text(rng, 25) * 3,
        corpora.generate_text(rng, 400, 3),
    ]
    texts = (
        corpora.generate_texts_with_duplicates(window)
        + EDGE_CASE_TEXTS
        + repetitive_texts
        + [corpora.LONG_TEXT[-9000:]]
    )
    ids = rng.sample(range(-1000, 2**50), len(texts))
    rows = remove_repeats(documents(spark, texts, ids), window, sharding).collect()
    assert {
        row.doc_id: split_words(row.kept_text) for row in rows
    } == reference_substring_dedup(dict(zip(ids, texts)), window)
    for row in rows:
        assert row.n_words == len(split_words(row.text))
        assert row.n_words == row.n_removed + len(split_words(row.kept_text))
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or row.kept_text == row.text


def test_drop_repeats_preserves_whitespace_and_columns(spark):
    texts = ["a b c", " x\ty\na b  c\nz ", "q\n\na b c\n", "a b c", None]
    docs = corpora.with_clashing_columns(documents(spark, texts))
    deduplicated_df = drop_repeats(docs, window=3)
    assert deduplicated_df.dtypes == docs.dtypes
    corpora.assert_clashing_columns_unchanged(rows := sorted(deduplicated_df.collect()))
    actual = [(row.doc_id, row.text, row.n_chars) for row in rows]
    assert actual == [
        (0, "a b c", 5),
        (1, " x\ty\nz ", 7),
        (2, "q", 1),
        (4, None, None),
    ]


def test_handles_null_and_duplicate_ids(spark):
    texts = ["a b", "a b", "a b", "a a", "a b c"]
    ids = [None, 1, 1, 2, 2]
    result_df = remove_repeats(documents(spark, texts, ids), window=2).select(
        "doc_id", "kept_text"
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (1, "a b"),
        (2, "c"),
        (None, "a b"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
