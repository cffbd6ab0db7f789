"""Tests for I-Match fingerprint stability and sensitivity to text changes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from monthwise.llm.fingerprints import IMatch, estimate_jaccard
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    frame,
    collect_sorted_rows,
    session_settings,
)
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TERMS = [f"t{i}" for i in range(3000)]
CORPUS = [
    f"the of {' '.join(random.Random(i).sample(TERMS, 120))} rare{i}"
    for i in range(400)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return IMatch.fit(documents(spark, CORPUS))


def compute_fingerprints(spark, lexicon, texts):
    rows = lexicon.fingerprint(documents(spark, texts)).collect()
    return [row.fingerprint for row in sorted(rows)]


def test_fingerprint_depends_only_on_set_of_mid_frequency_terms(spark, lexicon):
    assert lexicon.terms.rows == len(TERMS)
    shuffled = ", ".join(
        ["THE", "rare3", "unseen", *map(str.upper, TERMS[49::-1]), "t1"]
    )
    texts = [" ".join(TERMS[:50]), shuffled, " ".join(TERMS[:51])]
    original, equivalent, extended = compute_fingerprints(spark, lexicon, texts)
    assert original == equivalent and original.split()[0] != extended.split()[0]
    assert len(set(original.split()) & set(extended.split())) > 30


def test_estimate_jaccard_approximates_term_overlap(spark, lexicon):
    starts = range(0, 2400, 200)
    shifts = [0, 10, 100, 200]
    texts = [
        " ".join(TERMS[i + shift : i + shift + 200]) for i in starts for shift in shifts
    ]
    fingerprints = np.reshape(
        compute_fingerprints(spark, lexicon, texts), (-1, len(shifts))
    ).tolist()
    pairs = [
        (shift, row[0], other)
        for row in fingerprints
        for shift, other in zip(shifts, row)
    ]
    similarity_df = frame(spark, "shift int, a string, b string", pairs).withColumn(
        "j", estimate_jaccard("a", "b")
    )
    means = dict(similarity_df.groupBy("shift").avg("j").collect())
    assert means == pytest.approx({0: 1, 10: 190 / 210, 100: 1 / 3, 200: 0}, abs=0.08)


def test_fingerprints_edge_cases_with_and_without_broadcast(spark, lexicon):
    texts = EDGE_CASE_TEXTS + CORPUS[:1] * 30
    docs = corpora.with_clashing_columns(documents(spark, texts, [None, 1] * 20))
    corpora.assert_clashing_columns_unchanged(
        rows := lexicon.fingerprint(docs).collect()
    )
    by_text = {row.text: row.fingerprint for row in rows}
    assert by_text[None] == by_text[""] and by_text["one"] == by_text["One"]
    assert len(set(by_text.values())) == 8
    with session_settings(spark, LARGE_DATA_SETTINGS):
        non_broadcast_lexicon = IMatch.fit(documents(spark, CORPUS))
        assert non_broadcast_lexicon.shared is None
        assert collect_sorted_rows(
            non_broadcast_lexicon.fingerprint(docs)
        ) == collect_sorted_rows(lexicon.fingerprint(docs))


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert IMatch.fit(docs).fingerprint(docs).collect() == []
