"""Tests for rank-order language identification against a naive n-gram counting reference."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from monthwise.llm.language_id import LanguageProfiles
from tests.helpers import frame, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents

# Synthetic training sentences.
SAMPLES = [
    (
        "en",
        "The weather was fine, and they thought that the harvest would be there in time.",
    ),
    ("en", "Nothing is worth more than this day with the other three."),
    (
        "de",
        "Das Wetter war schön, und sie dachten, dass die Ernte rechtzeitig eingebracht würde.",
    ),
    ("ru", "Погода была хорошая, и они думали, что урожай соберут вовремя."),
    ("de", None),
    (None, "ignored"),
]


def build_ngram_profile(text, size):
    counts = Counter()
    for word, frequency in Counter(re.findall(r"[^\W\d_]+", text.lower())).items():
        padded = f" {word} "
        for n in range(1, 5):
            for i in range(len(padded) - n + 1):
                counts[padded[i : i + n]] += frequency
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_language(text, size):
    doc_profile = build_ngram_profile(text or "", 40)
    scores = {}
    for language in ("de", "en", "ru") if doc_profile else ():
        language_profile = build_ngram_profile(
            " ".join(sample or "" for lang, sample in SAMPLES if lang == language), size
        )
        ranks = {ngram: rank for rank, ngram in enumerate(language_profile)}
        distances = [
            abs(ranks.get(ngram, rank + size) - rank)
            for rank, ngram in enumerate(doc_profile)
        ]
        scores[language] = 1 - sum(distances) / len(doc_profile) / size
    return max(scores.items(), key=lambda pair: pair[1], default=("und", 0))


def test_predictions_minimise_out_of_place_distance(spark):
    model = LanguageProfiles.fit(
        frame(spark, "lang string, text string", SAMPLES), size=120
    )
    mixed_language_text = (
        "the other weather " * 8000 + "die Ernte würde schön " * 30_000
    )
    texts = [
        None,
        "",
        "12 + 3 🙂",
        "中文",
        "They think",
        "урожай",
        "ERNTE",
        "ERNTE",
        mixed_language_text,
    ]
    docs = corpora.with_clashing_columns(documents(spark, texts, [None, 1, 1] * 3))
    corpora.assert_clashing_columns_unchanged(
        rows := model.identify(docs, profile_size=40).collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.lang_pred, pytest.approx(row.score)) == predict_language(
            row.text, 120
        )
    assert Counter(row.lang_pred for row in rows) == {
        "und": 3,
        "de": 4,
        "en": 1,
        "ru": 1,
    }


def test_handles_empty_input(spark):
    model = LanguageProfiles.fit(documents(spark, []))
    assert model.identify(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.identify(documents(spark, ["word"])), "lang_pred", "score"
    ) == [("und", 0)]
