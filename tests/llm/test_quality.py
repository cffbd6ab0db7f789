"""Tests for the co-trained quality model with few labels and edge-case input."""

from __future__ import annotations

import pytest

from monthwise.llm.corpus import in_fold, read, read_documents
from monthwise.llm.quality import CoTrainingConfig, QualityModel
from monthwise.llm.queries import read_training_labels
from tests.helpers import frame
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_co_training_reduces_error_rate_with_few_labels(spark, medium):
    docs = read_documents(spark, medium)
    labels = read_training_labels(spark, medium)
    holdout_df = docs.join(read(spark, medium, "labels").where(in_fold(4, 2)), "doc_id")
    error_rates = {}
    for rounds in (0, 3):
        settings = CoTrainingConfig(max_labelled=100, rounds=rounds)
        model = QualityModel.fit(docs, labels, settings=settings)
        assert all(
            400 * rounds <= count <= 500 * rounds for count in model.pseudo_labels
        )
        scored = model.score(holdout_df).select("score", "quality").toPandas()
        error_rates[rounds] = ((scored.score >= 0.5) != scored.quality).mean()
    assert error_rates[3] < min(error_rates[0], 0.05)


def test_scores_edge_case_rows(spark):
    docs = corpora.with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, 1, 1, *range(2, 9)])
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 0), (None, 1), (2, None), (3, 1), (8, 1), (99, 0)],
    )
    model = QualityModel.fit(docs, labels, settings=CoTrainingConfig(rounds=1))
    corpora.assert_clashing_columns_unchanged(rows := model.score(docs).collect())
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        low, high = sorted((row.content_score, row.metadata_score))
        assert 0 <= low <= row.score <= high <= 1


def test_handles_empty_input(spark):
    model = QualityModel.fit(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, ["text"])).first().score == pytest.approx(0.5)
