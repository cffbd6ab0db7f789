"""Document quality classification using co-training (Blum and Mitchell, 1998).

One logistic classifier uses content features and another uses metadata features (`quality_views`).
In each round, Spark scores all unlabelled documents with both, and each classifier's most confident
predictions become training examples for the other. Both are then calibrated on held-out labelled
examples, and their log-odds are averaged.

Fitting collects at most `max_labelled` labelled and `2 * rounds * per_round` pseudo-labelled rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.frames import top_n_per_large_group
from monthwise.llm.corpus import sample_labels, utf8_bytes, with_struct_fields
from monthwise.llm.quality_views import (
    VIEWS,
    to_feature_matrix,
    features,
    label_buckets,
)
from monthwise.llm.tasks import make_text_udf

METADATA_COLUMNS = ("source", "lang")

_CALIBRATION_STRIDE = 5
_PENALTY, _CALIBRATION_PENALTY = 0.1, 5.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Each view adds up to `per_round` pseudo-labels a round, with probability >= `confidence`."""

    max_labelled: int = 10_000
    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.9


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float = _PENALTY
) -> np.ndarray:
    """Fit logistic regression weights (intercept last), L2-regularized towards `prior`."""
    design = np.column_stack((inputs, np.ones(len(inputs), np.float32)))
    weights = prior.astype(np.float64)

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = (design @ candidate.astype(design.dtype)).astype(np.float64)
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + penalty / 2 * np.square(candidate - prior).sum()

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights.astype(design.dtype))
        gradient = design.T @ (probs - labels).astype(design.dtype) + penalty * (
            weights - prior
        )
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-2:
            break
        weights = min(
            (weights - step_size * step for step_size in (1, 0.5, 0.1, 0.01)),
            key=compute_loss,
        )
    return weights


def _log_odds(matrix: np.ndarray, classifiers: Sequence[np.ndarray]) -> np.ndarray:
    """Return log-odds with one column per view."""
    return np.column_stack(
        [
            matrix[:, view] @ weights[:-1] + weights[-1]
            for view, weights in zip(VIEWS, classifiers)
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for both views and the number of pseudo-labels each received."""

    classifiers: tuple[np.ndarray, ...]
    metadata_columns: Sequence[str]
    pseudo_labels: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata_columns: Sequence[str] = METADATA_COLUMNS,
        settings: CoTrainingConfig = CoTrainingConfig(),
    ) -> QualityModel:
        """Fit on a sample of labels (`doc_id`, `quality`), treating other documents as unlabelled.

        Null labels are ignored. If there are no labels, every document scores 0.5.
        """
        features_udf = make_text_udf(lambda: features, "binary")
        features_col = features_udf(utf8_bytes(), label_buckets(metadata_columns))
        label_sample = sample_labels(docs, labels, "quality", settings.max_labelled)
        features_df = docs.select("doc_id", features_col.alias("features")).join(
            label_sample, "doc_id", "left"
        )
        features_df = settle(features_df.withColumn("key", F.xxhash64("features")))

        by_doc_id = features_df.filter(F.col("label").isNotNull()).groupBy(
            "doc_id", "label"
        )
        labelled = (
            by_doc_id.agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        matrix = to_feature_matrix(labelled["features"].to_pylist())
        y_true = labelled["label"].to_numpy()
        is_holdout = (
            np.arange(len(y_true)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        )
        train_sets = [
            (matrix[~is_holdout][:, view], y_true[~is_holdout]) for view in VIEWS
        ]

        def fit_classifiers() -> list[np.ndarray]:
            return [
                _fit_logistic(x, y, np.zeros(x.shape[1] + 1)) for x, y in train_sets
            ]

        classifiers = fit_classifiers()
        unlabelled = features_df.filter(F.col("label").isNull()).select(
            "key", "features"
        )
        positive_rate = (y_true.sum() + 1) / (len(y_true) + 2)
        for _ in range(settings.rounds):
            selected = F.broadcast(
                _select_pseudo_labels(unlabelled, classifiers, positive_rate, settings)
            )
            pseudo_labelled = (
                unlabelled.join(selected, "key").distinct().toArrow().sort_by("key")
            )
            if not len(pseudo_labelled):
                break
            x_pseudo = to_feature_matrix(pseudo_labelled["features"].to_pylist())
            source_view = pseudo_labelled["view"].to_numpy()
            for view_idx, (view, (x, y)) in enumerate(zip(VIEWS, train_sets)):
                from_other_view = source_view != view_idx
                y_augmented = np.append(
                    y, pseudo_labelled["label"].to_numpy()[from_other_view]
                )
                train_sets[view_idx] = (
                    np.vstack((x, x_pseudo[from_other_view][:, view])),
                    y_augmented,
                )
            classifiers = fit_classifiers()
            unlabelled = unlabelled.join(selected, "key", "left_anti")

        holdout_log_odds = _log_odds(matrix[is_holdout], classifiers)
        calibrated = map(
            _calibrate_weights,
            classifiers,
            holdout_log_odds.T,
            [y_true[is_holdout]] * len(VIEWS),
        )
        pseudo_label_counts = tuple(
            len(y) - int(np.sum(~is_holdout)) for _, y in train_sets
        )
        return cls(tuple(calibrated), tuple(metadata_columns), pseudo_label_counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add per-view and combined probabilities of good quality, without a shuffle.

        The columns are `content_score`, `metadata_score` and `score`. Null text is scored as an
        empty string, and null metadata is treated as a separate category.
        """
        classifiers = self.classifiers

        def score_batch(
            texts: list[bytes], metadata_buckets: list[list[int]]
        ) -> list[np.ndarray]:
            log_odds = _log_odds(
                to_feature_matrix(features(texts, metadata_buckets)), classifiers
            )
            return [_sigmoid(values) for values in (*log_odds.T, log_odds.mean(axis=1))]

        schema = "content_score double, metadata_score double, score double"
        score_udf = make_text_udf(lambda: score_batch, schema)
        return with_struct_fields(
            docs, score_udf(utf8_bytes(), label_buckets(self.metadata_columns))
        )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Sequence[np.ndarray],
    positive_rate: float,
    settings: CoTrainingConfig,
) -> DataFrame:
    """Return `key`, `view` and `label` for each view's most confident predictions.

    Per-class quotas follow `positive_rate`. Duplicates share a key, so they count only once.
    """

    def predict_log_odds(packed: list[bytes]) -> list[np.ndarray]:
        return list(_log_odds(to_feature_matrix(packed), classifiers).round(6))

    scored = unlabelled.withColumn(
        "views", make_text_udf(lambda: predict_log_odds, "array<double>")("features")
    )
    predictions = scored.select("key", F.posexplode("views").alias("view", "log_odds"))
    is_confident = F.abs("log_odds") >= float(
        np.log(settings.confidence / (1 - settings.confidence))
    )
    deduplicated = (
        predictions.filter(is_confident)
        .groupBy("key", "view")
        .agg(F.max("log_odds").alias("log_odds"))
    )
    labelled = deduplicated.withColumn("label", (F.col("log_odds") > 0).cast("int"))
    order_by = [F.abs("log_odds").desc(), "key"]
    ranked = top_n_per_large_group(
        labelled, ["view", "label"], order_by, settings.per_round
    )
    positive_quota = round(settings.per_round * positive_rate)
    class_quota = F.when(F.col("label") == 1, positive_quota).otherwise(
        settings.per_round - positive_quota
    )
    return settle(
        ranked.filter(F.col("place") <= class_quota).select("key", "view", "label")
    )


def _calibrate_weights(
    weights: np.ndarray, log_odds: np.ndarray, truth: np.ndarray
) -> np.ndarray:
    """Apply Platt scaling to the weights. With few examples, it stays close to the identity."""
    identity_prior = np.array([1.0, 0.0])
    scale, shift = _fit_logistic(
        log_odds[:, None], truth, identity_prior, _CALIBRATION_PENALTY
    )
    return np.append(weights[:-1] * scale, weights[-1] * scale + shift)
