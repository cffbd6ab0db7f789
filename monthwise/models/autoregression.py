"""Linear autoregression of monthly growth, pooled over all series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once, create_literal_df, explode_positions
from monthwise.functions.numbers import null_if_out_of_range
from monthwise.operators.series import values_at_offsets, build_series_with_features
from monthwise.settings import TIMELINE, Timeline

# Features are collinear if the smallest eigenvalue of their normalised Gram matrix is at most this.
_COLLINEARITY_TOLERANCE = 1e-11


def _build_growth_samples(
    panel: DataFrame, lags: Sequence[int], max_growth: float, timeline: Timeline
) -> DataFrame:
    """Return one column per regression term followed by `growth`, dropping incomplete months."""

    def log_growth(value: Column, index: Column) -> Column:
        return null_if_out_of_range(
            F.ln(value / F.get("target", index - 1)), max_growth
        )

    series = build_series_with_features(
        panel, ["cnt_holidays"], timeline.last_train, positive=True
    )
    lag_columns = values_at_offsets((-lag for lag in lags), "growths")
    return (
        explode_positions(
            add_once(series, growths=F.transform("target", log_growth)), "growths"
        )
        .select(
            F.lit(1.0).alias("intercept"),
            *(column.alias(f"lag_{lag}") for lag, column in zip(lags, lag_columns)),
            F.get("cnt_holidays", "position").alias("cnt_holidays"),
            F.col("value").alias("growth"),
        )
        .dropna()
    )


def _gram_matrix(samples: DataFrame) -> np.ndarray:
    """Compute the Gram matrix: the sum of products over all samples for each pair of columns."""
    columns = [F.col(name) for name in samples.columns]
    upper = np.triu_indices(len(columns))
    sums = (F.zeroifnull(F.sum(columns[i] * columns[j])) for i, j in zip(*upper))
    gram = np.zeros((len(columns), len(columns)))
    gram[upper] = gram.T[upper] = samples.select(F.array(*sums)).first()[0]
    return gram


def _solve_least_squares(gram: np.ndarray) -> list[float | None]:
    """Regress the last column on the others. All coefficients are None if there is no unique fit."""
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    scale = np.sqrt(np.diag(xtx))
    if scale.all():
        scaled = xtx / np.outer(scale, scale)
        if np.linalg.eigvalsh(scaled)[0] > _COLLINEARITY_TOLERANCE:
            return (np.linalg.solve(scaled, xty / scale) / scale).tolist()
    return [None] * len(scale)


def fit_pooled_growth(
    panel: DataFrame,
    lags: Sequence[int] = (1, 2, 3, 12),
    max_growth: float = 0.2,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Regress log growth on its own lags and the holiday count by exact least squares.

    Growth exceeding `max_growth` in magnitude is treated as a data error. A single aggregation
    reduces all samples to the normal equations, which are small enough to solve on the driver.
    """
    samples = _build_growth_samples(panel, lags, max_growth, timeline)
    gram = _gram_matrix(samples)
    terms = [
        {"term": term, "coefficient": coefficient, "cases": int(gram[0, 0])}
        for term, coefficient in zip(samples.columns, _solve_least_squares(gram))
    ]
    return create_literal_df(
        panel.sparkSession, terms, "term string, coefficient double, cases bigint"
    )
