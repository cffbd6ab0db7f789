"""Queries that evaluate, ensemble and publish the forecasts of a hyperparameter search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.core.execution import new_work_dir
from monthwise.models.head_to_head import compare_trials
from monthwise.operators import accuracy, intervals
from monthwise.operators.trials import build_ensemble, find_top_growth
from monthwise.plans.maintenance import publish_forecasts
from monthwise.queries.common_sql import (
    CUTOFF,
    FORECAST_MONTHS_CTE,
    OBSERVED_CTE,
    PAIRS_CTE,
    PLACES_CTE,
    POSITIVE_CTE,
    baseline_cte,
    first_day,
)
from monthwise.sources.tables import read_table, read_tables


def _read_forecasts_and_panel(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "trial_forecasts", "zip_months")


def rank_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's test RMSE, rank the completed trials and flag the best."""
    trials = read_table(spark, data_dir, "tuning_trials")
    return accuracy.rank_trials(trials, *_read_forecasts_and_panel(spark, data_dir))


RANK_TUNING_TRIALS_SQL = f"""
WITH {PAIRS_CTE},
scored AS (
    SELECT trial_id, status, learning_rate, mini_batch_size, num_cells, epochs, count(e) AS pairs,
        sqrt(favg(e * e)) AS rmse
    FROM tuning_trials LEFT JOIN paired USING (trial_id) GROUP BY ALL),
ranked AS (
    SELECT trial_id, row_number() OVER (ORDER BY rmse, trial_id)::int AS trial_rank
    FROM scored WHERE status = 'Completed' AND rmse IS NOT NULL)
SELECT *, coalesce(trial_rank = 1, false) AS is_best FROM scored LEFT JOIN ranked USING (trial_id)
"""


def trial_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trials pairwise on the months both forecast, counting the series each wins."""
    return compare_trials(*_read_forecasts_and_panel(spark, data_dir))


TRIAL_HEAD_TO_HEAD_SQL = f"""
WITH {PAIRS_CTE},
zips AS (
    SELECT a.trial_id AS trial_a, b.trial_id AS trial_b, count(*) AS n, sum(a.e * a.e) AS squared_a,
        sum(b.e * b.e) AS squared_b, sum(abs(b.e)) - sum(abs(a.e)) AS advantage
    FROM paired a JOIN paired b ON a.zip = b.zip AND a.k = b.k AND a.trial_id < b.trial_id
    GROUP BY a.trial_id, b.trial_id, a.zip)
SELECT trial_a, trial_b, sum(n)::bigint AS pairs, sqrt(sum(squared_a) / sum(n)) AS rmse_a,
    sqrt(sum(squared_b) / sum(n)) AS rmse_b, count(*) FILTER (advantage > 0.001) AS wins_a,
    count(*) FILTER (advantage < -0.001) AS wins_b,
    count(*) FILTER (abs(advantage) <= 0.001) AS draws
FROM zips GROUP BY ALL
"""


def trial_skill_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's error metrics and skill score against the seasonal baseline."""
    return accuracy.compute_skill_scores(*_read_forecasts_and_panel(spark, data_dir))


_YEARLY = f"SELECT DISTINCT zip, {CUTOFF} AS cut, 12 AS season, 145 AS context_length FROM paired"
TRIAL_SKILL_OVER_BASELINE_SQL = f"""
WITH {PAIRS_CTE}, {baseline_cte(_YEARLY)}
SELECT trial_id, count(*) AS pairs, sqrt(avg(t.e * t.e)) AS rmse,
    sqrt(avg(b.e * b.e)) AS baseline_rmse, avg(abs(t.e)) AS mae, avg(abs(b.e)) AS baseline_mae,
    1 - mae / nullif(baseline_mae, 0) AS skill
FROM paired t JOIN predicted b USING (zip, k) WHERE b.e IS NOT NULL GROUP BY trial_id
"""


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error and bias at each step of the forecast horizon."""
    return accuracy.compute_errors_by_step(*_read_forecasts_and_panel(spark, data_dir))


ERROR_BY_HORIZON_SQL = f"""
WITH {PAIRS_CTE}
SELECT trial_id, step, count(*) AS pairs, avg(e) AS bias, avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse, avg(abs(e) / v) FILTER (v > 0) AS mape
FROM paired GROUP BY ALL
"""


def error_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each model's error by city, state and country."""
    return accuracy.compute_errors_by_geography(
        *_read_forecasts_and_panel(spark, data_dir)
    )


ERROR_BY_GEOGRAPHY_SQL = f"""
WITH {PAIRS_CTE}, {PLACES_CTE}
SELECT trial_id,
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'country' END
        AS geo_level,
    state, city, count(DISTINCT zip) AS zips, count(*) AS pairs, sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae
FROM paired JOIN places USING (zip) GROUP BY trial_id, ROLLUP (state, city)
"""


def quantile_loss_and_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted quantile loss and empirical coverage per model and quantile."""
    return intervals.compute_quantile_scores(
        *_read_forecasts_and_panel(spark, data_dir)
    )


QUANTILE_LOSS_AND_COVERAGE_SQL = f"""
WITH {OBSERVED_CTE}, {FORECAST_MONTHS_CTE},
levels AS (
    SELECT *, quantile_name[2:]::double / 100 AS q
    FROM forecast_months UNPIVOT (f FOR quantile_name IN (p10, p50, p90)))
SELECT trial_id, quantile_name, count(*) AS pairs,
    2 * sum(if(v >= f, q * (v - f), (1 - q) * (f - v))) / nullif(sum(abs(v)), 0) AS weighted_loss,
    avg((v <= f)::int) AS coverage
FROM levels JOIN observed USING (zip, k) WHERE isfinite(f) GROUP BY ALL
"""


def scaled_error_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MASE per model and series, along with the MAE of a naive last-value forecast."""
    return accuracy.compute_scaled_errors(*_read_forecasts_and_panel(spark, data_dir))


SCALED_ERROR_BY_SERIES_SQL = f"""
WITH {PAIRS_CTE},
history AS (
    SELECT a.zip, avg(abs(a.v - b.v)) AS scale, arg_max(a.v, a.k) AS last_v
    FROM observed a LEFT JOIN observed b ON b.zip = a.zip AND b.k = a.k - 12
    WHERE a.k <= {CUTOFF} GROUP BY a.zip)
SELECT trial_id, zip, count(*)::int AS pairs, avg(abs(e)) AS mae, mae / nullif(scale, 0) AS mase,
    avg(abs(v - last_v)) AS naive_mae
FROM paired LEFT JOIN history USING (zip) GROUP BY trial_id, zip, scale
"""


def worst_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 20 series by squared error, with their worst months."""
    return accuracy.find_worst_series(*_read_forecasts_and_panel(spark, data_dir))


WORST_FORECAST_SERIES_SQL = f"""
WITH {PAIRS_CTE},
zips AS (
    SELECT trial_id, zip, fsum(e * e) AS squared_error,
        first({{'k': k, 'v': v, 'p50': p50}} ORDER BY abs(e) DESC, k) AS worst
    FROM paired GROUP BY ALL)
SELECT trial_id,
    row_number() OVER (PARTITION BY trial_id ORDER BY squared_error DESC, zip)::int AS place,
    zip, squared_error,
    squared_error / nullif(sum(squared_error) OVER (PARTITION BY trial_id), 0) AS error_share,
    {first_day("worst.k")} AS worst_month, worst.v AS actual, worst.p50 AS predicted
FROM zips QUALIFY place <= 20
"""


def city_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean forecasts and actuals over the same zips, per model, city and month."""
    return accuracy.compute_city_means(*_read_forecasts_and_panel(spark, data_dir))


CITY_FORECAST_VS_ACTUAL_SQL = f"""
WITH {PAIRS_CTE}, {PLACES_CTE}
SELECT trial_id, state, city, {first_day("k")} AS month_of, count(*) AS zips, avg(v) AS mean_actual,
    avg(p50) AS mean_predicted
FROM paired JOIN places USING (zip) WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL
"""


def calibrate_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's interval scale factor for 80% coverage and test it on later years."""
    return intervals.calibrate_intervals(*_read_forecasts_and_panel(spark, data_dir))


CALIBRATE_FORECAST_INTERVALS_SQL = f"""
WITH {OBSERVED_CTE}, {FORECAST_MONTHS_CTE},
cases AS (
    SELECT *, abs(2 * v - (p10 + p90)) / (p90 - p10) AS score
    FROM forecast_months JOIN observed USING (zip, k)
    WHERE isfinite(p10) AND isfinite(p90) AND p10 < p90),
fitted AS (
    SELECT trial_id, count(*) AS fit_cases, quantile_disc(score, 0.8) AS stretch
    FROM cases WHERE step <= 12 GROUP BY trial_id)
SELECT trial_id, fit_cases, stretch, count(score) AS test_cases,
    avg((v BETWEEN p10 AND p90)::int) AS coverage_before,
    avg((score <= stretch)::int) AS coverage_after
FROM fitted LEFT JOIN (SELECT * FROM cases WHERE step > 12) USING (trial_id)
GROUP BY trial_id, fit_cases, stretch
"""


def top_forecast_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 zips by forecast growth over the horizon, per model and state."""
    return find_top_growth(*_read_forecasts_and_panel(spark, data_dir))


TOP_FORECAST_GROWTH_SQL = f"""
WITH {POSITIVE_CTE}, {PLACES_CTE}, {FORECAST_MONTHS_CTE}
SELECT trial_id, state,
    row_number() OVER (PARTITION BY trial_id, state ORDER BY p50 / v DESC, zip)::int AS place,
    zip, v AS base_value, p50 AS predicted, p50 / v AS growth_factor
FROM forecast_months JOIN positive USING (zip) JOIN places USING (zip)
WHERE step = 36 AND isfinite(p50) AND positive.k = {CUTOFF} AND state IS NOT NULL
QUALIFY place <= 10
"""


def ensemble_trial_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the completed trials into one quantile forecast, with the range of their medians."""
    return build_ensemble(
        *read_tables(spark, data_dir, "trial_forecasts", "tuning_trials")
    )


ENSEMBLE_TRIAL_FORECASTS_SQL = f"""
WITH {FORECAST_MONTHS_CTE},
repaired AS (
    SELECT zip, k, list_sort([p10, p50, p90]) AS q
    FROM forecast_months JOIN tuning_trials USING (trial_id)
    WHERE status = 'Completed' AND isfinite(p10) AND isfinite(p50) AND isfinite(p90))
SELECT zip, {first_day("k")} AS month_of, count(*)::int AS members, avg(q[1]) AS p10,
    avg(q[2]) AS p50, avg(q[3]) AS p90, min(q[2]) AS lowest_p50, max(q[2]) AS highest_p50
FROM repaired GROUP BY ALL
"""


def publish_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each series' latest complete forecast from a completed trial to the serving table."""
    forecasts, trials = read_tables(spark, data_dir, "trial_forecasts", "tuning_trials")
    return publish_forecasts(forecasts, trials, new_work_dir(spark, "serving")).rows


PUBLISH_LATEST_FORECASTS_SQL = f"""
WITH winners AS (
    SELECT * FROM trial_forecasts JOIN tuning_trials USING (trial_id)
    WHERE zip IS NOT NULL AND status = 'Completed'
        AND len(p10) = 36 AND len(p50) = 36 AND len(p90) = 36
        AND len([i FOR i IN range(1, 37) IF isfinite(p10[i]) AND isfinite(p90[i])
            AND p50[i] BETWEEN p10[i] AND p90[i]]) = 36
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY started_at DESC, forecast_id DESC) = 1)
SELECT zip, {first_day(f"{CUTOFF} + step")} AS month_of, trial_id,
    p10[step] AS p10, p50[step] AS p50, p90[step] AS p90
FROM (SELECT *, unnest(range(1, 37)) AS step FROM winners)
"""
