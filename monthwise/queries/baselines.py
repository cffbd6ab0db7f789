"""Baseline forecasts that require no training, and their backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators import backtest, baseline, hierarchy
from monthwise.operators.datasets import move_cutoff_to_last_observation
from monthwise.queries import common_sql
from monthwise.queries.common_sql import (
    CUTOFF,
    OBSERVED_CTE,
    PLACES_CTE,
    POSITIVE_CTE,
    first_day,
)
from monthwise.sources.tables import read_table

_YEARLY_BASELINE = common_sql.baseline_cte(
    f"SELECT DISTINCT zip, {CUTOFF} AS cut, 12 AS season, 145 AS context_length FROM keyed"
)
_SEASONS = "(SELECT zip, unnest([1, 3, 6, 12]) AS season FROM observed GROUP BY zip)"


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal baseline quantiles for every series and forecast month."""
    return baseline.seasonal_forecast(read_table(spark, data_dir, "zip_months"))


SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {OBSERVED_CTE}, {_YEARLY_BASELINE}
SELECT zip, {first_day("k")} AS month_of, p10, p50, p90 FROM predicted
"""


def forecast_beyond_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal baseline quantiles for the months after the panel's last observation."""
    panel = read_table(spark, data_dir, "zip_months")
    return baseline.seasonal_forecast(panel, move_cutoff_to_last_observation(panel))


_FROM_END_OF_DATA = f"""
    SELECT DISTINCT zip, (SELECT coalesce(max(k), {CUTOFF}) FROM observed) AS cut, 12 AS season,
        145 AS context_length
    FROM keyed"""
FORECAST_BEYOND_DATA_SQL = f"""
WITH {OBSERVED_CTE}, {common_sql.baseline_cte(_FROM_END_OF_DATA)}
SELECT zip, {first_day("k")} AS month_of, p10, p50, p90 FROM predicted
"""


def backtest_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal baseline's RMSE on the validation months, per series and overall."""
    return backtest.compute_rmse_by_series(read_table(spark, data_dir, "zip_months"))


BACKTEST_RMSE_SQL = f"""
WITH {OBSERVED_CTE}, {_YEARLY_BASELINE}
SELECT 'series' AS scope, zip, count(e) AS pairs, sqrt(avg(e * e)) AS rmse
FROM predicted GROUP BY zip
UNION ALL SELECT 'all', NULL, count(e), sqrt(avg(e * e)) FROM predicted
"""


def backtest_parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over the baseline's season and context lengths, flagging the lowest RMSE."""
    return backtest.grid_search(read_table(spark, data_dir, "zip_months"))


_GRID = f"SELECT *, {CUTOFF} AS cut, unnest([36, 72, 145]) AS context_length FROM {_SEASONS}"
BACKTEST_PARAMETER_GRID_SQL = f"""
WITH {OBSERVED_CTE}, {common_sql.baseline_cte(_GRID)},
settings AS (
    SELECT *, unnest([36, 72, 145]) AS context_length FROM (SELECT unnest([1, 3, 6, 12]) AS season))
SELECT season, context_length, count(e) AS pairs, sqrt(favg(e * e)) AS rmse,
    rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, season, context_length) = 1 AS is_best
FROM settings LEFT JOIN predicted USING (season, context_length) GROUP BY season, context_length
"""


def best_season_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' season length on an earlier holdout and evaluate it on the later one."""
    return backtest.select_best_seasons(read_table(spark, data_dir, "zip_months"))


_TWO_CUTS = f"""
    SELECT *, unnest([{CUTOFF} - 36, {CUTOFF}]) AS cut, 145 AS context_length FROM {_SEASONS}"""
BEST_SEASON_PER_SERIES_SQL = f"""
WITH {OBSERVED_CTE}, {common_sql.baseline_cte(_TWO_CUTS)}
SELECT zip, season, sqrt(favg(e * e) FILTER (cut < {CUTOFF})) AS selection_rmse,
    count(e) FILTER (cut = {CUTOFF})::int AS test_pairs,
    sqrt(avg(e * e) FILTER (cut = {CUTOFF})) AS test_rmse
FROM predicted GROUP BY zip, season HAVING selection_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY selection_rmse, season) = 1
"""


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline error metrics for every December cutoff, by forecast horizon in years."""
    return backtest.backtest_rolling_origins(read_table(spark, data_dir, "zip_months"))


_DECEMBERS = """
    SELECT DISTINCT zip, k // 12 * 12 + 11 AS cut, 12 AS season, 145 AS context_length
    FROM observed"""
ROLLING_ORIGIN_BACKTEST_SQL = f"""
WITH {OBSERVED_CTE}, {common_sql.baseline_cte(_DECEMBERS)}
SELECT cut // 12 AS cutoff_year, (k // 12 - cut // 12)::int AS years_ahead,
    count(DISTINCT zip) AS zips, count(*) AS pairs, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM predicted WHERE e IS NOT NULL GROUP BY ALL
"""


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' context window and extrapolate it over the horizon."""
    return baseline.trend_forecast(read_table(spark, data_dir, "zip_months"))


LINEAR_TREND_FORECAST_SQL = f"""
WITH {OBSERVED_CTE},
fitted AS (
    SELECT zip, count(*)::int AS months, regr_slope(v, k - {CUTOFF}) AS slope,
        regr_intercept(v, k - {CUTOFF}) AS intercept
    FROM observed WHERE k BETWEEN {CUTOFF} - 144 AND {CUTOFF} GROUP BY zip HAVING months >= 2)
SELECT *, [intercept + slope * h FOR h IN range(1, 37)] AS forecast FROM fitted
"""


def short_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast series shorter than the context window using the pooled growth of nearby long series."""
    return baseline.pooled_growth_forecast(read_table(spark, data_dir, "zip_months"))


SHORT_HISTORY_FORECAST_SQL = f"""
WITH {POSITIVE_CTE},
states AS (SELECT zip, min(state) AS state FROM keyed WHERE k <= {CUTOFF} GROUP BY zip),
zips AS (
    SELECT zip, state, count(*) AS n, max(k) AS last_k, arg_max(v, k) AS last_v,
        max(v) FILTER (k = {CUTOFF}) / max(v) FILTER (k = {CUTOFF} - 12) AS factor
    FROM positive JOIN states USING (zip) WHERE k <= {CUTOFF} GROUP BY zip, state),
short AS (
    SELECT *,
        (SELECT quantile_disc(l.factor, 0.5) FROM zips l WHERE l.n >= 145 AND l.state = z.state)
            AS near,
        (SELECT quantile_disc(l.factor, 0.5) FROM zips l WHERE l.n >= 145) AS far,
        unnest(range({CUTOFF} + 1, {CUTOFF} + 37)) AS k
    FROM zips z WHERE n < 145)
SELECT zip, {first_day("k")} AS month_of,
    CASE WHEN near IS NOT NULL THEN 'state' WHEN far IS NOT NULL THEN 'country' ELSE 'flat' END
        AS basis,
    coalesce(near, far, 1) AS yearly_factor,
    last_v * pow(yearly_factor, (k - last_k) / 12) AS predicted
FROM short
"""


def reconcile_forecast_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile zip, city, state and country baselines so that means are consistent across levels."""
    return hierarchy.reconcile(read_table(spark, data_dir, "zip_months"))


RECONCILE_FORECAST_HIERARCHY_SQL = f"""
WITH {OBSERVED_CTE}, {PLACES_CTE},
members AS (
    SELECT zip, state, city FROM observed JOIN places USING (zip)
    WHERE k BETWEEN {CUTOFF} - 12 AND {CUTOFF} AND state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL HAVING count(*) = 13),
belongs AS (
    SELECT *, unnest([[], [state], [state, city], [state, city, zip]]) AS node FROM members),
series AS (SELECT node, k, avg(v) AS v FROM belongs JOIN observed USING (zip) GROUP BY ALL),
drifts AS (
    SELECT a.node, quantile_disc(a.v - b.v, 0.5) AS drift
    FROM series a JOIN series b ON b.node = a.node AND b.k = a.k - 12
    WHERE a.k BETWEEN {CUTOFF} - 144 AND {CUTOFF} GROUP BY ALL),
bases AS (
    SELECT node, k + unnest([12, 24, 36]) AS k, v + drift AS base
    FROM series JOIN drifts USING (node) WHERE series.k BETWEEN {CUTOFF} - 11 AND {CUTOFF}),
sums AS (
    SELECT zip, state, city, k, sum(base) AS t FROM belongs JOIN bases USING (node) GROUP BY ALL),
solved AS (
    SELECT zip, k, t - avg(t) OVER (PARTITION BY k, state, city) / 2
        - avg(t) OVER (PARTITION BY k, state) / 6 - avg(t) OVER (PARTITION BY k) / 12 AS x
    FROM sums)
SELECT ['country', 'state', 'city', 'zip'][len(node) + 1] AS level, node[1] AS state,
    node[2] AS city, node[3] AS zip, {first_day("k")} AS month_of, count(*) AS zips,
    any_value(base) AS base, avg(x) AS reconciled
FROM belongs JOIN bases USING (node) JOIN solved USING (zip, k) GROUP BY node, k
"""
