"""Queries that run the streaming jobs by replaying a stored table as micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.core.execution import new_work_dir
from monthwise.queries.common_sql import (
    CALENDAR_CTE,
    CUTOFF,
    FORECAST_MONTHS_CTE,
    LAST_UPDATES_CTE,
    MONTH_PATTERN,
    PREDICTION_LINES_CTE,
    UPDATES_CTE,
    baseline_cte,
    first_day,
    label,
    is_number_list,
)
from monthwise.sources.tables import read_table
from monthwise.streaming.errors import ForecastErrors
from monthwise.streaming.feed import replay_table
from monthwise.streaming.forecasts import IntervalAlerts, ScorerOutput
from monthwise.streaming.intake import FeedMonitor, UpdateIntake
from monthwise.streaming.series import LatestValues, RollingForecast


def stream_ingest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid update exactly once and enrich it with its holiday count."""
    holidays = read_table(spark, data_dir, "holidays")
    job = UpdateIntake(spark, new_work_dir(spark, "intake"), holidays)
    return job.catch_up(replay_table(spark, data_dir, "value_updates"))


STREAM_INGEST_UPDATES_SQL = f"""
WITH {UPDATES_CTE}, {CALENDAR_CTE}
SELECT update_id, zip, year_month, median_value,
    if(median_value IS NULL, NULL, coalesce(holidays, 0)) AS cnt_holidays, published_at
FROM updates LEFT JOIN calendar USING (k)
"""


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed volume, redeliveries, invalid rows and late arrivals per day and state."""
    job = FeedMonitor(spark, new_work_dir(spark, "monitor"))
    return job.catch_up(replay_table(spark, data_dir, "value_updates"))


STREAM_FEED_MONITOR_SQL = f"""
SELECT published_at::date AS published_on, state, count(*) AS deliveries,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (zip IS NULL OR year_month IS NULL
        OR NOT regexp_full_match(year_month, {MONTH_PATTERN})
        OR NOT isfinite(median_value)) AS unusable,
    count(DISTINCT update_id) FILTER (median_value IS NULL) AS withdrawals,
    count(DISTINCT update_id) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late,
    max(received_at) AS last_received_at
FROM value_updates GROUP BY ALL
"""


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zip's latest monthly value after applying all revisions and withdrawals."""
    job = LatestValues(spark, new_work_dir(spark, "latest-values"))
    return job.catch_up(replay_table(spark, data_dir, "value_updates"))


STREAM_LATEST_VALUES_SQL = f"""
WITH {LAST_UPDATES_CTE}
SELECT zip, max(year_month) AS year_month, arg_max(median_value, k) AS median_value,
    arg_max(update_id, k) AS update_id, count(*)::int AS months
FROM last_updates u WHERE u.median_value IS NOT NULL GROUP BY zip
"""


def stream_rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each zip's baseline forecast from its latest month as updates arrive."""
    job = RollingForecast(spark, new_work_dir(spark, "rolling-forecast"))
    return job.catch_up(replay_table(spark, data_dir, "value_updates"))


_FROM_LAST_MONTH = """
    SELECT zip, max(k) AS cut, 12 AS season, 145 AS context_length FROM observed GROUP BY zip"""
STREAM_ROLLING_FORECAST_SQL = f"""
WITH {LAST_UPDATES_CTE},
observed AS (SELECT zip, k, median_value AS v FROM last_updates WHERE median_value IS NOT NULL),
{baseline_cte(_FROM_LAST_MONTH)}
SELECT zip, {label("cut")} AS last_month, shift[2] AS drift, list(p50 ORDER BY step) AS forecast
FROM predicted LEFT JOIN shifts USING (zip, cut) GROUP BY zip, cut, shift
"""


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly RMSE and MAE against the feed's current values."""
    forecasts = read_table(spark, data_dir, "trial_forecasts")
    job = ForecastErrors(spark, new_work_dir(spark, "forecast-errors"), forecasts)
    return job.catch_up(replay_table(spark, data_dir, "value_updates"))


STREAM_FORECAST_ERROR_SQL = f"""
WITH {LAST_UPDATES_CTE}, {FORECAST_MONTHS_CTE}
SELECT trial_id, year_month, count(*) AS pairs, sqrt(avg(pow(p50 - median_value, 2))) AS rmse,
    avg(abs(p50 - median_value)) AS mae
FROM last_updates JOIN forecast_months USING (zip, k)
WHERE median_value IS NOT NULL AND isfinite(p50) GROUP BY ALL
"""


def stream_interval_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each update outside its series' latest prediction interval."""
    forecasts = read_table(spark, data_dir, "trial_forecasts")
    job = IntervalAlerts(spark, new_work_dir(spark, "alerts"), forecasts)
    return job.catch_up(replay_table(spark, data_dir, "value_updates"))


STREAM_INTERVAL_BREACHES_SQL = f"""
WITH {UPDATES_CTE},
newest AS (
    SELECT * FROM trial_forecasts
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY forecast_id DESC) = 1),
checked AS (
    SELECT update_id, zip, year_month, median_value, trial_id,
        p10[k - {CUTOFF}] AS p10, p90[k - {CUTOFF}] AS p90
    FROM updates JOIN newest USING (zip) WHERE k - {CUTOFF} BETWEEN 1 AND 36)
SELECT *, if(median_value < p10, 'below', 'above') AS side FROM checked
WHERE isfinite(p10) AND isfinite(p90) AND p10 <= p90 AND median_value NOT BETWEEN p10 AND p90
"""


def stream_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dated median forecasts, replacing a series' earlier rows when it is rescored."""
    job = ScorerOutput(spark, new_work_dir(spark, "scorer-output"))
    return job.catch_up(replay_table(spark, data_dir, "forecast_lines"))


STREAM_FORECAST_FILES_SQL = f"""
WITH {PREDICTION_LINES_CTE},
winners AS (
    SELECT * FROM records
    WHERE is_output AND zip IS NOT NULL AND len(median) > 0 AND {is_number_list("median")}
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY file_name DESC, line_no DESC) = 1)
SELECT zip, {first_day(f"{CUTOFF} + step")} AS month_of,
    try_cast(median[step] AS double) AS predicted, file_name, line_no
FROM (SELECT *, unnest(range(1, least(len(median), 36) + 1)) AS step FROM winners)
"""
