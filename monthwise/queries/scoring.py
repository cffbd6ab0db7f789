"""Queries for batch scoring, parsing and auditing predictions, and comparing them with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import new_work_dir
from monthwise.operators import predictions
from monthwise.plans.end_to_end import run_all_stages
from monthwise.plans.scoring import compare_with_actuals, score_with_baseline
from monthwise.queries.common_sql import (
    CALENDAR_CTE,
    CUTOFF,
    MONTH_PATTERN,
    OBSERVED_CTE,
    PREDICTION_LINES_CTE,
    WIDE_CELLS_CTE,
    baseline_cte,
    first_day,
    label,
    number,
    is_number_list,
)
from monthwise.sources.tables import read_table, read_tables


def score_series_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast baseline quantiles for each batch record and write them as prediction records."""
    batch = read_table(spark, data_dir, "series_records").filter(
        F.col("channel") == "batch"
    )
    return score_with_baseline(batch, new_work_dir(spark, "baseline-scores")).rows


SCORE_SERIES_BATCH_SQL = f"""
WITH batch AS (SELECT *, coalesce(len(target), 0) AS n FROM series_records WHERE channel = 'batch'),
observed AS (
    SELECT * FROM (
        SELECT record_id AS zip, generate_subscripts(target, 1) AS k, unnest(target) AS v
        FROM batch)
    WHERE isfinite(v)),
{baseline_cte("SELECT record_id AS zip, n AS cut, 12 AS season, 145 AS context_length FROM batch")}
SELECT record_id, batch.zip,
    CASE WHEN regexp_full_match(start_month, {MONTH_PATTERN})
        THEN {label(number("start_month") + " + n")} END AS forecast_start,
    list(p10 ORDER BY step) AS p10, list(p50 ORDER BY step) AS p50, list(p90 ORDER BY step) AS p90
FROM batch JOIN predicted ON predicted.zip = record_id GROUP BY record_id, batch.zip, start_month, n
"""


def expand_forecast_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode prediction records into dated rows for every quantile level present."""
    return predictions.explode_quantiles(read_table(spark, data_dir, "forecast_lines"))


EXPAND_FORECAST_QUANTILES_SQL = f"""
WITH {PREDICTION_LINES_CTE},
named AS (
    SELECT *, unnest(json_keys(levels)) AS quantile_level, unnest(levels -> '$.*') AS listed
    FROM records WHERE is_output AND zip IS NOT NULL AND json_type(levels) = 'OBJECT'),
sound AS (
    SELECT *, listed -> '$[*]' AS elements FROM named
    QUALIFY bool_and(json_type(listed) = 'ARRAY' AND {is_number_list("elements")})
        OVER (PARTITION BY file_name, line_no))
SELECT file_name, line_no, quantile_level, {first_day(f"{CUTOFF} + step")} AS month_of, zip,
    try_cast(elements[step] AS double) AS predicted
FROM (SELECT *, unnest(range(1, least(len(elements), 36) + 1)) AS step FROM sound)
"""


def audit_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete records and each type of invalid record per scorer output file."""
    return predictions.audit_files(read_table(spark, data_dir, "forecast_lines"))


AUDIT_FORECAST_FILES_SQL = f"""
WITH {PREDICTION_LINES_CTE},
classified AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 1 WHEN zip IS NULL THEN 2 WHEN median IS NULL THEN 3
        WHEN len(median) = 36 AND {is_number_list("median", nulls=False)} THEN 5 ELSE 4 END AS kind
    FROM records)
SELECT file_name, is_output, count(*) AS line_count, count(*) FILTER (kind = 1) AS malformed,
    count(*) FILTER (kind = 2) AS no_zip, count(*) FILTER (kind = 3) AS no_median,
    count(*) FILTER (kind = 4) AS incomplete, count(*) FILTER (kind = 5) AS complete,
    count(DISTINCT zip) FILTER (kind = 5) AS zips
FROM classified GROUP BY ALL
"""


def audit_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate forecasts, and forecasts for unknown zips or without history."""
    return predictions.audit_coverage(
        *read_tables(spark, data_dir, "forecast_lines", "zip_months")
    )


AUDIT_FORECAST_COVERAGE_SQL = f"""
WITH {OBSERVED_CTE}, {PREDICTION_LINES_CTE},
facts AS (
    SELECT zip, 'row' AS fact FROM keyed
    UNION ALL SELECT zip, 'month' FROM observed WHERE k <= {CUTOFF}
    UNION ALL
    SELECT zip, 'line' FROM records WHERE is_output AND zip IS NOT NULL AND len(median) > 0),
zips AS (
    SELECT zip, bool_or(fact = 'row') AS known,
        count(*) FILTER (fact = 'month')::int AS train_months,
        count(*) FILTER (fact = 'line') AS line_count
    FROM facts GROUP BY zip)
SELECT zip, CASE
        WHEN NOT known THEN 'unknown_zip' WHEN line_count > 0 AND train_months = 0 THEN 'no_history'
        WHEN line_count > 1 THEN 'scored_twice'
        WHEN line_count = 0 AND train_months > 0 THEN 'not_scored' END AS problem,
    train_months, line_count
FROM zips WHERE problem IS NOT NULL
"""


def join_forecasts_to_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the panel to the scorer's median forecasts and write the result as CSV."""
    lines, panel = read_tables(spark, data_dir, "forecast_lines", "zip_months")
    return compare_with_actuals(lines, panel, new_work_dir(spark, "comparison")).rows


JOIN_FORECASTS_TO_ACTUALS_SQL = f"""
WITH {PREDICTION_LINES_CTE},
dated AS (
    SELECT zip, {first_day(f"{CUTOFF} + step")} AS month_of,
        try_cast(median[step] AS double) AS predicted
    FROM (SELECT *, unnest(range(1, least(len(median), 36) + 1)) AS step FROM records
        WHERE is_output AND {is_number_list("median")})),
actuals AS (
    SELECT *, CASE WHEN regexp_full_match(year_month, {MONTH_PATTERN})
        THEN {first_day(number("year_month"))} END AS month_of
    FROM zip_months)
SELECT actuals.*, predicted FROM actuals LEFT JOIN dated USING (zip, month_of)
"""


def run_forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages via their intermediate files and return baseline forecasts with actuals."""
    wide, holidays = read_tables(spark, data_dir, "region_values", "holidays")
    return run_all_stages(wide, holidays, new_work_dir(spark, "end-to-end")).rows


_EVERY_ZIP = f"SELECT DISTINCT zip, {CUTOFF} AS cut, 12 AS season, 145 AS context_length FROM cells"
RUN_FORECAST_END_TO_END_SQL = f"""
WITH {WIDE_CELLS_CTE}, {CALENDAR_CTE},
observed AS (SELECT zip, k, max(v) AS v FROM cells WHERE isfinite(v) GROUP BY ALL),
{baseline_cte(_EVERY_ZIP)}
SELECT zip, {first_day("k")} AS month_of, actual,
    if(actual IS NULL, NULL, coalesce(holidays, 0)) AS cnt_holidays, p50 AS predicted
FROM predicted LEFT JOIN calendar USING (k)
"""
