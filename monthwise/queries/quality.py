"""Profiling and data quality queries for the long panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.core.execution import new_work_dir
from monthwise.operators import gaps, profiling, quality, sketches
from monthwise.plans.preparation import validate_panel
from monthwise.plans.summaries import sketch_series
from monthwise.queries.common_sql import (
    CALENDAR_CTE,
    CUTOFF,
    KEYED_CTE,
    MONTH_PATTERN,
    OBSERVED_CTE,
    first_day,
    label,
)
from monthwise.sources.tables import read_table, read_tables


def preview_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic previews of the panel's head, tail and one validation month."""
    return profiling.build_previews(read_table(spark, data_dir, "zip_months"))


PREVIEW_PANEL_SQL = """
WITH ordered AS (
    SELECT *, count(*) OVER () AS total, row_number() OVER (
        ORDER BY year_month NULLS FIRST, zip NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
            median_value NULLS FIRST, cnt_holidays NULLS FIRST) AS n
    FROM zip_months),
shown AS (
    SELECT 'head' AS preview, * FROM ordered WHERE n <= 5
    UNION ALL SELECT 'tail', * FROM ordered WHERE n > total - 5
    UNION ALL (SELECT 'month', * FROM ordered WHERE year_month = '2020-02' ORDER BY n LIMIT 10))
SELECT preview, row_number() OVER (PARTITION BY preview ORDER BY n)::int AS row_no,
    zip, city, state, year_month, median_value, cnt_holidays
FROM shown
"""


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, date range and mean target for the training, validation and full data."""
    summary = profiling.summarize_panel(read_table(spark, data_dir, "zip_months"))
    return profiling.summarize_splits(summary)


SPLIT_REPORT_SQL = f"WITH {KEYED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS split_name, count(*) AS row_count, count(DISTINCT zip) AS zips,
        count(DISTINCT k) AS months, min(year_month) AS first_month, max(year_month) AS last_month,
        avg(median_value) FILTER (isfinite(median_value)) AS mean_target
    FROM keyed WHERE {predicate}"""
    for name, predicate in [
        ("train", f"k <= {CUTOFF}"),
        ("validation", f"k > {CUTOFF}"),
        ("full", True),
    ]
)


def validate_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid rows, quarantine the rest, and count rows by state and validation result."""
    panel = read_table(spark, data_dir, "zip_months")
    return validate_panel(panel, new_work_dir(spark, "validated")).rows


VALIDATE_PANEL_ROWS_SQL = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN zip IS NULL OR zip = '00000' OR NOT regexp_full_match(zip, '[0-9]{{5,}}(-[0-9]{{4}})?')
            THEN 'bad_zip'
        WHEN year_month IS NULL OR NOT regexp_full_match(year_month, {MONTH_PATTERN}) THEN 'bad_month'
        WHEN NOT isfinite(median_value) OR median_value <= 0 THEN 'bad_value'
        WHEN (median_value IS NULL) <> (cnt_holidays IS NULL) THEN 'feature_mismatch'
        WHEN row_number() OVER (
            PARTITION BY zip, city, state, year_month, median_value, cnt_holidays) > 1
            THEN 'duplicate'
    END AS fault
    FROM zip_months),
verdicts AS (
    SELECT state, coalesce(fault,
        if(count(*) OVER (PARTITION BY fault, zip, year_month) > 1, 'conflict', 'ok')) AS verdict
    FROM checked)
SELECT state, verdict, count(*) AS row_count FROM verdicts GROUP BY ALL
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' start month, observed date range and missing month counts."""
    return profiling.compute_coverage(read_table(spark, data_dir, "zip_months"))


SERIES_COVERAGE_SQL = f"""
WITH {OBSERVED_CTE}, starts AS (SELECT zip, min(k) AS first_row FROM keyed GROUP BY zip)
SELECT zip, {label("first_row")} AS mindate, {label("min(k)")} AS first_observed,
    {label("max(k)")} AS last_observed, min(k) - first_row AS late_by,
    (max(k) - min(k) + 1 - count(k))::int AS missing_inside,
    count(*) FILTER (k <= {CUTOFF})::int AS train_months,
    count(*) FILTER (k > {CUTOFF})::int AS validation_months
FROM starts LEFT JOIN observed USING (zip) GROUP BY zip, first_row
"""


def context_length_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training series lengths and the maximum context length given the forecast horizon."""
    return profiling.compute_context_budget(read_table(spark, data_dir, "zip_months"))


CONTEXT_LENGTH_BUDGET_SQL = f"""
WITH {OBSERVED_CTE},
lengths AS (SELECT count(*)::int AS n FROM observed WHERE k <= {CUTOFF} GROUP BY zip)
SELECT count(*) AS zips, min(n) AS min_length, quantile_disc(n, 0.5) AS median_length,
    avg(n) AS mean_length, max(n) AS max_length,
    if(count(*) > 0, greatest(floor(avg(n))::int - 36, 0), NULL) AS max_context,
    count(*) FILTER (n >= 181) AS long_enough
FROM lengths
"""


def find_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with inconsistent state or city labels and flag the most frequent pair."""
    return quality.detect_label_conflicts(read_table(spark, data_dir, "zip_months"))


FIND_LABEL_CONFLICTS_SQL = f"""
WITH {KEYED_CTE}
SELECT zip, state, city, count(*) AS row_count, min(year_month) AS first_month,
    max(year_month) AS last_month,
    row_number() OVER (
        PARTITION BY zip ORDER BY count(*) DESC, state NULLS LAST, city NULLS LAST) = 1 AS is_main
FROM keyed GROUP BY zip, state, city QUALIFY count(*) OVER (PARTITION BY zip) > 1
"""


def check_holiday_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the panel's monthly holiday counts against the holiday calendar."""
    return quality.compare_holiday_counts(
        *read_tables(spark, data_dir, "zip_months", "holidays")
    )


CHECK_HOLIDAY_FEATURE_SQL = f"""
WITH {KEYED_CTE}, {CALENDAR_CTE}
SELECT year_month, coalesce(holidays, 0) AS calendar_count, min(cnt_holidays) AS lowest_count,
    max(cnt_holidays) AS highest_count, count(*) AS row_count,
    count(*) FILTER (cnt_holidays <> coalesce(holidays, 0)) AS differing
FROM keyed LEFT JOIN calendar USING (k) WHERE cnt_holidays IS NOT NULL GROUP BY ALL
"""


def find_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months within each series, with the values before and after."""
    return gaps.find_gaps(read_table(spark, data_dir, "zip_months"))


FIND_SERIES_GAPS_SQL = f"""
WITH {OBSERVED_CTE}
SELECT a.zip, {first_day("a.k + 1")} AS gap_start, {first_day("b.k - 1")} AS gap_end,
    b.k - a.k - 1 AS gap_months, a.v AS value_before, b.v AS value_after
FROM observed a ASOF JOIN observed b ON a.zip = b.zip AND a.k < b.k WHERE b.k > a.k + 1
"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and linearly interpolate each series over a complete monthly date spine."""
    return gaps.fill_gaps(read_table(spark, data_dir, "zip_months"))


FILL_SERIES_GAPS_SQL = f"""
WITH {OBSERVED_CTE},
spine AS (SELECT zip, unnest(range(min(k), max(k) + 1)) AS k FROM observed GROUP BY zip)
SELECT s.zip, {first_day("s.k")} AS month_of, a.k = s.k AS is_observed, a.v AS carried,
    if(a.k = s.k, a.v, a.v + (b.v - a.v) * (s.k - a.k) / (b.k - a.k)) AS interpolated
FROM spine s
ASOF JOIN observed a ON a.zip = s.zip AND s.k >= a.k
ASOF JOIN observed b ON b.zip = s.zip AND s.k <= b.k
"""


def find_value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers, such as data entry errors and placeholders, against a rolling median."""
    return gaps.detect_spikes(read_table(spark, data_dir, "zip_months"))


FIND_VALUE_SPIKES_SQL = f"""
WITH {OBSERVED_CTE}
SELECT zip, {first_day("k")} AS month_of, v AS median_value,
    quantile_disc(v, 0.5) OVER w AS local_median, count(v) OVER w::int AS neighbours
FROM observed
WINDOW w AS (
    PARTITION BY zip ORDER BY k RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY neighbours >= 4 AND local_median > 0 AND (v > 2 * local_median OR v < local_median / 2)
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of home values, per state and nationwide."""
    return sketches.estimate_value_quantiles(read_table(spark, data_dir, "zip_months"))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of observed series from sketches stored per state and year."""
    panel = read_table(spark, data_dir, "zip_months")
    return sketch_series(panel, new_work_dir(spark, "sketches")).rows
