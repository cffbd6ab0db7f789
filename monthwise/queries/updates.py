"""Batch queries over the update feed: upserts, point-in-time snapshots and revision history."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from monthwise.core.execution import new_work_dir
from monthwise.operators import updates
from monthwise.plans.maintenance import refresh_records, upsert_panel
from monthwise.queries.common_sql import (
    LAST_UPDATES_CTE,
    OBSERVED_CTE,
    UPDATES_CTE,
    label,
)
from monthwise.sources.tables import read_table, read_tables

_CURRENT = f"""{OBSERVED_CTE}, {LAST_UPDATES_CTE},
merged AS (
    SELECT zip, k, v AS original, if(update_id IS NULL, v, median_value) AS v, update_id
    FROM observed FULL JOIN last_updates USING (zip, k))"""


def upsert_panel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new months and revisions into a stored panel and delete withdrawn values."""
    panel, feed = read_tables(spark, data_dir, "zip_months", "value_updates")
    return upsert_panel(panel, feed, new_work_dir(spark, "current-panel")).rows


UPSERT_PANEL_UPDATES_SQL = f"""
WITH {_CURRENT}
SELECT zip, {label("k")} AS year_month, v AS median_value, update_id FROM merged WHERE v IS NOT NULL
"""


def refresh_series_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the series records that have updates and return all stored records."""
    panel, feed = read_tables(spark, data_dir, "zip_months", "value_updates")
    return refresh_records(panel, feed, new_work_dir(spark, "current-records")).rows


REFRESH_SERIES_TARGETS_SQL = f"""
WITH {_CURRENT},
spine AS (
    SELECT zip, count(*) FILTER (v IS DISTINCT FROM original)::int AS changed_months,
        unnest(range(min(k) FILTER (v IS NOT NULL), max(k) FILTER (v IS NOT NULL) + 1)) AS k
    FROM merged GROUP BY zip)
SELECT zip, {label("min(k)")} AS start, list(v ORDER BY k) AS target, changed_months
FROM spine LEFT JOIN merged USING (zip, k) GROUP BY zip, changed_months
"""


def updates_as_of_year_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the feed's values as of the start of 2019, 2020 and 2021."""
    dates = [datetime.date(year, 1, 1) for year in (2019, 2020, 2021)]
    return updates.values_as_of(read_table(spark, data_dir, "value_updates"), dates)


UPDATES_AS_OF_YEAR_START_SQL = f"""
WITH {UPDATES_CTE}
SELECT as_of, zip, year_month, median_value, update_id
FROM (SELECT *, make_date(unnest([2019, 2020, 2021]), 1, 1) AS as_of FROM updates)
WHERE received_at < as_of
QUALIFY median_value IS NOT NULL AND row_number() OVER (
    PARTITION BY as_of, zip, k ORDER BY published_at DESC, update_id DESC) = 1
"""


def value_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each monthly value and its validity period (SCD Type 2)."""
    return updates.version_history(read_table(spark, data_dir, "value_updates"))


VALUE_VERSION_HISTORY_SQL = f"""
WITH {UPDATES_CTE},
opening AS (
    SELECT * FROM updates WINDOW w AS (PARTITION BY zip, k ORDER BY published_at, update_id)
    QUALIFY row_number() OVER w = 1 OR median_value IS DISTINCT FROM lag(median_value) OVER w)
SELECT zip, year_month, row_number() OVER later::int AS version_no, median_value,
    published_at AS valid_from, lead(published_at) OVER later AS valid_to
FROM opening WINDOW later AS (PARTITION BY zip, k ORDER BY published_at, update_id)
"""


def revision_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between first published and latest values by month."""
    return updates.revision_sizes(read_table(spark, data_dir, "value_updates"))


REVISION_SIZE_BY_MONTH_SQL = f"""
WITH {LAST_UPDATES_CTE},
firsts AS (
    SELECT zip, k, first(median_value ORDER BY published_at, update_id) AS v
    FROM updates WHERE median_value IS NOT NULL GROUP BY ALL)
SELECT year_month, count(*) AS zips, count(*) FILTER (median_value IS NULL) AS withdrawn,
    count(*) FILTER (median_value <> v) AS revised,
    avg(nullif(abs(median_value - v), 0)) AS mean_abs_revision,
    max(nullif(abs(median_value - v), 0)) AS max_abs_revision
FROM firsts JOIN last_updates USING (zip, k) GROUP BY year_month
"""
