"""Queries that build category indexes and series records, and validate externally built records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.core.execution import new_work_dir
from monthwise.operators import datasets, records
from monthwise.plans import datasets as jobs
from monthwise.plans.summaries import build_category_index
from monthwise.queries.common_sql import (
    CALENDAR_CTE,
    CUTOFF,
    KEYED_CTE,
    MONTH_PATTERN,
    OBSERVED_CTE,
    label_code,
    first_day,
    frequency_index_cte,
    label,
    number,
)
from monthwise.sources.tables import read_table, read_tables

_INDEXES = ", ".join(
    [
        f"training AS (SELECT * FROM keyed WHERE k <= {CUTOFF})",
        frequency_index_cte("train_state", "state", "training"),
        frequency_index_cte("train_city", "city", "training"),
        frequency_index_cte("full_state", "state", "keyed"),
        frequency_index_cte("full_city", "city", "keyed"),
    ]
)


def _min_codes_sql(index_prefix: str) -> str:
    state_code, city_code = (
        label_code(name, f"{index_prefix}_{name}") for name in ("state", "city")
    )
    return f"[min({state_code}), min({city_code})]"


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training index of states and cities, and compare it with an index fitted on all rows."""
    panel = read_table(spark, data_dir, "zip_months")
    return build_category_index(panel, new_work_dir(spark, "categories")).rows


CATEGORY_DICTIONARY_SQL = f"WITH {KEYED_CTE}, {_INDEXES} " + " UNION ALL ".join(
    f"""SELECT *, train_index <> full_index AS differs FROM (
        SELECT '{name}' AS category, {name} AS label, count(*) FILTER (k <= {CUTOFF}) AS train_rows,
            count(*) AS all_rows, {label_code(name, f"train_{name}")} AS train_index,
            {label_code(name, f"full_{name}")} AS full_index
        FROM keyed WHERE {name} IS NOT NULL GROUP BY {name})"""
    for name in ("state", "city")
)


def encode_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with series start, split, category codes and a target masked after the cutoff."""
    return datasets.encode_rows(read_table(spark, data_dir, "zip_months"))


ENCODE_PANEL_ROWS_SQL = f"""
WITH {KEYED_CTE}, {_INDEXES}
SELECT zip, year_month, min(year_month) OVER (PARTITION BY zip) AS mindate,
    if(k <= {CUTOFF}, 'train', 'validation') AS split_name,
    if(k <= {CUTOFF} AND isfinite(median_value), median_value, NULL) AS target, cnt_holidays,
    {label_code("state", "train_state")} AS state_index, {label_code("city", "train_city")} AS city_index
FROM keyed
"""


def build_series_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train, test and batch records whose arrays omit missing months, and write them as JSON."""
    panel = read_table(spark, data_dir, "zip_months")
    return jobs.build_packed_datasets(panel, new_work_dir(spark, "datasets")).rows


BUILD_SERIES_DATASETS_SQL = f"""
WITH {KEYED_CTE}, {_INDEXES},
months AS (
    SELECT zip, k, max(median_value) FILTER (isfinite(median_value)) AS v,
        max(cnt_holidays)::double AS holidays
    FROM keyed GROUP BY ALL),
series AS (
    SELECT 'train' AS dataset, zip, {_min_codes_sql("train")} AS cat FROM training GROUP BY zip
    UNION ALL
    SELECT unnest(['test', 'batch']), zip, {_min_codes_sql("full")} FROM keyed GROUP BY zip)
SELECT dataset, zip, {label("min(k)")} AS start,
    coalesce(list(v ORDER BY k)
        FILTER (v IS NOT NULL AND (dataset = 'test' OR k <= {CUTOFF})), []) AS target,
    cat,
    [coalesce(list(holidays ORDER BY k)
        FILTER (holidays IS NOT NULL AND (dataset <> 'train' OR k <= {CUTOFF})), [])]
        AS dynamic_feat
FROM series JOIN months USING (zip) GROUP BY dataset, zip, cat
"""


def build_aligned_series_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train, test and batch records with one array element per month, and write them as JSON."""
    panel, holidays = read_tables(spark, data_dir, "zip_months", "holidays")
    return jobs.build_aligned_datasets(
        panel, holidays, new_work_dir(spark, "aligned")
    ).rows


BUILD_ALIGNED_SERIES_DATASETS_SQL = f"""
WITH {OBSERVED_CTE}, {CALENDAR_CTE}, {_INDEXES},
codes AS (SELECT zip, {_min_codes_sql("train")} AS cat FROM keyed GROUP BY zip),
series AS (
    SELECT *, {CUTOFF} + if(dataset = 'test', 36, 0) AS target_end,
        {CUTOFF} + if(dataset = 'train', 0, 36) AS feature_end
    FROM (SELECT zip, min(k) AS first_k, unnest(['train', 'test', 'batch']) AS dataset
        FROM observed GROUP BY zip)),
spine AS (
    SELECT *, unnest(range(first_k, feature_end + 1)) AS k FROM series WHERE first_k <= target_end)
SELECT dataset, zip, {label("min(k)")} AS start,
    list(v ORDER BY k) FILTER (k <= target_end) AS target, cat,
    [list(coalesce(holidays, 0)::double ORDER BY k)] AS dynamic_feat
FROM spine JOIN codes USING (zip) LEFT JOIN observed USING (zip, k) LEFT JOIN calendar USING (k)
GROUP BY dataset, zip, cat
"""


def future_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build records for forecasting past the last observation, and write them as JSON Lines."""
    panel, holidays = read_tables(spark, data_dir, "zip_months", "holidays")
    return jobs.build_future_records(
        panel, holidays, new_work_dir(spark, "future")
    ).rows


FUTURE_SCORING_RECORDS_SQL = f"""
WITH {OBSERVED_CTE}, {CALENDAR_CTE},
recent AS (SELECT *, max(k) OVER () AS last_k FROM observed QUALIFY k > last_k - 145),
spine AS (
    SELECT zip, last_k, unnest(range(min(k), last_k + 37)) AS k FROM recent GROUP BY zip, last_k)
SELECT zip, {label("min(k)")} AS start, {label("last_k + 1")} AS forecast_start,
    list(v ORDER BY k) FILTER (k <= last_k) AS target,
    [list(coalesce(holidays, 0)::double ORDER BY k)] AS dynamic_feat
FROM spine LEFT JOIN observed USING (zip, k) LEFT JOIN calendar USING (k) GROUP BY zip, last_k
"""


def daily_series_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a raw event log into series records of daily totals per user and event type."""
    events = read_table(spark, data_dir, "events")
    series_keys = ["user_id", "event_type"]
    return datasets.aggregate_events_to_series(
        events, series_keys, "ts", "value", "day", categories=["event_type"]
    )


DAILY_SERIES_FROM_EVENTS_SQL = f"""
WITH used AS (
    SELECT user_id, event_type, ts::date AS d, value FROM events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)),
{frequency_index_cte("kinds", "event_type", "used")},
totals AS (SELECT user_id, event_type, d, sum(value) AS v FROM used GROUP BY ALL),
spine AS (
    SELECT user_id, event_type, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::date AS d
    FROM totals GROUP BY user_id, event_type)
SELECT user_id, event_type, min(d) AS start, list(v ORDER BY d) AS target,
    [{label_code("event_type", "kinds")}] AS cat
FROM spine LEFT JOIN totals USING (user_id, event_type, d) GROUP BY user_id, event_type
"""


def check_series_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate series records, flagging those that training or scoring would reject or misinterpret."""
    return records.check_records(read_table(spark, data_dir, "series_records"))


CHECK_SERIES_RECORDS_SQL = f"""
SELECT record_id, coalesce(len(target), 0)::int AS target_length,
    coalesce(len([x FOR x IN target IF x IS NULL OR NOT isfinite(x)]), 0)::int AS missing_values,
    zip IS NULL OR NOT coalesce(regexp_full_match(start_month, {MONTH_PATTERN}), false) AS bad_key,
    missing_values = target_length AS empty_target, target_length < 181 AS too_short,
    NOT coalesce(len(dynamic_feat) = 1
        AND len(dynamic_feat[1]) = target_length + if(channel = 'batch', 36, 0)
        AND len([x FOR x IN dynamic_feat[1] IF x IS NULL OR NOT isfinite(x)]) = 0, false)
        AS bad_feature,
    NOT coalesce(len(cat) = 2 AND cat[1] >= 0 AND cat[2] >= 0, false) AS bad_cat,
    zip IS NOT NULL AND count(*) OVER (PARTITION BY channel, zip) > 1 AS repeated,
    NOT (bad_key OR empty_target OR too_short OR bad_feature OR bad_cat OR repeated) AS is_valid
FROM series_records
"""


def check_channel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' train, test and batch records for consistency, and report the holdout length."""
    return records.channel_consistency(read_table(spark, data_dir, "series_records"))


CHECK_CHANNEL_CONSISTENCY_SQL = """
WITH latest AS (
    SELECT zip, channel, start_month, cat, coalesce(target, []) AS target FROM series_records
    WHERE zip IS NOT NULL AND channel IN ('train', 'test', 'batch')
    QUALIFY row_number() OVER (PARTITION BY zip, channel ORDER BY record_id DESC) = 1)
SELECT z.zip, a.zip IS NOT NULL AS has_train, b.zip IS NOT NULL AS has_test,
    c.zip IS NOT NULL AS has_batch,
    if(has_train AND has_test, a.start_month IS NOT DISTINCT FROM b.start_month, NULL)
        AS same_start,
    if(has_train AND has_test, a.cat IS NOT DISTINCT FROM b.cat, NULL) AS same_cat,
    if(has_train AND has_test, b.target[1:len(a.target)] IS NOT DISTINCT FROM a.target, NULL)
        AS train_is_prefix,
    (len(b.target) - len(a.target))::int AS holdout_length,
    if(has_train AND has_batch, c.target IS NOT DISTINCT FROM a.target, NULL) AS batch_equals_train
FROM (SELECT DISTINCT zip FROM latest) z
LEFT JOIN latest a ON a.zip = z.zip AND a.channel = 'train'
LEFT JOIN latest b ON b.zip = z.zip AND b.channel = 'test'
LEFT JOIN latest c ON c.zip = z.zip AND c.channel = 'batch'
"""


def series_records_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode series records into rows, inferring each month from array position as a model would."""
    return records.records_to_rows(read_table(spark, data_dir, "series_records"))


SERIES_RECORDS_TO_ROWS_SQL = f"""
WITH listed AS (
    SELECT *, unnest(range(1, greatest(len(target), len(dynamic_feat[1]), 0) + 1)) AS n
    FROM series_records WHERE regexp_full_match(start_month, {MONTH_PATTERN}))
SELECT record_id, n::int AS position_no, zip, channel,
    {first_day(number("start_month") + " + n - 1")} AS month_of,
    target[n] AS target_value, dynamic_feat[1][n] AS feature_value
FROM listed
"""
