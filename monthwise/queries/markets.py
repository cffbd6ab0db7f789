"""Market analysis queries: geographic rollups, rankings, growth and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.models.autocorrelation import change_autocorrelation
from monthwise.operators import geography, trends
from monthwise.queries.common_sql import (
    CUTOFF,
    KEYED_CTE,
    OBSERVED_CTE,
    PLACES_CTE,
    POSITIVE_CTE,
    WIDE_CELLS_CTE,
    first_day,
)
from monthwise.sources.tables import read_table

_CITY_VALUES = f"""{KEYED_CTE},
city_values AS (
    SELECT state, city, {first_day("k")} AS month_of, zip, max(median_value) AS v FROM keyed
    WHERE state IS NOT NULL AND city IS NOT NULL AND isfinite(median_value) GROUP BY ALL)"""


def city_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zip-level values by city and month."""
    return geography.aggregate_by_city(read_table(spark, data_dir, "zip_months"))


CITY_VALUE_SERIES_SQL = f"""
WITH {_CITY_VALUES}
SELECT state, city, month_of, count(*) AS zips, min(v) AS min_value, median(v) AS median_value,
    avg(v) AS mean_value, max(v) AS max_value
FROM city_values GROUP BY ALL
"""


def rank_zips_within_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zips by value within each city and month, and compute their ratio to the city mean."""
    return geography.rank_in_city(read_table(spark, data_dir, "zip_months"))


RANK_ZIPS_WITHIN_CITY_SQL = f"""
WITH {_CITY_VALUES}
SELECT state, city, month_of, zip, v AS median_value, count(*) OVER w AS zips,
    rank() OVER (w ORDER BY v DESC) AS value_rank, v / nullif(avg(v) OVER w, 0) AS ratio_to_mean
FROM city_values WINDOW w AS (PARTITION BY state, city, month_of)
"""


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the wide table into monthly series at county, metro, state and country level."""
    return geography.aggregate_by_area(read_table(spark, data_dir, "region_values"))


GEOGRAPHY_ROLLUP_SQL = f"""
WITH {WIDE_CELLS_CTE},
members AS (
    SELECT regionid, state, metro, countyname, k, max(v) AS v FROM cells WHERE isfinite(v)
    GROUP BY ALL)
SELECT CASE WHEN grouping(countyname) = 0 THEN 'county' WHEN grouping(metro) = 0 THEN 'metro'
        WHEN grouping(state) = 0 THEN 'state' ELSE 'country' END AS geo_level,
    state, metro, countyname, {first_day("k")} AS month_of, count(*) AS regions,
    avg(v) AS mean_value
FROM members GROUP BY k, GROUPING SETS ((state, countyname), (metro), (state), ())
"""


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' monthly growth, yearly growth and trailing mean, by calendar month."""
    return trends.compute_growth(read_table(spark, data_dir, "zip_months"))


GROWTH_RATES_SQL = f"""
WITH {POSITIVE_CTE}
SELECT zip, {first_day("k")} AS month_of, v AS median_value,
    v / max(v) OVER (w RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) - 1 AS monthly_growth,
    v / max(v) OVER (w RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) - 1 AS yearly_growth,
    avg(v) OVER (w RANGE 11 PRECEDING) AS trailing_mean,
    count(*) OVER (w RANGE 11 PRECEDING)::int AS trailing_months
FROM positive WINDOW w AS (PARTITION BY zip ORDER BY k)
"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, monthly seasonal factor and remainder."""
    return trends.decompose(read_table(spark, data_dir, "zip_months"))


SEASONAL_DECOMPOSITION_SQL = f"""
WITH {POSITIVE_CTE},
trended AS (
    SELECT *, if(count(*) OVER outer_months = 13,
        (sum(v) OVER outer_months + sum(v) OVER inner_months) / 24, NULL) AS trend
    FROM positive
    WINDOW outer_months AS (PARTITION BY zip ORDER BY k RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING),
        inner_months AS (PARTITION BY zip ORDER BY k RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)),
raw AS (SELECT zip, k % 12 AS slot, avg(v / trend) AS factor FROM trended GROUP BY ALL),
factors AS (
    SELECT zip, slot, if(count(factor) OVER w = 12, factor / avg(factor) OVER w, NULL) AS seasonal
    FROM raw WINDOW w AS (PARTITION BY zip))
SELECT t.zip, {first_day("k")} AS month_of, trend, seasonal, v / (trend * seasonal) AS remainder
FROM trended t JOIN factors f ON f.zip = t.zip AND f.slot = t.k % 12
"""


def growth_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series' month-over-month changes, by lag."""
    return change_autocorrelation(read_table(spark, data_dir, "zip_months"))


GROWTH_AUTOCORRELATION_SQL = f"""
WITH {OBSERVED_CTE},
changes AS (
    SELECT a.zip, a.k, a.v - b.v AS d
    FROM observed a JOIN observed b ON b.zip = a.zip AND b.k = a.k - 1 WHERE a.k <= {CUTOFF})
SELECT a.zip, lag_months::int AS lag_months, count(b.d)::int AS pairs,
    if(pairs >= 3 AND min(b.d) < max(b.d)
        AND min(a.d) FILTER (b.d IS NOT NULL) < max(a.d) FILTER (b.d IS NOT NULL),
        corr(a.d, b.d), NULL) AS correlation
FROM (SELECT *, unnest(range(1, 37)) AS lag_months FROM changes) a
LEFT JOIN changes b ON b.zip = a.zip AND b.k = a.k - lag_months
GROUP BY a.zip, lag_months
"""


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly growth by holiday count and state to check whether the feature is predictive."""
    return trends.compute_growth_by_holidays(read_table(spark, data_dir, "zip_months"))


HOLIDAY_EFFECT_SQL = f"""
WITH {POSITIVE_CTE}, {PLACES_CTE},
counts AS (SELECT zip, k, max(cnt_holidays) AS cnt_holidays FROM keyed GROUP BY ALL),
growths AS (
    SELECT a.zip, a.k, ln(a.v / b.v) AS g
    FROM positive a JOIN positive b ON b.zip = a.zip AND b.k = a.k - 1 WHERE a.k <= {CUTOFF})
SELECT state, cnt_holidays, count(*) AS months, avg(g) AS mean_growth, stddev_samp(g) AS sd_growth
FROM growths JOIN counts USING (zip, k) JOIN places USING (zip)
WHERE cnt_holidays IS NOT NULL GROUP BY ALL
"""
