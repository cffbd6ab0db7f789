"""Queries that ingest wide files into the long panel, then reshape, resample and repair it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.core.execution import new_work_dir
from monthwise.operators import reshape
from monthwise.plans.preparation import prepare_panel
from monthwise.plans.releases import ingest_releases, merge_releases
from monthwise.plans.repair import repair_panel
from monthwise.queries.common_sql import (
    CALENDAR_CTE,
    MONTH_PATTERN,
    OBSERVED_CTE,
    WIDE_CELLS_CTE,
    first_day,
    label,
    pad_zip,
)
from monthwise.sources.tables import read_table, read_tables


def prepare_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table into a monthly panel with holiday counts and write it as CSV."""
    wide, holidays = read_tables(spark, data_dir, "region_values", "holidays")
    return prepare_panel(wide, holidays, new_work_dir(spark, "long-panel")).rows


PREPARE_LONG_PANEL_SQL = f"""
WITH {WIDE_CELLS_CTE}, {CALENDAR_CTE}
SELECT zip, city, state, {label("k")} AS year_month, v AS median_value,
    if(v IS NULL, NULL, coalesce(holidays, 0)) AS cnt_holidays
FROM cells LEFT JOIN calendar USING (k)
"""


def unpivot_observed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table into dated rows, dropping missing values."""
    return reshape.get_observed_cells(read_table(spark, data_dir, "region_values"))


UNPIVOT_OBSERVED_CELLS_SQL = f"""
WITH {WIDE_CELLS_CTE}
SELECT regionid, zip, {first_day("k")} AS month_of, v AS median_value FROM cells WHERE v IS NOT NULL
"""


def profile_wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, missing count and value range of each wide table column."""
    return reshape.profile_columns(read_table(spark, data_dir, "region_values"))


PROFILE_WIDE_COLUMNS_SQL = """
WITH described AS (
    SELECT name AS column_name, cid + 1 AS column_no,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END
            AS data_type,
        regexp_full_match(name, 'm_[0-9]{4}_[0-9]{2}_[0-9]{2}') AS is_month
    FROM pragma_table_info('region_values')),
texts AS (
    SELECT * FROM (SELECT COLUMNS(*)::varchar FROM region_values)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))),
cells AS (
    SELECT *, if(is_month, try_cast(cell AS double), NULL) AS v
    FROM described LEFT JOIN texts USING (column_name))
SELECT column_name, column_no, data_type, is_month,
    count(cell) FILTER (v IS NULL OR NOT isnan(v)) AS filled,
    (SELECT count(*) FROM region_values) - filled AS missing,
    min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
    avg(v) FILTER (isfinite(v)) AS mean_value
FROM cells GROUP BY column_name, column_no, data_type, is_month
"""


def _release_cells_cte(required: list[str]) -> str:
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    null_tokens = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null')"
    decimal_pattern = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
    return f"""split AS (
    SELECT *, regexp_full_match(line || ',', '(?:(?:{field_pattern}),)+') AS well_quoted,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '({field_pattern}),', 1)] AS fields
    FROM region_csv_lines),
named AS (
    SELECT d.file_name, d.line_no, d.release_date,
        d.fields[list_position(h.fields, 'RegionName')] AS code,
        d.fields[list_position(h.fields, 'City')] AS city,
        d.fields[list_position(h.fields, 'State')] AS state,
        unnest(h.fields) AS heading, unnest(d.fields) AS cell
    FROM split d JOIN split h ON h.file_name = d.file_name AND h.is_header AND NOT d.is_header
    WHERE h.well_quoted AND list_has_all(h.fields, {required})
        AND d.well_quoted AND len(d.fields) = len(h.fields)),
cells AS (
    SELECT file_name, line_no, heading[1:7] AS year_month, release_date, {pad_zip("code")} AS zip,
        if(city IN {null_tokens}, NULL, city) AS city, if(state IN {null_tokens}, NULL, state) AS state,
        if(cell IN {null_tokens}, NULL, try_cast(cell AS double)) AS median_value
    FROM named
    WHERE regexp_full_match(heading, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND try_cast(heading AS date) IS NOT NULL
    QUALIFY bool_and(cell IN {null_tokens} OR regexp_full_match(cell, {decimal_pattern}))
        OVER (PARTITION BY file_name, line_no))"""


def ingest_wide_csv_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, unpivot and store raw CSV release lines that conform to their file's header."""
    lines = read_table(spark, data_dir, "region_csv_lines")
    return ingest_releases(lines, new_work_dir(spark, "releases")).rows


INGEST_WIDE_CSV_RELEASES_SQL = f"""
WITH {_release_cells_cte(["RegionName", "City", "State"])} SELECT * FROM cells
"""


def merge_wide_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all releases into a stored panel, keeping the latest values and counting revisions."""
    lines = read_table(spark, data_dir, "region_csv_lines")
    return merge_releases(lines, new_work_dir(spark, "merged-releases")).rows


MERGE_WIDE_RELEASES_SQL = f"""
WITH {_release_cells_cte(["RegionName"])},
stated AS (SELECT zip, year_month, release_date, max(median_value) AS v FROM cells GROUP BY ALL),
compared AS (
    SELECT *, row_number() OVER w > 1 AND v IS DISTINCT FROM lag(v) OVER w AS revises
    FROM stated WINDOW w AS (PARTITION BY zip, year_month ORDER BY release_date))
SELECT zip, year_month, last(v ORDER BY release_date) AS median_value,
    max(release_date) AS release_date, count(*) FILTER (revises)::int AS revisions
FROM compared GROUP BY zip, year_month
"""


def panel_to_wide_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel to one row per zip and year, with one column per calendar month."""
    return reshape.pivot_by_year(read_table(spark, data_dir, "zip_months"))


PANEL_TO_WIDE_BY_YEAR_SQL = f"""
WITH {OBSERVED_CTE}
SELECT zip, k // 12 AS calendar_year,
    {", ".join(f"max(v) FILTER (k % 12 = {month}) AS m{month + 1:02d}" for month in range(12))}
FROM observed GROUP BY ALL
"""


def resample_to_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the panel and its holiday feature to quarterly frequency."""
    return reshape.to_quarterly_panel(
        *read_tables(spark, data_dir, "zip_months", "holidays")
    )


RESAMPLE_TO_QUARTERS_SQL = f"""
WITH {OBSERVED_CTE}, {CALENDAR_CTE},
quarters AS (
    SELECT zip, k // 3 AS q, count(*)::int AS months, avg(v) AS mean_value,
        arg_max(v, k) AS closing_value
    FROM observed GROUP BY ALL)
SELECT zip, {first_day("q * 3")} AS quarter_start, months, mean_value, closing_value,
    (SELECT coalesce(sum(holidays), 0) FROM calendar WHERE k // 3 = q)::int AS cnt_holidays
FROM quarters
"""


def repair_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize key formats, deduplicate by zip and month, and store the result."""
    panel, holidays = read_tables(spark, data_dir, "zip_months", "holidays")
    return repair_panel(panel, holidays, new_work_dir(spark, "repaired")).rows


def _parse_month_sql(column: str) -> str:
    """Build SQL that parses common date formats to yyyy-MM, or null for invalid dates."""
    trimmed = f"trim({column}, ' ')"
    year = "([0-9]{4})"
    part = "([0-9]{1,2})"
    replacements = {
        f"{year}[-/]{part}": r"\1-\2-1",
        f"{year}([0-9][0-9])": r"\1-\2-1",
        f"{year}-{part}-{part}": r"\1-\2-\3",
        f"{year}/{part}/{part}": r"\1-\2-\3",
        f"{year}([0-9][0-9])([0-9][0-9])": r"\1-\2-\3",
        f"{part}/{part}/{year}": r"\3-\1-\2",
    }
    cases = " ".join(
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN regexp_replace({trimmed}, '{pattern}', '{repl}')"
        for pattern, repl in replacements.items()
    )
    date_expr = f"try_cast(CASE {cases} END AS date)"
    return f"if(year({date_expr}) > 0, strftime({date_expr}, '%Y-%m'), NULL)"


REPAIR_PANEL_KEYS_SQL = f"""
WITH readable AS (
    SELECT {pad_zip("trim(zip, ' ')")} AS code, {_parse_month_sql("year_month")} AS month,
        code IS DISTINCT FROM zip OR NOT regexp_full_match(year_month, {MONTH_PATTERN}) AS repaired,
        if(isfinite(median_value), median_value, NULL) AS v
    FROM zip_months),
cells AS (
    SELECT code, month, coalesce(max(v) FILTER (NOT repaired), max(v)) AS v,
        count(*) AS source_rows, count(*) FILTER (repaired) AS repaired_rows
    FROM readable WHERE month IS NOT NULL GROUP BY code, month),
calendar AS (
    SELECT {_parse_month_sql("holiday_date")} AS month, count(holiday_name)::int AS holidays
    FROM holidays GROUP BY 1)
SELECT code AS zip, month AS year_month, v AS median_value,
    if(v IS NULL, NULL, coalesce(holidays, 0)) AS cnt_holidays, source_rows, repaired_rows
FROM cells LEFT JOIN calendar USING (month)
"""
