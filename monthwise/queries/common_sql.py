"""Common table expressions shared by the reference SQL queries.

`k` is the month index, defined as 12 * year + month - 1.
"""

from monthwise.operators.predictions import FORECAST_KEY

CUTOFF = "(2017 * 12 + 11)"
MONTH_PATTERN = "'[0-9]{4}-(0[1-9]|1[0-2])'"


def first_day(month_index: str) -> str:
    """Return SQL that converts a month index to the first day of that month."""
    return f"make_date(({month_index}) // 12, ({month_index}) % 12 + 1, 1)"


def label(month_index: str) -> str:
    """Return SQL that formats a month index as yyyy-MM."""
    return f"strftime({first_day(month_index)}, '%Y-%m')"


def number(date_expr: str) -> str:
    """Return SQL that parses a string starting with yyyy-MM into a month index."""
    return f"(try_cast({date_expr}[1:4] AS int) * 12 + try_cast({date_expr}[6:7] AS int) - 1)"


def pad_zip(zip_code: str) -> str:
    """Return SQL that left-pads a zip code with zeros to at least five characters."""
    return f"repeat('0', greatest(5 - length(coalesce({zip_code}, '')), 0)) || coalesce({zip_code}, '')"


KEYED_CTE = f"""keyed AS (
    SELECT *, {number("year_month")} AS k FROM zip_months
    WHERE zip IS NOT NULL AND regexp_full_match(year_month, {MONTH_PATTERN}))"""

OBSERVED_CTE = f"""{KEYED_CTE},
observed AS (
    SELECT zip, k, max(median_value) AS v FROM keyed WHERE isfinite(median_value) GROUP BY ALL)"""

POSITIVE_CTE = f"""{OBSERVED_CTE},
positive AS (SELECT * FROM observed WHERE v > 0)"""

PLACES_CTE = "places AS (SELECT zip, min(state) AS state, min(city) AS city FROM keyed GROUP BY zip)"

CALENDAR_CTE = f"""calendar AS (
    SELECT {number("holiday_date")} AS k, count(holiday_name)::int AS holidays FROM holidays
    WHERE regexp_full_match(holiday_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND try_cast(holiday_date AS date) IS NOT NULL
    GROUP BY 1)"""

WIDE_CELLS_CTE = f"""cells AS (
    SELECT * EXCLUDE (cell), {pad_zip("regionname")} AS zip, {number("heading[3:]")} AS k,
        if(isnan(cell), NULL, cell) AS v
    FROM region_values UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^m_[0-9_]+$'))))"""

FORECAST_MONTHS_CTE = f"""forecasts AS (
    SELECT * FROM trial_forecasts WHERE zip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trial_id, zip ORDER BY forecast_id DESC) = 1),
forecast_months AS (
    SELECT trial_id, zip, step::int AS step, {CUTOFF} + step AS k,
        p10[step] AS p10, p50[step] AS p50, p90[step] AS p90
    FROM (SELECT *, unnest(range(1, 37)) AS step FROM forecasts))"""

PAIRS_CTE = f"""{OBSERVED_CTE}, {FORECAST_MONTHS_CTE},
paired AS (
    SELECT *, p50 - v AS e FROM forecast_months JOIN observed USING (zip, k) WHERE isfinite(p50))"""

UPDATES_CTE = f"""updates AS (
    SELECT DISTINCT *, {number("year_month")} AS k FROM value_updates
    WHERE zip IS NOT NULL AND regexp_full_match(year_month, {MONTH_PATTERN})
        AND (median_value IS NULL OR isfinite(median_value)))"""

LAST_UPDATES_CTE = f"""{UPDATES_CTE},
last_updates AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY zip, k ORDER BY published_at DESC, update_id DESC) = 1)"""


def baseline_cte(runs_sql: str) -> str:
    """Build the `predicted` CTE: seasonal baseline forecasts and errors over `observed` for each
    (zip, cut, season, context_length) row of `runs_sql`."""
    return f"""runs AS ({runs_sql}),
shifts AS (
    SELECT r.*, quantile_disc(a.v - b.v, [0.1, 0.5, 0.9]) AS shift
    FROM runs r
    JOIN observed a ON a.zip = r.zip AND a.k <= r.cut AND a.k > r.cut - r.context_length
    JOIN observed b ON b.zip = a.zip AND b.k = a.k - r.season
    GROUP BY ALL),
predicted AS (
    SELECT s.*, s.cut + s.step AS k, actual.v AS actual, base.v + shift[1] AS p10,
        base.v + shift[2] AS p50, base.v + shift[3] AS p90, base.v + shift[2] - actual.v AS e
    FROM (SELECT *, unnest(range(1, 37)) AS step FROM runs) s
    LEFT JOIN shifts USING (zip, cut, season, context_length)
    LEFT JOIN observed base
        ON base.zip = s.zip AND base.k = s.cut - s.season + 1 + (s.step - 1) % s.season
    LEFT JOIN observed actual ON actual.zip = s.zip AND actual.k = s.cut + s.step)"""


def frequency_index_cte(cte_name: str, column: str, source_table: str) -> str:
    """Build a CTE that maps a column's non-null labels to codes, in descending order of frequency."""
    return f"""{cte_name} AS (
    SELECT {column} AS label,
        (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::int AS code
    FROM {source_table} WHERE {column} IS NOT NULL GROUP BY {column})"""


def label_code(column: str, index_name: str) -> str:
    """Return SQL that looks up a label's code in a `frequency_index_cte`, or the index size if unseen."""
    lookup_sql = f"SELECT code FROM {index_name} i WHERE i.label = {column}"
    return f"coalesce(({lookup_sql}), (SELECT count(*)::int FROM {index_name}))"


PREDICTION_LINES_CTE = f"""parsed AS (
    SELECT *, ends_with(file_name, 'json.out') AS is_output,
        CASE WHEN json_valid(line) THEN line::json END AS doc
    FROM forecast_lines),
records AS (
    SELECT file_name, line_no, is_output, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        if(json_type(doc, '$.zip') = 'VARCHAR', doc ->> '$.zip', NULL) AS zip,
        doc -> '$.{FORECAST_KEY}.quantiles' AS levels,
        if(json_type(levels, '$."0.5"') = 'ARRAY', levels -> '$."0.5"[*]', NULL) AS median
    FROM parsed)"""


def is_number_list(elements: str, nulls: bool = True) -> str:
    """Return SQL that checks whether a list of JSON values is all numeric, optionally allowing nulls."""
    allowed_types = "'DOUBLE', 'BIGINT', 'UBIGINT'" + (", 'NULL'" if nulls else "")
    return f"len([x FOR x IN {elements} IF coalesce(json_type(x), 'NULL') NOT IN ({allowed_types})]) = 0"
