"""Prediction records: the JSON lines that a batch scorer writes, one per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import (
    add_once,
    explode_positions,
    repartition_small_scan,
    union_all,
)
from monthwise.core.skew import SizedCheckpoint, join_lookup, checkpoint_and_measure
from monthwise.functions.arrays import array_head, array_count_non_null
from monthwise.functions.columns import ColumnOrName, is_true
from monthwise.functions.months import (
    format_month,
    is_month,
    month_of_date,
    month_start,
)
from monthwise.operators.profiling import summarize_observed_months
from monthwise.operators.series import filter_valid_keys
from monthwise.settings import QUANTILES, TIMELINE, Timeline

# Scorer output format: file suffix, top-level forecast key, and quantile level of the median.
OUTPUT_SUFFIX = "json.out"
FORECAST_KEY = "SageMakerOutput"
MEDIAN_LEVEL = "0.5"

_JSON_OBJECT = "map<string, variant>"
_LEVELS_PATH = f".{FORECAST_KEY}.quantiles"
_PREDICTION_SCHEMA = f"zip variant, {FORECAST_KEY} struct<quantiles: {_JSON_OBJECT}>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_LIST_PATTERN = "^ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL[(0-9,)]+)>$"


def prediction_records(scores: DataFrame) -> DataFrame:
    """Convert `zip` and the quantile arrays to the prediction record schema for JSON output."""
    levels = (
        F.col(name).alias(str(percent / 100)) for name, percent in QUANTILES.items()
    )
    forecast = F.struct(F.struct(*levels).alias("quantiles"))
    return scores.select(forecast.alias(FORECAST_KEY), "zip")


def _is_number_list(variant: Column) -> Column:
    return is_true(F.schema_of_variant(variant).rlike(_NUMBER_LIST_PATTERN))


def _get_json_field(path: str, data_type: str) -> Column:
    return F.try_variant_get("json", f"$[0]{path}", data_type)


def parse_lines(lines: DataFrame, suffix: str = OUTPUT_SUFFIX) -> DataFrame:
    """Add `is_output`, `well_formed`, `zip` (if a string) and `levels` (the quantiles object).

    Lines are parsed as variants to preserve JSON types; `from_json` would coerce a numeric zip to
    a string. The parser ignores content after the first value, so each line is wrapped in an array
    with its hash as a sentinel. The sentinel comes second only if the line is exactly one value.
    The variant parser rejects duplicate keys, so lines it cannot parse fall back to `from_json`.
    """
    sentinel = F.xxhash64("line")
    wrapped = F.concat(
        F.lit("["), "line", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.equal_null(
        F.try_variant_get("json", "$[1]", "bigint"), sentinel
    )
    elements = F.when(
        F.isnull("json"), F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    )
    first = F.get("texts", 0)
    second = F.get("texts", 1)
    use_fallback = is_true(first.startswith("{") & (second == sentinel.cast("string")))
    parsed = (
        add_once(lines, json=F.try_parse_json(wrapped))
        .transform(add_once, texts=elements)
        .transform(
            add_once,
            again=F.when(use_fallback, F.from_json("line", _PREDICTION_SCHEMA)),
        )
        .transform(
            add_once,
            well_formed=use_fallback
            | is_single_value & _get_json_field("", _JSON_OBJECT).isNotNull(),
            key=F.coalesce(_get_json_field(".zip", "variant"), "again.zip"),
            levels=F.coalesce(
                _get_json_field(_LEVELS_PATH, _JSON_OBJECT), f"again{_LEVELS_PATH}"
            ),
        )
    )
    has_string_key = F.col("well_formed") & (F.schema_of_variant("key") == "STRING")
    return (
        parsed.withColumn("is_output", F.col("file_name").endswith(suffix))
        .withColumn("zip", F.when(has_string_key, F.col("key").cast("string")))
        .drop("json", "texts", "again", "key")
    )


def parse_medians(lines: DataFrame, suffix: str = OUTPUT_SUFFIX) -> DataFrame:
    """Parse lines with `parse_lines` and extract only the median forecast.

    `listed` is the length of the median array, if present. `median` is the array itself, if it
    contains only numbers and nulls. `reason` is the rejection reason for lines with no forecast.
    """
    raw_median = F.try_element_at("levels", F.lit(MEDIAN_LEVEL))
    length = F.coalesce(
        F.array_size("median"), F.array_size(raw_median.try_cast("array<variant>"))
    )
    reason = (
        F.when(~F.col("is_output"), "not_output_file")
        .when(~F.col("well_formed"), "malformed")
        .when(F.isnull("zip"), "no_zip")
        .when(F.isnull("median"), "no_median")
        .when(F.array_size("median") == 0, "empty_median")
    )
    median = F.when(_is_number_list(raw_median), raw_median.try_cast("array<double>"))
    parsed = add_once(parse_lines(lines, suffix), median=median)
    return parsed.withColumns({"listed": length, "reason": reason}).drop("levels")


def classify_lines(lines: DataFrame, suffix: str = OUTPUT_SUFFIX) -> DataFrame:
    """Return compact `parse_medians` output for jobs, keeping raw text only for invalid lines."""
    invalid_line = F.when(F.isnotnull("reason"), F.col("line"))
    return parse_medians(repartition_small_scan(lines), suffix).select(
        "file_name", "line_no", "zip", "median", "reason", invalid_line.alias("line")
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a usable forecast."""
    return parsed.filter(F.isnull("reason")).select(
        "file_name", "line_no", "zip", "median"
    )


def unusable_lines(parsed: DataFrame) -> DataFrame:
    """Return lines with no usable forecast, with their file, line number and rejection reason."""
    return parsed.filter(F.isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line"
    )


def forecast_date(timeline: Timeline, position: Column | None = None) -> Column:
    """Return the month start date for a forecast array index (default: the `position` column)."""
    position = F.col("position") if position is None else position
    return month_start(position + timeline.first_forecast)


def filter_to_horizon(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Keep rows with valid keys within the horizon and add their forecast array `position`."""
    horizon_rows = filter_valid_keys(
        df, timeline.first_forecast, timeline.last_forecast
    )
    return horizon_rows.withColumn("position", F.col("month") - timeline.first_forecast)


def explode_forecast(
    df: DataFrame, values: ColumnOrName, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Explode a forecast array into rows with `month_of` and `predicted`, up to the horizon."""
    exploded = explode_positions(
        df, array_head(values, timeline.horizon), value="predicted"
    )
    return exploded.withColumn("month_of", forecast_date(timeline)).drop("position")


def explode_quantiles(
    lines: DataFrame, timeline: Timeline = TIMELINE, suffix: str = OUTPUT_SUFFIX
) -> DataFrame:
    """Explode each prediction record into one row per quantile level and forecast month."""
    all_numeric = F.forall(F.map_values("levels"), _is_number_list)
    levels = (
        parse_lines(repartition_small_scan(lines), suffix)
        .filter(F.col("is_output") & F.isnotnull("zip") & all_numeric)
        .select("*", F.explode("levels").alias("quantile_level", "listed"))
    )
    rows = explode_forecast(levels, F.col("listed").try_cast("array<double>"), timeline)
    return rows.select(
        "file_name", "line_no", "quantile_level", "month_of", "zip", "predicted"
    )


def attach_predictions(
    panel: DataFrame, medians: SizedCheckpoint, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Left join predictions to the panel, adding `month_of` and `predicted` (null if unmatched).

    `medians` has a `zip` and a `median` array per prediction record. The arrays are joined without
    being exploded, and a panel row is repeated for each matching record.
    """
    month_of = F.when(is_month("year_month"), F.col("year_month").try_cast("date"))
    offset = month_of_date("month_of") - timeline.first_forecast
    can_match = offset.between(0, timeline.horizon - 1) & F.isnotnull("zip")
    rows = panel.withColumn("month_of", month_of).withColumn(
        "position", F.when(can_match, offset)
    )
    forecasts = medians.frame.select(F.col("zip").alias("scored_zip"), "median")
    join_cond = [
        F.col("zip") == F.col("scored_zip"),
        F.col("position") < F.array_size("median"),
    ]
    if medians.fits_broadcast:
        joined = rows.join(F.broadcast(forecasts), join_cond, "left")
    else:
        # Both sides may be skewed on zip, which AQE can only handle in an inner join.
        # Unmatched rows are computed separately, and the large history is never shuffled.
        first, last = map(
            format_month, (timeline.first_forecast, timeline.last_forecast)
        )
        horizon_rows = rows.filter(
            F.col("year_month").between(first, last) & F.isnotnull("position")
        )
        max_lengths = medians.frame.groupBy("zip").agg(
            F.max(F.array_size("median")).alias("reach")
        )
        unmatched = join_lookup(
            horizon_rows, checkpoint_and_measure(max_lengths), ["zip"]
        ).filter(F.col("position") >= F.zeroifnull("reach"))
        joined = union_all(
            [
                horizon_rows.join(forecasts, join_cond),
                unmatched,
                rows.filter(F.isnull("position")),
            ]
        )
    return joined.withColumn("predicted", F.get("median", "position")).drop(
        "position", "scored_zip", "median", "reach"
    )


def audit_files(
    lines: DataFrame, timeline: Timeline = TIMELINE, suffix: str = OUTPUT_SUFFIX
) -> DataFrame:
    """Count each file's complete prediction records, and its remaining lines by error type."""
    is_complete = (F.col("listed") == timeline.horizon) & (
        array_count_non_null("median") == timeline.horizon
    )
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.isnull("zip"), "no_zip")
        .when(F.isnull("listed"), "no_median")
        .when(is_complete, "complete")
        .otherwise("incomplete")
    )
    status_counts = (
        F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(name)
        for name in ("malformed", "no_zip", "no_median", "incomplete", "complete")
    )
    return (
        parse_medians(repartition_small_scan(lines), suffix)
        .groupBy("file_name", "is_output", "zip", status.alias("kind"))
        .count()
        .groupBy("file_name", "is_output")
        .agg(
            F.sum("count").alias("line_count"),
            *status_counts,
            F.count_if(F.col("kind") == "complete").alias("zips"),
        )
    )


def audit_coverage(
    lines: DataFrame,
    panel: DataFrame,
    timeline: Timeline = TIMELINE,
    suffix: str = OUTPUT_SUFFIX,
) -> DataFrame:
    """Report zips that are unknown, scored without history, scored repeatedly or not scored."""
    scored = (
        parse_medians(repartition_small_scan(lines), suffix)
        .filter(F.col("is_output") & F.isnotnull("zip") & (F.col("listed") > 0))
        .groupBy("zip")
        .count()
    )
    train_months = F.col("train_months")
    line_count = F.zeroifnull("count")
    problem = (
        F.when(train_months.isNull(), "unknown_zip")
        .when((line_count > 0) & (train_months == 0), "no_history")
        .when(line_count > 1, "scored_twice")
        .when((line_count == 0) & (train_months > 0), "not_scored")
    )
    return (
        summarize_observed_months(panel, timeline)
        .join(scored, "zip", "full")
        .select(
            "zip",
            problem.alias("problem"),
            F.zeroifnull(train_months).alias("train_months"),
            line_count.alias("line_count"),
        )
        .filter(F.isnotnull("problem"))
    )
