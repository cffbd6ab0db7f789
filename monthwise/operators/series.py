"""Convert panel rows into one dense array per series, indexed by calendar month.

An observation is the maximum finite value for a zip and month. Rows are first reduced into
twelve-month blocks by a plain hash aggregate. Partial aggregation runs before any shuffle, so
duplicate rows and hot keys are reduced map-side. Only blocks are ever collected into an array, and
their count is bounded by the calendar range.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once, explode_positions
from monthwise.functions.arrays import null_array, non_null_positions
from monthwise.functions.columns import named, quoted
from monthwise.functions.months import (
    MONTHS_PER_YEAR,
    format_month,
    is_month,
    month_number,
    month_start,
)
from monthwise.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    positive_or_null,
)


def has_valid_key() -> Column:
    """Return whether a row has a non-null zip and a well-formed month. The result is never null."""
    return F.isnotnull("zip") & is_month("year_month")


def filter_valid_keys(
    panel: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Keep rows with a zip and a valid month in the range, and add the month number as `month`.

    The bounds are compared as strings so that the predicates are pushed down to the file scan.
    """
    if first is not None:
        panel = panel.filter(F.col("year_month") >= format_month(max(first, 0)))
    if last is not None:
        panel = panel.filter(F.col("year_month") <= format_month(last))
    return panel.filter(has_valid_key()).withColumn("month", month_number("year_month"))


def filter_valid_values(
    panel: DataFrame,
    first: int | None = None,
    last: int | None = None,
    positive: bool = False,
) -> DataFrame:
    """Keep rows with a valid key and a finite value, which must exceed zero if `positive` is set."""
    is_valid = is_positive if positive else is_finite
    return filter_valid_keys(panel.filter(is_valid("median_value")), first, last)


def _pivot_to_array(
    combine: str, column: str, pivot_column: str, slots: Iterable[int]
) -> Column:
    """Build an array with one aggregate of `column` per value of `pivot_column` in `slots`.

    Uses the SQL-only FILTER clause so that each row updates one slot instead of all of them.
    """
    slot_exprs = (
        f"{combine}({quoted(column)}) FILTER (WHERE {pivot_column} = {slot})"
        for slot in slots
    )
    return F.expr(f"array({', '.join(slot_exprs)})")


def build_period_blocks(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    period: str = "month",
    combine: str = "max",
) -> DataFrame:
    """Aggregate each column into an array per key and twelve-period `block`.

    For monthly data, a block is a calendar year. `combine` names the aggregate function applied
    within each period. `start` and `stop` are the first and last periods that have a row.
    """
    index_cols = {
        "block": F.floor(F.col(period) / MONTHS_PER_YEAR).cast("int"),
        "slot": F.pmod(period, MONTHS_PER_YEAR),
    }
    array_aggs = (
        _pivot_to_array(combine, name, "slot", range(MONTHS_PER_YEAR)).alias(name)
        for name in columns
    )
    return (
        df.withColumns(index_cols)
        .groupBy(*map(quoted, key), "block")
        .agg(*array_aggs, F.min(period).alias("start"), F.max(period).alias("stop"))
    )


def explode_yearly_blocks(yearly_blocks: DataFrame, column: str) -> DataFrame:
    """Explode the array `column` of yearly blocks into one row per `month` with a non-null `value`."""
    exploded = explode_positions(yearly_blocks, column, "slot").filter(
        F.isnotnull("value")
    )
    return exploded.withColumn(
        "month", F.col("block") * MONTHS_PER_YEAR + F.col("slot")
    ).drop(column)


def get_observations(
    panel: DataFrame,
    first: int | None = None,
    last: int | None = None,
    positive: bool = False,
) -> DataFrame:
    """Return `zip`, `month` and `value` for every observation in the range."""
    yearly_blocks = build_period_blocks(
        filter_valid_values(panel, first, last, positive), ["zip"], ["median_value"]
    )
    return explode_yearly_blocks(yearly_blocks, "median_value").select(
        "zip", "month", "value"
    )


def _concat_blocks(column: str) -> Column:
    """Concatenate a column of the sorted `blocks` from `start` to `stop`, padding gaps with nulls."""

    def pad_preceding_gap(block: Column, index: Column) -> Column:
        missing_blocks = F.zeroifnull(
            block["block"] - F.get("blocks", index - 1)["block"] - 1
        )
        return F.concat(null_array(missing_blocks * MONTHS_PER_YEAR), block[column])

    flattened = F.flatten(F.transform("blocks", pad_preceding_gap))
    return F.slice(
        flattened,
        F.pmod("start", MONTHS_PER_YEAR) + 1,
        F.col("stop") - F.col("start") + 1,
    )


def build_dense_series(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    period: str = "month",
    combine: str = "max",
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with `start`, an array per column and the minimum of each label.

    Each array has an element for every period from the key's first row to its last, with null
    for missing values. Rows with a null period contribute only to the labels.
    """
    key_cols = list(map(quoted, key))
    label_aggs = [F.min(named(name)).alias(name) for name in labels]
    range_aggs = F.min("start").alias("start"), F.max("stop").alias("stop")
    # Repartition the blocks first, since a partial collect_list would not reduce the shuffle size.
    blocks = build_period_blocks(
        df, [*key, *labels], columns, period, combine
    ).repartition(*key_cols)
    if labels:
        array_aggs = (
            _aggregate_elementwise(combine, name).alias(name) for name in columns
        )
        blocks = blocks.groupBy(*key_cols, "block").agg(
            *array_aggs, *range_aggs, *label_aggs
        )
    block_struct = F.when(
        F.isnotnull("block"), F.struct("block", *map(quoted, columns))
    )
    grouped = blocks.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(block_struct)).alias("blocks"),
        *range_aggs,
        *label_aggs,
    )
    array_cols = {name: _concat_blocks(name) for name in columns}
    return add_once(grouped.filter(F.isnotnull("start")), **array_cols).drop(
        "blocks", "stop"
    )


def _aggregate_elementwise(combine: str, column: str) -> Column:
    slot_exprs = (
        f"{combine}(get({quoted(column)}, {slot}))" for slot in range(MONTHS_PER_YEAR)
    )
    return F.expr(f"array({', '.join(slot_exprs)})")


def _month_if(condition: Column, first: int | None, last: int | None) -> Column:
    month = F.col("month")
    return F.when(
        condition & month.between(first or 0, month if last is None else last), month
    )


def build_monthly_series(
    panel: DataFrame,
    first: int | None = None,
    last: int | None = None,
    positive: bool = False,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return `zip`, `start` and `target`, spanning each zip's first to last observation in the range.

    `labels` are aggregated as in `get_series_labels`, but without a second scan.
    """
    if labels:
        has_valid_value = (is_positive if positive else is_finite)("median_value")
        rows = filter_valid_keys(panel).withColumn(
            "month", _month_if(has_valid_value, first, last)
        )
    else:
        rows = filter_valid_values(panel, first, last, positive)
    cells = rows.withColumn("target", F.col("median_value"))
    return build_dense_series(cells, ["zip"], ["target"], labels=labels)


def build_series_for_all_zips(panel: DataFrame, first: int, last: int) -> DataFrame:
    """Like `build_monthly_series`, but zips with no observation in the range get an array of nulls."""
    target = F.when(F.col("month").between(first, last), finite_or_null("median_value"))
    clamped_month = F.least(F.greatest("month", F.lit(first)), F.lit(last))
    cells = filter_valid_keys(panel).select(
        "zip", target.alias("target"), clamped_month.alias("month")
    )
    return build_dense_series(cells, ["zip"], ["target"])


def build_series_with_features(
    panel: DataFrame,
    features: Sequence[str],
    last: int | None = None,
    positive: bool = False,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Build `target` and an array per feature, spanning each zip's first to last row.

    Rows without a valid value also count towards the span.
    """
    valid_or_null = positive_or_null if positive else finite_or_null
    if labels:
        rows = filter_valid_keys(panel).withColumn(
            "month", _month_if(F.lit(True), None, last)
        )
    else:
        rows = filter_valid_keys(panel, last=last)
    cells = rows.select(
        "zip",
        "month",
        *map(quoted, labels),
        valid_or_null("median_value").alias("target"),
        *(finite_or_null(named(name).cast("double")).alias(name) for name in features),
    )
    return build_dense_series(cells, ["zip"], ["target", *features], labels=labels)


def collect_month_values(
    panel: DataFrame, months: Sequence[int], positive: bool = False
) -> DataFrame:
    """Pivot each zip's observations for a short list of months into `target`, in a single shuffle."""
    filtered = panel.filter(
        F.col("year_month").isin([format_month(month) for month in months])
    )
    rows = filter_valid_values(filtered, min(months), max(months), positive)
    return rows.groupBy("zip").agg(
        _pivot_to_array("max", "median_value", "month", months).alias("target")
    )


def get_series_labels(panel: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the minimum non-null value of each label column per zip."""
    counts = filter_valid_keys(panel).groupBy("zip", *labels).count()
    # min() on strings uses a sort aggregate. Referencing the count stops Spark from optimizing
    # away the hash aggregate above, which leaves only about one row per zip to sort.
    distinct_labels = counts.filter(F.col("count") > 0)
    return distinct_labels.groupBy("zip").agg(
        *(F.min(name).alias(name) for name in labels)
    )


def observed_elements(series: DataFrame) -> DataFrame:
    """Return one row per observation with its `position` and `value`, retaining `target`."""
    return explode_positions(series, "target").filter(F.isnotnull("value"))


def explode_observed_spans(series: DataFrame) -> DataFrame:
    """Like `observed_elements`, plus `next_position` and `next_value` (null for the last observation)."""
    with_positions = add_once(series, positions=non_null_positions("target"))
    next_position = F.get("positions", F.col("ordinal") + 1)
    endpoint_cols = {
        "value": F.get("target", "position"),
        "next_position": next_position,
        "next_value": F.get("target", next_position),
    }
    spans = explode_positions(
        with_positions, "positions", "ordinal", "position"
    ).withColumns(endpoint_cols)
    return spans.drop("positions", "ordinal")


def values_at_offsets(offsets: Iterable[int], column: str = "target") -> list[Column]:
    """Return the array element at each month offset from `position`. Negative offsets are lags."""
    position = F.col("position")
    return [F.get(column, position + offset) for offset in offsets]


def position_date(position: Column | None = None) -> Column:
    """Return the first day of the month at a series position, defaulting to the `position` column."""
    return month_start(
        F.col("start") + (F.col("position") if position is None else position)
    )
