"""Reshape between wide format (one column per month) and long format (one row per month)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import require_columns, repartition_small_scan, union_all
from monthwise.functions.arrays import array_literal
from monthwise.functions.columns import ColumnOrName, quoted
from monthwise.functions.months import (
    MONTHS_PER_QUARTER,
    MONTHS_PER_YEAR,
    format_month,
    parse_month_columns,
    month_start,
)
from monthwise.functions.numbers import count_non_null, finite_or_null, sum_non_null
from monthwise.functions.spellings import HEADER_DATE_FORMATS
from monthwise.functions.text import pad_zip
from monthwise.operators.calendar import with_holiday_count
from monthwise.operators.series import build_period_blocks, filter_valid_values
from monthwise.settings import WIDE, WideSpec


def _cell_array(expressions: Iterable[str]) -> Column:
    """Build an array of doubles from one SQL expression to avoid a JVM call per column."""
    return F.expr(f"array({', '.join(expressions)})").cast("array<double>")


def _explode_cells(
    wide: DataFrame, id_cols: Sequence[ColumnOrName], cells: Column
) -> DataFrame:
    """Explode `cells` into rows with `position` and `cell`, converting NaN to null."""
    packed = repartition_small_scan(wide.select(*id_cols, cells.alias("cells")))
    rows = packed.select(
        "*", F.posexplode_outer("cells").alias("position", "cell")
    ).drop("cells")
    return rows.withColumn("cell", F.nanvl("cell", F.lit(None)))


def ignored_columns(
    wide: DataFrame,
    used_cols: Iterable[str],
    date_formats: Sequence[str] = HEADER_DATE_FORMATS,
) -> list[str]:
    """Return the column names that are neither used as labels nor parseable as months."""
    months = parse_month_columns(wide.columns, date_formats)
    labels = set(map(str.lower, used_cols))
    return [
        name
        for name in wide.columns
        if name not in months and name.lower() not in labels
    ]


def unpivot_months(
    wide: DataFrame,
    id_cols: Sequence[ColumnOrName],
    date_formats: Sequence[str] = HEADER_DATE_FORMATS,
) -> DataFrame:
    """Unpivot months into rows of `id_cols`, `heading`, `month`, `year_month` and `median_value`.

    Empty cells are kept as null. This explodes a single array because `DataFrame.unpivot` would
    generate a separate projection for each of the hundreds of month columns.
    """
    months = parse_month_columns(wide.columns, date_formats)
    if not months:
        raise ValueError("the wide table has no month columns")
    month_numbers = list(months.values())
    date_cols = {
        "heading": F.get(array_literal(months, "string"), "position"),
        "month": F.get(array_literal(month_numbers, "int"), "position"),
        "year_month": F.get(
            array_literal(map(format_month, month_numbers), "string"), "position"
        ),
    }
    rows = _explode_cells(wide, id_cols, _cell_array(map(quoted, months)))
    return (
        rows.withColumns(date_cols)
        .withColumnRenamed("cell", "median_value")
        .drop("position")
    )


def to_long_panel(
    wide: DataFrame,
    holidays: DataFrame,
    null_with_target: bool = True,
    spec: WideSpec = WIDE,
) -> DataFrame:
    """Convert a wide table to a long panel with zero-padded zips and monthly holiday counts.

    By default the count is null wherever the value is null, so arrays that drop nulls stay aligned.
    """
    require_columns(wide.columns, [spec.key, *spec.labels], "the wide table")
    labels = list(map(quoted, spec.labels))
    cells = unpivot_months(
        wide, [pad_zip(quoted(spec.key)).alias("zip"), *labels], spec.spellings
    )
    rows = with_holiday_count(
        cells, holidays, "median_value" if null_with_target else None
    )
    return rows.select("zip", *labels, "year_month", "median_value", "cnt_holidays")


def get_observed_cells(wide: DataFrame) -> DataFrame:
    """Unpivot the wide table into one row per non-null value, with its month start date."""
    require_columns(wide.columns, ["regionid", "regionname"], "the wide table")
    return (
        unpivot_months(wide, ["regionid", pad_zip("regionname").alias("zip")])
        .filter(F.isnotnull("median_value"))
        .select(
            "regionid", "zip", month_start("month").alias("month_of"), "median_value"
        )
    )


def profile_columns(wide: DataFrame) -> DataFrame:
    """Profile column types, missing counts and month column statistics in a single scan."""
    months = parse_month_columns(wide.columns)
    cell_exprs, metadata = [], []
    for name, data_type in wide.dtypes:
        is_numeric = name in months or data_type in ("double", "float")
        cell_exprs.append(
            quoted(name) if is_numeric else f"nvl2({quoted(name)}, 0D, NULL)"
        )
        metadata.append({"name": name, "kind": data_type, "is_month": name in months})
    cells = _explode_cells(wide, [F.lit(1).alias("weight")], _cell_array(cell_exprs))
    # Add a placeholder row (null weight) per column so an empty table's columns are still profiled.
    placeholders = wide.sparkSession.range(len(cell_exprs), numPartitions=1).toDF(
        "position"
    )
    value = finite_or_null("cell")
    stats = (
        union_all([cells, placeholders])
        .groupBy(F.col("position").cast("int").alias("position"))
        .agg(
            F.count("weight").alias("row_count"),
            F.count("cell").alias("filled"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
        )
    )
    metadata_schema = "struct<name: string, kind: string, is_month: boolean>"
    column_metadata = F.get(array_literal(metadata, metadata_schema), "position")
    return stats.select(
        column_metadata["name"].alias("column_name"),
        (F.col("position") + 1).alias("column_no"),
        column_metadata["kind"].alias("data_type"),
        column_metadata["is_month"].alias("is_month"),
        "filled",
        (F.col("row_count") - F.col("filled")).alias("missing"),
        *(
            F.when(column_metadata["is_month"], F.col(name)).alias(name)
            for name in ("min_value", "max_value", "mean_value")
        ),
    )


def _build_yearly_blocks(panel: DataFrame) -> DataFrame:
    return build_period_blocks(filter_valid_values(panel), ["zip"], ["median_value"])


def pivot_by_year(panel: DataFrame) -> DataFrame:
    """Pivot to one row per zip and observed year, with monthly values in columns m01 to m12."""
    month_cols = (
        F.get("median_value", i).alias(f"m{i + 1:02d}") for i in range(MONTHS_PER_YEAR)
    )
    return _build_yearly_blocks(panel).select(
        "zip", F.col("block").alias("calendar_year"), *month_cols
    )


def to_quarterly_panel(panel: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute the mean value, closing value and holiday count per zip and observed quarter."""
    quarter_offset = F.col("slot")
    values = [
        F.get("median_value", quarter_offset + i) for i in range(MONTHS_PER_QUARTER)
    ]
    quarters = (
        _build_yearly_blocks(panel)
        .withColumn(
            "slot",
            F.explode(
                array_literal(range(0, MONTHS_PER_YEAR, MONTHS_PER_QUARTER), "int")
            ),
        )
        .withColumns(
            {
                "month": F.col("block") * MONTHS_PER_YEAR + quarter_offset,
                "months": count_non_null(values),
            }
        )
        .filter(F.col("months") > 0)
    )
    return with_holiday_count(
        quarters, holidays, months_per_period=MONTHS_PER_QUARTER
    ).select(
        "zip",
        month_start("month").alias("quarter_start"),
        "months",
        (sum_non_null(values) / F.col("months")).alias("mean_value"),
        F.coalesce(*reversed(values)).alias("closing_value"),
        "cnt_holidays",
    )
