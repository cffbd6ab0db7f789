"""Readers for CSV, JSON Lines and raw text files.

Schemas are always explicit and never inferred, so postal codes keep their leading zeros. A value
that does not match its declared type fails the read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.core.frames import add_once, require_columns, union_all
from monthwise.core.ranking import rank_within
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.columns import named, quoted
from monthwise.functions.months import DATE_PATTERN, parse_month_columns, real_date
from monthwise.functions.text import replace_null_markers
from monthwise.settings import CHANNELS, PANEL, WIDE, PanelSpec, WideSpec
from monthwise.sources.record_lines import parse_records
from monthwise.sources.sinks import CSV_DIALECT
from monthwise.sources.tables import TABLE_COLUMNS, to_ddl

RECORD_SCHEMA = (
    "zip string, start string, target array<double>, cat array<int>, "
    "dynamic_feat array<array<double>>"
)

# Spark reads both an empty field and this sentinel as null. The default nullValue is the empty
# string, which would turn a quoted "" into null as well.
_NULL_SENTINEL = "\x01"

# Record ID layout, from low to high bits: line number, file rank, channel index.
_LINE_BITS, _FILE_BITS = 36, 24


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read CSV files, requiring every file's header to match `columns`.

    `multiline` allows line breaks in quoted fields, but limits the read to one task per file.
    """
    return (
        spark.read.schema(to_ddl(columns))
        .options(**CSV_DIALECT, nullValue=_NULL_SENTINEL, multiLine=multiline)
        .csv(path, mode="FAILFAST", enforceSchema=False)
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_DIALECT).csv(path).columns


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV, treating every column in its header as a string."""
    return read_csv(spark, path, dict.fromkeys(_read_header(spark, path), "string"))


def _label_column(name: str, key: str) -> Column:
    """Lowercase a label column's name and replace null markers, except in the postal code key."""
    col = named(name)
    return (col if name.lower() == key.lower() else replace_null_markers(col)).alias(
        name.lower()
    )


def _parse_number(cell: Column) -> Column:
    cleaned = replace_null_markers(cell)
    error = F.raise_error(F.concat(F.lit("not a number in a month column: "), cell))
    return F.when(cleaned.isNotNull(), F.coalesce(cleaned.try_cast("double"), error))


def read_wide_csv(spark: SparkSession, path: str, spec: WideSpec = WIDE) -> DataFrame:
    """Read a wide CSV with string labels and numeric month columns, detected from the header."""
    header = _read_header(spark, path)
    require_columns(header, [spec.key], path)
    months = parse_month_columns(header, spec.spellings)
    raw_df = read_csv(spark, path, dict.fromkeys(header, "string"))
    return add_once(
        raw_df, _cells=F.transform(F.array(*map(quoted, months)), _parse_number)
    ).select(
        *(_label_column(name, spec.key) for name in header if name not in months),
        *(F.get("_cells", index).alias(name) for index, name in enumerate(months)),
    )


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a holiday calendar CSV with `holiday_name` and either `holiday_date` or `date`."""
    header = _read_header(spark, path)
    date_col = "date" if "date" in map(str.lower, header) else "holiday_date"
    require_columns(header, [date_col, "holiday_name"], path)
    return read_csv(spark, path, dict.fromkeys(header, "string")).select(
        F.col(date_col).alias("holiday_date"),
        replace_null_markers("holiday_name").alias("holiday_name"),
    )


def read_panel_csv(
    spark: SparkSession, path: str, spec: PanelSpec = PANEL, multiline: bool = False
) -> DataFrame:
    """Read a long panel with the `spec` columns in any order. Extra columns are read as strings."""
    header = _read_header(spark, path)
    require_columns(header, spec.column_types, path)
    declared_types = {name.lower(): dtype for name, dtype in spec.column_types.items()}
    columns = {name: declared_types.get(name.lower(), "string") for name in header}
    panel = read_csv(spark, path, columns, multiline)
    # Holiday counts are integers, but tools without a nullable integer type write them as 3.0.
    if "cnt_holidays" in declared_types:
        panel = panel.withColumn("cnt_holidays", F.col("cnt_holidays").try_cast("int"))
    return panel


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source `file_name` and `block` start offset to a file scan or stream."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` to `with_file_metadata` output, which must still be in read order.

    Large files are read in parallel blocks. The line number is the position within the block plus
    the line count of the file's preceding blocks, which avoids sorting a file or moving it to a
    single task.
    """
    checkpointed = checkpoint_and_measure(
        lines.withColumn("row_id", F.monotonically_increasing_id())
    )
    running_count = F.sum("held").over(Window.partitionBy("file_name").orderBy("block"))
    offset = running_count - F.col("held") - F.col("first_id") + 1
    offsets = (
        checkpointed.frame.groupBy("file_name", "block")
        .agg(F.count("*").alias("held"), F.min("row_id").alias("first_id"))
        .select("file_name", "block", offset.alias("shift"))
    )
    joined_df = join_lookup(
        checkpointed.frame, checkpointed.narrowed(offsets), ["file_name", "block"]
    )
    return joined_df.withColumn("line_no", F.col("row_id") + F.col("shift"))


def read_record_lines(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    """Parse a channel's lines as series records. Invalid lines keep their text and get a `reason`.

    `record_id` increases with file name and line number, so deduplication keeps the later record
    for a zip.
    """
    parsed_df = parse_records(
        with_file_metadata(spark.read.text(f"{folder}/{channel}").toDF("line"))
    )
    lines = with_line_numbers(
        parsed_df.withColumn("line", F.nvl2("reason", "line", F.lit(None)))
    )
    file_names = checkpoint_and_measure(
        lines.select(F.lit(channel).alias("channel"), "file_name").distinct()
    )
    file_ranks = file_names.narrowed(
        rank_within(file_names, ["channel"], ["file_name"])
    )
    file_id = F.col("rank") + (sorted(CHANNELS).index(channel) << _FILE_BITS)
    record_id = F.shiftleft(file_id, _LINE_BITS) + F.col("line_no")
    return join_lookup(lines, file_ranks, ["file_name"]).withColumn(
        "record_id", record_id
    )


def read_records(
    spark: SparkSession, folder: str, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Read series records from each channel's JSON Lines folder. Quoted numbers are accepted."""
    lines = union_all(read_record_lines(spark, folder, channel) for channel in channels)
    error = F.raise_error(
        F.format_string("%s: %s, line %d", "reason", "file_name", "line_no")
    )
    is_blank = F.trim("line") == ""
    is_record = F.when(F.isnull("reason"), True).when(is_blank, False).otherwise(error)
    return lines.filter(is_record).select(*TABLE_COLUMNS["series_records"])


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read files matching `pattern` into `file_name`, `line_no` and `line`."""
    raw_df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    lines = with_line_numbers(with_file_metadata(raw_df))
    return lines.select("file_name", "line_no", F.col("value").alias("line"))


def read_release_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines of wide CSV files, using the last date in each path as the release date."""
    release_date = real_date(F.regexp_extract("file_name", f".*({DATE_PATTERN})", 1))
    error = F.raise_error(F.concat(F.lit("no release date in "), "file_name"))
    return read_lines(spark, folder, "*.csv").select(
        "file_name",
        "line_no",
        F.coalesce(release_date, error).alias("release_date"),
        "line",
    )
