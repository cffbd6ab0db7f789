"""Parse series records from JSON lines whose arrays may contain quoted or unquoted numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once
from monthwise.functions.columns import is_true
from monthwise.functions.numbers import finite_or_null
from monthwise.functions.text import DECIMAL

_RECORD_TYPE = (
    "struct<zip: string, start: string, target: array<string>, cat: array<string>, "
    "dynamic_feat: array<array<string>>, _seal: string>"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"}
_NUMBER_LIST_PATTERN = rf"^(?:(?:{DECIMAL}|NaN|-?Infinity),)*+\z"


def _is_number_list(texts: Column) -> Column:
    """Check that all elements are numeric in one match. The comma count rejects embedded commas."""
    joined = F.array_join(F.array_append(texts, ""), ",")
    comma_count = F.octet_length(joined) - F.octet_length(F.replace(joined, F.lit(",")))
    return joined.rlike(_NUMBER_LIST_PATTERN) & (comma_count == F.array_size(texts))


def _parse_numbers(texts: Column) -> Column:
    return F.transform(texts.try_cast("array<double>"), finite_or_null)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each `line` into record columns, with a rejection `reason` if it is invalid.

    Null or non-finite array elements become null in place, and missing fields are null.
    The JSON parser ignores content after the first value, so each line is wrapped in an array with
    its hash as a trailing sentinel. The sentinel is second only if the line is exactly one value.
    """
    line_hash = F.xxhash64("line").cast("string")
    wrapped = F.concat(
        F.lit('{"values":['), "line", F.lit(',{"_seal":"'), line_hash, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped, f"values array<{_RECORD_TYPE}>, misfit string", _JSON_OPTIONS
    )
    record, sentinel = (F.get("parsed.values", index) for index in (0, 1))
    arrays = F.array_append(
        F.coalesce(record["dynamic_feat"], F.array()), record["target"]
    )
    has_invalid_cat = F.exists(
        record["cat"], lambda x: x.isNotNull() & x.try_cast("int").isNull()
    )
    reason = (
        F.when(
            ~F.equal_null(sentinel["_seal"], line_hash) | record.isNull(),
            "no_json_object",
        )
        .when(F.isnotnull("parsed.misfit"), "wrong_shape")
        .when(~_is_number_list(F.col("texts")) | is_true(has_invalid_cat), "bad_number")
    )
    return (
        add_once(lines, parsed=parsed)
        .transform(add_once, texts=F.array_compact(F.flatten(F.array_compact(arrays))))
        .select(
            *lines.columns,
            reason.alias("reason"),
            record["zip"].alias("zip"),
            record["start"].alias("start_month"),
            _parse_numbers(record["target"]).alias("target"),
            record["cat"].try_cast("array<int>").alias("cat"),
            F.transform(record["dynamic_feat"], _parse_numbers).alias("dynamic_feat"),
        )
    )
