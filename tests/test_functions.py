"""Tests for column expressions, using literal inputs."""

from __future__ import annotations

import csv
import datetime
import itertools
import re

import pytest
from pyspark.sql import functions as F

from monthwise import Timeline
from monthwise.functions import arrays, months, numbers, text
from tests.helpers import INF, NAN, frame


def evaluate(spark, column_fn, data_type, values):
    """Apply a column function to each value and return the results in input order."""
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def test_is_month_agrees_with_month_pattern(spark):
    # Generate strings up to two edits away from a valid month.
    symbols = ["", *"0129-+ T\t\n\0./:٢", "11", "-1"]
    candidates = {"2018-01-01", "2018", "-018-01", "12018-01"}
    for base in ("2018-01", "0000-12"):
        for i, j in itertools.combinations(range(len(base) + 2), 2):
            for first, second in itertools.product(symbols, repeat=2):
                parts = ["", *base, ""]
                parts[i], parts[j] = first, second
                candidates.add("".join(parts))
    expected = [
        bool(re.fullmatch(months.MONTH_PATTERN, candidate)) for candidate in candidates
    ]
    assert evaluate(spark, months.is_month, "string", [*candidates, None]) == [
        *expected,
        False,
    ]


def test_month_index_and_label_round_trip(spark):
    labels = [months.format_month(index) for index in range(120_000)]
    assert evaluate(spark, months.month_or_null, "string", labels) == list(
        range(120_000)
    )
    assert evaluate(spark, months.month_label, "int", [*range(120_000), None]) == [
        *labels,
        None,
    ]


def test_invalid_dates_parse_to_null(spark):
    date_strings = [
        "2020-02-29",
        "2019-02-29",
        "2020-2-29",
        "2020-02-29 ",
        "2020-02-29\n",
        "foo",
        None,
    ]
    actual = evaluate(spark, months.real_date, "string", date_strings)
    assert actual == [datetime.date(2020, 2, 29), *[None] * 6]


def test_month_columns_are_parsed_in_any_order():
    column_names = [
        "m_2020_02_29",
        "state",
        "1996-01-31",
        "m_2019_02_29",
        "m_2020_01",
        "2020-01-31 ",
    ]
    actual = {
        name: months.format_month(index)
        for name, index in months.parse_month_columns(column_names).items()
    }
    assert actual == {"m_2020_02_29": "2020-02", "1996-01-31": "1996-01"}


@pytest.mark.parametrize(
    ("cadence", "first_days"),
    [
        ("day", ["1969-12-31", "2024-05-12"]),
        ("week", ["1969-12-29", "2024-05-06"]),
        ("month", ["1969-12-01", "2024-05-01"]),
        ("quarter", ["1969-10-01", "2024-04-01"]),
    ],
)
def test_dates_truncate_to_period_start(spark, cadence, first_days):
    to_period, to_start_date = months.CADENCES[cadence]
    days = [datetime.date(1969, 12, 31), datetime.date(2024, 5, 12)]
    actual = evaluate(spark, lambda day: to_start_date(to_period(day)), "date", days)
    assert list(map(str, actual)) == first_days


def test_pad_zip_pads_without_truncating_or_trimming(spark):
    actual = evaluate(
        spark, text.pad_zip, "string", ["1234", "123456", "", None, "12 "]
    )
    assert actual == ["01234", "123456", "00000", "00000", "0012 "]


def test_csv_parsing_matches_stdlib_reader(spark):
    lines = ["a,b", ",", '"a,""b""", c ,""', '"",x', ",".join(['"x"'] * 20_000)]
    actual = evaluate(
        spark,
        lambda line: F.transform(text.split_csv_fields(line), text.unquote),
        "string",
        lines,
    )
    assert actual == list(csv.reader(lines))
    assert all(evaluate(spark, text.is_well_quoted, "string", lines))
    assert not any(
        evaluate(spark, text.is_well_quoted, "string", ['"a', 'a"b', '"a"b', ' "a"'])
    )


def test_non_finite_numbers_become_null(spark):
    values = [1.5, 0.0, -1.0, NAN, INF, -INF, None]
    assert evaluate(spark, numbers.finite_or_null, "double", values) == [
        1.5,
        0,
        -1,
        *[None] * 4,
    ]
    assert evaluate(spark, numbers.positive_or_null, "double", values) == [
        1.5,
        *[None] * 6,
    ]


@pytest.mark.parametrize("percent", [10, 50, 80, 90])
def test_sorted_quantile_uses_nearest_rank_method(spark, percent):
    samples = [list(range(1, size + 1)) for size in range(150)]
    expected = [
        next((v for v in sample if 100 * v >= percent * len(sample)), None)
        for sample in samples
    ]
    actual = evaluate(
        spark, lambda col: arrays.sorted_quantile(col, percent), "array<int>", samples
    )
    assert actual == expected


def test_timeline_accepts_month_or_date_and_rejects_invalid_arguments():
    assert Timeline("2017-12-31").forecast_months == Timeline("2017-12").forecast_months
    assert months.format_month(Timeline().last_forecast) == "2020-12"
    for invalid_kwargs in ({"cutoff": "2017-13"}, {"horizon": 0}, {"context": -1}):
        with pytest.raises(ValueError):
            Timeline(**invalid_kwargs)
