"""Generators for a small edge-case dataset that is far dirtier than real supplier data.

All data here, including the malformed CSV and JSON text, is synthetic.
"""

from __future__ import annotations

import calendar
import datetime
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from monthwise.functions.months import format_month, parse_month
from monthwise.operators.predictions import FORECAST_KEY

HOT_ZIP = "00700"
ZIPS = [
    HOT_ZIP,
    "00000",
    "",
    "701",
    "00702 ",
    "12345-6789",
    "é😀",
    'a,"b"\nc',
    "00703\n",
]
ZIPS += [f"{number:05d}" for number in range(710, 735)]
CITIES = ["Alder"] * 8 + ["alder", "Alder ", "", "Ä", "Ａ", "😀", 'Birch, "Old"', None]
STATES = ["AA"] * 5 + ["BB", "aa", "", None]
BAD_MONTHS = [None, "", "2018-13", "2018-00", "2018-1", "2018-01\n", " 2018-01"]
BAD_MONTHS += ["٢٠١٨-01", "+018-01"]
BAD_VALUES = [None, None, math.nan, math.inf, -math.inf, 0.0, -1.0, 9e6]
CUTOFF = parse_month("2017-12")
DOUBLE_ARRAY = pa.list_(pa.float64())


def _random_walk(rng, length, bad_value_rate):
    value, values = rng.randrange(50_000, 300_000), []
    for _ in range(length):
        value += rng.randrange(-400, 900)
        values.append(
            rng.choice(BAD_VALUES) if rng.random() < bad_value_rate else value + 0.25
        )
    return values


def _make_zip_months(rng):
    rows = []
    for i, zip_code in enumerate(ZIPS):
        first_month = CUTOFF - rng.choice([215, 215, 215, 170, 156, 40, 11, 0, -5])
        last_month = max(first_month, CUTOFF + rng.choice([40, 36, 36, 36, 7, 0, -3]))
        values = _random_walk(
            rng, last_month - first_month + 1, rng.choice([0, 0, 0.02, 0.3])
        )
        values = {9: [None] * 30, 10: [5.0] * len(values), 11: [0.0] * len(values)}.get(
            i, values
        )
        base_location = (
            [rng.choice(CITIES), rng.choice(STATES)] if i % 2 else ["Alder", "AA"]
        )
        for month, value in enumerate(values, first_month):
            location = (
                [rng.choice(CITIES), rng.choice(STATES)]
                if rng.random() < 0.003
                else base_location
            )
            holiday_count = (
                None if (value is None) != (rng.random() < 0.02) else month * 7 % 4
            )
            is_missing = i % 5 == 3 and (
                rng.random() < 0.1 or CUTOFF - 100 < month < CUTOFF - 60
            )
            copies = 0 if is_missing else 1 + (rng.random() < 0.03)
            rows += [
                [zip_code, *location, format_month(month), value, holiday_count]
            ] * copies
    rows += [
        [ZIPS[12], "Alder", "AA", "1903-04", 900.0, 1],
        ["lone", None, None, "2017-12", 1.0, 0],
        ["late", "Newtown", "ZZ", "2019-03", 7.0, 2],
        [None, "Alder", "AA", "2020-02", 1.0, 1],
    ]
    rows += [[rng.choice(ZIPS), "Nowhere", "AA", month, 1.0, 1] for month in BAD_MONTHS]
    for _ in range(len(rows) // 2):
        month, value = format_month(CUTOFF + rng.randrange(-2, 3)), float(
            rng.randrange(200)
        )
        rows.append([HOT_ZIP, rng.choice(CITIES), "AA", month, value, 1])
    string_columns = dict.fromkeys(["zip", "city", "state", "year_month"], pa.string())
    return {
        **string_columns,
        "median_value": pa.float64(),
        "cnt_holidays": pa.int32(),
    }, rows


def _last_day(month):
    year, month_of_year = month // 12, month % 12 + 1
    return f"{year}-{month_of_year:02d}-{calendar.monthrange(year, month_of_year)[1]}"


def _make_region_values(rng):
    months = list(range(CUTOFF - 165, CUTOFF + 30))
    month_order = rng.sample(range(len(months)), len(months) - 3)
    rows = []
    for index, zip_code in enumerate([None, *ZIPS[:16], "710"]):
        values = _random_walk(rng, len(months), rng.choice([0, 0.05, 0.5]))
        leading_nulls = {5: len(months), 6: 170, 7: 160}.get(index, 0)
        values = [None] * leading_nulls + values[leading_nulls:]
        labels = [rng.choice(STATES), *(rng.choice(CITIES) for _ in range(3))]
        row = [
            index // 2,
            index or None,
            zip_code,
            *labels,
            *(values[i] for i in month_order),
        ]
        rows += [row] * (1 + (index == 3))
    string_columns = dict.fromkeys(
        ["regionname", "state", "city", "metro", "countyname"], pa.string()
    )
    month_columns = {
        f"m_{_last_day(months[i]).replace('-', '_')}": pa.float64() for i in month_order
    }
    return {
        "regionid": pa.int64(),
        "sizerank": pa.int32(),
        **string_columns,
        **month_columns,
    }, rows


def _make_region_csv_lines(_):
    files = {
        ("a.csv", 1): [
            "RegionName,City,State,2020-01-31,2020-02-29,2020-02-30",
            "701,Alder,AA,1,2.5,x",
            "701,Alder,AA,1,2.5,x",
            '701,"Birch, ""Old""",NA,"3",,x',
            'NA,"",null,+1.5e3,-.5,',
            ",  ,n/a,7.,NULL,",
            '123456,"N/A",BB,"","nan",',
            "RegionName,City,State,2020-01-31,2020-02-29,2020-02-30",
            *(
                f"702,Alder,AA,{cell},2,x"
                for cell in [" 1", "$1", "1d", "inf", ".", '"1,5"', "1e"]
            ),
            *(
                f"703,{city},AA,1,2,x"
                for city in ['"Alder', 'Al"der', '"Al"der', ' "Alder"']
            ),
            "704,Alder,AA,1,2",
            "704,Alder,AA,1,2,x,",
            "",
        ],
        ("b.csv", 2): [
            '2020-02-29,"State",RegionName,City,2020-01-31',
            "NA,AA,701,Alder,3",
            "4,AA,,X,7",
        ],
        ("c.csv", 3): ["RegionName,2020-02-29", "701,2.5", "123456,"],
        ("d.csv", 3): ["regionname,City,State,2020-01-31", "701,Alder,AA,99"],
        ("e.csv", 4): ["RegionName,City,State"],
    }
    rows = [
        [file_name, line_no, datetime.date(2021, month, 5), line]
        for (file_name, month), lines in files.items()
        for line_no, line in enumerate(lines, month)
    ]
    columns = {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "release_date": pa.date32(),
    }
    return {**columns, "line": pa.string()}, rows


def _make_holidays(rng):
    dates = [_last_day(CUTOFF + rng.randrange(-200, 45)) for _ in range(300)]
    dates += [
        None,
        "",
        "2018-02-30",
        "2018-1-01",
        "2018-01-01 ",
        "2018-01-01T00",
        "2018-01",
    ]
    rows = [[date, rng.choice(["Feast", "Feast", "", None])] for date in dates]
    return dict.fromkeys(["holiday_date", "holiday_name"], pa.string()), rows


def _make_value_updates(rng):
    rows = []
    start_time = datetime.datetime(2018, 3, 1)
    for update_id in rng.sample(range(-50, 5000), 900):
        zip_code = rng.choice([*ZIPS[:14], "unknown", None])
        month = format_month(CUTOFF + rng.randrange(-4, 42))
        if rng.random() < 0.33:
            zip_code, month = HOT_ZIP, "2018-02"
        elif rng.random() < 0.05:
            month = rng.choice(BAD_MONTHS)
        value = rng.choice([*BAD_VALUES, 5.0, 5.0, *_random_walk(rng, 12, 0)])
        published_at = start_time + datetime.timedelta(days=rng.randrange(60) * 18)
        received_at = published_at + datetime.timedelta(
            hours=rng.choice([-1, 0, 24, 25, 9000])
        )
        row = [
            update_id,
            zip_code,
            "Alder",
            rng.choice(STATES),
            month,
            value,
            published_at,
            received_at,
        ]
        rows += [row] * rng.choice([1, 1, 1, 3])
    rows.append([6000, "lone", None, None, "2017-12", None, start_time, start_time])
    string_columns = dict.fromkeys(["zip", "city", "state", "year_month"], pa.string())
    time_columns = dict.fromkeys(["published_at", "received_at"], pa.timestamp("us"))
    return {
        "update_id": pa.int64(),
        **string_columns,
        "median_value": pa.float64(),
        **time_columns,
    }, rows


def _make_series_records(rng):
    rows = []
    for zip_code in [None, None, *ZIPS, *[HOT_ZIP] * 10]:
        length = rng.choice([0, 1, 11, 13, 60, 180, 181, 230, 230, 900])
        values = _random_walk(rng, length + 36, rng.choice([0, 0, 0.05, 0.4, 1]))
        for channel in rng.sample(
            ["train", "test", "batch", "Batch"], rng.choice([2, 4, 4, 4])
        ):
            target = values if channel == "test" else values[:length]
            feature = [1.0] * (len(target) + 36 * (channel == "batch"))
            row = [
                len(rows) * 7 % 1009,
                zip_code,
                channel,
                "2001-03",
                target,
                [1, 2],
                [feature],
            ]
            null_feature = [None] * len(feature)
            bad_values_by_column = {
                3: BAD_MONTHS,
                4: [None, [], target[1:], [5.0] + [None] * 200],
                5: [None, [], [1], [1, None], [-1, 2], [1, 2, 3], [2**31 - 1, 0]],
                6: [
                    None,
                    [],
                    [None],
                    [feature, feature],
                    [null_feature],
                    [[math.inf] * 9],
                ],
            }
            for column, choices in bad_values_by_column.items():
                if rng.random() < 0.2:
                    row[column] = rng.choice(choices)
            rows.append(row)
    string_columns = dict.fromkeys(["zip", "channel", "start_month"], pa.string())
    array_columns = {
        "target": DOUBLE_ARRAY,
        "cat": pa.list_(pa.int32()),
        "dynamic_feat": pa.list_(DOUBLE_ARRAY),
    }
    return {"record_id": pa.int64(), **string_columns, **array_columns}, rows


def _make_forecast_lines(rng):
    def make_line(zip_code, quantiles):
        return json.dumps(
            {FORECAST_KEY: {"mean": [1], "quantiles": quantiles}, "zip": zip_code}
        )

    valid_line = make_line("00710", {"0.5": list(range(36))})
    lines = [
        "",
        " ",
        "null",
        "[1]",
        "7",
        "{}",
        valid_line[:-1],
        f" {valid_line} ",
        f"[{valid_line}]",
    ]
    lines += [
        valid_line + suffix
        for suffix in ("x", valid_line, f",{valid_line}", "]", ",1]")
    ]
    lines += [
        valid_line.replace(*edit)
        for edit in [('"', "'"), ("zip", "ZIP"), ("quant", "Quant")]
    ]
    lines += [
        make_line(zip_code, {"0.5": [1.5]})
        for zip_code in (710, None, ["00710"], "stranger", "late")
    ]
    medians = [
        None,
        [],
        5,
        {"a": 1},
        ["1.5"],
        [True],
        [[1]],
        [1, "x"],
        [None],
        [1e-7, 2e22, -3],
    ]
    lines += [
        make_line(zip_code, {"0.5": median})
        for zip_code, median in zip(ZIPS[20:], medians)
    ]
    lines += [
        make_line("00711", quantiles)
        for quantiles in (None, [1], {}, {"0.5": [2.5], "0.9": ["x"]})
    ]
    for zip_code in [*ZIPS[:18], HOT_ZIP, HOT_ZIP]:
        values = _random_walk(rng, rng.choice([5, 36, 36, 36, 40]), 0)
        values[2] = None if rng.random() < 0.2 else 0.1 + 0.2
        lines.append(
            make_line(zip_code, {"0.50": values[:3], "0.5": values, "a b": []})
        )
    rows = [["a.json.out", line_no, line] for line_no, line in enumerate(lines, 1)]
    for file_name in ("B.json.out", "bjson.out", "z.json.out.tmp"):
        rows += [
            [file_name, line_no, line]
            for line_no, line in enumerate(rng.sample(lines, 9), 1)
        ]
    return {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}, rows


def _make_tuning_trials(_):
    statuses = ["Completed"] * 4 + ["completed", "Stopped", "Completed"]
    rows = []
    for trial_id, status in enumerate(statuses):
        started_at = datetime.datetime(2021, 1, 9 - trial_id // 2)
        rows.append(
            [
                trial_id,
                f"trial-{trial_id}",
                status,
                0.001,
                200,
                40,
                30,
                started_at,
                None,
                None,
            ]
        )
    return {
        "trial_id": pa.int64(),
        **dict.fromkeys(["trial_name", "status"], pa.string()),
        "learning_rate": pa.float64(),
        **dict.fromkeys(["mini_batch_size", "num_cells", "epochs"], pa.int32()),
        **dict.fromkeys(["started_at", "ended_at"], pa.timestamp("us")),
        "failure_reason": pa.string(),
    }, rows


def _make_trial_forecasts(rng):
    rows = []
    for trial_id in (0, 2, 3, 4, 5, 99):
        for zip_code in [
            None,
            "stranger",
            "late",
            *rng.sample(ZIPS, 30),
            *[HOT_ZIP] * 15,
        ]:
            medians = _random_walk(rng, rng.choice([0, 7, 36, 36, 36, 36, 36, 40]), 0)
            quantiles = [
                [value * factor for value in medians] for factor in (0.8, 1, 1.3)
            ]
            for i, values in enumerate(quantiles):
                if values and rng.random() < 0.15:
                    values[rng.choice([0, 1, -1])] = rng.choice(BAD_VALUES)
                elif rng.random() < 0.08:
                    quantiles[i] = rng.choice([None, values[:20], list(medians)])
            rows.append([len(rows) * 11 % 1013, trial_id, zip_code, *quantiles])
    rows += [[2000 + row[0], 1, *row[2:]] for row in rows if row[1] == 0]
    key_columns = {
        "forecast_id": pa.int64(),
        "trial_id": pa.int64(),
        "zip": pa.string(),
    }
    return {**key_columns, **dict.fromkeys(["p10", "p50", "p90"], DOUBLE_ARRAY)}, rows


def _make_events(rng):
    rows = []
    start_time = datetime.datetime(1969, 12, 1, 23, 59)
    for event_id in range(400):
        event_time = start_time + datetime.timedelta(hours=rng.randrange(2000))
        user_id = rng.choice([None, 1, 1, 1, 2, 3])
        event_type = rng.choice([None, "", "buy", "Buy", "view"])
        value = rng.choice([*BAD_VALUES, 2.5])
        rows.append(
            [
                event_id,
                event_time if event_id % 40 else None,
                user_id,
                event_type,
                value,
            ]
        )
    columns = {"event_id": pa.int64(), "ts": pa.timestamp("us"), "user_id": pa.int64()}
    return {**columns, "event_type": pa.string(), "value": pa.float64()}, rows + rows[
        :20
    ]


_TABLE_GENERATORS = {
    "zip_months": _make_zip_months,
    "region_values": _make_region_values,
    "region_csv_lines": _make_region_csv_lines,
    "holidays": _make_holidays,
    "value_updates": _make_value_updates,
    "series_records": _make_series_records,
    "forecast_lines": _make_forecast_lines,
    "tuning_trials": _make_tuning_trials,
    "trial_forecasts": _make_trial_forecasts,
    "events": _make_events,
}


def write_edge_case_tables(data_dir, with_rows=True, seed=1):
    """Write every table as Parquet, with shuffled rows or no rows, and return the directory."""
    for name, generate_table in _TABLE_GENERATORS.items():
        rng = random.Random(seed)
        columns, rows = generate_table(rng)
        records = [
            dict(zip(columns, row, strict=True)) for row in rng.sample(rows, len(rows))
        ]
        table = pa.Table.from_pylist(records if with_rows else [], pa.schema(columns))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)
