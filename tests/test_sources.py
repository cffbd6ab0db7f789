"""Tests for readers, writers and stored tables. All corrupt files used here are synthetic."""

from __future__ import annotations

import datetime
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from monthwise.core.skew import TASK_ROWS_SETTING
from monthwise.sources import files, sinks, storage
from monthwise.sources.stored_table import BUCKETS_SETTING, StoredTable
from tests.helpers import (
    frame,
    read_json_lines,
    read_sorted_lines,
    collect_sorted_rows,
    session_settings,
    write_lines,
)


def with_failing_column(df, column):
    """Return the DataFrame with a column that fails any task that evaluates it."""
    return df.repartition(2).withColumn(
        column, F.raise_error("made to fail").cast("int")
    )


def test_read_wide_csv_keeps_codes_as_strings_and_parses_null_markers(spark, tmp_path):
    path = write_lines(
        tmp_path / "wide.csv",
        "2020-02-29,City,RegionName,2020-01-31",
        '2.5,"Birch, ""Old""",00501,NA',
        ",n/a,NA,1e3",
    )
    wide_df = files.read_wide_csv(spark, path)
    assert wide_df.columns == ["city", "regionname", "2020-02-29", "2020-01-31"]
    assert collect_sorted_rows(wide_df) == [
        ('Birch, "Old"', "00501", 2.5, None),
        (None, "NA", None, 1000.0),
    ]


def test_read_wide_csv_raises_on_missing_key_column_or_non_numeric_value(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="regionname"):
        files.read_wide_csv(
            spark, write_lines(tmp_path / "a.csv", "City,2020-01-31", "Alder,1")
        )
    path = write_lines(tmp_path / "b.csv", "RegionName,2020-01-31", "501,pending")
    with pytest.raises(Exception, match="not a number in a month column: pending"):
        files.read_wide_csv(spark, path).collect()


def test_read_panel_csv_accepts_any_column_order_and_case(spark, tmp_path):
    header = "year_month,zip,City,State,cnt_holidays,median_value,note"
    path = write_lines(
        tmp_path / "panel.csv", header, "2018-01,00501,Alder ,,3.0,1.5,007"
    )
    expected = ("2018-01", "00501", "Alder ", None, 3, 1.5, "007")
    assert collect_sorted_rows(files.read_panel_csv(spark, path)) == [expected]


def test_csv_round_trip_preserves_arbitrary_strings(spark, output):
    texts = [
        None,
        "",
        " a ",
        'a,"b"',
        "line\nbreak",
        "a\r\nb\r",
        "back\\slash",
        "#1",
        "é😀",
        "NA",
    ]
    df = frame(
        spark, "text string, number double", [(text, 0.1 + 0.2) for text in texts]
    )
    path = sinks.write_csv(df, output, "rows", files=1)
    assert collect_sorted_rows(
        files.read_csv(spark, path, dict(df.dtypes), multiline=True)
    ) == collect_sorted_rows(df)


def test_json_preserves_nulls_in_arrays_and_drops_null_fields(spark, output):
    df = frame(
        spark, "zip string, target array<double>", [("1", [1.5, None]), (None, [])]
    )
    path = sinks.write_json_lines(df, output, "rows")
    assert read_json_lines(path) == [
        {"target": []},
        {"zip": "1", "target": [1.5, None]},
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.json.out", "deep/b.json.out", "c.tmp"):
        write_lines(tmp_path / name, *range(1, 501))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = files.read_lines(spark, str(tmp_path), "*json.out").collect()
    assert len(lines) == 1000 and all(row.line == str(row.line_no) for row in lines)


def test_release_date_is_parsed_from_path(spark, tmp_path):
    write_lines(tmp_path / "dated" / "2021-01-21" / "values.csv", "RegionName")
    write_lines(tmp_path / "undated" / "values.csv", "RegionName")
    lines_df = files.read_release_lines(spark, str(tmp_path / "dated"))
    assert collect_sorted_rows(lines_df, "release_date") == [
        (datetime.date(2021, 1, 21),)
    ]
    with pytest.raises(Exception, match="no release date"):
        files.read_release_lines(spark, str(tmp_path / "undated")).collect()


def test_record_ids_follow_file_and_line_order(spark, tmp_path):
    for name, numbers in [("test/a", [0]), ("train/a", [1, 2, 3]), ("train/b", [4, 5])]:
        write_lines(
            tmp_path / name, *(f'{{"zip":"0{n}","start":"2000-01"}}' for n in numbers)
        )
    records_df = files.read_records(spark, str(tmp_path), ["train", "test"]).orderBy(
        "record_id"
    )
    actual = [(row.zip, row.channel, row.start_month) for row in records_df.collect()]
    assert actual == [(f"0{n}", "train" if n else "test", "2000-01") for n in range(6)]


def test_overwrite_archives_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    unrelated_file = Path(write_lines(tmp_path / "notes.txt", "mine"))
    sinks.write_json_lines(spark.range(1), str(tmp_path), "rows")
    path = sinks.write_json_lines(spark.range(5, 6), str(tmp_path), "rows")
    (archived_path,) = tmp_path.glob("_earlier/*/rows")
    assert (read_json_lines(path), read_json_lines(archived_path)) == (
        [{"id": 5}],
        [{"id": 0}],
    )
    assert unrelated_file.exists()


def test_failed_write_raises_and_preserves_previous_output(spark, output):
    path = sinks.write_csv(spark.range(1), output, "rows", files=1)
    with pytest.raises(Exception, match="made to fail"):
        sinks.write_csv(with_failing_column(spark.range(9), "id"), output, "rows")
    assert read_sorted_lines(path) == ["0", "id"]


def test_truncated_document_is_treated_as_missing(spark, tmp_path):
    storage.write_document(spark, f"{tmp_path}/whole.json", {"zip": "é"})
    assert storage.read_document(spark, f"{tmp_path}/whole.json") == {"zip": "é"}
    assert (
        storage.read_document(spark, write_lines(tmp_path / "cut.json", '{"zip":'))
        is None
    )


def get_input_folders(df):
    """Return the parent directories of the DataFrame's input files."""
    return {Path(uri.removeprefix("file://")).parent for uri in df.inputFiles()}


class TestStoredTable:
    @pytest.fixture(autouse=True)
    def _session(self, spark, output):
        self.spark, self.folder = spark, output

    def table(self, key=("key",), **options):
        return StoredTable(
            self.spark, self.folder, {"key": "string", "n": "int"}, key, **options
        )

    def rows(self, *pairs):
        return frame(self.spark, "key string, n int", pairs)

    def test_upserts_replace_rows_across_snapshots(self):
        table = self.table(fold_every=2)
        assert collect_sorted_rows(table.read()) == []
        for n, key in enumerate(["a", None, "b", "a", None]):
            table.put(self.rows((key, n)))
        assert collect_sorted_rows(self.table().read()) == [
            ("a", 3),
            ("b", 2),
            (None, 4),
        ]
        assert (
            max(
                Counter(
                    folder.name for folder in get_input_folders(table.read())
                ).values()
            )
            <= 2
        )

    def test_single_key_batch_reads_and_compacts_only_its_bucket(self):
        with session_settings(self.spark, {BUCKETS_SETTING: "5"}):
            self.table().put(self.rows(*((str(n), n) for n in range(100))))
        table = self.table(fold_every=2)
        for n in (-1, -2):
            table.put(self.rows(("7", n)))
        matched_df = self.table().matching(self.rows(("7", 0)).select("key"))
        assert collect_sorted_rows(matched_df) == [("7", -2)]
        assert get_input_folders(matched_df) == set(
            Path(self.folder).glob("*fold*/_bucket=*")
        )
        assert (
            len(get_input_folders(matched_df)),
            len(get_input_folders(table.read())),
        ) == (1, 5)
        assert dict(table.read().collect()) == {str(n): n for n in range(100)} | {
            "7": -2
        }

    def test_appended_loads_are_compacted_without_full_rewrite(self):
        table = self.table(key=(), fold_every=3)
        for n in range(7):
            table.put(self.rows(("a", n)), f"batch-{n}")
        table.put(self.rows(("a", 0)), "batch-0")
        stored_df = self.table(key=()).read()
        assert collect_sorted_rows(stored_df) == [("a", n) for n in range(7)]
        assert len(get_input_folders(stored_df)) == 2

    def test_large_load_bounds_rows_per_file(self):
        with session_settings(
            self.spark, {BUCKETS_SETTING: "2", TASK_ROWS_SETTING: "100"}
        ):
            df = self.rows(*((str(n), n) for n in range(1000)))
            self.table(count_initial=df.count).put(df)
        stored_df = self.table().read()
        assert dict(stored_df.collect()) == {str(n): n for n in range(1000)}
        assert (
            max(
                Counter(
                    collect_sorted_rows(stored_df.selectExpr("input_file_name()"))
                ).values()
            )
            < 150
        )
        assert collect_sorted_rows(
            self.table().matching(self.rows(("7", 0)).select("key"))
        ) == [("7", 7)]

    def test_large_upsert_avoids_sort_merge_join(self, capsys, large_data_plans):
        table = self.table()
        initial = {str(n): n for n in range(20)} | {None: 20, "": 21}
        changes = {"3": -3, "4": None, None: -20, "new": 0}
        for batch in (initial, changes):
            table.put(self.rows(*batch.items()))
        with session_settings(self.spark, {TASK_ROWS_SETTING: "2"}):
            stored_df = table.read()
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            self.rows(*(initial | changes).items())
        )
        stored_df.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out

    def test_append_is_idempotent_per_load_id(self):
        for load_id in ("first", "first", "second"):
            self.table(key=()).put(self.rows(("a", 1)), load_id)
        assert self.table(key=()).read().count() == 2

    def test_only_newer_versions_are_stored(self):
        table = self.table()
        table.put(self.rows(("a", None)))
        for n in (2, 3, 1, 3):
            table.put_newer(self.rows(("a", n), ("b", -n)), ["n"])
        assert collect_sorted_rows(table.read()) == [("a", 3), ("b", -1)]
        assert collect_sorted_rows(
            table.matching(self.rows(("b", 0)).select("key"))
        ) == [("b", -1)]

    def test_failed_load_leaves_table_unchanged(self):
        self.table().put(self.rows(("a", 1)))
        with pytest.raises(Exception, match="made to fail"):
            self.table().put(with_failing_column(self.rows(("a", 2)), "n"), "next")
        assert collect_sorted_rows(self.table().read()) == [("a", 1)]
        self.table().put(self.rows(("a", 2)), "next")
        assert collect_sorted_rows(self.table().read()) == [("a", 2)]
