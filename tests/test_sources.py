"""Tests for raw file parsing, versioned tables and the shared workspace. All input is synthetic."""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tallyplane import files, workspace
from tallyplane.functions.fields import extract_field_from_end, extract_quoted_field
from tallyplane.sources.lines import read_lines, read_quoted_csv, read_records
from tallyplane.sources.measurements import read_numeric_csv
from tallyplane.sources.versioned import VersionedTable
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows, read_rows

LINE_LISTS = st.lists(st.text('aé,"\\ ', max_size=12), min_size=100, max_size=100)


def split_quoted(line):
    """Split a quoted CSV line character by character, as a reference for the quoting rules."""
    fields, start = [], 0
    while start <= len(line):
        end = start
        if line[start : start + 1] == '"':
            end += 1
            while end < len(line) and (line[end] != '"' or line[end - 1] == "\\"):
                end += 1
        comma_index = (line + ",").index(",", end)
        fields.append(
            line[start + 1 : end].replace('\\"', '"')
            if end > start
            else line[start:comma_index]
        )
        start = comma_index + 1
    return [field or None for field in fields]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(LINE_LISTS)
def test_field_expressions_match_python_reference(spark, lines):
    line_col = col("line")
    parsed_df = create_local_df(spark, zip(lines), "line string").select(
        line_col,
        array(*[extract_field_from_end(line_col, position) for position in (1, 2, 3)]),
        array(*[extract_quoted_field(line_col, index) for index in range(3)]),
    )
    for text, fields_from_end, quoted_fields in parsed_df.collect():
        assert fields_from_end == [*reversed(text.split(",")), None, None][:3]
        assert quoted_fields == [*split_quoted(text), None, None][:3]


def test_extracts_field_with_many_escaped_quotes(spark):
    lines_df = create_local_df(
        spark, [('"' + 'a\\"' * 100_000 + '",5',)], "line string"
    )
    fields_df = lines_df.select(
        extract_quoted_field(col("line"), 0), extract_quoted_field(col("line"), 1)
    )
    assert fields_df.first() == ('a"' * 100_000, "5")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    configure("spark.sql.files.openCostInBytes", "10")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lines_by_file = {
        "a.csv": ["header"] + [f"line {n}" if n % 7 else "" for n in range(1, 900)],
        "b c.csv": ["header"],
        "d.csv": ["", "header", "x" * 5000, "last"],
    }
    for file_name, lines in lines_by_file.items():
        (tmp_path / file_name).write_text("\r\n".join(lines))
    (tmp_path / "empty.csv").touch()
    expected = [
        (n, line) for lines in lines_by_file.values() for n, line in enumerate(lines, 1)
    ]
    lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df.drop("file_name"), [(i, *row) for i, row in enumerate(expected, 1)]
    )
    assert lines_df.select("file_name").distinct().count() == 3
    expected_records = [(line,) for line_no, line in expected if line_no > 1]
    assert_same_rows(read_records(spark, str(tmp_path)), expected_records)
    filtered_df = read_records(spark, str(tmp_path)).filter("line = 'line 1'")
    assert_same_rows(filtered_df, [("line 1",)])


def test_read_quoted_csv_matches_spark_csv_reader(spark, sample_dir, tmp_path):
    lines = [
        row["line"]
        for row in read_rows(sample_dir, "review_lines")
        if row["line_no"] > 1
    ]
    (tmp_path / "reviews.csv").write_text(
        "\n".join(["Review,Rating", *lines]), encoding="utf-8"
    )
    actual_df = read_quoted_csv(spark, str(tmp_path))
    expected_df = spark.read.csv(str(tmp_path), header=True)
    assert actual_df.columns == ["line_id", *expected_df.columns]
    assert_same_rows(actual_df.drop("line_id"), expected_df.collect())


def test_read_numeric_csv_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        ",x1,x2,y",
        "0, 1.5 ,-2e1,.5",
        "1,2,3",
        "",
        "2,1,1,1e999",
        "3,1,NaN,1",
        "4,1,2,3",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    valid_df = read_numeric_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/bad")
    assert_same_rows(valid_df, [(2, 0, 1.5, -20, 0.5), (7, 4, 1, 2, 3)])
    rejected_df = spark.read.parquet(f"{tmp_path}/bad").filter(
        col("file_name").endswith("in.csv")
    )
    assert_same_rows(
        rejected_df.select("line_no", "line"), [(n, lines[n - 1]) for n in (3, 4, 5, 6)]
    )


def test_versioned_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    (tmp_path / "v0-not-ours").mkdir()
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(2))
    for _ in range(3):
        previous_df = table.read()
        table.commit(previous_df.selectExpr("id + 10 AS id"))
    assert_same_rows(previous_df, [(20,), (21,)])
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(30,), (31,)])
    assert sorted(int(path.name[1:].split("-")[0]) for path in tmp_path.glob("v*")) == [
        0,
        2,
        3,
    ]
    with pytest.raises(ValueError, match="does not follow"):
        table.commit(spark.range(1), version=3)


def test_partitioned_commit_preserves_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="key")
    for rows in (
        [],
        [("a b", 1), ("c", 1), (None, 1)],
        [("c", 2)],
        [("c", 3), ("d", 3)],
        [],
    ):
        table.commit(create_local_df(spark, rows, "key string, value int"))
    assert_same_rows(table.read(), [("a b", 1), (None, 1), ("c", 3), ("d", 3)])
    with pytest.raises(ValueError, match="partition_by=key"):
        VersionedTable(spark, str(tmp_path)).commit(table.read())


def test_merge_writes_only_deltas_and_compacts_them(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    schema = "id bigint, value bigint"
    table.commit(spark.range(100_000).selectExpr("id", "id AS value"))
    base_files = set(table.read().inputFiles())
    for step in range(8):
        updates_df = create_local_df(spark, [(step % 3, -step)], schema)
        VersionedTable(spark, str(tmp_path)).merge(updates_df, ["id"])
    assert_same_rows(table.read().filter("id < 4"), [(0, -6), (1, -7), (2, -5), (3, 3)])
    assert table.read().count() == 100_000 and base_files < set(
        table.read().inputFiles()
    )
    active_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    unused_dirs = {path.split("/")[-1] for path in table.unused_folders()}
    assert (
        len(active_dirs) <= 3
        and len(unused_dirs) >= 5
        and not active_dirs & unused_dirs
    )
    with pytest.raises(ValueError, match="another rule"):
        table.merge(updates_df, ["id"], {"value": "sum"})


def test_concurrent_commit_of_same_version_fails(spark, tmp_path, monkeypatch):
    slow_writer = VersionedTable(spark, str(tmp_path))
    original_write = VersionedTable._write

    def write_after_concurrent_commit(df, manifest):
        VersionedTable(spark, str(tmp_path)).commit(spark.range(1))
        return original_write(slow_writer, df, manifest)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.commit(spark.range(5))
    assert_same_rows(slow_writer.read(), [(0,)])


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, configure):
    (tmp_path / "a.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_lines(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", "1700")
    assert lines_df.filter("line_id = line AND line_no = line").count() == 3000


def test_materialized_files_are_deleted_on_context_exit(spark):
    with workspace.releasing_steps():
        paths = workspace.materialize(spark.range(3)).inputFiles()
        assert all(files.exists(spark, path) for path in paths)
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    root = workspace.get_shared_root(spark)
    assert root == spark.conf.get(workspace.CHECKPOINT_DIR_KEY, root)
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        root.removeprefix("file:") in path for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
