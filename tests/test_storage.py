"""Tests for stored tables and the shared working directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from headroom.sources.buckets import bucket_count
from headroom.sources.published import publish, read_table
from headroom.sources.stored import StoredTable, delimited_text
from headroom.sources.workspace import materialize, shared_folder
from tests.builders import FEB, JAN, MAR
from tests.comparing import make_df, collect_sorted
from tests.stopping import stopped_before_commit


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "extract_date date, value string", values)


def test_replace_partitions_affects_only_written_or_listed_partitions(
    spark, rows, output
):
    table = StoredTable(spark, output)
    table.replace_partitions(rows((JAN, "a"), (FEB, "b"), (MAR, "c"), (None, "d")))
    table.replace_partitions(rows((JAN, "e")), covering=[FEB, None])
    table.append(rows((JAN, "f")))
    assert collect_sorted(table.read()) == [(JAN, "e"), (JAN, "f"), (MAR, "c")]
    table.overwrite(rows())
    assert (table.read().columns, collect_sorted(table.read())) == (
        ["extract_date", "value"],
        [],
    )


def test_interrupted_write_leaves_data_and_metadata_unchanged(spark, rows, output):
    table = StoredTable(spark, output)
    with stopped_before_commit(output, version=1):
        table.overwrite(rows((JAN, "lost")), step=0)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(rows((JAN, "kept")), step=1)
    with stopped_before_commit(output, version=2):
        table.overwrite(rows((JAN, "lost")), step=2)
    assert (collect_sorted(table.read()), table.notes()) == (
        [(JAN, "kept")],
        {"step": 1},
    )


def test_overwrite_preserves_previous_snapshot_and_unrelated_files(spark, rows, output):
    table = StoredTable(spark, output)
    table.overwrite(rows((JAN, "old")))
    snapshot_df = table.read()
    old_dirs = table.folders()
    unrelated_file = Path(output, "notes.txt")
    unrelated_file.write_text("not part of the table")
    table.overwrite(table.read().replace("old", "new"))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(JAN, "old")],
        [(JAN, "new")],
    )
    assert table.superseded_folders() == old_dirs
    assert unrelated_file.exists()


def test_incremental_write_rejects_schema_or_format_mismatch(spark, rows, output):
    table = StoredTable(spark, output)
    table.overwrite(rows((JAN, "a")))
    with pytest.raises(ValueError, match="columns or format"):
        table.replace_partitions(rows((FEB, "b")).withColumnRenamed("value", "other"))
    with pytest.raises(ValueError, match="columns or format"):
        StoredTable(spark, output, file_format=delimited_text(",")).append(
            rows((FEB, "b"))
        )
    assert collect_sorted(table.read()) == [(JAN, "a")]


def test_delimited_text_round_trips(spark, rows, output):
    input_df = rows(
        *(
            (JAN, value)
            for value in (None, " a ", 'b"$', "c\nd", "e\\", "NA", "null", "#f")
        )
    )
    input_df = input_df.withColumn("copy", input_df["value"])
    StoredTable(spark, output, file_format=delimited_text("$")).overwrite(input_df)
    assert collect_sorted(read_table(spark, output)) == collect_sorted(input_df)


def test_publish_archives_superseded_partitions_and_preserves_unrelated_files(
    spark, rows, output
):
    publish(rows((JAN, "old"), (FEB, "kept"), (MAR, "withdrawn")), output)
    unrelated_file = Path(output, "_notes.txt")
    unrelated_file.write_text("not part of the report")
    assert collect_sorted(publish(rows((JAN, "new")), output, covering=[MAR])) == [
        (JAN, "new"),
        (FEB, "kept"),
    ]
    assert collect_sorted(spark.read.parquet(output), "value") == [("kept",), ("new",)]
    archived_files = map(str, Path(f"{output}.earlier").rglob("*.parquet"))
    assert collect_sorted(spark.read.parquet(*archived_files)) == [
        ("old",),
        ("withdrawn",),
    ]
    assert unrelated_file.exists()


def test_failed_or_incompatible_publish_leaves_table_unchanged(spark, rows, output):
    publish(rows((JAN, "a")), output)
    with pytest.raises(Exception, match="broke off"):
        publish(
            rows((JAN, "b")).withColumn(
                "value", raise_error("broke off").cast("string")
            ),
            output,
        )
    with pytest.raises(ValueError, match="columns or format"):
        publish(rows((FEB, "b")), output, delimited_text(","))
    assert collect_sorted(read_table(spark, output)) == [(JAN, "a")]
    assert collect_sorted(publish(rows((JAN, "b")), output, delimited_text(","))) == [
        (JAN, "b")
    ]


def test_bucket_count_is_fixed_on_first_use(spark, output):
    assert bucket_count(spark, output, 5) == bucket_count(spark, output, None) == 5
    with pytest.raises(ValueError, match="5 buckets, not 6"):
        bucket_count(spark, output, 6)


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    [file] = materialize(rows((JAN, "a")).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
