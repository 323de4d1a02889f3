"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom import read_table
from headroom.cross_check import load_cross_check_sql
from headroom.sources.layouts import LAYOUTS


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls last, selecting only `columns` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        value = round(value, 6)
    return (
        (True,)
        if value is None
        else (False, repr(value) if isinstance(value, list) else value)
    )


def run_sql(folder: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def expected_rows(folder: Path, job: str) -> pa.Table:
    return run_sql(folder, load_cross_check_sql(job))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Money must match exactly; only doubles get a tolerance."""
    assert list(actual.schema.names) == list(expected.schema.names), (
        actual.schema.names,
        expected.schema.names,
    )
    actual_sorted = collect_sorted(actual)
    expected_sorted = collect_sorted(expected)
    for actual_row, expected_row in zip(actual_sorted, expected_sorted, strict=False):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"got {len(actual_sorted)} rows, expected {len(expected_sorted)}"


def _same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_every_line_is_stored_once(
    spark: SparkSession, folder: Path, output: str
) -> None:
    """Assert that each non-empty feed line in `folder` is stored once, in its statement table or in quarantine."""
    parsed_lines = expected_rows(folder, "read_statement_files").to_pylist()
    loadable_lines = [line for line in parsed_lines if line["status"] != "malformed"]
    for kind, layout in LAYOUTS.items():
        expected = [
            (line["line_id"], *line["field_values"])
            for line in loadable_lines
            if line["statement_kind"] == kind
        ]
        assert collect_sorted(
            read_table(spark, f"{output}/{kind}_statement"), "line_id", *layout.required
        ) == sorted(expected)

    loaded_ids = {line["line_id"] for line in loadable_lines}
    feed_lines = collect_sorted(
        run_sql(folder, "SELECT line_id, raw_line FROM feed_lines WHERE raw_line <> ''")
    )
    quarantine = read_table(spark, f"{output}/quarantine").toArrow()
    assert collect_sorted(quarantine, "line_id", "raw_line") == [
        line for line in feed_lines if line[0] not in loaded_ids
    ]
    assert set(quarantine["status"].to_pylist()) == {
        "malformed",
        "refused_file",
        "unknown_file",
    }
