"""Publish reports to the exact path given, for downstream consumers that read it directly.

    report/extract_date=2026-04-30/part-....csv
    report.earlier/20260502T071500Z-1c9e.../extract_date=2026-04-30/part-....csv

Each version is fully written to a staging directory, then renamed into place one extract partition at
a time. Replaced partitions are archived under `<path>.earlier` as an audit trail; nothing is deleted here.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headroom.sources.folders import Folder
from headroom.sources.stored import (
    PARQUET,
    FileFormat,
    StoredTable,
    folder_value,
    stored_schema,
)

_LAYOUT_FILE = "_layout.json"
_EXTRACT_PARTITION_PREFIX = "extract_date="


def publish(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    subpartition_cols: Sequence[str] = (),
    covering: Iterable[date | None] = (),
) -> DataFrame:
    """Overwrite the extract partitions present in `df` and return the full table at `path`.

    Partitions for dates in `covering` are archived even if `df` has no rows to replace them.

    A failure during the staging write leaves `path` unchanged. A failure during the renames leaves each
    partition either complete or missing, and a rerun finishes publishing.
    """
    spark = df.sparkSession
    parent, table_name = Folder(spark, path).parent_and_name()
    archive_dir = (
        f"{table_name}.earlier/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex}"
    )
    staging_dir = f"{archive_dir}/_draft"
    writer = df.write.format(file_format.name).options(**file_format.options)
    writer.partitionBy("extract_date", *subpartition_cols).save(
        f"{parent.path}/{staging_dir}"
    )

    existing_entries = parent.children(table_name)
    staged_entries = {
        entry
        for entry in parent.children(staging_dir)
        if entry.startswith(_EXTRACT_PARTITION_PREFIX)
    }
    replaced_partitions = staged_entries | {
        f"{_EXTRACT_PARTITION_PREFIX}{folder_value(extract_date)}"
        for extract_date in covering
    }
    layout_json = json.dumps(
        {"file_format": asdict(file_format), "schema": stored_schema(df)}
    )
    if (
        _LAYOUT_FILE not in existing_entries
        or parent.read_text(f"{table_name}/{_LAYOUT_FILE}") != layout_json
    ):
        if any(
            entry.startswith(_EXTRACT_PARTITION_PREFIX)
            and entry not in replaced_partitions
            for entry in existing_entries
        ):
            raise ValueError(
                f"the new rows differ in columns or format from those kept at {path}"
            )
        parent.write_text(f"{staging_dir}/{_LAYOUT_FILE}", layout_json)
        staged_entries.add(_LAYOUT_FILE)

    parent.make(table_name)
    for entry in sorted(replaced_partitions | staged_entries):
        if entry in existing_entries:
            parent.rename(f"{table_name}/{entry}", f"{archive_dir}/{entry}")
        if entry in staged_entries:
            parent.rename(f"{staging_dir}/{entry}", f"{table_name}/{entry}")
    return read_table(spark, path)


def is_published(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).has(_LAYOUT_FILE)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report or stored table using the schema it was written with."""
    if not is_published(spark, path):
        return StoredTable(spark, path).read()
    layout = json.loads(Folder(spark, path).read_text(_LAYOUT_FILE))
    return FileFormat(**layout["file_format"]).read(
        spark, StructType.fromJson(layout["schema"]), [str(path)]
    )
