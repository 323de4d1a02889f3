"""Result tables that support reruns and merges without affecting concurrent readers.

Spark's overwrite mode deletes before it commits, and cannot write a table that the same job reads.
Each write therefore goes to its own folder, and a small manifest, committed last by a rename, lists
the folders that make up the table:

    report/_manifests/0000000002.json
    report/write-1c9e.../extract_date=2026-03-31/part-....parquet
    report/write-77b0.../extract_date=2026-04-30/part-....parquet

Readers never see partial writes from a failed job. This module never deletes data:
`superseded_folders` lists what a retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from headroom.sources.folders import Folder

# Internal partition column. It only controls the storage layout and is dropped on read.
BUCKET_COLUMN = "_bucket"

_MANIFEST_FOLDER = "_manifests"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: StructType, paths: list[str], **options: Any
    ) -> DataFrame:
        """Read the files under `paths`, restoring partition columns to their position in `schema`."""
        df = (
            spark.read.format(self.name)
            .options(**self.options, **options)
            .schema(schema)
            .load(paths)
        )
        return df.select(
            *("`" + name.replace("`", "``") + "`" for name in schema.names)
        )


PARQUET = FileFormat("parquet")


def delimited_text(delimiter: str) -> FileFormat:
    """Return a CSV format with a header that round-trips values exactly. Null is written as an empty field."""
    round_trip_options = {
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return FileFormat(
        "csv", {"sep": delimiter, "header": True, "escape": '"', **round_trip_options}
    )


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    file_format: dict = field(default_factory=dict)
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A versioned table at `path`. Reads need only the path; the other arguments configure writes.

    Extra keyword arguments to the write methods are stored as `notes`. This metadata is committed
    atomically with the rows, so a job's recorded progress always matches its data. A partition is
    identified by a value of the first partition column, or by a tuple of values of the leading ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = ("extract_date",),
        file_format: FileFormat = PARQUET,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = tuple(partition_by)
        self._file_format = file_format

    def exists(self) -> bool:
        return self._manifest().version > 0

    def notes(self) -> dict[str, Any]:
        return self._manifest().notes

    def folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return self._paths(self._manifest().folders)

    def superseded_folders(self) -> list[str]:
        """Return the folders referenced only by earlier versions of the table."""
        latest = self._manifest()
        previous_folders = {
            folder
            for version in range(1, latest.version)
            for folder in self._load(version).folders
        }
        return self._paths(sorted(previous_folders - set(latest.folders)))

    def read(self, only: Iterable | None = None) -> DataFrame:
        """Read the latest committed version, optionally restricted to the partitions in `only`.

        The returned DataFrame is a snapshot and is unaffected by later writes.
        """
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"no complete table at {self._folder.path}")
        schema = StructType.fromJson(manifest.schema)
        folders = (
            manifest.folders
            if only is None
            else list(filter(_partition_filter(only), manifest.folders))
        )
        if not folders:
            return self._empty(schema).drop(BUCKET_COLUMN)
        options = {"basePath": self._folder.path, "ignoreInvalidPartitionPaths": True}
        return (
            FileFormat(**manifest.file_format)
            .read(self._spark, schema, self._paths(folders), **options)
            .drop(BUCKET_COLUMN)
        )

    def read_or_empty(
        self, schema: StructType | str, only: Iterable | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with `schema` if the table does not exist yet."""
        return self.read(only) if self.exists() else self._empty(schema)

    def append(self, rows: DataFrame, dropping: Iterable = (), **notes: Any) -> None:
        """Append `rows` and drop the existing partitions listed in `dropping` in a single commit."""
        is_dropped = _partition_filter(dropping)
        self._commit(
            rows, self._write(rows), lambda folder: not is_dropped(folder), notes
        )

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        self._commit(rows, self._write(rows), lambda folder: False, notes)

    def replace_partitions(
        self, rows: DataFrame, covering: Iterable = (), **notes: Any
    ) -> None:
        """Overwrite the partitions present in `rows` and keep the others (dynamic partition overwrite).

        Partitions listed in `covering` are always overwritten: their existing data is dropped even if
        `rows` has no data for them.
        """
        new_folders = self._write(rows)
        replaced = {_parse_partition_values(folder) for folder in new_folders}
        is_covered = _partition_filter(covering)
        self._commit(
            rows,
            new_folders,
            lambda folder: not (
                _parse_partition_values(folder) in replaced or is_covered(folder)
            ),
            notes,
        )

    def _empty(self, schema: StructType | str) -> DataFrame:
        """Return an empty DataFrame. `limit(0)` tells the optimizer that there is nothing to execute."""
        return self._spark.createDataFrame([], schema).limit(0)

    def _write(self, rows: DataFrame) -> list[str]:
        folders = [f"write-{uuid4().hex}"]
        writer = rows.write.format(self._file_format.name).options(
            **self._file_format.options
        )
        writer.partitionBy(*self._partition_by).save(*self._paths(folders))
        for column in self._partition_by:
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in self._folder.children(folder)
                if child.startswith(f"{column}=")
            ]
        return folders

    def _commit(
        self,
        rows: DataFrame,
        new_folders: list[str],
        should_retain: Callable[[str], bool],
        notes: dict,
    ) -> None:
        previous = self._manifest()
        retained_folders = list(filter(should_retain, previous.folders))
        manifest = _Manifest(
            version=previous.version + 1,
            file_format=asdict(self._file_format),
            schema=stored_schema(rows),
            folders=retained_folders + new_folders,
            notes={**previous.notes, **notes},
        )
        if retained_folders and (manifest.schema, manifest.file_format) != (
            previous.schema,
            previous.file_format,
        ):
            raise ValueError(
                f"the new rows differ in columns or format from those kept at {self._folder.path}"
            )
        temp_path = f"{_MANIFEST_FOLDER}/{uuid4().hex}.draft"
        self._folder.write_text(temp_path, json.dumps(asdict(manifest)))
        self._folder.rename(temp_path, _manifest_name(manifest.version))

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, step = 0, 1
        while step:
            exists = self._folder.has(_manifest_name(version + step))
            version, step = (
                (version + step, 2 * step) if exists else (version, step // 2)
            )
        return self._load(version) if version else _Manifest()

    def _load(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._folder.read_text(_manifest_name(version))))

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._folder.path}/{folder}" for folder in folders]


def stored_schema(rows: DataFrame) -> dict:
    """Return the schema reduced to column names and types, the only parts that must match between writes."""
    return (
        StructType(
            [StructField(column.name, column.dataType) for column in rows.schema]
        )
        .toNullable()
        .jsonValue()
    )


def folder_value(value: object) -> str:
    """Format a date, number or null as it appears in a partition folder name."""
    return _NULL_PARTITION if value is None else str(value)


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_FOLDER}/{version:010d}.json"


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(part.partition("=")[2] for part in folder.split("/")[1:])


def _partition_filter(partitions: Iterable) -> Callable[[str], bool]:
    """Return a predicate that checks whether a folder belongs to any of `partitions`."""
    prefixes = {
        tuple(map(folder_value, spec if isinstance(spec, tuple) else [spec]))
        for spec in partitions
    }
    depths = set(map(len, prefixes))
    return lambda folder: any(
        _parse_partition_values(folder)[:depth] in prefixes for depth in depths
    )
