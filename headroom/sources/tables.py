"""Load a job's input tables from a folder of Parquet tables or from caller-supplied DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from headroom.sources.layouts import check_statement
from headroom.sources.workspace import in_parallel, materialize


@dataclass(frozen=True)
class Shared:
    """Input `data` shared by consecutive jobs, so common intermediate results are materialized only once.

    Parsing the statements and aggregating them by customer dominates a job's cost. Later jobs given the
    same `Shared` reuse the materialized result. The input tables must not change while it is in use.
    """

    data: str | os.PathLike | Mapping[str, DataFrame]
    views: dict[Hashable, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )


Data = str | os.PathLike | Mapping[str, DataFrame] | Shared


class Tables:
    """Loads each table lazily on first access, so a job requires only the tables that it reads.

    `data` is a folder containing a `<name>.parquet` file or folder for each table, a mapping from
    table names to DataFrames, or either of these wrapped in `Shared`.
    """

    def __init__(self, spark: SparkSession, data: Data) -> None:
        self.spark = spark
        self._views, data = (
            (data.views, data.data) if isinstance(data, Shared) else (None, data)
        )
        self._folder = (
            None if isinstance(data, Mapping) else os.fspath(data).rstrip("/")
        )
        self._opened = dict(data) if isinstance(data, Mapping) else {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            if self._folder is None:
                raise KeyError(f"this job reads the table {name}, which was not given")
            self._opened[name] = self.spark.read.parquet(
                f"{self._folder}/{name}.parquet"
            )
        return self._opened[name]

    def statement(self, kind: str) -> DataFrame:
        return check_statement(self.table(f"{kind}_statement"), kind)

    def statements(self, *kinds: str) -> dict[str, DataFrame]:
        return dict(
            zip(kinds, in_parallel(self.spark, self.statement, kinds), strict=True)
        )

    def view(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a derived table, materialized once per `key` if the input is `Shared` and left lazy otherwise."""
        if self._views is None:
            return build()
        if key not in self._views:
            self._views[key] = materialize(build())
        return self._views[key]
