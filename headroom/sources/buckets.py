"""Hash bucketing for stored tables, so that a batch rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from headroom.sources.folders import Folder
from headroom.sources.stored import BUCKET_COLUMN, StoredTable

_NEVER_REWRITTEN = -1


def bucket_count(
    spark: SparkSession, output_path: str, requested_buckets: int | None
) -> int:
    """Return the bucket count for tables under `output_path`. It is persisted on first use and cannot change.

    Defaults to the number of cores. Aim for about 1 GB per bucket per extract.
    """
    folder = Folder(spark, output_path)
    filename = "_buckets"
    if requested_buckets is not None and requested_buckets < 1:
        raise ValueError("there must be at least one bucket")
    if not folder.has(filename):
        folder.write_text(
            temp_file := f"{filename}-{uuid4().hex}",
            str(requested_buckets or spark.sparkContext.defaultParallelism),
        )
        folder.rename(temp_file, filename)
    num_buckets = int(folder.read_text(filename))
    if requested_buckets not in (None, num_buckets):
        raise ValueError(
            f"the tables under {output_path} have {num_buckets} buckets, not {requested_buckets}"
        )
    return num_buckets


@dataclass(frozen=True)
class Buckets:
    """The partitions affected by a batch, each identified by a hash bucket of `key` and a `scope` column value."""

    spark: SparkSession
    key: tuple[str, ...]
    scope: str
    count: int
    touched: tuple[tuple, ...]
    order: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        num_buckets: int,
        scope: str = "extract_date",
    ) -> Buckets:
        affected_partitions = (
            df.select(_bucket(key_cols, num_buckets), scope).distinct().collect()
        )
        return cls(
            df.sparkSession,
            tuple(key_cols),
            scope,
            num_buckets,
            tuple(map(tuple, affected_partitions)),
        )

    def keyed_by(self, *key_cols: str) -> Buckets:
        """Return a copy for a table whose key columns have different names."""
        return replace(self, key=key_cols)

    def ordered_by(self, *sort_cols: str) -> Buckets:
        """Return a copy that sorts rows by `sort_cols` on write, so that filters can skip pages."""
        return replace(self, order=sort_cols)

    def in_every_scope(self) -> Buckets:
        return replace(
            self, touched=tuple({partition[:1] for partition in self.touched})
        )

    def read(self, path: str, schema: StructType | str) -> DataFrame:
        return self._table(path).read_or_empty(schema, only=self.touched)

    def write(
        self,
        path: str,
        df: DataFrame,
        append_only_df: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite these buckets with `df`. `append_only_df` is added in the same commit and never rewritten."""
        df = df.withColumn(BUCKET_COLUMN, _bucket(self.key, self.count)).hint(
            "rebalance", BUCKET_COLUMN, self.scope
        )
        if self.order:
            df = df.sortWithinPartitions(BUCKET_COLUMN, self.scope, *self.order)
        if append_only_df is not None:
            df = df.unionByName(
                append_only_df.withColumn(BUCKET_COLUMN, lit(_NEVER_REWRITTEN))
            )
        self._table(path).append(df, dropping=self.touched, **metadata)

    def _table(self, path: str) -> StoredTable:
        return StoredTable(self.spark, path, partition_by=(BUCKET_COLUMN, self.scope))


def _bucket(key_cols: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(num_buckets))
