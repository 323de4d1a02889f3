"""Write micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from headroom.sources.buckets import Buckets
from headroom.sources.stored import StoredTable


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch, with methods to read and write the tables under `output`.

    Writes are idempotent: each commits the batch ID along with its rows. When Spark retries a batch
    after a restart, committed writes are skipped and only the remaining ones run.
    """

    spark: SparkSession
    output: str
    number: int
    rows: DataFrame
    cleanup: ExitStack

    @cached_property
    def extracts(self) -> tuple[date | None, ...]:
        return tuple(
            extract_date
            for (extract_date,) in self.rows.select("extract_date").distinct().collect()
        )

    def cached(self, rows: DataFrame) -> DataFrame:
        """Persist `rows` until the batch ends."""
        self.cleanup.callback(rows.unpersist)
        return rows.persist()

    def stored(
        self, table_name: str, schema: StructType | str, buckets: Buckets | None = None
    ) -> DataFrame:
        """Read a table's current rows in `buckets` if given, otherwise those for this batch's extract dates."""
        if buckets:
            return buckets.read(f"{self.output}/{table_name}", schema)
        return self._table(table_name).read_or_empty(schema, only=self.extracts)

    def rewrite(
        self,
        table_name: str,
        buckets: Buckets,
        rows: DataFrame,
        lasting: DataFrame | None = None,
    ) -> None:
        """Overwrite the given buckets of a table with `rows`, and append any `lasting` rows."""
        if self._is_pending(table_name):
            buckets.write(
                f"{self.output}/{table_name}", rows, lasting, batch=self.number
            )

    def replace(self, table_name: str, rows: DataFrame) -> None:
        """Overwrite a small table's partitions for this batch's extract dates with `rows`."""
        if self._is_pending(table_name):
            self._table(table_name).replace_partitions(
                rows, covering=self.extracts, batch=self.number
            )

    def append(self, table_name: str, rows: DataFrame) -> None:
        if self._is_pending(table_name):
            self._table(table_name).append(rows, batch=self.number)

    def _table(self, table_name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{table_name}")

    def _is_pending(self, table_name: str) -> bool:
        return self._table(table_name).notes().get("batch", -1) < self.number


def start_job(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None,
    *,
    skip_empty: bool = True,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, at trigger interval `every` (e.g. "5 minutes") or else until caught up.

    `skip_empty` costs one pass over each batch. Disable it if the job's own first pass detects empty batches.
    """

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            batch = MicroBatch(stream.sparkSession, output, batch_id, rows, cleanup)
            batch.cached(rows)
            if not skip_empty or rows.count():
                process_batch(batch)

    writer = stream.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(run_batch).start()
