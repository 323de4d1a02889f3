"""Ingest statement lines as the offices deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, map_from_arrays
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.fields import parse_amount
from headroom.functions.money import MONEY, coalesce_zero
from headroom.sources import feed
from headroom.sources.layouts import LAYOUTS
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import in_parallel, materialize, output_folder
from headroom.streaming.batches import MicroBatch, start_job
from headroom.streaming.replay import DEFAULT_DELIVERY_COUNT, replay

RECEIPT_KEY = ("file_id", "statement_kind", "extract_date")
RECEIPT_SCHEMA = (
    "file_id long, statement_kind string, extract_date date, "
    f"ok_lines long, short_lines long, malformed_lines long, amount {MONEY}"
)


def start_file_loading(
    lines: DataFrame, layouts: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends lines to the `<kind>_statement` tables or `quarantine`, and updates `receipts`.

    `layouts` holds the `file_layouts` of the files registered in advance. A receipt records a file's line
    counts by status and its total amount, so the office can reconcile them with what it sent.
    """

    def process_batch(batch: MicroBatch) -> None:
        lines_by_table = feed.route_lines(batch.rows)
        in_parallel(
            batch.spark, batch.append, lines_by_table.keys(), lines_by_table.values()
        )
        entries = _receipt_entries(batch.rows)
        aggregations = [
            F.sum(name).alias(name)
            for name in entries.columns
            if name not in RECEIPT_KEY
        ]
        combined = batch.stored("receipts", entries.schema).unionByName(entries)
        batch.replace("receipts", combined.groupBy(*RECEIPT_KEY).agg(*aggregations))

    return start_job(feed.parse_lines(lines, layouts), output, process_batch, every)


def _receipt_entries(parsed_lines: DataFrame) -> DataFrame:
    """Return each line's contribution to its file's receipt, for accepted files only."""
    statuses = (*feed.LOADABLE_STATUSES, "malformed")
    amount_indices = [
        layout.required.index(layout.amount) for layout in LAYOUTS.values()
    ]
    amount_index = map_from_arrays(lit(list(LAYOUTS)), lit(amount_indices))[
        col("statement_kind")
    ]
    return (
        parsed_lines.where(col("status").isin(*statuses))
        .withColumn("amount", get("field_values", amount_index))
        .select(
            *RECEIPT_KEY,
            *(
                (col("status") == status).cast("long").alias(f"{status}_lines")
                for status in statuses
            ),
            coalesce_zero(parse_amount(col("amount"))).alias("amount"),
        )
    )


def stream_statement_files(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the archived lines through the loader and return each file's receipt."""
    tables = Tables(spark, data)
    output = output_folder(spark, output, "file_loading")
    layouts = materialize(feed.file_layouts(tables.table("feed_files")))

    def start_query(streams: dict[str, DataFrame]) -> StreamingQuery:
        return start_file_loading(streams["lines"], layouts, output)

    replay(
        spark,
        {"lines": tables.table("feed_lines")},
        col("line_id"),
        output,
        start_query,
        deliveries,
    )
    return StoredTable(spark, f"{output}/receipts").read_or_empty(RECEIPT_SCHEMA)
