"""Incrementally maintain the limit summary from a stream of limit rows.

A new row can invalidate earlier ones: a higher serial supersedes a line, and a parent limit excludes
the card limits. The summary is therefore not additive. Instead, the latest row of every line is stored,
including cards, and each micro-batch merges and re-aggregates only the buckets of its own customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headroom.operators import limits
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.buckets import Buckets, bucket_count
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import output_folder
from headroom.streaming.batches import MicroBatch, start_job
from headroom.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_statements


def merge_and_summarize(
    batch: MicroBatch, candidates: DataFrame, affected_buckets: Buckets, rules: Rules
) -> DataFrame:
    """Upsert a batch's candidate rows into `limit_lines` and return the summary for `affected_buckets`."""
    existing_lines = batch.stored("limit_lines", candidates.schema, affected_buckets)
    batch.rewrite(
        "limit_lines",
        affected_buckets,
        limits.get_latest_limits(existing_lines.unionByName(candidates)),
    )
    merged_lines = batch.stored("limit_lines", candidates.schema, affected_buckets)
    return limits.summarize_lines(limits.drop_cards_with_parent(merged_lines), rules)


def start_limit_summary(
    statement: DataFrame,
    output: str,
    *,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains `limit_summary` over all limit rows received, including arbitrarily late ones."""
    num_buckets = bucket_count(statement.sparkSession, output, buckets)

    def process_batch(batch: MicroBatch) -> None:
        affected_buckets = Buckets.of(batch.rows, ["customer"], num_buckets)
        summary = merge_and_summarize(batch, batch.rows, affected_buckets, rules)
        batch.rewrite(
            "limit_summary", affected_buckets.keyed_by("liability_number"), summary
        )

    return start_job(
        limits.candidate_limits(limits.typed_limits(statement, rules), rules),
        output,
        process_batch,
        every,
    )


def stream_limit_summary(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the archived limit statement and return the stored summary."""
    book = CreditBook(spark, data, rules)
    output = output_folder(spark, output, "live_limit_summary")

    def start_query(streams: dict[str, DataFrame]) -> StreamingQuery:
        return start_limit_summary(streams["limit"], output, rules=rules)

    replay_statements(book, ("limit",), output, start_query, deliveries)
    return StoredTable(spark, f"{output}/limit_summary").read_or_empty(
        book.limit_summary().schema
    )
