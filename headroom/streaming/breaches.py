"""Raise and clear limit-breach alerts as the seven statements arrive independently."""

from __future__ import annotations

from collections.abc import Mapping
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.money import MONEY
from headroom.operators import limits, report
from headroom.operators.balances import (
    SUBTOTAL_KEY,
    loans_with_duplicates,
    positions,
    subtotals,
)
from headroom.operators.rows import union_by_name
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.buckets import Buckets, bucket_count
from headroom.sources.layouts import BALANCE_SOURCES, STATEMENT_KINDS, required_columns
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import in_parallel, output_folder
from headroom.streaming.balances import new_loan_positions
from headroom.streaming.batches import MicroBatch, start_job
from headroom.streaming.limits import merge_and_summarize
from headroom.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_statements

ALERT_KEY = (*limits.CUSTOMER_KEY, "loaiduno")
ALERT_AMOUNTS = ("granted", "used", "excess")
ALERT_SCHEMA = f"extract_date date, customer string, loaiduno string, granted {MONEY}, used {MONEY}, excess {MONEY}"


def start_breach_alerts(
    statements: Mapping[str, DataFrame],
    output: str,
    *,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the current breaches in `open_alerts` and appends each change to `alert_log`.

    `statements` maps all seven kinds to their streams. Limits and balances are stored separately, so they may
    arrive in any order and with any delay. Only buckets containing a batch's customers are re-evaluated.
    """
    num_buckets = bucket_count(statements["limit"].sparkSession, output, buckets)
    source = col("source")

    def process_batch(batch: MicroBatch) -> None:
        affected_buckets = Buckets.of(batch.rows, ["customer"], num_buckets)
        if not affected_buckets.touched:
            return

        def merge_limits() -> DataFrame:
            limit_lines = batch.rows.where(isnull(source)).select(*limits.LINE_COLUMNS)
            return merge_and_summarize(batch, limit_lines, affected_buckets, rules)

        def merge_balances() -> DataFrame:
            new_loans = new_loan_positions(
                batch, batch.rows.where(source == "loan"), num_buckets, rules
            )
            new_positions = union_by_name(
                [new_loans, batch.rows.where(source != "loan")]
            )
            schema = subtotals(new_positions, rules).schema
            batch.rewrite(
                "subtotals",
                affected_buckets,
                subtotals(
                    new_positions,
                    rules,
                    batch.stored("subtotals", schema, affected_buckets),
                ),
            )
            return batch.stored("subtotals", schema, affected_buckets)

        # The merges use separate tables, so neither needs to wait for the other's last task or commit.
        limit_summary, balances = in_parallel(
            batch.spark, call, [merge_limits, merge_balances]
        )
        exposures = report.exposure_report(limit_summary, balances)
        _update_alerts(
            batch, batch.cached(report.limit_breaches(exposures)), affected_buckets
        )

    candidates = limits.candidate_limits(
        limits.typed_limits(statements["limit"], rules), rules
    )
    non_loan_positions = positions(
        {kind: statements[kind] for kind in BALANCE_SOURCES if kind != "loan"}, rules
    )
    # Loan rows must be deduplicated against earlier batches, so they are converted to positions in the batch handler.
    loans = loans_with_duplicates(
        required_columns(statements["loan"], "loan"), rules
    ).withColumn("source", lit("loan"))
    input_stream = union_by_name(
        [candidates, non_loan_positions.select(*SUBTOTAL_KEY, "amount"), loans]
    )
    return start_job(input_stream, output, process_batch, every, skip_empty=False)


def _update_alerts(
    batch: MicroBatch, breaches: DataFrame, affected_buckets: Buckets
) -> None:
    """Log alert changes before overwriting `open_alerts`, so a failure between the two writes loses no events."""
    events = alert_events(
        batch.stored("open_alerts", breaches.schema, affected_buckets), breaches
    )
    batch.append("alert_log", events.withColumn("batch", lit(batch.number)))
    batch.rewrite("open_alerts", affected_buckets, breaches)


def alert_events(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two breach snapshots into raised, changed and cleared events. Cleared alerts keep their last amounts."""

    def pack_amounts(breaches: DataFrame, alias: str) -> DataFrame:
        return breaches.select(*ALERT_KEY, struct(*ALERT_AMOUNTS).alias(alias))

    event = (
        when(isnull("before"), "raised")
        .when(isnull("now"), "cleared")
        .otherwise("changed")
    )
    return (
        pack_amounts(previous, "before")
        .join(pack_amounts(current, "now"), list(ALERT_KEY), "full")
        .where(~col("before").eqNullSafe(col("now")))
        .select(
            *ALERT_KEY, event.alias("event"), coalesce("now", "before").alias("figures")
        )
        .select(*ALERT_KEY, "event", "figures.*")
    )


def stream_limit_breaches(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the seven archived statements and return the alerts that remain open."""
    output = output_folder(spark, output, "breach_alerts")

    def start_query(streams: dict[str, DataFrame]) -> StreamingQuery:
        return start_breach_alerts(streams, output, rules=rules)

    replay_statements(
        Tables(spark, data), STATEMENT_KINDS, output, start_query, deliveries
    )
    return StoredTable(spark, f"{output}/open_alerts").read_or_empty(ALERT_SCHEMA)
