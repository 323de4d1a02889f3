"""Sessionize each branch's loan deliveries for monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.fields import is_late
from headroom.functions.money import MONEY, sum_or_zero
from headroom.operators.balances import typed_balances
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import output_folder
from headroom.streaming.batches import MicroBatch, start_job
from headroom.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_statements

SESSION_SCHEMA = (
    "extract_date date, branch string, started_at timestamp, ended_at timestamp, "
    f"row_count long, unreadable_count long, amount {MONEY}, is_late boolean"
)
_SESSION_KEY = ("extract_date", "branch")


def start_delivery_sessions(
    statement: DataFrame,
    output: str,
    *,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that groups each branch's loan rows into `sessions`, split by inactivity longer than `gap`.

    Sessions use arrival time and are stored as soon as their first row is processed. Rows may be out of
    order: a late row still extends its session, or merges two sessions if it bridges the gap between them.
    """

    def process_batch(batch: MicroBatch) -> None:
        existing = batch.stored("sessions", SESSION_SCHEMA).drop("is_late")
        batch.replace(
            "sessions",
            _merge_sessions(
                existing.unionByName(batch.rows), gap // timedelta(microseconds=1)
            ),
        )

    single_row_sessions = typed_balances(
        statement, "loan", keep=["received_at"]
    ).select(
        *_SESSION_KEY,
        col("received_at").alias("started_at"),
        col("received_at").alias("ended_at"),
        lit(1).alias("row_count"),
        isnull("amount").cast("int").alias("unreadable_count"),
        "amount",
    )
    return start_job(single_row_sessions, output, process_batch, every)


def _merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge sessions that are at most `gap_micros` microseconds apart.

    Sessions that start in the same gap-sized time bucket always belong together. They are pre-aggregated
    map-side, so the window processes one row per time bucket regardless of the branch's size.
    """
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("row_count", "unreadable_count")),
        sum_or_zero("amount").alias("amount"),
    )
    branch_window = Window.partitionBy(*_SESSION_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        branch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(
            *_SESSION_KEY, expr(f"unix_micros(started_at) DIV {gap_micros + 1}")
        )
        .agg(*aggregations)
        .withColumn(
            "opens",
            unix_micros("started_at") - unix_micros(max_previous_end) > gap_micros,
        )
        .withColumn("session", count_if("opens").over(branch_window))
        .groupBy(*_SESSION_KEY, "session")
        .agg(*aggregations)
        .drop("session")
        .withColumn("is_late", is_late("started_at"))
    )


def stream_delivery_sessions(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the archived loan statement and return each session with its time range, totals and late flag."""
    output = output_folder(spark, output, "delivery_sessions")

    def start_query(streams: dict[str, DataFrame]) -> StreamingQuery:
        return start_delivery_sessions(streams["loan"], output)

    replay_statements(Tables(spark, data), ("loan",), output, start_query, deliveries)
    return StoredTable(spark, f"{output}/sessions").read_or_empty(SESSION_SCHEMA)
