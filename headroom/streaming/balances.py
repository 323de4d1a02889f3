"""Update balances incrementally as statement rows arrive, deduplicating redelivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.money import AMOUNT, MONEY
from headroom.operators.balances import (
    LOAN_DEDUP_KEY,
    classify_loans,
    loans_with_duplicates,
    merge_subtotals,
    subtotals,
)
from headroom.operators.limits import CUSTOMER_KEY
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.buckets import Buckets, bucket_count
from headroom.sources.layouts import required_columns
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import output_folder
from headroom.streaming.batches import MicroBatch, start_job
from headroom.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_statements

LOAN_BALANCE_SCHEMA = f"extract_date date, customer string, loaiduno string, loan_count long, duno {MONEY}"


def new_loan_positions(
    batch: MicroBatch, loans: DataFrame, buckets: int, rules: Rules
) -> DataFrame:
    """Deduplicate a batch's `loans_with_duplicates` within and across batches, and return the new positions.

    `distinct_loans` stores each distinct loan row with the ID of the first batch that contained it,
    bucketed by the whole row. A batch reads only the buckets and extracts it affects, so old extracts are
    scanned only when a row arrives for them, and late data is never dropped. Buckets are sorted by
    batch ID, so the scan for new rows can skip the Parquet pages of older batches.
    """
    incoming = loans.select(*LOAN_DEDUP_KEY).withColumns(
        {"amount": col("amount").cast(AMOUNT), "batch": lit(batch.number)}
    )
    affected_buckets = Buckets.of(incoming, LOAN_DEDUP_KEY, buckets).ordered_by("batch")
    combined = batch.stored(
        "distinct_loans", incoming.schema, affected_buckets
    ).unionByName(incoming)
    batch.rewrite(
        "distinct_loans",
        affected_buckets,
        combined.groupBy(*LOAN_DEDUP_KEY).agg(F.min("batch").alias("batch")),
    )
    distinct_loans = batch.stored("distinct_loans", incoming.schema, affected_buckets)
    return classify_loans(
        distinct_loans.where(col("batch") == batch.number).drop("batch"), rules
    )


def start_loan_balances(
    statement: DataFrame,
    output: str,
    *,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains `loan_balances`: debt per customer and class over all distinct loan rows."""
    num_buckets = bucket_count(statement.sparkSession, output, buckets)

    def process_batch(batch: MicroBatch) -> None:
        positions = new_loan_positions(batch, batch.rows, num_buckets, rules)
        affected_buckets = Buckets.of(positions, ["customer"], num_buckets)
        existing = batch.stored(
            "loan_balances", LOAN_BALANCE_SCHEMA, affected_buckets
        ).selectExpr(
            *CUSTOMER_KEY,
            "'loan' AS source",
            "loaiduno",
            "loan_count AS row_count",
            "duno AS amount",
        )
        merged = merge_subtotals(
            existing.unionByName(subtotals(positions, rules)), rules
        )
        balances = merged.selectExpr(
            *CUSTOMER_KEY, "loaiduno", "row_count AS loan_count", "amount AS duno"
        )
        batch.rewrite("loan_balances", affected_buckets, balances)

    return start_job(
        loans_with_duplicates(required_columns(statement, "loan"), rules),
        output,
        process_batch,
        every,
    )


def stream_loan_balances(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the archived loan statement and return the resulting balances."""
    output = output_folder(spark, output, "live_loan_balances")

    def start_query(streams: dict[str, DataFrame]) -> StreamingQuery:
        return start_loan_balances(streams["loan"], output, rules=rules)

    replay_statements(Tables(spark, data), ("loan",), output, start_query, deliveries)
    return StoredTable(spark, f"{output}/loan_balances").read_or_empty(
        LOAN_BALANCE_SCHEMA
    )
