"""Build a collections work list by joining overdue items to the same customer's overdrawn accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import MONEY
from headroom.operators.balances import get_debit_balances, typed_balances
from headroom.operators.keyed import null_safe_join
from headroom.operators.limits import CUSTOMER_KEY
from headroom.operators.rows import union_by_name
from headroom.operators.skew import salted_join
from headroom.sources.buckets import Buckets, bucket_count
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import output_folder
from headroom.streaming.batches import MicroBatch, start_job
from headroom.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_statements

ITEM_COLUMNS = (*CUSTOMER_KEY, "overdue_contract", "overdue_amount", "received_at")
WORK_LIST_SCHEMA = (
    f"extract_date date, customer string, overdue_contract string, overdue_amount {MONEY}, "
    f"received_at timestamp, account string, overdrawn {MONEY}"
)


def start_overdue_matching(
    overdue: DataFrame,
    overdrafts: DataFrame,
    output: str,
    *,
    within: timedelta = timedelta(hours=48),
    buckets: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Join overdue items to overdrawn accounts received at most `within` apart, appending matches to `work_list`.

    An unmatched item is written immediately with a null account, and that row is replaced if a match
    arrives later. Both sides are stored in `arrivals`, so rows may arrive out of order.
    """
    num_buckets = bucket_count(overdue.sparkSession, output, buckets)
    tolerance_micros = within // timedelta(microseconds=1)

    def process_batch(batch: MicroBatch) -> None:
        affected_buckets = Buckets.of(batch.rows, ["customer"], num_buckets)
        # The serial number distinguishes exact duplicates so that salting can distribute them across tasks too.
        new_rows = batch.rows.withColumns(
            {"batch": lit(batch.number), "serial": monotonically_increasing_id()}
        )
        batch.rewrite(
            "arrivals",
            affected_buckets,
            batch.stored("arrivals", new_rows.schema, affected_buckets).unionByName(
                new_rows
            ),
        )

        arrivals = batch.stored("arrivals", new_rows.schema, affected_buckets)
        is_new = col("batch") == batch.number
        accounts = arrivals.where("source = 'overdraft'")
        items = arrivals.where("source = 'overdue'")
        items = items.withColumnsRenamed(
            {"contract": "overdue_contract", "amount": "overdue_amount"}
        )
        join_inputs = (items.where(is_new), accounts), (
            items.where(~is_new),
            accounts.where(is_new),
        )
        new_matches = batch.cached(
            union_by_name(
                matching_pairs(*sides, tolerance_micros) for sides in join_inputs
            )
        )
        pending_items = union_by_name(
            [
                batch.stored("work_list", WORK_LIST_SCHEMA, affected_buckets),
                items.where(is_new).select(*ITEM_COLUMNS),
            ]
        )
        unmatched_items = null_safe_join(
            pending_items,
            new_matches.select(*ITEM_COLUMNS).distinct(),
            ITEM_COLUMNS,
            "left_anti",
        )
        batch.rewrite(
            "work_list", affected_buckets, unmatched_items, lasting=new_matches
        )

    overdrawn = get_debit_balances(
        typed_balances(overdrafts, "overdraft", keep=["received_at"])
    )
    balances = union_by_name(
        [typed_balances(overdue, "overdue", keep=["received_at"]), overdrawn]
    ).where(is_valid_customer_key())
    balances = balances.select(
        *CUSTOMER_KEY, "source", "contract", col("amount").cast(MONEY), "received_at"
    )
    return start_job(balances, output, process_batch, every)


def matching_pairs(items: DataFrame, accounts: DataFrame, reach: int) -> DataFrame:
    """Join each item to the same customer's accounts received within `reach` microseconds of it.

    This range join bins time into periods of that length and compares each account only with items in the
    same or an adjacent period. The join is salted for every customer, so hot keys need no special handling.
    """
    period = expr(f"unix_micros(received_at) DIV {reach + 1}")
    binned_accounts = accounts.select(
        *CUSTOMER_KEY,
        col("contract").alias("account"),
        col("amount").alias("overdrawn"),
        unix_micros("received_at").alias("moment"),
        explode(sequence(period - 1, period + 1)).alias("period"),
    )
    return (
        salted_join(
            items.withColumn("period", period),
            binned_accounts,
            [*CUSTOMER_KEY, "period"],
            spread_by=["batch", "serial"],
        )
        .where(F.abs(unix_micros("received_at") - col("moment")) <= reach)
        .select(*ITEM_COLUMNS, "account", "overdrawn")
    )


def stream_overdue_matches(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the archived overdue and overdraft statements and return the full work list."""
    output = output_folder(spark, output, "overdue_matches")

    def start_query(streams: dict[str, DataFrame]) -> StreamingQuery:
        return start_overdue_matching(streams["overdue"], streams["overdraft"], output)

    replay_statements(
        Tables(spark, data), ("overdue", "overdraft"), output, start_query, deliveries
    )
    return StoredTable(spark, f"{output}/work_list").read_or_empty(WORK_LIST_SCHEMA)
