"""Credit limit recommendations for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import (
    MONEY,
    clamp_nonnegative,
    multiply,
    safe_divide,
    sum_or_zero,
)
from headroom.learning.panel import clip
from headroom.operators.extracts import Extracts
from headroom.operators.limits import CUSTOMER_FIRST_KEY, CUSTOMER_KEY, summarize_lines
from headroom.operators.report import limits_by_class
from headroom.operators.rows import union_by_name
from headroom.operators.skew import estimate_partition_count
from headroom.plans.book import CreditBook
from headroom.plans.portfolio.concentration import size_band
from headroom.rules import DEFAULT_RULES, NON_REVOLVING, OTHER, REVOLVING, Rules
from headroom.sources.layouts import STATEMENT_KINDS
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize

# The headroom multiplier is this quantile of peer group growth, clipped to the bounds below.
PEER_QUANTILE = 0.9
LEAST_ROOM, MOST_ROOM = 1.05, 1.5
# Changes smaller than this fraction of the limit do not justify the administrative cost.
TOLERANCE = 0.1
# Minimum number of extracts required before a limit can be cut or cancelled.
MIN_HISTORY_EXTRACTS = 3
# Limits are granted in millions.
ROUNDING_DIGITS = 6

_PEER_GROUP_KEY = ("loaiduno", "size_band", "main_source")


def limit_resizing_advice(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recommend a limit for each customer and class that has a limit or a balance in the latest extract.

    A revolving limit should cover peak usage, and a non-revolving limit the outstanding balance.
    The `room` multiplier adds headroom based on peer group growth. Peers are customers with the same class,
    size band and main product who have never been overdue. `advice` is the first matching rule:

        freeze  currently overdue; the limit is capped at current usage
        review  needs an increase, but has been overdue or has breached the limit only once; unchanged
        raise   needs an increase, including when there is a balance but no limit
        cancel  never used
        cut     underutilised; the limit is reduced by at most half per review
        keep    within tolerance, or insufficient history
    """
    book = CreditBook(spark, data, rules)
    history_df = materialize(
        _summarise_usage_history(_aggregate_usage_by_class(book), book.extracts())
    )
    peer_growth_df = materialize(
        history_df.where("overdue_extracts = 0")
        .groupBy(*_PEER_GROUP_KEY)
        .agg(percentile_approx("growth", PEER_QUANTILE).alias("peer_growth"))
    )
    headroom_factor = F.round(
        clip(coalesce("peer_growth", lit(LEAST_ROOM)), LEAST_ROOM, MOST_ROOM), 2
    )

    granted = col("granted")
    used = col("used")
    target = col("target")
    advice = col("advice")
    needs_increase = (used > granted) | (safe_divide(target, granted) > 1 + TOLERANCE)
    needs_review = (col("overdue_extracts") > 0) | (col("breach_extracts") == 1)
    has_min_history = col("limit_extracts") >= MIN_HISTORY_EXTRACTS
    advice_expr = (
        when(col("is_overdue"), "freeze")
        .when(needs_increase & needs_review, "review")
        .when(needs_increase, "raise")
        .when(has_min_history & (col("peak_used") == 0), "cancel")
        .when(has_min_history & (safe_divide(target, granted) < 1 - TOLERANCE), "cut")
        .otherwise("keep")
    )
    proposed_limit = (
        when(advice == "freeze", least(granted, used))
        .when(advice.isin("raise", "cancel"), target)
        .when(advice == "cut", greatest(target, granted / 2))
        .otherwise(granted)
    )
    return (
        history_df.join(peer_growth_df, list(_PEER_GROUP_KEY), "left")
        .withColumn("room", headroom_factor)
        .withColumn(
            "target", ceil(multiply(col("need"), col("room")), -ROUNDING_DIGITS)
        )
        .withColumn("advice", advice_expr)
        .select(
            "customer",
            *_PEER_GROUP_KEY,
            granted,
            used,
            "peak_used",
            "breach_extracts",
            "overdue_extracts",
            "room",
            advice,
            proposed_limit.cast(MONEY).alias("proposed"),
        )
    )


def _aggregate_usage_by_class(book: CreditBook) -> DataFrame:
    """Aggregate `granted`, `used`, `overdue` and the largest balance source by extract, customer and class.

    Loans of unlisted products are treated as non-revolving, so that every balance maps to a limit class.

    Limit lines and subtotals are repartitioned by customer before being widened, with a partition count
    that scales with the book. Each customer has only a few such rows per extract, and they are co-located
    in one partition, so the usage history needs no further shuffle.
    """
    num_partitions = estimate_partition_count(
        *book.statements(*STATEMENT_KINDS).values()
    )
    limit_summary_df = summarize_lines(
        book.counted_limits().repartition(num_partitions, "customer"), book.rules
    )
    amount, source = col("amount"), col("source")
    positions_df = book.positions().replace(OTHER, NON_REVOLVING, "loaiduno")
    source_totals_df = positions_df.groupBy(*CUSTOMER_KEY, "loaiduno", source).agg(
        sum_or_zero(amount).alias("amount")
    )
    return (
        union_by_name([source_totals_df, limits_by_class(limit_summary_df)])
        .where(is_valid_customer_key())
        .repartition(num_partitions, "customer")
        .groupBy(*CUSTOMER_FIRST_KEY, "loaiduno")
        .agg(
            sum_or_zero("granted").alias("granted"),
            clamp_nonnegative(sum_or_zero(amount)).alias("used"),
            (sum_or_zero(amount, source == "overdue") > 0).alias("overdue"),
            F.max(struct(amount, source))["source"].alias("main_source"),
        )
    )


def _summarise_usage_history(usage_df: DataFrame, calendar: Extracts) -> DataFrame:
    """Return the latest extract's row for each customer and class, with historical usage statistics."""
    granted, used = col("granted"), col("used")
    customer_window = Window.partitionBy("customer")
    class_window = Window.partitionBy("customer", "loaiduno").orderBy("extract_date")
    required_limit = when(col("loaiduno") == REVOLVING, col("peak_used")).otherwise(
        used
    )
    return (
        usage_df.withColumns(
            {
                "overdue_extracts": count_if("overdue").over(customer_window),
                "is_overdue": bool_or(col("overdue") & calendar.is_latest()).over(
                    customer_window
                ),
                "peak_used": F.max(used).over(class_window),
                "limit_extracts": count_if(granted > 0).over(class_window),
                "breach_extracts": count_if(used > granted).over(class_window),
            }
        )
        .withColumn("need", required_limit)
        .withColumn("growth", safe_divide("need", lag("need").over(class_window)))
        .where(calendar.is_latest() & ((granted > 0) | (used > 0)))
        .withColumn("size_band", size_band(greatest(granted, used)))
    )
