"""Point-in-time model features for each customer and extract.

Every feature is bounded, so a data entry error cannot dominate a fit. Features never use future data,
so a later extract never changes an earlier row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, when

from headroom.functions.money import safe_divide, sum_known
from headroom.operators import limits, report
from headroom.operators.extracts import Extracts
from headroom.plans.book import CreditBook
from headroom.rules import NON_REVOLVING
from headroom.sources.workspace import materialize

MAX_USAGE = 2.0
_BALANCE_COLUMNS = (*report.EXPOSURE_COLUMNS.values(), "non_revolving")
FEATURES = (
    "limited",
    "usage_now",
    "usage_before",
    "usual_usage",
    "stated_usage",
    "fullest_line",
    *(f"{name}_usage" for name in _BALANCE_COLUMNS),
    "overdraft_growth",
    "overdraft_near_peak",
    "overdue_history",
    "limit_growth",
)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip `value` to the range [`lower`, `upper`], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def value_at_offset(column: str, offset: int) -> Column:
    """Return a panel column's value `offset` extracts later (earlier if negative), or null if that row is missing."""
    return F.max(column).over(
        Window.partitionBy("customer").orderBy("number").rangeBetween(offset, offset)
    )


def build_customer_panel(book: CreditBook, calendar: Extracts) -> DataFrame:
    """Build one row per valid customer and extract, with `number`, `usage` (null without a limit) and `FEATURES`."""
    lines_df = materialize(book.counted_limits())
    exposure_df = report.customer_exposure(
        limits.summarize_lines(lines_df, book.rules),
        book.positions(),
        non_revolving=col("loaiduno") == NON_REVOLVING,
    )
    cumulative_window = Window.partitionBy("customer").orderBy("number")

    def compute_growth(column: str) -> Column:
        previous = value_at_offset(column, -1)
        return safe_divide(col(column) - previous, col(column) + previous)

    feature_exprs = {
        "limited": isnotnull("usage"),
        "usage_now": col("usage"),
        "usage_before": coalesce(value_at_offset("usage", -1), "usage"),
        "usual_usage": avg("usage").over(cumulative_window),
        "stated_usage": coalesce("stated_usage", "usage"),
        "fullest_line": coalesce("fullest_line", "usage"),
        **{
            f"{name}_usage": clip(safe_divide(name, "granted"), 0, MAX_USAGE)
            for name in _BALANCE_COLUMNS
        },
        "overdraft_growth": compute_growth("overdrafts"),
        "overdraft_near_peak": safe_divide(
            "overdrafts", F.max("overdrafts").over(cumulative_window)
        ),
        "overdue_history": avg(col("is_overdue").cast("int")).over(cumulative_window),
        "limit_growth": compute_growth("granted"),
    }
    return (
        exposure_df.join(
            _compute_reported_usage(lines_df), list(limits.CUSTOMER_KEY), "left"
        )
        .withColumns(
            {
                "number": calendar.number(),
                "usage": clip(col("utilisation"), 0, MAX_USAGE),
                "is_overdue": col("overdue") > 0,
            }
        )
        .select(
            *limits.CUSTOMER_KEY,
            "number",
            "usage",
            "is_overdue",
            *(
                coalesce(feature_exprs[name].cast("double"), lit(0.0)).alias(name)
                for name in FEATURES
            ),
        )
    )


def _compute_reported_usage(lines_df: DataFrame) -> DataFrame:
    """Compute the overall and maximum utilisation of revolving lines, as reported in the limit statement."""
    is_reported = (col("flag") == limits.REVOLVING_FLAG) & isnotnull("remaining")
    overall_usage = 1 - safe_divide(
        sum_known("remaining", is_reported), sum_known("granted", is_reported)
    )
    max_line_usage = F.max(when(is_reported, 1 - safe_divide("remaining", "granted")))
    return lines_df.groupBy(*limits.CUSTOMER_KEY).agg(
        clip(overall_usage, 0, 1).alias("stated_usage"),
        clip(max_line_usage, 0, 1).alias("fullest_line"),
    )
