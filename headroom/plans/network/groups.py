"""Connected borrower groups, liability chains, and graph distance to overdue customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from headroom.functions.money import add, clamp_nonnegative, coalesce_zero, sum_or_zero
from headroom.operators.graph import (
    connected_components,
    resolve_chains,
    find_nearest_origins,
)
from headroom.operators.limits import CUSTOMER_KEY
from headroom.operators.rows import filter_no_pushdown
from headroom.operators.skew import salted_join
from headroom.plans.book import CreditBook
from headroom.plans.network.links import (
    backed_limits,
    customer_node,
    build_traversal_edges,
    build_spanning_edges,
)
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize


def group_members(book: CreditBook) -> DataFrame:
    """Return each linked `customer` with their `group_id`."""
    components = book.view(
        "borrower_groups", lambda: connected_components(build_spanning_edges(book))
    )
    return components.selectExpr("node AS customer", "component AS group_id")


def connected_borrowers(spark: SparkSession, data: Data) -> DataFrame:
    """Return each linked customer's group: their connected component over the links from all extracts.

    A group's id is its smallest customer key.
    """
    members = group_members(CreditBook(spark, data))
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_join(
        members, group_sizes, ["group_id"], spread_by=["customer"]
    ).select("customer", "group_id", "group_size")


def group_exposure(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate limits and exposure for each group of connected borrowers, who tend to default together."""
    book = CreditBook(spark, data, rules)
    largest_first = struct(-col("exposure"), "customer")
    return (
        book.customer_exposure()
        .join(group_members(book), "customer")
        .groupBy("extract_date", "group_id")
        .agg(
            count("*").alias("member_count"),
            *(F.sum(name).alias(name) for name in ("granted", "exposure", "overdue")),
            clamp_nonnegative(F.sum("exposure") - F.sum("granted")).alias("excess"),
            F.min(largest_first)["customer"].alias("largest_member"),
        )
    )


def ultimate_liable_customer(spark: SparkSession, data: Data) -> DataFrame:
    """Find who is ultimately liable for each backed customer by following the chain of backers.

    A holder's backer is the customer liable for its largest active backed limit. If the chain runs
    into a cycle, there is no ultimately liable customer and the row is flagged `is_circular`.
    """
    largest_first = struct(-col("granted"), "customer")
    backers = (
        filter_no_pushdown(backed_limits(CreditBook(spark, data)), col("is_active"))
        .groupBy("extract_date", col("holder").alias("node"))
        .agg(F.min(largest_first)["customer"].alias("successor"))
    )
    return resolve_chains(backers, scope=["extract_date"]).select(
        "extract_date",
        col("node").alias("customer"),
        col("successor").alias("backer"),
        col("last").alias("ultimate"),
        col("steps").cast("int").alias("depth"),
        isnull("last").alias("is_circular"),
    )


def contingent_liabilities(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute what each ultimately liable customer would owe if everyone they directly or indirectly back defaulted.

    `shortfall` is the amount by which their own and backed exposure together exceed their limit.
    """
    exposures = CreditBook(spark, data, rules).customer_exposure()
    exposures = materialize(
        exposures.select(*CUSTOMER_KEY, "granted", "exposure", "overdue")
    )
    backed_totals = (
        ultimate_liable_customer(spark, data)
        .where("NOT is_circular")
        .join(exposures, list(CUSTOMER_KEY), "left")
        .groupBy("extract_date", col("ultimate").alias("customer"))
        .agg(
            count("*").alias("backed_customers"),
            sum_or_zero("exposure").alias("backed_exposure"),
            sum_or_zero("overdue").alias("backed_overdue"),
        )
    )
    return (
        backed_totals.join(exposures, list(CUSTOMER_KEY), "left")
        .select(
            *backed_totals.columns,
            coalesce_zero("exposure").alias("own_exposure"),
            coalesce_zero("granted").alias("granted"),
        )
        .withColumn(
            "shortfall",
            clamp_nonnegative(add("own_exposure", "backed_exposure") - col("granted")),
        )
    )


def overdue_contagion(spark: SparkSession, data: Data) -> DataFrame:
    """Build a per-extract watch list of overdue and connected customers, with hops to the nearest overdue customer."""
    book = CreditBook(spark, data)
    overdue = book.overdue_customers().select(
        "extract_date",
        customer_node("customer").alias("node"),
        col("customer").alias("origin"),
    )
    return (
        find_nearest_origins(
            build_traversal_edges(book), overdue, scope=["extract_date"]
        )
        .where(col("node.kind") == "customer")
        .selectExpr(
            "extract_date",
            "node.id AS customer",
            "distance AS hops",
            "origin AS nearest_overdue",
        )
    )
