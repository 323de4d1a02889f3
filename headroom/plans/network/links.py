"""Build graph edges from the customer relationships found in the statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnotnull, lit, struct

from headroom.functions.fields import is_valid_customer_key
from headroom.operators.graph import to_undirected_edges
from headroom.operators.rows import union_by_name, filter_no_pushdown
from headroom.plans.book import CreditBook
from headroom.sources.workspace import materialize

_CONTRACT_KEY = ("contract", "source")


def backed_limits(book: CreditBook) -> DataFrame:
    """Return the typed limit rows where the liable `customer` differs from the `holder`."""
    has_valid_keys = is_valid_customer_key("holder") & is_valid_customer_key("customer")
    return filter_no_pushdown(
        book.typed_limits(), (col("holder") != col("customer")) & has_valid_keys
    )


def _build_link_tables(book: CreditBook) -> tuple[DataFrame, DataFrame]:
    """Build the link tables across all extracts, avoiding a self-join of each contract's holders.

    The first table links `customer` to `other` through a backed limit or a contract with exactly two holders.
    The second lists each `customer` of a contract with more holders, with the lowest customer key as `other`.
    """
    holders = materialize(
        book.typed_balances("loan", "overdraft", "card")
        .where(is_valid_customer_key() & isnotnull("contract"))
        .select(*_CONTRACT_KEY, "customer")
        .distinct()
    )
    joint_contracts = materialize(
        holders.groupBy(*_CONTRACT_KEY)
        .agg(
            F.max("customer").alias("customer"),
            F.min("customer").alias("other"),
            count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    backing_links = backed_limits(book).select("customer", col("holder").alias("other"))
    pairs = backing_links.unionByName(
        joint_contracts.where("holders = 2").select("customer", "other")
    )
    return pairs, holders.join(
        joint_contracts.where("holders > 2").select(*_CONTRACT_KEY, "other"),
        list(_CONTRACT_KEY),
    )


def build_spanning_edges(book: CreditBook) -> DataFrame:
    """Build undirected edges whose connected components are the groups of directly or indirectly linked customers."""
    return to_undirected_edges(
        union_by_name(_build_link_tables(book)), "customer", "other"
    )


def customer_node(column: str) -> Column:
    return struct(col(column).alias("id"), lit("customer").alias("kind"))


def build_traversal_edges(book: CreditBook) -> DataFrame:
    """Build weighted, directed edges that put any two directly linked customers at distance 1.

    A contract with more than two holders becomes a hub node, with an edge of length 1 from each holder and
    an edge of length 0 back. This takes two edges per holder instead of an edge for every pair.
    """

    def bidirectional_edges(other: Column, reverse_length: int) -> Column:
        customer = customer_node("customer")
        forward = struct(
            customer.alias("node"), other.alias("neighbour"), lit(1).alias("length")
        )
        reverse = struct(
            other.alias("node"),
            customer.alias("neighbour"),
            lit(reverse_length).alias("length"),
        )
        return inline(array(forward, reverse))

    pairs, contract_holders = _build_link_tables(book)
    contract = struct(col("contract").alias("id"), col("source").alias("kind"))
    direct_edges = pairs.select(
        bidirectional_edges(customer_node("other"), reverse_length=1)
    )
    return direct_edges.unionByName(
        contract_holders.select(bidirectional_edges(contract, reverse_length=0))
    )
