"""Detect possible duplicate borrowers, whose exposure would be split across customer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, length

from headroom.functions.fields import is_valid_customer_key, normalize_key
from headroom.functions.text import fold_name
from headroom.operators.rows import union_by_name
from headroom.operators.similarity import find_one_edit_pairs
from headroom.operators.skew import salted_join
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import materialize


def duplicate_customer_candidates(
    spark: SparkSession, data: Data, *, shortest_name: int = 8
) -> DataFrame:
    """Return pairs of borrower keys whose names are equal (distance 0) or one edit apart (distance 1).

    Case, accents, spaces and punctuation are ignored, as are names too short to identify a borrower.
    Matching runs on distinct names, so a common name costs no more than a rare one until it is expanded
    into customer pairs, which a salted join distributes across tasks.
    """
    raw_names = union_by_name(
        statement.select(normalize_key("customer").alias("customer"), "vn_full_name")
        for statement in Tables(spark, data).statements("loan", "overdue").values()
    )
    customer_names = materialize(
        raw_names.distinct()
        .select("customer", fold_name("vn_full_name").alias("name"))
        .where(is_valid_customer_key())
        .distinct()
    ).where(length("name") >= shortest_name)
    name_counts = materialize(customer_names.groupBy("name").count())

    exact_matches = name_counts.where("count > 1").select(
        col("name").alias("a"), col("name").alias("b")
    )
    matches = materialize(
        union_by_name([exact_matches, find_one_edit_pairs(name_counts, "name")])
    )
    left_customers = materialize(matches.join(customer_names.toDF("one", "a"), "a"))
    return (
        salted_join(
            left_customers, customer_names.toDF("other", "b"), ["b"], spread_by=["one"]
        )
        .where("if(a = b, one < other, one != other)")
        .groupBy(
            least("one", "other").alias("customer_a"),
            greatest("one", "other").alias("customer_b"),
        )
        .agg(F.min((col("a") != col("b")).cast("int")).alias("distance"))
    )
