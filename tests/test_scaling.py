"""Scalability tests: skewed keys are split across tasks, scans are pruned, and plans use no Python UDFs."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from headroom import CreditBook, Shared
from headroom.learning.resizing import (
    _summarise_usage_history,
    _aggregate_usage_by_class,
)
from headroom.operators import graph, skew
from headroom.operators.similarity import find_one_edit_pairs
from headroom.operators.skew import running_totals, salted_join
from headroom.plans.portfolio.capital import exposure_at_default
from headroom.plans.portfolio.concentration import top_exposures
from headroom.plans.reporting.report import customer_exposure
from headroom.sources.workspace import materialize
from headroom.streaming.overdue import matching_pairs
from tests.builders import JAN, PARENT, after, limit, loan
from tests.comparing import assert_same_rows, expected_rows, make_df, collect_sorted

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "100000",
}


@pytest.fixture(autouse=True)
def as_if_large(settings):
    settings(LARGE_DATA_SETTINGS)


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, two thirds of which share a single hot key."""
    key = when(col("id") % 3 > 0, 7).when(col("id") % 100 > 0, col("id") % 100)
    return spark.range(6000).select(
        "id", key.alias("key"), nullif(F.hash("id") % 50, lit(3)).alias("value")
    )


def max_partition_size(df) -> int:
    return max(
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(F.hash(*df.columns)))
        .collect()
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_match_plain_window_and_split_hot_key(skewed):
    window = Window.partitionBy("key")
    running_sum = coalesce(
        F.sum("value").over(window.orderBy(desc("value"), "id")), lit(0)
    )
    totals_df = running_totals(
        skewed, ["key"], [desc("value"), "id"], total=col("value")
    )
    assert_same_rows(
        totals_df,
        skewed.withColumns(
            {"total": running_sum, "total_in_all": F.sum("value").over(window)}
        ),
    )
    assert max_partition_size(totals_df) < 3000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key long, label string",
        [(7, "hot"), (9, "a"), (9, "b"), (None, "none"), (-1, "unused")],
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_size(joined_df) < 3000


def test_overdue_matching_splits_duplicate_items_of_one_customer_across_partitions(
    spark,
):
    common_cols = {
        "extract_date": lit(JAN),
        "customer": lit("7"),
        "received_at": lit(after(JAN)),
        "batch": lit(0),
    }
    overdue_df = spark.range(600).selectExpr(
        "id AS serial", "'C1' AS overdue_contract", "5 AS overdue_amount"
    )
    accounts_df = spark.range(10).selectExpr("'A1' AS contract", "9 AS amount")
    pairs_df = matching_pairs(
        *(materialize(df.withColumns(common_cols)) for df in (overdue_df, accounts_df)),
        reach=10,
    )
    assert pairs_df.count() == 6000 and max_partition_size(pairs_df) < 3000


def test_resolve_chains_uses_skew_join_for_high_degree_node(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    iteration_dfs = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: iteration_dfs.append(df) or materialize(df)
    )
    graph.resolve_chains(
        spark.range(1, 20_000, numPartitions=8).selectExpr(
            "id AS node", "0L AS successor"
        )
    )
    iteration_dfs[-1].collect()
    assert "skew=true" in get_physical_plan(iteration_dfs[-1])


def test_top_exposures_uses_partial_window_group_limit(spark, awkward_book):
    assert re.search(
        "WindowGroupLimit .* 100, Partial",
        get_physical_plan(top_exposures(spark, awkward_book)),
    )


def test_top_exposures_ranks_correctly_above_window_group_limit_threshold(
    spark, settings, awkward_book
):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert_same_rows(
        top_exposures(spark, awkward_book), expected_rows(awkward_book, "top_exposures")
    )


def test_finds_all_one_edit_pairs_without_nested_loop_join(spark):
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices("ab1", k=rng.randint(1, 7))) for _ in range(400)}
    )

    def get_deletion_variants(text):
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    def is_one_edit_apart(a, b):
        is_substitution = (
            len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
        )
        return (
            is_substitution
            or a in get_deletion_variants(b)
            or b in get_deletion_variants(a)
        )

    pairs_df = find_one_edit_pairs(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert collect_sorted(pairs_df) == [
        pair for pair in itertools.combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert not re.search("CartesianProduct|NestedLoop", get_physical_plan(pairs_df))


def test_limit_summary_uses_one_pruned_scan_and_two_shuffles(spark, awkward_book):
    plan = get_physical_plan(CreditBook(spark, awkward_book).limit_summary())
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert re.search(
        "WindowGroupLimit .*Partial", plan
    ), "each task must keep only its best row per line"
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "view", [CreditBook.exposure_report, CreditBook.customer_exposure]
)
def test_exposure_views_scan_each_statement_once_and_push_down_extract_filter(
    spark, awkward_book, view
):
    plan = get_physical_plan(
        view(CreditBook(spark, awkward_book).where(col("extract_date") == JAN))
    )
    assert plan.count("FileScan") == plan.count(f"EqualTo(extract_date,{JAN})") == 7
    assert (
        plan.count("Exchange") == 5
    ), "the join of limits and balances must need no shuffle of its own"
    assert not re.search("Python|Broadcast|CartesianProduct|vn_full_name", plan)


def test_usage_history_partition_count_scales_with_input_size(spark, book, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 20, raising=False)
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (cores, 3 * cores):
        keys = range(1, 10 * num_partitions + 1)
        limits = [limit(key, PARENT, 9) for key in keys]
        loans = [loan(key, 5) for key in keys]
        credit_book = CreditBook(spark, book(limit=limits, loan=loans))
        history_df = _summarise_usage_history(
            _aggregate_usage_by_class(credit_book), credit_book.extracts()
        )
        assert history_df.rdd.getNumPartitions() == num_partitions
        assert (
            get_physical_plan(history_df.select("*")).count(
                f", {num_partitions}), REPARTITION_BY_NUM"
            )
            == 2
        ), "limit lines are dealt too"


def test_jobs_with_shared_data_do_not_rescan_statements(spark, awkward_book):
    shared = Shared(awkward_book)
    materialized_files = customer_exposure(spark, shared).inputFiles()
    assert not any("_statement" in file for file in materialized_files)
    assert sorted(exposure_at_default(spark, shared).inputFiles()) == sorted(
        materialized_files
    )
