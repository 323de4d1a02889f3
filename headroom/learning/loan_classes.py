"""Suggest a class for loans that the report omits because their product is unlisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    isnotnull,
    lag,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.learning import models
from headroom.operators.rows import union_by_name
from headroom.operators.skew import salted_join
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, NON_REVOLVING, REVOLVING, Rules
from headroom.sources.tables import Data
from headroom.sources.workspace import in_parallel, materialize, output_folder

NUM_FOLDS = 3
ROUND_AMOUNT_UNIT = 100_000
# A term loan amortises monthly; a revolving drawdown is a round amount that stays constant until repaid.
BEHAVIOUR_FEATURES = ("standing", "amortising", "whole_sums")
FEATURES = (
    *BEHAVIOUR_FEATURES,
    "rising",
    "seen_once",
    "magnitude",
    *(
        f"{group_col}_{feature}"
        for group_col in ("customer", "branch")
        for feature in BEHAVIOUR_FEATURES
    ),
)


def loan_class_suggestions(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that each loan contract is revolving, based on its balance behaviour.

    Contracts are hashed into folds, and each fold is scored by a model trained on the others. This keeps
    a contract's own label from leaking into its score, so the logged ROC AUC is an out-of-fold metric.
    """
    contracts_df = materialize(
        _build_contract_features(CreditBook(spark, data, rules).positions("loan"))
    )
    for group_col in ("customer", "branch"):
        contracts_df = materialize(_with_peer_features(contracts_df, group_col))
    fold = pmod(xxhash64("contract"), lit(NUM_FOLDS))

    def score_fold(test_fold: int) -> DataFrame:
        train_df = contracts_df.where((fold != test_fold) & isnotnull("revolves"))
        model = models.fit_classifier(train_df, FEATURES, "revolves")
        return models.with_probability(
            model, contracts_df.where(fold == test_fold), "revolving_probability"
        )

    scored_df = union_by_name(in_parallel(spark, score_fold, range(NUM_FOLDS)))
    auc = models.area_under_roc(scored_df, "revolving_probability", "revolves")
    models.log_metrics(
        spark, output_folder(spark, output, "loan_classes"), area_under_roc=auc
    )
    return scored_df.select(
        "contract",
        when(col("revolves"), REVOLVING)
        .when(~col("revolves"), NON_REVOLVING)
        .alias("known_class"),
        "revolving_probability",
        when(col("revolving_probability") >= 0.5, REVOLVING)
        .otherwise(NON_REVOLVING)
        .alias("suggested_class"),
    )


def _build_contract_features(loans_df: DataFrame) -> DataFrame:
    """Build one row of balance features per contract, with a `revolves` label if its positions agree on a class."""
    debt_class = col("loaiduno")
    amount = col("amount")
    prev_amount = col("before")
    indicators = {
        "standing": amount == prev_amount,
        "amortising": (amount < prev_amount) & (amount * 2 > prev_amount),
        "rising": amount > prev_amount,
        "whole_sums": amount % ROUND_AMOUNT_UNIT == 0,
    }
    return (
        loans_df.where(isnotnull("contract"))
        .groupBy("contract", "extract_date")
        .agg(
            F.max(amount).cast("double").alias("amount"),
            F.min(when(is_valid_customer_key(), col("customer"))).alias("customer"),
            F.min("branch").alias("branch"),
            bool_or(debt_class == REVOLVING).alias("as_revolving"),
            bool_or(debt_class == NON_REVOLVING).alias("as_non_revolving"),
        )
        .withColumn(
            "before",
            lag(amount).over(Window.partitionBy("contract").orderBy("extract_date")),
        )
        .groupBy("contract")
        .agg(
            F.min("customer").alias("customer"),
            F.min("branch").alias("branch"),
            when(
                F.max("as_revolving") != F.max("as_non_revolving"),
                F.max("as_revolving"),
            ).alias("revolves"),
            *(
                avg(indicator.cast("int")).alias(name)
                for name, indicator in indicators.items()
            ),
            (count(amount - prev_amount) == 0).cast("double").alias("seen_once"),
            avg(log1p(F.abs(amount))).alias("magnitude"),
        )
        .fillna(0.0)
    )


def _with_peer_features(contracts_df: DataFrame, group_col: str) -> DataFrame:
    """Add leave-one-out means of the behaviour features, grouped by `group_col` (customer or branch)."""
    totals_df = contracts_df.groupBy(group_col).agg(
        count("*").alias("members"),
        *(
            F.sum(feature).alias(f"{group_col}_{feature}")
            for feature in BEHAVIOUR_FEATURES
        ),
    )
    peer_means = {
        f"{group_col}_{feature}": try_divide(
            col(f"{group_col}_{feature}") - col(feature), col("members") - 1
        )
        for feature in BEHAVIOUR_FEATURES
    }
    joined_df = salted_join(
        contracts_df, totals_df, [group_col], spread_by=["contract"], how="left"
    )
    return joined_df.withColumns(peer_means).drop("members").fillna(0.0)
