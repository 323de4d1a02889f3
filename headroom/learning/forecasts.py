"""Forecast each customer's next extract from earlier extracts.

Both jobs hold out the latest extract. They train on earlier transitions between extracts, predict the
latest one, and use it only for evaluation. They return no rows if there are fewer than three extracts.

Once the model is validated, `ahead=True` trains on all transitions and predicts the upcoming extract.
The actual outcomes are then null.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, sqrt, when

from headroom.functions.fields import is_valid_customer_key
from headroom.learning import models
from headroom.learning.panel import (
    FEATURES,
    MAX_USAGE,
    value_at_offset,
    build_customer_panel,
    clip,
)
from headroom.operators.extracts import Extracts
from headroom.operators.limits import CUSTOMER_KEY
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize, output_folder


def _split_train_test_by_time(
    df: DataFrame, extracts: Extracts, ahead: bool
) -> tuple[DataFrame, DataFrame]:
    """Split the rows chronologically into training and test sets."""
    df = materialize(df)
    test_index = len(extracts) - (1 if ahead else 2)
    extract_index = col("number")
    return df.where(extract_index < test_index), df.where(
        (extract_index == test_index) & (extract_index > 0)
    )


def overdue_early_warning(
    spark: SparkSession,
    data: Data,
    *,
    ahead: bool = False,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that each overdraft customer in good standing is overdue at the next extract.

    Saves the model, scores with the reloaded copy, and logs the area under the ROC curve.
    """
    book = CreditBook(spark, data, rules)
    output = output_folder(spark, output, "overdue_early_warning")
    extracts = book.extracts()
    holders_df = (
        book.typed_balances("overdraft")
        .where(is_valid_customer_key())
        .select(*CUSTOMER_KEY)
        .distinct()
    )
    # An account in credit does not count as a position, so its holder may be missing from the panel.
    candidates_df = (
        build_customer_panel(book, extracts)
        .join(
            holders_df.withColumn("has_account", lit(True)), list(CUSTOMER_KEY), "full"
        )
        .withColumn("number", extracts.number())
        .withColumn(
            "became_overdue",
            when(
                ~extracts.is_latest(), value_at_offset("is_overdue", 1).eqNullSafe(True)
            ),
        )
        .fillna({"is_overdue": False, **dict.fromkeys(FEATURES, 0.0)})
        .where("has_account AND NOT is_overdue")
    )
    train_df, test_df = _split_train_test_by_time(candidates_df, extracts, ahead)

    path = models.save_model(
        models.fit_classifier(train_df, FEATURES, "became_overdue"), output
    )
    scored_df = models.with_probability(PipelineModel.load(path), test_df, "score")
    models.log_metrics(
        spark,
        output,
        path,
        area_under_roc=models.area_under_roc(scored_df, "score", "became_overdue"),
    )
    return scored_df.select("customer", "score", "became_overdue")


def utilisation_forecast(
    spark: SparkSession,
    data: Data,
    *,
    ahead: bool = False,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each customer's limit utilisation at the next extract, for funding plans.

    The target is the change in utilisation, so with little training data the forecast carries the last
    value forward. Saves the model and logs its RMSE alongside that of a carry-forward baseline.
    """
    book = CreditBook(spark, data, rules)
    output = output_folder(spark, output, "utilisation_forecast")
    extracts = book.extracts()
    usage, actual = col("usage"), col("actual")
    panel_df = (
        build_customer_panel(book, extracts)
        .withColumn("actual", value_at_offset("usage", 1))
        .where(isnotnull(usage))
    )
    train_df, test_df = _split_train_test_by_time(panel_df, extracts, ahead)

    labelled_df = train_df.where(isnotnull(actual)).withColumn("change", actual - usage)
    model = models.fit_regression(labelled_df, FEATURES, "change")
    predicted = clip(usage + col("prediction"), 0, MAX_USAGE)
    forecast_df = model.transform(test_df).select(
        "customer", usage.alias("previous"), predicted.alias("predicted"), actual
    )
    metrics_df = forecast_df.agg(
        sqrt(avg(F.pow(col("predicted") - actual, 2))).alias("rmse"),
        sqrt(avg(F.pow(col("previous") - actual, 2))).alias("carry_forward_rmse"),
    )
    models.log_metrics(
        spark, output, models.save_model(model, output), **metrics_df.first().asDict()
    )
    return forecast_df
