"""Model training, persistence and evaluation. Models are linear so credit officers can interpret the coefficients."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)

from headroom.sources.stored import StoredTable

REGULARISATION = 0.01


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean label. With no training data, the model predicts 0.5."""
    estimator = LogisticRegression(family="binomial", regParam=REGULARISATION)
    return _fit(estimator, train_df, feature_cols, label_col, neutral_labels=[0.0, 1.0])


def fit_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a ridge regression in a single pass. With no training data, the model predicts 0."""
    estimator = LinearRegression(solver="normal", regParam=REGULARISATION)
    return _fit(estimator, train_df, feature_cols, label_col, neutral_labels=[0.0])


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    neutral_labels: list[float],
) -> PipelineModel:
    """Fit a pipeline, adding neutral rows as a weak prior so that empty or single-class data still yields a model."""
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        explode(lit(neutral_labels)).alias("label"),
    )
    df = train_df.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).unionByName(prior_df)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    ).fit(df)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the classifier's positive-class probability as `output_col`."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def save_model(model: PipelineModel, output: str) -> str:
    """Save a model to a unique path under `output`, preserving earlier runs, and return the path."""
    path = f"{output}/models/{uuid4().hex}"
    model.save(path)
    return path


def area_under_roc(
    scored_df: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC of the labelled rows, or None unless both classes are present."""
    labelled_df = scored_df.where(isnotnull(label_col)).select(
        score_col, col(label_col).cast("double")
    )
    if labelled_df.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    ).evaluate(labelled_df)


def log_metrics(
    spark: SparkSession, output: str, model: str | None = None, **metrics: Any
) -> None:
    """Append a run's metrics to the `quality` table, one row per metric, tagged with `model`."""
    entries = [
        struct(lit(name), lit(value).cast("double")) for name, value in metrics.items()
    ]
    metrics_df = spark.range(1, numPartitions=1).select(
        current_timestamp().alias("recorded_at"),
        lit(model).cast("string").alias("model"),
        inline(array(*entries)).alias("measure", "value"),
    )
    StoredTable(spark, f"{output}/quality", partition_by=()).append(metrics_df)
