"""Borrower segmentation by credit product mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import safe_divide, sum_or_zero
from headroom.operators.rows import filter_no_pushdown
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import BALANCE_SOURCES
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import in_parallel, materialize, output_folder

SHARE_COLUMNS = tuple(f"{source}_share" for source in BALANCE_SOURCES)
GRID_STEPS = 20
NUM_RESTARTS = 4


def customer_segments(
    spark: SparkSession,
    data: Data,
    *,
    segments: int = 6,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster borrowers by each source's share of their balances, and save the segment centroids and sizes.

    Customers with a similar product mix are binned into a bounded number of weighted grid cells.
    K-means and its restarts run on the cells, so only the binning and the final assignment
    scan all customers.
    """
    share_exprs = [
        safe_divide(
            sum_or_zero("amount", col("source") == source), F.sum("amount")
        ).alias(name)
        for source, name in zip(BALANCE_SOURCES, SHARE_COLUMNS, strict=True)
    ]
    balances_df = filter_no_pushdown(
        CreditBook(spark, data, rules).positions(),
        is_valid_customer_key() & (col("amount") > 0),
    )
    shares_df = materialize(balances_df.groupBy("customer").agg(*share_exprs))
    centroid_exprs = [avg(name).alias(name) for name in SHARE_COLUMNS]
    grid_cell = array(
        *(F.round(col(name) * GRID_STEPS) for name in SHARE_COLUMNS)
    ).alias("cell")
    cells_df = materialize(
        shares_df.groupBy(grid_cell).agg(count("*").alias("size"), *centroid_exprs)
    )

    if not cells_df.isEmpty():
        model = _fit_best_kmeans(_with_features(cells_df), segments)
        assignments_df = model.transform(_with_features(shares_df)).drop("features")
    else:
        assignments_df = shares_df.withColumn("segment", lit(0))
    centroids_table = StoredTable(
        spark, output_folder(spark, output, "segment_centres"), partition_by=()
    )
    centroids_table.overwrite(
        assignments_df.groupBy("segment").agg(count("*").alias("size"), *centroid_exprs)
    )
    return assignments_df


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))


def _fit_best_kmeans(cells_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds to guard against poor local optima, and return the lowest-cost model."""

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=50,
            solver="row",
            weightCol="size",
            predictionCol="segment",
        )
        return kmeans.fit(cells_df)

    models = in_parallel(cells_df.sparkSession, fit, range(NUM_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)
