"""Monte Carlo portfolio losses, with defaults correlated through a systematic factor and connected borrowers."""

from __future__ import annotations

import json
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from headroom.functions.money import sum_or_zero
from headroom.operators.skew import get_salt_count
from headroom.plans.book import CreditBook
from headroom.plans.network.groups import group_members
from headroom.plans.portfolio.capital import with_exposure_at_default
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize


def credit_loss_simulation(
    spark: SparkSession,
    data: Data,
    *,
    confidence_percents: tuple[int, ...] = (50, 90, 95, 99),
    scenarios: int = 10_000,
    usual_probability: float = 0.02,
    overdue_probability: float = 0.2,
    factor_loading: float = 0.4,
    loss_share: float = 0.45,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute expected loss and simulated credit value at risk per extract, using a one-factor Gaussian model.

    Each scenario draws a systematic factor, plus one idiosyncratic shock per group of connected borrowers
    or standalone customer. Customers below their default threshold incur a loss of `loss_share` (loss given
    default) times their exposure at default. Draws are derived from `seed` and the group, so runs are
    reproducible. All extracts use the same scenarios, so differences reflect only portfolio changes.

    Losses are aggregated map-side as they are generated; only scenario totals are shuffled.
    """
    if not 0 < usual_probability <= overdue_probability < 1:
        raise ValueError(
            "the probabilities must lie between 0 and 1, and being overdue must not lower them"
        )
    book = CreditBook(spark, data, rules)
    is_overdue = col("overdue") > 0
    groups = materialize(
        with_exposure_at_default(book.customer_exposure(), keep=["overdue"])
        .where("at_default > 0")
        .join(group_members(book), "customer", "left")
        .groupBy("extract_date", coalesce("group_id", "customer").alias("group_id"))
        .agg(
            F.sum("at_default").alias("everyone"),
            sum_or_zero("at_default", is_overdue).alias("overdue"),
        )
    )
    total_ead = col("everyone")
    overdue_ead = col("overdue")
    weighted_ead = (
        F.sum(total_ead - overdue_ead) * usual_probability
        + F.sum(overdue_ead) * overdue_probability
    )

    factor_samples = NormalDist().samples(scenarios, seed=seed)
    thresholds = [
        _default_thresholds(factor_samples, p, factor_loading)
        for p in (usual_probability, overdue_probability)
    ]
    shock = xxhash64("draw", "scenario")
    defaulted_ead = when(shock < get(thresholds[0], "scenario"), total_ead).otherwise(
        overdue_ead
    )
    losses = (
        groups.withColumns(
            {"draw": xxhash64("group_id", lit(seed)), "has_overdue": overdue_ead > 0}
        )
        .repartition(get_salt_count(spark), "draw")
        .select(
            "*",
            posexplode(
                when(col("has_overdue"), thresholds[1]).otherwise(thresholds[0])
            ),
        )
        .withColumnsRenamed({"pos": "scenario", "col": "bound"})
        .where(shock < col("bound"))
        .groupBy("extract_date", "scenario")
        .agg((F.sum(defaulted_ead) * loss_share).alias("loss"))
        .groupBy("extract_date")
        .agg(sort_array(collect_list("loss"), asc=False).alias("worst_first"))
    )
    # Scenarios without a default are missing from the array, so index from the largest loss.
    quantile_index = scenarios - ceil(col("confidence_percent") * scenarios / 100)
    return (
        groups.groupBy("extract_date")
        .agg((weighted_ead * loss_share).alias("expected_loss"))
        .join(losses, "extract_date", "left")
        .withColumn("confidence_percent", explode(lit(list(confidence_percents))))
        .withColumn(
            "value_at_risk",
            coalesce(get("worst_first", quantile_index.cast("int")), lit(0.0)),
        )
        .select("extract_date", "confidence_percent", "expected_loss", "value_at_risk")
    )


def _default_thresholds(
    factor_samples: list[float], probability: float, loading: float
) -> Column:
    """Return each scenario's signed 64-bit threshold below which a uniform hash counts as a default."""
    normal = NormalDist()
    default_probs = (
        normal.cdf((normal.inv_cdf(probability) - loading * z) / sqrt(1 - loading**2))
        for z in factor_samples
    )
    thresholds = [min(int(p * 2**64), 2**64 - 1) - 2**63 for p in default_probs]
    return from_json(lit(json.dumps(thresholds)), "array<long>")
