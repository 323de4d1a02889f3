"""Anomaly detection for balances with likely data entry errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    log10,
    percentile_approx,
    signum,
    struct,
    when,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import MONEY, safe_divide
from headroom.operators.balances import ACCOUNT_SOURCES
from headroom.operators.skew import running_totals
from headroom.plans.book import CreditBook
from headroom.sources.layouts import DEBT_SOURCES
from headroom.sources.tables import Data
from headroom.sources.workspace import in_parallel, materialize

# Changes are measured as log10 ratios. The typical change is this quantile of the observed changes,
# capped at a multiple of the median so that outliers in a small sample cannot mask themselves.
TYPICAL_CHANGE_QUANTILE = 0.95
MAX_MEDIAN_CHANGE_MULTIPLE = 10
# Lower bound on the typical change: doubling or halving a balance is normal even in a very stable source.
MIN_TYPICAL_CHANGE = 0.3
# A zero or sign change is anomalous if it occurs in less than this fraction of a source's balances.
RARITY_THRESHOLD = 0.01
NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
MIN_CUSTOMER_ROWS = 3
# Baselines to compare a balance against, most informative first.
BASELINES = ("history", "contract", "customer", "source")

# Sorts compare a cheap prefix of the first column. Contract numbers mostly share that prefix, so put a hash first.
_CONTRACT_KEY = ("contract_hash", "source", "contract")
_OBSERVATION_KEY = (*_CONTRACT_KEY, "extract_date")
_ROW_KEY = ("extract_date", "source", "contract", "customer", "amount")


def balance_anomalies(
    spark: SparkSession, data: Data, *, least_score: float = 3.0
) -> DataFrame:
    """Rank the balances in each extract that are most likely to be data entry or unit errors.

    Each distinct row is scored against its first available baseline (`basis`): the closest of the
    contract's neighbouring balances, so that an error does not flag the valid balances around it; the
    contract's most plausible other row in the extract; the customer median; or the source median.

    Typical deviations from each baseline, and the rates of zeros and sign changes, are estimated per
    source. `score` is the deviation from the `expected` amount in units of the typical change, plus
    `least_score` for a rare zero, a rare sign change or an unparseable amount. `finding` is unreadable,
    zero, wrong_sign, wrong_unit (off by two or more powers of ten) or jump. When `neighbours` is 1,
    either balance could be the error, so those rows are ranked last.
    """
    comparisons_df = materialize(
        _compare_to_baselines(CreditBook(spark, data).typed_balances(*DEBT_SOURCES))
    )
    amount, log_ratio = F.col("amount"), F.col("move")

    def estimate_typical_change(change: Column) -> Column:
        cap = MAX_MEDIAN_CHANGE_MULTIPLE * percentile_approx(F.abs(log_ratio), 0.5)
        return greatest(
            least(percentile_approx(change, TYPICAL_CHANGE_QUANTILE), cap),
            lit(MIN_TYPICAL_CHANGE),
        )

    baseline_stats_df = materialize(
        comparisons_df.withColumn("is_zero", amount == 0)
        .select("source", "is_zero", inline(array(*map(_select_baseline, BASELINES))))
        .where("has")
        .groupBy("source", "basis")
        .agg(
            estimate_typical_change(log_ratio).alias("usual_rise"),
            estimate_typical_change(-log_ratio).alias("usual_fall"),
            avg(F.col("changed_sign").cast("int")).alias("sign_changes"),
            avg(F.col("is_zero").cast("int")).alias("zeros"),
        )
    )
    typical_change = when(log_ratio > 0, F.col("usual_rise")).otherwise(
        F.col("usual_fall")
    )
    is_rare_sign_change = F.col("changed_sign") & (
        F.col("sign_changes") < RARITY_THRESHOLD
    )
    # When two balances have opposite signs, flag the one that does not represent debt.
    is_debt = F.col("source").isin(*ACCOUNT_SOURCES) == (amount < 0)
    error_type = (
        when(isnull(amount), "unreadable")
        .when((amount == 0) & (F.col("zeros") < RARITY_THRESHOLD), "zero")
        .when(is_rare_sign_change & ~is_debt, "wrong_sign")
    )
    is_unit_error = (F.abs(F.round(log_ratio)) >= 2) & (
        F.abs(log_ratio - F.round(log_ratio)) < typical_change
    )
    score = coalesce(F.abs(log_ratio) / typical_change, lit(0.0)) + when(
        isnotnull(error_type), least_score
    ).otherwise(0)

    def get_baseline_metric(metric: str) -> Column:
        return coalesce(
            *(
                when(F.col("basis") == basis, F.col(f"{metric}_{basis}"))
                for basis in BASELINES
            )
        )

    anomalies_df = materialize(
        comparisons_df.withColumns(
            {metric: get_baseline_metric(metric) for metric in ("move", "changed_sign")}
        )
        .join(baseline_stats_df, ["source", "basis"])
        .select(
            *(*_ROW_KEY, "expected", "basis", "neighbours"),
            coalesce(
                error_type, when(is_unit_error, "wrong_unit").otherwise("jump")
            ).alias("finding"),
            score.alias("score"),
        )
        .where(F.col("score") >= least_score)
    )
    review_order = [
        F.col("neighbours") == 1,
        desc("score"),
        "source",
        "contract",
        "customer",
        "amount",
    ]
    return running_totals(
        anomalies_df, ["extract_date"], review_order, review_rank=lit(1)
    ).drop("review_rank_in_all")


def _compare_to_baselines(balances_df: DataFrame) -> DataFrame:
    """Compare each distinct row with every baseline, and select its scoring `basis` and `expected` amount.

    Each of the `BASELINES` gets flat columns: `has_*` (availability), `move_*` (log10 ratio) and `changed_sign_*`.
    Arrays of comparisons would prevent Spark code generation for this step, which has the widest schema.
    """
    amount = F.col("amount")
    amount_double = F.col("size")
    distinct_df = materialize(
        balances_df.withColumn("amount", amount.cast(MONEY))
        .select(*_ROW_KEY)
        .distinct()
    )
    distinct_df = distinct_df.withColumn("contract_hash", F.hash("source", "contract"))
    nonzero_df = distinct_df.where(amount != 0)
    median = percentile_approx(amount, 0.5)
    by_source_df = materialize(
        nonzero_df.groupBy("source").agg(median.alias("of_source"))
    )
    by_customer_df = nonzero_df.where(is_valid_customer_key()).groupBy(
        "customer", "source"
    )
    by_customer_df = by_customer_df.agg(
        when(count("*") >= MIN_CUSTOMER_ROWS, median).alias("of_customer")
    )

    # For each contract and extract, use the amount closest to the source median as the contract baseline.
    by_contract_df = nonzero_df.where(isnotnull("contract")).join(
        by_source_df, "source"
    )
    by_contract_df = by_contract_df.select(
        *_OBSERVATION_KEY, amount, *_change_columns(amount, F.col("of_source"))
    )
    closest_amount = F.min(
        _distance_sort_key(F.col("changed_sign"), F.col("move"), amount)
    )["amount"]
    by_contract_df = by_contract_df.groupBy(*_OBSERVATION_KEY).agg(
        closest_amount.alias("of_contract")
    )
    window = Window.partitionBy(*_CONTRACT_KEY).orderBy("extract_date")
    neighbour_cols = {
        f"nearby_{i}": lead("of_contract", offset).over(window)
        for i, offset in enumerate(NEIGHBOUR_OFFSETS)
    }
    by_customer_df, by_contract_df = in_parallel(
        distinct_df.sparkSession,
        materialize,
        [by_customer_df, by_contract_df.withColumns(neighbour_cols)],
    )

    neighbour_sort_keys = (
        when(
            isnotnull(name),
            _distance_sort_key(
                F.col(f"changed_sign_{name}"), F.col(f"move_{name}"), F.col(name)
            ),
        )
        for name in neighbour_cols
    )
    history_cols = {
        "of_history": least(*neighbour_sort_keys)["amount"],
        "neighbours": sum(isnotnull(name).cast("int") for name in neighbour_cols),
    }
    expected = {basis: F.col(f"of_{basis}") for basis in BASELINES}
    has_baseline = {
        basis: isnotnull(baseline) for basis, baseline in expected.items()
    } | {"source": lit(True)}
    # Most rows are their own contract baseline. That counts toward the statistics but cannot be used to score them.
    is_informative = has_baseline | {"contract": expected["contract"] != amount}
    return (
        distinct_df.join(by_customer_df, ["customer", "source"], "left")
        .join(by_contract_df, list(_OBSERVATION_KEY), "left")
        .join(by_source_df, "source", "left")
        .withColumn("size", amount.cast("double"))
        .select(
            "*",
            *(
                col
                for name in neighbour_cols
                for col in _change_columns(amount_double, F.col(name), f"_{name}")
            ),
        )
        .withColumns(history_cols)
        .withColumn(
            "basis",
            coalesce(*(when(is_informative[basis], basis) for basis in BASELINES)),
        )
        .select(
            *(*_ROW_KEY, "neighbours", "basis"),
            coalesce(
                *(when(F.col("basis") == basis, expected[basis]) for basis in BASELINES)
            ).alias("expected"),
            *(has_baseline[basis].alias(f"has_{basis}") for basis in BASELINES),
            *(
                col
                for basis in BASELINES
                for col in _change_columns(amount_double, expected[basis], f"_{basis}")
            ),
        )
    )


def _change_columns(
    amount: Column, baseline: Column, suffix: str = ""
) -> tuple[Column, Column]:
    """Return the `changed_sign` flag and the log10 ratio (`move`) of an amount relative to a baseline."""
    changed_sign = signum(amount) * signum(baseline) < 0
    log_ratio = log10(F.abs(safe_divide(amount, baseline)))
    return changed_sign.alias(f"changed_sign{suffix}"), log_ratio.alias(f"move{suffix}")


def _distance_sort_key(
    changed_sign: Column, log_ratio: Column, amount: Column
) -> Column:
    """Wrap `amount` in a struct that sorts same-sign amounts first, then by ascending distance."""
    fields = {
        "changed_sign": changed_sign,
        "distance": F.abs(log_ratio),
        "move": log_ratio,
        "amount": amount,
    }
    return struct(*(col.alias(name) for name, col in fields.items()))


def _select_baseline(basis: str) -> Column:
    """Pack the `_compare_to_baselines` columns for one `basis` into a struct with a schema common to all baselines."""
    fields = (
        F.col(f"{metric}_{basis}").alias(metric)
        for metric in ("has", "move", "changed_sign")
    )
    return struct(lit(basis).alias("basis"), *fields)
