"""Data quality checks on the source statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from headroom.functions.codes import classify_product, clean_reference, product_code
from headroom.functions.fields import (
    NULL_STRING,
    ZERO_KEY,
    is_late,
    normalize_key,
    parse_amount,
    statement_date,
)
from headroom.functions.money import MONEY
from headroom.operators.balances import DEFAULT_CLASS_BY_SOURCE, typed_balances
from headroom.operators.extracts import join_previous_extract
from headroom.operators.rows import union_by_name
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import DEBT_SOURCES, LAYOUTS, STATEMENT_KINDS
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import materialize


def statement_quality_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Count duplicate rows, late rows and invalid keys, amounts and dates per statement and extract."""
    tables = Tables(spark, data)
    rows = union_by_name(
        _fields_by_role(tables.statement(kind), kind) for kind in STATEMENT_KINDS
    )
    distinct_rows = (
        rows.groupBy(*(name for name in rows.columns if name != "late"))
        .agg(count("*").alias("copies"), count_if("late").alias("late"))
        .withColumns({"key": normalize_key("key"), "date": statement_date("date")})
    )
    kind = col("statement_kind")
    has_date_column = kind.isin(
        *(name for name, layout in LAYOUTS.items() if layout.date)
    )
    unparseable_remaining = (kind == "limit") & isnull(parse_amount(col("remaining")))
    checks = {
        "missing_keys": isnull("key"),
        "placeholder_keys": col("key").isin(ZERO_KEY, NULL_STRING),
        "unreadable_amounts": isnull(parse_amount(col("amount")))
        | unparseable_remaining,
        "unreadable_dates": has_date_column & isnull("date"),
        "stale_dates": col("date") != col("extract_date"),
    }
    return distinct_rows.groupBy("statement_kind", "extract_date").agg(
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - count("*")).alias("repeated_rows"),
        *(
            F.sum(when(failed, col("copies")).otherwise(0)).alias(name)
            for name, failed in checks.items()
        ),
        F.sum("late").alias("late_rows"),
    )


def _fields_by_role(statement: DataFrame, kind: str) -> DataFrame:
    """Map a statement's required raw columns to a common schema so that all kinds share one aggregation."""
    layout = LAYOUTS[kind]
    aliases = {
        layout.customer: "key",
        layout.amount: "amount",
        layout.date: "date",
        "avail_amt": "remaining",
    }
    other_columns = (name for name in layout.required if name not in aliases)
    aliases |= {name: f"other_{index}" for index, name in enumerate(other_columns)}
    return statement.select(
        lit(kind).alias("statement_kind"),
        "extract_date",
        is_late().alias("late"),
        *(col(name).alias(aliases[name]) for name in layout.required),
    )


def short_deliveries(
    spark: SparkSession, data: Data, *, least_share: float = 0.5, least_rows: int = 5
) -> DataFrame:
    """Find branches whose statement row count at the cut-off was far below that of the previous extract.

    No other check detects missing rows. A branch is flagged if it previously had at least `least_rows`
    rows and its on-time count is now below `least_share` of the previous count. The status is "late" if
    late-arriving rows bring it up to that threshold, "missing" if it has no rows, and "short" otherwise.
    """
    book = CreditBook(spark, data)
    rows = union_by_name(
        typed_balances(statement, source, keep=["received_at"])
        for source, statement in book.statements(*DEBT_SOURCES).items()
    )
    row_counts = rows.groupBy("extract_date", "source", "branch").agg(
        count("*").alias("rows"), count_if(~is_late()).alias("on_time")
    )
    threshold = col("previous_rows") * least_share
    status = (
        when(col("row_count") >= threshold, "late")
        .when(col("row_count") == 0, "missing")
        .otherwise("short")
    )
    return (
        join_previous_extract(
            row_counts, ["source", "branch"], book.extracts(*DEBT_SOURCES)
        )
        .select(
            "extract_date",
            "source",
            "branch",
            col("before.rows").alias("previous_rows"),
            coalesce("now.on_time", lit(0)).alias("on_time_rows"),
            coalesce("now.rows", lit(0)).alias("row_count"),
        )
        .where(
            isnotnull("branch")
            & (col("previous_rows") >= least_rows)
            & (col("on_time_rows") < threshold)
        )
        .withColumn("status", status)
    )


def repeated_contract_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Classify duplicate contracts in an extract as repeated, conflicting in amount, or shared by customers.

    Duplicates are rare, so a count over the key columns finds them first, and only their rows are examined.
    """
    contract_key = ["extract_date", "source", "contract"]
    rows = (
        CreditBook(spark, data)
        .typed_balances(*DEBT_SOURCES)
        .where(isnotnull("contract"))
    )
    duplicate_keys = materialize(
        rows.groupBy(*contract_key).count().where("count > 1").select(*contract_key)
    )
    n_customers, n_amounts = (
        count_distinct(name) + bool_or(isnull(name)).cast("int")
        for name in ("customer", "amount")
    )
    return (
        rows.join(duplicate_keys, contract_key, "left_semi")
        .groupBy(*contract_key)
        .agg(
            count("*").alias("row_count"),
            n_customers.alias("customer_count"),
            n_amounts.alias("amount_count"),
            when(n_customers > 1, "shared")
            .when(n_amounts > 1, "conflicting")
            .otherwise("repeated")
            .alias("finding"),
            F.min("amount").cast(MONEY).alias("min_amount"),
            F.max("amount").cast(MONEY).alias("max_amount"),
        )
    )


def classify_limit_references(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every limit reference in use with its product and class, to identify unlisted products."""
    tables = Tables(spark, data)
    references = union_by_name(
        tables.statement(source).select(
            lit(source).alias("source"),
            lit(default_class).alias("unlisted_class"),
            col(LAYOUTS[source].reference).alias("raw_reference"),
        )
        for source, default_class in DEFAULT_CLASS_BY_SOURCE.items()
    )
    reference = (
        col("raw_reference")
        if rules.references_as_written
        else clean_reference("raw_reference")
    )
    return (
        references.groupBy(*references.columns)
        .agg(count("*").alias("row_count"))
        .withColumn("reference", reference)
        .withColumn("product_code", product_code("reference"))
        .withColumn("listed_class", classify_product(col("product_code"), rules))
        .select(
            "source",
            "raw_reference",
            "reference",
            "product_code",
            isnotnull("listed_class").alias("is_listed"),
            coalesce("listed_class", "unlisted_class").alias("loaiduno"),
            "row_count",
        )
    )
