"""Field-level parsing steps: each job returns the raw text alongside its parsed value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from headroom.functions import codes, fields, money
from headroom.operators.balances import DEFAULT_CLASS_BY_SOURCE
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.feed import file_layouts
from headroom.sources.tables import Data, Tables


def normalize_headers(spark: SparkSession, data: Data) -> DataFrame:
    """Count feed lines per statement kind and normalised column name."""
    tables = Tables(spark, data)
    return (
        file_layouts(tables.table("feed_files"))
        .join(tables.table("feed_lines").groupBy("file_id").count(), "file_id")
        .select("statement_kind", explode("column_names").alias("column_name"), "count")
        .groupBy("statement_kind", "column_name")
        .agg(F.sum("count").alias("line_count"))
    )


def normalize_key(spark: SparkSession, data: Data) -> DataFrame:
    """Strip the padding from each loan row's customer key."""
    loans = Tables(spark, data).statement("loan")
    return loans.select(
        "extract_date",
        "customer",
        fields.normalize_key("customer").alias("customer_key"),
    )


def parse_amount(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each loan row's amount as a number."""
    loans = Tables(spark, data).statement("loan")
    return loans.select(
        "extract_date",
        "amount_lcy",
        fields.parse_amount(col("amount_lcy")).alias("amount"),
    )


def statement_date(spark: SparkSession, data: Data) -> DataFrame:
    """Format each limit row's statement date as yyyyMMdd, for comparison with its expiry date."""
    compact_date = fields.as_compact_date(fields.statement_date("txn_date")).alias(
        "statement_date"
    )
    return (
        Tables(spark, data)
        .statement("limit")
        .select("extract_date", "txn_date", compact_date)
    )


def split_limit_id(spark: SparkSession, data: Data) -> DataFrame:
    """Split each limit id into holder, parent code, product code and serial."""
    limit_ids = (
        Tables(spark, data).statement("limit").select("extract_date", "limit_id")
    )
    return limit_ids.withColumns(codes.split_limit_id("limit_id"))


def product_code(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the product code from each loan row's limit reference."""
    references = (
        Tables(spark, data).statement("loan").select("extract_date", "limit_refference")
    )
    parse_reference = col if rules.references_as_written else codes.clean_reference
    cleaned = references.withColumn("reference", parse_reference("limit_refference"))
    return cleaned.withColumn("product_code", codes.product_code("reference"))


def classify_product(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each loan row's product code to its debt class."""
    debt_class = codes.classify_product(
        col("product_code"), rules, DEFAULT_CLASS_BY_SOURCE["loan"]
    )
    return product_code(spark, data, rules=rules).withColumn("loaiduno", debt_class)


def convert_currency(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert each letter of credit to local currency at the report's fixed rates."""
    amount = fields.parse_amount(col("os_lc_amount"))
    local_amount = money.convert_currency(amount, col("contract_ccy"), rules.lc_rates)
    lcs = Tables(spark, data).statement("lc")
    return lcs.select(
        "extract_date", "os_lc_amount", "contract_ccy", local_amount.alias("amount")
    )


def clamp_nonnegative(spark: SparkSession, data: Data) -> DataFrame:
    """Return each limit row's available amount, clamped to 0 if the limit is overdrawn."""
    drawable = money.clamp_nonnegative(fields.parse_amount(col("avail_amt"))).alias(
        "drawable"
    )
    return (
        Tables(spark, data)
        .statement("limit")
        .select("extract_date", "limit_id", "avail_amt", drawable)
    )
