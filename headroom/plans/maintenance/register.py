"""A register of the latest known state of every loan contract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from headroom.functions.fields import SECONDS_PER_DAY, identifier
from headroom.functions.money import MONEY
from headroom.operators.balances import typed_balances
from headroom.operators.keyed import upsert
from headroom.sources.buckets import Buckets, bucket_count
from headroom.sources.layouts import LAYOUTS
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import materialize, output_folder

STATE_COLUMNS = ("customer", "reference", "amount", "received_at")
REGISTER_SCHEMA = (
    f"contract string, customer string, reference string, amount {MONEY}, received_at timestamp, "
    "first_seen date, last_seen date"
)


def read_register(spark: SparkSession, output: str) -> DataFrame:
    """Read the last committed register. A contract `is_open` if it appears in the latest merged extract."""
    register = StoredTable(spark, f"{output}/register")
    latest_date = lit(register.notes().get("latest_extract")).cast("date")
    return register.read_or_empty(REGISTER_SCHEMA).withColumn(
        "is_open", col("last_seen") == latest_date
    )


def merge_loans(
    loans: DataFrame, latest_extract: date, output: str, buckets: int | None = None
) -> None:
    """Upsert a batch of typed loan rows, whose newest extract is `latest_extract`, into the register.

    Existing and incoming rows are ranked by the same precedence, so a late row from an old extract
    cannot overwrite newer state. The merge is idempotent and independent of batch order.

    The register is partitioned by contract bucket and `last_seen`. Only the old and new partitions of
    the batch's contracts are rewritten, which avoids rewriting the long tail of repaid loans.
    """
    spark = loans.sparkSession
    path = f"{output}/register"
    num_buckets = bucket_count(spark, output, buckets)
    incoming = loans.where(isnotnull("contract")).selectExpr(
        "contract",
        *STATE_COLUMNS,
        "extract_date AS first_seen",
        "extract_date AS last_seen",
    )
    existing = (
        Buckets.of(incoming, ["contract"], num_buckets, "last_seen")
        .in_every_scope()
        .read(path, REGISTER_SCHEMA)
    )
    # Newest first, then the largest amount, the smallest customer key and the smallest reference, nulls last.
    precedence = struct(
        -unix_date("last_seen"),
        -unix_micros("received_at"),
        isnull("amount"),
        -col("amount"),
        isnull("customer"),
        "customer",
        isnull("reference"),
        "reference",
    )
    merged = materialize(
        existing.join(incoming, "contract", "left_semi")
        .withColumn("stored_under", col("last_seen"))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("contract")
        .agg(
            min_by(struct(*STATE_COLUMNS), precedence).alias("state"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("stored_under").alias("stored_under"),
        )
    )
    partition_keys = merged.select(
        "contract", explode(array("stored_under", "last_seen")).alias("last_seen")
    )
    affected_buckets = Buckets.of(
        partition_keys, ["contract"], num_buckets, "last_seen"
    )
    changes = merged.select("contract", "state.*", "first_seen", "last_seen")
    latest_date = max(
        latest_extract.isoformat(),
        StoredTable(spark, path).notes().get("latest_extract", ""),
    )
    affected_buckets.write(
        path,
        upsert(affected_buckets.read(path, REGISTER_SCHEMA), changes, ["contract"]),
        latest_extract=latest_date,
    )


def loan_register_upsert(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the loan statement into the stored `register`, one arrival month at a time, and return the register.

    The statement may be incremental. Rows without a contract id are appended to `quarantine`
    unparsed, unless it already contains identical rows with the same arrival timestamp.
    """
    output = output_folder(spark, output, "loan_register")
    arrival_date_utc = date_from_unix_date(
        floor(unix_seconds("received_at") / SECONDS_PER_DAY).cast("int")
    )
    statement = (
        Tables(spark, data)
        .statement("loan")
        .withColumn("arrival_month", trunc(arrival_date_utc, "month"))
    )
    loans = typed_balances(statement, "loan", keep=["received_at", "arrival_month"])
    loans = materialize(
        loans.select("arrival_month", "extract_date", "contract", *STATE_COLUMNS),
        "arrival_month",
    )
    latest_extract_by_month = dict(
        loans.groupBy("arrival_month").agg(F.max("extract_date")).collect()
    )

    quarantine = StoredTable(
        spark, f"{output}/quarantine", partition_by=("arrival_month",)
    )
    rows_without_contract = statement.where(
        isnull(identifier(LAYOUTS["loan"].contract))
    )
    quarantine.append(
        rows_without_contract.exceptAll(
            quarantine.read_or_empty(
                rows_without_contract.schema, only=latest_extract_by_month
            )
        )
    )
    for month, latest_extract in sorted(latest_extract_by_month.items()):
        merge_loans(
            loans.where(col("arrival_month") == month), latest_extract, output, buckets
        )
    return read_register(spark, output)
