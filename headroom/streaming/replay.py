"""Replay archived tables through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from headroom.operators.rows import union_by_name
from headroom.sources.folders import Folder
from headroom.sources.layouts import LAYOUTS
from headroom.sources.tables import Tables
from headroom.sources.workspace import in_parallel

DEFAULT_DELIVERY_COUNT = 3
# An archive sorted by arrival yields few files per delivery. Small row groups let many tasks read them in parallel.
ROW_GROUP_ROWS = 50_000

QueryStarter = Callable[[dict[str, DataFrame]], StreamingQuery]


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    arrival_col: Column,
    output: str,
    start_query: QueryStarter,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay `tables` in deliveries of roughly equal size, ordered by the numeric `arrival_col`.

    `start_query` receives one stream per table and must return a query that terminates once it has
    processed all available data. It is called once per delivery, as a scheduler would call it, so the job
    resumes from its checkpoint each time. Deliveries are staged under `output`, and an interrupted
    replay resumes with the next one.
    """
    if deliveries < 1:
        raise ValueError("a replay needs at least one delivery")
    # Split all tables at the same boundaries so they stay in sync and rows with equal arrival times share a delivery.
    arrivals = union_by_name(
        table.select(arrival_col.alias("arrival")) for table in tables.values()
    )
    percentiles = [index / deliveries for index in range(1, deliveries + 1)]
    row_count, upper_bounds = arrivals.agg(
        count("*"), percentile_approx("arrival", percentiles)
    ).first()
    delivery_col = sum(
        ((arrival_col > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )

    folder = Folder(spark, f"{output}/_replay")
    label = f"{row_count} rows in {deliveries} deliveries"
    if "waiting" not in folder.children():
        _stage_deliveries(spark, tables, delivery_col, folder, label)
    if (stored_label := folder.read_text("waiting/label.txt")) != label:
        raise ValueError(
            f"{output} holds a replay of {stored_label}, not of {label}; choose another output folder"
        )

    streams = {}
    for name, table in tables.items():
        folder.make(f"delivered/{name}")
        reader = spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        streams[name] = reader.parquet(f"{folder.path}/delivered/{name}")
    for index in range(deliveries):
        partition = f"delivery={index}"
        for name in tables:
            if partition in folder.children(f"waiting/{name}"):
                folder.rename(
                    f"waiting/{name}/{partition}", f"delivered/{name}/{partition}"
                )
        start_query(streams).awaitTermination()


def _stage_deliveries(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    delivery_col: Column,
    folder: Folder,
    label: str,
) -> None:
    """Write all tables to a temporary folder, partitioned by delivery, and rename it to `waiting` once complete."""
    temp_dir = f"draft-{uuid4().hex}"

    def write_table(name: str, table: DataFrame) -> None:
        writer = table.withColumn("delivery", delivery_col).write.option(
            "parquet.block.row.count.limit", ROW_GROUP_ROWS
        )
        writer.partitionBy("delivery").parquet(f"{folder.path}/{temp_dir}/{name}")

    in_parallel(spark, write_table, tables.keys(), tables.values())
    folder.write_text(f"{temp_dir}/label.txt", label)
    folder.rename(temp_dir, "waiting")


def replay_statements(
    tables: Tables,
    kinds: tuple[str, ...],
    output: str,
    start_query: QueryStarter,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay the required columns of the given statements in `received_at` order, with streams keyed by kind."""
    statements = {
        kind: tables.statement(kind).select(
            *LAYOUTS[kind].required, "extract_date", "received_at"
        )
        for kind in kinds
    }
    replay(
        tables.spark,
        statements,
        unix_micros("received_at"),
        output,
        start_query,
        deliveries,
    )
