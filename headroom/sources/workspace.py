"""Scratch space in the cluster's shared folder, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from headroom.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="headroom-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return `output` if given, otherwise a unique path for this run in the shared folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


@cache
def _scratch_root(spark: SparkSession, shared: str) -> str:
    name = f"scratch-{uuid4().hex}"
    Folder(spark, shared).make_temporary(name)
    return f"{shared}/{name}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for temporary files that last until the application exits."""
    return f"{_scratch_root(spark, shared_folder(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads it back.

    This truncates the lineage. Unlike a checkpoint, the table gives the optimizer accurate size
    statistics and supports column and partition pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def in_parallel[T](
    spark: SparkSession, action: Callable[..., T], *iterables: Iterable
) -> list[T]:
    """Like `map`, but run the Spark actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        call_args = zip(*iterables, strict=True)
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in call_args
        ]
        return [future.result() for future in futures]
