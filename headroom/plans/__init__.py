"""Batch jobs.

Each job takes a SparkSession and `data`, a directory of Parquet tables or a mapping of DataFrames, and
returns a DataFrame. Jobs that write data also take `output`, which defaults to a new directory
under `spark.checkpoint.dir`.
"""
