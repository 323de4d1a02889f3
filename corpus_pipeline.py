"""From raw documents to a sharded training mix: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory.
Null text is treated as empty, and an empty corpus produces empty output. Other columns pass through unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from headroom.llm.decontamination import drop_contaminated
from headroom.llm.jaccard import drop_near_duplicates
from headroom.llm.mixing import mix_sources, assign_cyclic_weights
from headroom.llm.quality_ranker import drop_low_quality
from headroom.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, table, training_labels
from headroom.llm.sharding import shard_documents, write_shards
from headroom.session import build_session
from headroom.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Nothing is dropped unless the labels cover both classes."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Emit one row per sampled copy, truncated to the sampled words."""
    mixed_df = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, overwriting any existing columns with those names."""
    return shard_documents(docs, shards=NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.tables), options.output)


if __name__ == "__main__":
    main()
