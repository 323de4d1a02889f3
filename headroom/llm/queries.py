"""Report queries that run each operator with its production settings on a directory of Parquet tables.

The tables are `documents`, `labels`, `benchmark` and `pages`. Every report has one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from headroom.llm.decontamination import flag_contaminated
from headroom.llm.html_text import extract_main_text
from headroom.llm.jaccard import cluster_near_duplicates
from headroom.llm.licenses import CORE_NOTICES, scan_licenses
from headroom.llm.mixing import mix_sources, assign_cyclic_weights
from headroom.llm.quality_ranker import rank_quality
from headroom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from headroom.llm.repeats import remove_duplicate_spans
from headroom.llm.rows import text_bytes
from headroom.llm.sharding import shard_documents
from headroom.llm.toxicity import fit_toxicity, score_toxicity
from headroom.llm.training import held_out
from headroom.sources.tables import Data, Tables

NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, data: Data, name: str = "documents") -> DataFrame:
    return Tables(spark, data).table(name)


def training_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Return the labels available for training, excluding held-out documents."""
    return table(spark, data, "labels").where(~held_out())


def near_duplicate_classes(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at 75% similarity of five-word shingles."""
    clusters_df = cluster_near_duplicates(table(spark, data), count_links=True)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def shard_assignments(spark: SparkSession, data: Data) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, with a checksum for verification."""
    docs = table(spark, data).withColumn("text_crc32", crc32(text_bytes()))
    return shard_documents(docs, shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data: Data) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    docs = table(spark, data)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).taken()


def quality_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    ranked_df = rank_quality(table(spark, data), training_labels(spark, data))
    return ranked_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(table(spark, data, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's text statistics and the first base or learned rule that rejects it."""
    docs = table(spark, data)
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, training_labels(spark, data))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def repeated_passages(spark: SparkSession, data: Data) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    return remove_duplicate_spans(table(spark, data)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data: Data) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best match and its position."""
    return flag_contaminated(table(spark, data), table(spark, data, "benchmark"))


def license_notices(spark: SparkSession, data: Data) -> DataFrame:
    """Return the licences mentioned in each document. The base columns count only exact matches of core notices.

    `score` is the highest similarity between a detected notice and its reference phrase, or 0 if there is none.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices.label)), ",")

    notices = col("notices")
    base_notices = F.filter(
        notices, lambda notice: (notice.edits == 0) & notice.phrase.isin(*CORE_NOTICES)
    )
    similarities = transform(
        notices, lambda notice: 1 - notice.edits / length(notice.phrase)
    )
    return scan_licenses(table(spark, data)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices.first_word).alias("first_word"),
        array_max(base_notices.first_word).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's toxicity probability and prediction, and whether its label was held out."""
    docs = table(spark, data)
    scored_df = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data)))
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
