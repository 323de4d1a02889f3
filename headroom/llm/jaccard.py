"""Near-duplicate detection by exact Jaccard similarity of word shingles, using a grouped prefix join.

Shingles are sorted by ascending frequency. Two similar texts must share a shingle in their prefixes,
so a text whose prefix shingles occur nowhere else is pruned immediately. The remaining texts are grouped
by set size and prefix. `jaccard_links` co-locates groups that share a prefix token, and
`prefix_join` filters the candidate pairs and verifies their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from headroom.llm.blocks import TextBlocks, CorpusFeatureStats, DistinctText
from headroom.llm.components import find_components
from headroom.llm.jaccard_links import find_links
from headroom.llm.prefix_join import prefix_length
from headroom.llm.rows import deduplicate_by_key, row_key, unpack_columns
from headroom.llm.texts import hash_ngrams, hash_words, sorted_unique
from headroom.sources.workspace import materialize

TEXTS_PER_LANE = 1024

_PROFILE_SCHEMA = """doc_id long, text_hash long, n_shingles long, node long, first_id long, copies long,
    tokens binary, prefix array<long>"""


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    count_links: bool = False,
    block_bytes: int | None = None,
    lane_texts: int = TEXTS_PER_LANE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, row `key` and `is_representative` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of shingles of
    `shingle_words` words, compared by 64-bit hash; a shorter text is a single shingle. Two documents are
    linked if their Jaccard similarity is at least `percent` (inclusive). `component_id` is the smallest id
    in the connected component, and that document is the representative.

    `count_links` adds `n_links`, the number of other rows linked to each document. Clusters of exact or
    lightly edited copies take linear time either way. If a cluster has pairs on both sides of the threshold,
    counting must compare all pairs, in tiles of two lanes (sub-buckets) of about `lane_texts` texts each.

    Null texts and texts without words are never linked. Duplicate rows are linked like any other copies.
    A row with a null id is linked too, but is the representative only if all ids in its component are null.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "the similarity must be 1 to 100 percent, and a shingle must have a word"
        )
    profiles = materialize(
        TextBlocks(docs, block_bytes).apply_with_census(
            lambda data: (_hash_shingles(data, shingle_words), None),
            partial(_build_profile_rows, shingle_words=shingle_words, percent=percent),
            _PROFILE_SCHEMA,
        )
    )
    members = profiles.where(col("tokens").isNotNull())
    links = find_links(members, percent, count_links, lane_texts)

    def build_sort_key(id_col: str) -> Column:
        return struct(
            isnull(id_col).alias("is_nameless"),
            col(id_col).alias("doc_id"),
            "text_hash",
        )

    components = find_components(links)
    min_keys = (
        components.join(members, "node")
        .groupBy("component")
        .agg(F.min(build_sort_key("first_id")).alias("senior"))
    )
    clustered = profiles.join(
        components.join(materialize(min_keys), "component"), "node", "left"
    )
    representative_key = coalesce("senior", build_sort_key("first_id"))
    output_cols = [representative_key.doc_id.alias("component_id")]
    if count_links:
        clustered = clustered.join(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        output_cols.append(
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links")
        )
    key = struct("doc_id", "text_hash")
    is_representative = representative_key == build_sort_key("doc_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        *output_cols,
        key.alias("key"),
        is_representative.alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep exactly one unmodified representative row per `cluster_near_duplicates` component."""
    representatives = cluster_near_duplicates(docs, shingle_words, percent).where(
        "is_representative"
    )
    return unpack_columns(
        deduplicate_by_key(docs, row_key()).join(
            representatives.select("key"), "key", "left_semi"
        )
    )


def _hash_shingles(data: bytes, shingle_words: int) -> np.ndarray:
    word_hashes = hash_words(data.lower().split())
    return sorted_unique(
        hash_ngrams(word_hashes, min(shingle_words, max(1, len(word_hashes))))
    )


def _build_profile_rows(
    text: DistinctText, census: CorpusFeatureStats, shingle_words: int, percent: int
) -> Iterator[tuple]:
    """Yield one row per copy of a text. Only the first has tokens, and only if the text could match another."""
    shingles = _hash_shingles(text.data, shingle_words)
    counts, _ = census.look_up(shingles)
    is_shared = counts > 1
    tokens = prefix = None
    if (
        prefix_size := prefix_length(
            len(shingles), np.count_nonzero(is_shared), percent
        )
        * is_shared.any()
    ):
        # Store the log-scaled frequency in the high bits so that rare tokens sort first.
        frequency_bits = (2 * np.log2(counts[is_shared])).astype(
            np.uint64
        ) << np.uint64(57)
        sorted_tokens = np.sort(
            frequency_bits | shingles[is_shared] >> np.uint64(7)
        ).view(np.int64)
        tokens = sorted_tokens.tobytes()
        prefix = sorted_tokens[:prefix_size]
    node = text.block << 32 | text.number
    for doc_id in text.ids:
        first_id, copies = (
            (text.ids[0], len(text.ids)) if len(shingles) else (doc_id, 1)
        )
        yield doc_id, text.hash, len(shingles), node, first_id, copies, tokens, prefix
        tokens = prefix = None
