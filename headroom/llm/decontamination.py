"""Detect exact or edited benchmark leaks: find candidates by rare seed n-grams and score them by local alignment."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    percent_rank,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from headroom.llm.rows import row_key, text_bytes, text_hash, exclude_by_row_key
from headroom.llm.texts import (
    hash_ngrams,
    hash_words,
    apply_text_udf,
    tokenize_words,
    find_run_starts,
)
from headroom.operators.skew import salted_join
from headroom.sources.workspace import materialize

MATCH, MISMATCH, GAP = 2, -1, -1
# Lower and upper bounds on the number of aligned words, net of edits, required to report a leak.
FEWEST_WORDS, ENOUGH_WORDS = 8, 13
SEGMENT_WORDS = 1024
BLOOM_HASH_BITS = 24

_ITEM_TYPE = "struct<words: array<long>, seeds: array<long>>"
_PASSAGES_TYPE = "array<struct<start: long, words: array<long>, seeds: array<long>>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    max_chance: float = 1e-8,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per distinct document and leaked item: `key`, `item_id`, `score`, `first_word`, `last_word`.

    `benchmark` has `item_id` and `text` columns. Matching ignores ASCII case, ASCII punctuation and spacing.
    An item's seeds are its n-grams of `seed_words` words. A seed is rare if its probability under the corpus
    unigram frequencies is at most `max_chance`. Unlike the seed's observed count, this probability stays
    low even for a heavily leaked item. The rarest half of an item's seeds is always retained.

    Each passage containing a rare seed is aligned with the item using Smith-Waterman. `score` is 1 for an
    exact copy and decreases with each edit. It must reach `threshold`, with the required word count clamped
    between `FEWEST_WORDS` and `ENOUGH_WORDS`. Ties are broken by earliest position.

    Null texts, empty texts and items shorter than a seed never match. Benchmark items are deduplicated.
    """

    def hash_item(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = hash_words(tokenize_words(text))
        return words.view(np.int64), hash_ngrams(words, seed_words).view(np.int64)

    distinct_df = benchmark.select(
        struct("item_id", text_hash().alias("text_hash")).alias("item"), "text"
    ).distinct()
    items = materialize(
        distinct_df.select(
            "item", apply_text_udf(hash_item, _ITEM_TYPE).alias("of")
        ).select("item", "of.*")
    )
    seeds_df = materialize(_select_rare_seeds(items, docs, seed_words, max_chance))

    extract_passages = partial(
        _extract_candidate_passages,
        reaches=BloomFilter(seeds_df, "seed", ceil(log2("reach"))),
        seed_words=seed_words,
    )
    candidates_df = docs.select(
        row_key().alias("key"), inline(apply_text_udf(extract_passages, _PASSAGES_TYPE))
    )
    occurrences_df = materialize(
        candidates_df.withColumn(
            "passage", struct(xxhash64("words"), xxhash64("seeds", "words"))
        )
    )
    alignments_df = _align_passages(occurrences_df, seeds_df, items, threshold)
    leaks_df = salted_join(
        occurrences_df.select("key", "start", "passage"),
        alignments_df,
        ["passage"],
        spread_by=["key"],
    )
    sort_key = struct(
        (-col("score")).alias("loss"),
        (col("start") + col("first")).alias("first_word"),
        (col("start") + col("last")).alias("last_word"),
    )
    best_df = leaks_df.groupBy("key", "item").agg(F.min(sort_key).alias("best"))
    return best_df.select(
        "key",
        "item.item_id",
        (-col("best.loss")).alias("score"),
        "best.first_word",
        "best.last_word",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated`, `n_items` and its top-scoring leak from `find_leaks`.

    Ties are broken by earliest position. Uncontaminated documents have a `score` of 0 and null leak details.
    """
    sort_key = struct(-col("score"), "first_word", "last_word", "item_id", "score")
    leaks_df = find_leaks(docs, benchmark, **options)
    leaks_df = leaks_df.groupBy("key").agg(
        count("*").alias("n"), F.min(sort_key).alias("best")
    )
    return (
        docs.select("doc_id", row_key().alias("key"))
        .join(leaks_df, "key", "left")
        .select(
            "doc_id",
            col("n").isNotNull().alias("contaminated"),
            coalesce("n", lit(0)).alias("n_items"),
            coalesce("best.score", lit(0.0)).alias("score"),
            *(f"best.{name}" for name in ("item_id", "first_word", "last_word")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents matched by `find_leaks` and return the remaining rows unchanged."""
    return exclude_by_row_key(
        docs, materialize(find_leaks(docs, benchmark, **options).select("key"))
    )


def _align_passages(
    places: DataFrame, seeds_df: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return each matching (`passage`, `item`) pair with its `score` and its `first` and `last` word offsets.

    Passages are deduplicated across documents before alignment. A single item may still have leaked into
    a third of all passages, so the joins on seed and item are salted to handle the skew.
    """
    seed_hits_df = places.select("passage", explode("seeds").alias("seed")).distinct()
    seed_matches_df = salted_join(
        seed_hits_df, seeds_df.select("seed", "item"), ["seed"], spread_by=["passage"]
    )
    candidates_df = materialize(seed_matches_df.select("passage", "item").distinct())
    item_words_df = items.select("item", col("words").alias("item_words"))
    passages_df = places.select("passage", "words").dropDuplicates(["passage"])
    pairs_df = salted_join(
        candidates_df, item_words_df, ["item"], spread_by=["passage"]
    ).join(passages_df, "passage")

    item_length = size("item_words")
    required_words = least(
        item_length,
        greatest(item_length * threshold, lit(FEWEST_WORDS)),
        lit(ENOUGH_WORDS),
    )
    align_udf = arrow_udf(
        _align_batch, "struct<points: long, first: long, last: long>"
    ).asNondeterministic()
    leaks_df = pairs_df.withColumn("found", align_udf("item_words", "words")).where(
        col("found.points") >= MATCH * required_words
    )
    score = col("found.points") / (MATCH * item_length)
    return materialize(
        leaks_df.select(
            "passage", "item", score.alias("score"), "found.first", "found.last"
        )
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the raw score of the best local alignment and its first and last word offsets in the passage."""
    score, item_end, passage_end = _find_max_score_cell(item, passage)
    _, _, length = _find_max_score_cell(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end - 1


def _find_max_score_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum of the scoring matrix and its exclusive end offsets in the item and the passage.

    The matrix is filled row by row. With a linear gap penalty, gaps along a row reduce to a running maximum.
    """
    gap_penalties = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_penalties) - gap_penalties
        passage_end = int(row.argmax())
        if (row[passage_end], -passage_end) > (best[0], -best[2]):
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def _align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
    alignments = [
        smith_waterman(item.values.to_numpy(), words.values.to_numpy())
        for item, words in zip(items, passages)
    ]
    return pa.array(
        alignments,
        pa.struct([(name, pa.int64()) for name in ("points", "first", "last")]),
    )


class BloomFilter:
    """A fixed-size Bloom filter that also stores a small positive integer for each hash.

    False positives and overestimated values are possible; false negatives and underestimates are not. A larger
    benchmark therefore only sends more candidate passages to the join, while the data shipped to tasks stays bounded.
    """

    def __init__(self, rows: DataFrame, hash_col: str, number: Column) -> None:
        probes = (
            shiftrightunsigned(hash_col, shift)
            .bitwiseAND(2**BLOOM_HASH_BITS - 1)
            .cast("int")
            for shift in (0, 32)
        )
        entries_df = rows.select(
            explode(array(*probes)).alias("slot"), number.cast("byte").alias("number")
        )
        slot_values = entries_df.groupBy("slot").agg(F.max("number")).toArrow()
        self._slots, self._numbers = (
            column.to_numpy() for column in slot_values.columns
        )

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(2**BLOOM_HASH_BITS, np.int8)
        table[self._slots] = self._numbers
        return table

    def passing(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that may be in the filter, and their stored values."""
        hashes = hashes.view(np.int64)
        mask = 2**BLOOM_HASH_BITS - 1
        first_probe = self._table[hashes & mask]
        indices = first_probe.nonzero()[0]
        values = np.minimum(
            first_probe[indices], self._table[hashes[indices] >> 32 & mask]
        )
        return indices[values > 0], values[values > 0]


def _compute_word_frequencies(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute the relative corpus frequency (`share`) of each benchmark `word`, omitting words not in the corpus."""
    vocab_filter = BloomFilter(
        items.select(explode("words").alias("word")), "word", lit(1)
    )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total_words = 0
            matched_words = [np.empty(0, np.int64)]
            for text in batch.column(0):
                words = hash_words(tokenize_words(text.as_py())).view(np.int64)
                total_words += len(words)
                matched_words.append(words[vocab_filter.passing(words)[0]])
            words, counts = np.unique(np.concatenate(matched_words), return_counts=True)
            yield pa.record_batch(
                {
                    "word": pa.array([*words, None], pa.int64()),
                    "n": np.append(counts, total_words),
                }
            )

    partial_counts_df = docs.select(text_bytes()).mapInArrow(
        count_words, "word long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    total_words = counts_df.agg(F.max("n")).first()[0] or 1
    return counts_df.select("word", (col("n") / total_words).alias("share"))


def _select_rare_seeds(
    items: DataFrame, docs: DataFrame, seed_words: int, max_chance: float
) -> DataFrame:
    """Select the rare seeds of each `item`, with `reach`, the maximum words an alignment can extend from a seed."""
    words_df = items.select("item", posexplode("words").alias("at", "word"))
    words_df = words_df.join(_compute_word_frequencies(items, docs), "word", "left")
    frequencies = sort_array(
        collect_list(struct("at", coalesce("share", lit(0.0)).alias("share")))
    ).share
    item_frequencies_df = items.join(
        words_df.groupBy("item").agg(frequencies.alias("shares")), "item"
    )

    def with_probability(seed: Column, index: Column) -> Column:
        probability = aggregate(
            F.slice("shares", index + 1, seed_words),
            lit(1.0),
            lambda acc, freq: acc * freq,
        )
        return struct(seed.alias("seed"), probability.alias("chance"))

    max_span = (size("words") * (1 + MATCH // -GAP)).alias("reach")
    candidates_df = item_frequencies_df.select(
        "item", max_span, inline(transform("seeds", with_probability))
    ).where("chance > 0")
    ranked_df = candidates_df.withColumn(
        "rank", percent_rank().over(Window.partitionBy("item").orderBy("chance"))
    )
    is_rare = (col("chance") <= max_chance) | (col("rank") <= 0.5)
    return ranked_df.where(is_rare).select("seed", "item", "reach").distinct()


def _extract_candidate_passages(
    text: bytes, reaches: BloomFilter, seed_words: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Extract one passage per text segment with seed hits, extended on both sides by the maximum alignment span."""
    words = hash_words(tokenize_words(text))
    ngrams = hash_ngrams(words, seed_words).view(np.int64)
    hit_indices, log2_spans = reaches.passing(ngrams)
    if not len(hit_indices):
        return []
    passages = []
    boundaries = find_run_starts(hit_indices // SEGMENT_WORDS)[1:]
    for hits, spans in zip(
        np.split(hit_indices, boundaries),
        np.split(1 << log2_spans.astype(np.int64), boundaries),
    ):
        start = max(0, (hits - spans).min())
        passages.append(
            (
                start,
                words[start : (hits + spans).max()].view(np.int64).copy(),
                np.unique(ngrams[hits]),
            )
        )
    return passages
