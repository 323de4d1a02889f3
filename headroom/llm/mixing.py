"""Build a training data mixture by sampling words from weighted sources in shuffled, fixed-length blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from headroom.llm.rows import (
    WORD_PATTERN,
    with_cumulative_offset,
    let,
    deduplicate_by_key,
    row_key,
    unpack_columns,
    text_or_empty,
)
from headroom.operators.skew import get_salt_count, running_totals
from headroom.sources.workspace import materialize

SHUFFLE_ROUNDS = 48
TICKETS_PER_ROW = 2**14


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture. `origin` wraps the source in a struct to make a null-safe join key.

    `sources` holds each origin's `source_size` and `target`. `layout` holds each document's `key`, `size`
    and `start` word offset within its source. `slots` maps each `shard` and `slot` to an origin's
    `block`, along with its `epoch` and `length`.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return each slot's segments: `n_words` of document `key`, read from `first_word` and placed at `offset`."""
        start = col("start")
        end = col("start") + col("size")
        block_ids = sequence(
            _int_div(start, self.block_words), _int_div(end - 1, self.block_words)
        )
        segments = self.layout.where("size > 0").withColumn("block", explode(block_ids))
        block_start = col("block") * self.block_words
        seg_start = greatest(start, block_start)
        seg_end = least(end, block_start + col("length"))
        span_cols = {
            "offset": seg_start - block_start,
            "first_word": seg_start - start,
            "n_words": seg_end - seg_start,
        }
        return (
            segments.join(self.slots, ["origin", "block"])
            .withColumns(span_cols)
            .where("n_words > 0")
            .drop("length")
        )

    def taken(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` per document."""
        join_keys = ["origin", "start", "size"]
        sampled_counts = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        doc_stats = self.layout.join(sampled_counts, join_keys, "left").join(
            self.sources, "origin"
        )
        return doc_stats.fillna({"taken": 0}).select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: one row per `shard` and `slot`, with its `source` and `words`."""
        segments = collect_list(
            struct("shard", "slot", "offset", "first_word", "n_words")
        )
        doc_segments = (
            self.pieces().groupBy("origin", "start", "key").agg(segments.alias("parts"))
        )

        def slice_segments(words: Column) -> Column:
            return transform(
                "parts",
                lambda segment: segment.withField(
                    "words", _slice_words(segment, words)
                ),
            )

        all_words = regexp_extract_all("row.text", lit(WORD_PATTERN), 0)
        exploded = self._with_rows(doc_segments).select(
            "key.origin.source", inline(let(all_words, slice_segments))
        )
        sorted_segments = sort_array(collect_list(struct("offset", "words")))
        return exploded.groupBy("shard", "slot", "source").agg(
            flatten(sorted_segments.words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the corpus schema, with one row per sampled document per epoch.

        If an epoch samples only some of a document's blocks, the text is trimmed to the words in those blocks.
        """
        segments = sort_array(collect_list(struct("first_word", "n_words")))
        doc_segments = self.pieces().groupBy("origin", "start", "key", "size", "epoch")
        doc_segments = doc_segments.agg(
            segments.alias("parts"), (F.sum("n_words") == col("size")).alias("is_whole")
        )

        def build_excerpt(words: Column) -> Column:
            return array_join(
                flatten(
                    transform("parts", lambda segment: _slice_words(segment, words))
                ),
                "",
            )

        spaced_words = regexp_extract_all(
            "row.text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        text = when(col("is_whole"), col("row.text")).otherwise(
            let(spaced_words, build_excerpt)
        )
        return unpack_columns(
            self._with_rows(doc_segments).withColumn(
                "row", col("row").withField("text", text)
            )
        )

    def _with_rows(self, doc_segments: DataFrame) -> DataFrame:
        """Join each document in as a `row` struct. Rows with the same source, id and text are interchangeable."""
        unique_docs = deduplicate_by_key(
            self.docs, struct(_source_join_key(), row_key().alias("key"))
        )
        return unique_docs.join(
            doc_segments.withColumn("key", struct("origin", "key")), "key"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `total_share` times the corpus word count. `weights` has `source` and `weight` columns.

    The word budget is allocated by weight. Each source is capped at `max_epochs` epochs, and the excess is
    redistributed to the others by weight. Each source's documents are concatenated and split into blocks. Each
    output shard samples a slot count per source and fills those slots with the source's next blocks,
    whose order is reshuffled every epoch. Each source contributes exactly its rounded target.

    A null source is treated as a separate source. Sources with no positive weight or no words contribute
    nothing, nor do null or empty texts. Duplicate rows are counted separately. The result is deterministic
    for a given `seed`, regardless of partitioning.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(
            row_key().alias("key"), _source_join_key(), word_count.alias("size")
        )
    )
    ordered = doc_sizes.withColumn("order", xxhash64("key", lit(seed)))
    layout = materialize(
        with_cumulative_offset(ordered, ["origin"], "order", col("size")).drop("order")
    )

    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted_sources = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0})
    )
    sources = _with_targets(weighted_sources, total_share, max_epochs)
    # Materialize the slots, or the planner estimates their size from the small sources table and broadcasts them.
    slots = materialize(_slots(sources, block_words, blocks_per_shard, seed))
    return Mixture(docs, sources, layout, slots, block_words)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through `pattern` over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = running_totals(sources, [], [col("source").asc_nulls_last()], nth=lit(1))
    pattern_idx = ((col("nth") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in pattern]), pattern_idx).alias("weight"),
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of `count` items, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indices
    and swaps each pair based on one hash bit. It needs no lookup table or sort, and is exact for any count.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        return let(
            pmod(shiftright(xxhash64(key, round_num), 1) - position, count),
            lambda partner: when(
                xxhash64(key, round_num, greatest(position, partner)) < 0, partner
            ).otherwise(position),
        )

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_join_key() -> Column:
    return struct("source").alias("origin")


def _slice_words(segment: Column, words: Column) -> Column:
    return F.slice(words, segment.first_word + 1, segment.n_words)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until the uncapped sources fill the budget."""
    max_words = col("source_size") * max_epochs
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = max_words <= weight * rate
        remaining_words = F.sum("source_size") * total_share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", least(max_words.cast("double"), weight * rate)
            )
        rate = next_rate


def _slots(
    sources: DataFrame, block_words: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign a block to each slot. A source's partial block comes last in each epoch to keep its total exact."""
    size = col("source_size")
    quota = col("quota")
    draw = col("draw")

    def count_blocks(n_words: Column) -> Column:
        return _int_div(n_words + block_words - 1, block_words)

    quotas = sources.select(
        "origin", size, F.round("target").cast("long").alias("quota")
    ).where(quota > 0)
    n_draws = _int_div(quota, size) * count_blocks(size) + count_blocks(quota % size)
    slot_counts = _sample_slot_counts(
        quotas.withColumn("draws", n_draws), blocks_per_shard, seed
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("origin").orderBy("shard")
    )
    slots = (
        slot_counts.withColumn("end", cumulative_count)
        .repartition(get_salt_count(sources.sparkSession), "shard")
        .withColumn(
            "draw", explode(sequence(col("end") - col("count"), col("end") - 1))
        )
        .withColumns(
            {
                "epoch": _int_div(draw, count_blocks(size)),
                "turn": draw % count_blocks(size),
            }
        )
    )
    epoch = col("epoch")
    position = col("turn")
    n_full_blocks = _int_div(size, block_words)
    block = when(
        position < n_full_blocks,
        permute_index(position, n_full_blocks, xxhash64("origin", epoch, lit(seed))),
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("origin", draw, lit(seed)), "origin", draw
    )
    return slots.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "origin",
        epoch,
        block.otherwise(position).alias("block"),
        least(
            lit(block_words), least(size, quota - epoch * size) - position * block_words
        ).alias("length"),
    )


def _sample_slot_counts(
    quotas: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample the slot `count` per source and `shard` from a multinomial conditioned on each source's total.

    Independent draws would push a capped source over its limit half of the time. Instead, each block to be
    sampled gets a global index (`ticket`), and a permutation of those indices assigns the blocks to shards.
    """
    total_draws = quotas.agg(F.sum("draws")).first()[0] or 1
    ranges = with_cumulative_offset(
        quotas.withColumn("order", xxhash64("origin")), [], "order", col("draws")
    )
    last = col("start") + col("draws") - 1
    first = col("first")
    draw_indices = (
        ranges.withColumn(
            "first", explode(sequence("start", last, lit(TICKETS_PER_ROW)))
        )
        .repartition(get_salt_count(quotas.sparkSession), first)
        .withColumn(
            "ticket", explode(sequence(first, least(first + TICKETS_PER_ROW - 1, last)))
        )
    )
    shard = _int_div(
        permute_index(col("ticket"), lit(total_draws), lit(seed)), blocks_per_shard
    )
    return (
        draw_indices.withColumn("shard", shard)
        .groupBy("origin", "source_size", "quota", "shard")
        .count()
    )
