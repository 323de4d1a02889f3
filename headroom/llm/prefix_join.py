"""Grouped prefix-filter similarity join (Bouros, Ge and Mamoulis, 2012) within a single tile of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from headroom.llm.texts import find_run_starts

WORDS_PER_STEP = 2**19


class TokenSet(NamedTuple):
    """A set of `size` tokens, ordered rarest first.

    `tokens` stores only those shared with other sets. The remaining tokens implicitly sort before them.
    """

    size: int
    tokens: np.ndarray
    side: int


def prefix_length(size: int, num_shared: int, percent: int) -> int:
    """Return the number of shared tokens in the prefix. Any `percent`-similar set must contain one of them."""
    min_overlap = -(-size * percent // 100)
    return max(0, num_shared - min_overlap + 1)


def find_similar_pairs(
    token_sets: Sequence[TokenSet],
    tile_tokens: np.ndarray,
    percent: int,
    cross_side_only: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sets that are `percent` similar and whose rarest common token is in `tile_tokens`.

    That token belongs to exactly one tile, so no pair is emitted twice. With `cross_side_only`, only sets
    from different sides of the join are paired. Pairs are yielded in batches of bounded size.
    """
    group_id_by_key, groups, group_ids = {}, [], []
    for token_set in token_sets:
        prefix = token_set.tokens[
            : prefix_length(token_set.size, len(token_set.tokens), percent)
        ]
        group_ids.append(
            group_id_by_key.setdefault(
                (token_set.side, token_set.size, prefix.tobytes()), len(groups)
            )
        )
        if len(group_id_by_key) > len(groups):
            groups.append((token_set, prefix))
    group_ids = np.array(group_ids)
    is_candidate = _filter_group_pairs(
        groups, np.bincount(group_ids) > 1, tile_tokens, percent, cross_side_only
    )
    if not is_candidate.any():
        return

    sizes = np.array([token_set.size for token_set in token_sets])
    sets = [token_set.tokens for token_set in token_sets]
    bitsets = _build_bitsets(sets, _find_shared_tokens(sets))
    for left, right in _iter_pair_batches(
        np.triu(is_candidate[np.ix_(group_ids, group_ids)], 1), bitsets.shape[1]
    ):
        overlap = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = _meets_jaccard_threshold(
            overlap, sizes[left], sizes[right], percent
        )
        yield left[is_similar], right[is_similar]


def _filter_group_pairs(
    groups: list[tuple[TokenSet, np.ndarray]],
    has_multiple_sets: np.ndarray,
    tile_tokens: np.ndarray,
    percent: int,
    cross_side_only: bool,
) -> np.ndarray:
    """Return a mask of the group pairs that pass the size, prefix and positional filters.

    These filters give the same result for every set in a group.
    """
    representatives, prefixes = zip(*groups)
    sizes, num_shared, sides = np.array(
        [(rep.size, len(rep.tokens), rep.side) for rep in representatives]
    ).T
    is_candidate = np.zeros((len(groups), len(groups)), bool)
    if not cross_side_only:
        np.fill_diagonal(
            is_candidate,
            has_multiple_sets
            & np.isin([prefix[0] for prefix in prefixes], tile_tokens),
        )
    vocabulary = _find_shared_tokens(prefixes)
    is_tile_token = np.isin(vocabulary, tile_tokens, kind="sort")
    if not is_tile_token.any():
        return is_candidate

    bitsets = _build_bitsets(prefixes, vocabulary)
    set_ids, token_ids, positions = _find_token_occurrences(prefixes, vocabulary)
    occurrence_keys = set_ids * len(vocabulary) + token_ids
    size_mask = 100 * num_shared[:, None] >= percent * sizes
    for left, right in _iter_pair_batches(
        np.triu(
            size_mask & size_mask.T & ((sides[:, None] != sides) == cross_side_only), 1
        ),
        bitsets.shape[1],
    ):
        intersection = bitsets[left] & bitsets[right]
        word_index = (intersection != 0).argmax(axis=1)
        first_word = intersection[np.arange(len(word_index)), word_index]
        token_id = 64 * word_index + np.bitwise_count(
            ~first_word & (first_word - np.uint64(1))
        )
        is_in_tile = (first_word != 0) & is_tile_token.take(token_id, mode="clip")
        left, right, token_id = (
            left[is_in_tile],
            right[is_in_tile],
            token_id[is_in_tile],
        )
        remaining = [
            num_shared[ids]
            - positions[occurrence_keys.searchsorted(ids * len(vocabulary) + token_id)]
            for ids in (left, right)
        ]
        is_candidate[left, right] = _meets_jaccard_threshold(
            np.minimum(*remaining), sizes[left], sizes[right], percent
        )
    return is_candidate | is_candidate.T


def _meets_jaccard_threshold(
    overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (left_size + right_size - overlap)


def _find_shared_tokens(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted tokens that occur in at least two sets."""
    tokens = np.sort(np.concatenate(sets))
    starts = find_run_starts(tokens)
    return tokens[starts[np.diff(starts, append=len(tokens)) > 1]]


def _find_token_occurrences(
    sets: Sequence[np.ndarray], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, vocabulary index and position within the set of each vocabulary token occurrence."""
    lengths = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate(sets)
    token_ids = vocabulary.searchsorted(tokens)
    match_indices = np.flatnonzero(vocabulary.take(token_ids, mode="clip") == tokens)
    set_ids = np.repeat(np.arange(len(sets)), lengths)[match_indices]
    return (
        set_ids,
        token_ids[match_indices],
        match_indices - (np.cumsum(lengths) - lengths)[set_ids],
    )


def _build_bitsets(sets: Sequence[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    set_ids, token_ids, _ = _find_token_occurrences(sets, vocabulary)
    bitsets = np.zeros((len(sets), len(vocabulary) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        set_ids * bitsets.shape[1] + token_ids // 64,
        np.uint64(1) << (token_ids % 64).astype(np.uint64),
    )
    return bitsets


def _iter_pair_batches(
    pair_mask: np.ndarray, words_per_bitset: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the true cells of a square matrix, batched by row to limit bitset memory use."""
    rows_per_batch = max(1, WORDS_PER_STEP // (words_per_bitset * len(pair_mask)))
    for start in range(0, len(pair_mask), rows_per_batch):
        left, right = pair_mask[start : start + rows_per_batch].nonzero()
        if len(left):
            yield left + start, right
