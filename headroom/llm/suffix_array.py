"""Suffix array construction (SA-IS; Nong, Zhang and Chan, 2009) and longest common prefixes (LCP) for one shard."""

from __future__ import annotations

import numpy as np

from headroom.llm.texts import sliding_uint64

PENDING = -1
SHORTEST_WAVE, LONGEST_WAVE = 96, 2**15


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of `data` in lexicographic order."""
    text = np.append(np.frombuffer(data, np.uint8).astype(np.int16) + 1, np.int16(0))
    return _sort_suffixes(text)[1:]


def permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each offset, the LCP length in bytes of its suffix and the preceding suffix in sorted order.

    If the pair is the previous offset's pair with a shared first byte removed, its LCP is the previous
    value minus one. Only the irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    symbols = np.append(np.frombuffer(data, np.uint8).astype(np.int16), np.int16(-1))
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        symbols[predecessors[:-1]] == symbols[:-2]
    )
    irreducible = np.flatnonzero(~is_reducible).astype(np.int32)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    data: bytes, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for a batch of suffix pairs, doubling the block width for pairs that still match."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths, active, width = (
        np.zeros(len(left_starts), np.int32),
        np.arange(len(left_starts)),
        8,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(0, width, 8, dtype=np.int32)
        left, right = (
            words[np.minimum(starts[active, None] + offsets, len(data))]
            for starts in (left_starts, right_starts)
        )
        byte_mismatches = left.view(np.uint8) != right.view(np.uint8)
        has_mismatch = (left != right).any(axis=1)
        lengths[active] += np.where(has_mismatch, byte_mismatches.argmax(axis=1), width)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        width *= 2
    return np.minimum(lengths, max_lengths)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on `text`, which must end with a unique 0 sentinel. An S-type suffix sorts before the next suffix."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_offsets = np.flatnonzero(is_lms).astype(np.int32)

    partially_sorted = _induced_sort(
        text, is_s_type, lms_offsets[np.argsort(text[lms_offsets])]
    )
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    ranks = _rank_lms_substrings(
        text, lms_offsets, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_offsets[_sort_suffixes(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, lms_offsets: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS (leftmost S-type) substring. Equal substrings share a rank."""
    starts = lms_offsets[order]
    lengths = (np.diff(lms_offsets, append=lms_offsets[-1]) + 1)[order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    widths = lengths[candidates]
    segment_starts = np.cumsum(widths, dtype=np.int32) - widths
    left = np.arange(widths.sum(), dtype=np.int32) + np.repeat(
        starts[candidates] - segment_starts, widths
    )
    right = left + np.repeat(starts[candidates + 1] - starts[candidates], widths)
    is_new_rank = np.ones(len(order), bool)
    is_new_rank[candidates + 1] = np.logical_or.reduceat(
        text[left] != text[right], segment_starts
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_offsets: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at the ends of their buckets, then induce the L-type and S-type suffixes in turn."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    s_counts = np.bincount(text[is_s_type], minlength=len(sizes))
    is_s_slot = np.repeat(
        np.tile([False, True], len(sizes)),
        np.column_stack([sizes - s_counts, s_counts]).ravel(),
    )

    def get_preceding_buckets(mask: np.ndarray) -> np.ndarray:
        return np.concatenate([[-1], np.where(mask, text, -1)[:-1]], dtype=text.dtype)

    # Offset 0 has no preceding suffix, so it is a safe placeholder for slots that the first pass must skip.
    slots = np.where(is_s_slot, np.int32(0), np.int32(PENDING))
    buckets = text[lms_offsets]
    slots[
        (ends - np.cumsum(np.bincount(buckets, minlength=len(sizes))))[buckets]
        + np.arange(len(lms_offsets))
    ] = lms_offsets
    _run_induction_pass(slots, ends - sizes, get_preceding_buckets(~is_s_type))

    slots[1:][is_s_slot[1:]] = PENDING
    reversed_slots = slots[::-1].copy()
    _run_induction_pass(
        reversed_slots, len(text) - ends, get_preceding_buckets(is_s_type)
    )
    return reversed_slots[::-1]


def _run_induction_pass(
    slots: np.ndarray, heads: np.ndarray, preceding_buckets: np.ndarray
) -> None:
    """Scan `slots` once, writing each entry's preceding suffix to the head of its bucket, if it has one.

    All slots before the first pending one are final, so they are processed as one vectorised batch. In a
    run of identical symbols each slot depends on the previous one, so the scan falls back to a scalar loop.
    """
    slot_view = memoryview(slots)
    head_view = memoryview(heads)
    bucket_view = memoryview(preceding_buckets)
    cursor, lookahead = 0, 4 * SHORTEST_WAVE
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        if batch[first_pending := batch.argmin()] == PENDING:
            batch = batch[:first_pending]
        lookahead = min(LONGEST_WAVE, 4 * max(len(batch), SHORTEST_WAVE))
        if len(batch) < SHORTEST_WAVE:
            for suffix in slot_view[cursor : cursor + SHORTEST_WAVE]:
                if (bucket := bucket_view[suffix]) >= 0:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
            cursor += SHORTEST_WAVE
            continue
        buckets = preceding_buckets.take(batch)
        active_indices = (buckets >= 0).nonzero()[0]
        sort_keys = buckets[active_indices].astype(np.int64) << 32 | active_indices
        sort_keys.sort()
        buckets = sort_keys >> 32
        target_slots = (
            heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
        )
        slots[target_slots] = batch[sort_keys & (2**32 - 1)] - 1
        heads[buckets] = target_slots + 1
        cursor += len(batch)
