"""Suffix array construction and binary search for one shard of training text.

Texts are arrays of positive word ids. Each ends with a zero sentinel, which no match can cross.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from trackform.llm.arrays import mark_run_starts, concat_ranges


def build_suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Return all word positions, sorted by their next ``depth`` words, up to a sentinel.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.flatnonzero(words)
    sentinels = np.flatnonzero(words == 0)
    next_sentinel = np.repeat(sentinels, np.diff(sentinels, prepend=-1))
    bits_per_word = max(int(words.max()).bit_length(), 8)
    prefix_len = 63 // bits_per_word
    padded = np.pad(words, (0, prefix_len))
    keys = np.zeros(len(suffix_array), np.int64)
    for shift in range(prefix_len):
        keys = keys << bits_per_word | padded[shift:][suffix_array]

    tied_idx = np.arange(len(suffix_array))
    ranks = np.zeros(len(words), np.int64)
    while len(tied_idx):
        sort_order = np.argsort(keys)
        suffix_array[tied_idx] = tied = suffix_array[tied_idx][sort_order]
        if prefix_len >= depth:
            break
        is_group_start = mark_run_starts(keys[sort_order])
        ranks[tied] = np.maximum.accumulate(tied_idx * is_group_start) + 1
        is_unique = is_group_start & np.append(is_group_start[1:], True)
        still_tied = ~is_unique & (next_sentinel[tied] >= tied + prefix_len)
        tied_idx = tied_idx[still_tied]
        tied = tied[still_tied]
        keys = ranks[tied] << 32 | ranks[tied + prefix_len]
        prefix_len *= 2
    return suffix_array


def _lower_bound(
    words: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index in each ``suffix_array`` range whose word is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = words[suffix_array[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low


def find_maximal_matches(
    words: np.ndarray,
    suffix_array: np.ndarray,
    queries: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield maximal exact matches as rows of ``(position in words, position in queries, length)``.

    Each suffix of ``queries`` narrows its range of ``suffix_array`` one word at a time. Entries
    that leave the range cannot be extended further, and are reported if they meet the minimum
    length, which ``min_lengths`` gives for each position in ``queries``.
    """
    suffixes = np.flatnonzero(queries)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(suffix_array))
    for length in count():
        if not len(suffixes):
            return
        targets = queries[suffixes + length]
        new_low = _lower_bound(words[length:], suffix_array, low, high, targets)
        new_high = _lower_bound(
            words[length:], suffix_array, new_low, high, targets + (targets > 0)
        )
        is_long_enough = length >= min_lengths[suffixes]
        for start, stop in ((low, new_low), (new_high, high)):
            sizes = (stop - start)[is_long_enough]
            match_pos = suffix_array[concat_ranges(start[is_long_enough], sizes)]
            query_pos = np.repeat(suffixes[is_long_enough], sizes)
            is_left_maximal = (queries[query_pos - 1] == 0) | (
                queries[query_pos - 1] != words[match_pos - 1]
            )
            yield np.column_stack(
                [match_pos, query_pos, np.full_like(match_pos, length)]
            )[is_left_maximal]
        is_active = new_low < new_high
        suffixes = suffixes[is_active]
        low = new_low[is_active]
        high = new_high[is_active]
