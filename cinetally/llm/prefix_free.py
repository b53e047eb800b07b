"""Suffix arrays by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A rolling hash marks some 8-byte strings as triggers. A phrase runs from one trigger to the end of
the next. No phrase suffix longer than a trigger can be a proper prefix of another, so two text
suffixes are ordered by the remainder of their phrases, with ties broken by the phrases that follow.
Byte-level sorting is therefore only needed in the dictionary, which is small for repetitive text.
"""

from typing import NamedTuple

import numpy as np

from cinetally.llm.arrays import (
    LOW_BYTE_MASKS,
    ODD_MULTIPLIER,
    TextBuffer,
    find_equal_runs,
    expand_groups,
)

TRIGGER_BYTES = 8

_DIGIT_BYTES = 7


class Parse(NamedTuple):
    """Phrase offsets, with the number of phrases before and after each one in its text."""

    starts: np.ndarray
    ends: np.ndarray
    before: np.ndarray
    after: np.ndarray


def parse(texts: TextBuffer, spacing: int) -> Parse:
    """Split texts into phrases at text boundaries and at triggers, about every `spacing` bytes."""
    rolling_hashes = (texts.octets + 1) * ODD_MULTIPLIER
    is_start = rolling_hashes < np.iinfo(np.uint64).max // spacing
    is_start[np.maximum(texts.ends[:, None] - np.arange(TRIGGER_BYTES), 0)] = False
    is_start[-1] = False
    is_start[texts.starts] = True
    starts = np.flatnonzero(is_start)
    phrase_counts = texts.count_in_each(starts)
    text_idx, num_before = expand_groups(phrase_counts)
    num_after = phrase_counts[text_idx] - num_before - 1
    ends = np.where(
        num_after > 0, np.roll(starts, -1) + TRIGGER_BYTES, texts.ends[text_idx]
    )
    return Parse(starts, ends, num_before, num_after)


def sort_suffixes(
    texts: TextBuffer, positions: np.ndarray, spacing: int, depth: int
) -> np.ndarray:
    """Return the permutation that sorts the suffixes at `positions` by their first `depth` bytes.

    Suffixes do not extend past the end of their text.
    """
    starts, ends, _, num_after = parse(texts, spacing)
    _, first_occurrence, phrase_ids = np.unique(
        _rank_strings(texts, starts, ends), return_index=True, return_inverse=True
    )

    # The dictionary consists of the first occurrence of each distinct phrase.
    byte_to_phrase = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(texts.data))
    )
    phrase_idx = byte_to_phrase[positions]
    dict_positions = (
        starts[first_occurrence[phrase_ids[phrase_idx]]]
        + positions
        - starts[phrase_idx]
    )
    suffix_starts = np.flatnonzero(np.bincount(dict_positions))
    ranks = np.empty_like(byte_to_phrase)
    suffix_ends = np.minimum(ends[byte_to_phrase[suffix_starts]], suffix_starts + depth)
    ranks[suffix_starts] = _rank_strings(texts, suffix_starts, suffix_ends)
    dict_ranks = ranks[dict_positions]

    parse_ranks = np.where(
        num_after > 0, np.roll(_rank_phrase_suffixes(phrase_ids, num_after), -1) + 1, 0
    )[phrase_idx]
    return np.argsort(dict_ranks << 32 | parse_ranks)


def _rank_strings(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return how many spans sort before each span, using MSD radix sort on seven-byte digits."""
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        remaining = np.minimum(ends[tied] - starts[tied] - depth, _DIGIT_BYTES + 1)
        octets = (
            texts.octets[starts[tied] + depth]
            & LOW_BYTE_MASKS[np.minimum(remaining, _DIGIT_BYTES)]
        )
        digits = octets.byteswap() | remaining.astype(np.uint64)
        order = _argsort_within_groups(ranks[tied], digits)
        tied, digits = tied[order], digits[order]
        run_starts, run_lengths = find_equal_runs(ranks[tied], digits)
        ranks[tied] += np.repeat(run_starts, run_lengths) - np.repeat(
            *find_equal_runs(ranks[tied])
        )
        tied = tied[
            np.repeat(run_lengths > 1, run_lengths) & (digits & 0xFF > _DIGIT_BYTES)
        ]
        depth += _DIGIT_BYTES
    return ranks


def _argsort_within_groups(groups: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Return the indices that sort each run of equal `groups` by digit.

    Runs whose digits are all equal are skipped, which is the common case in repetitive text.
    """
    run_starts, run_lengths = find_equal_runs(groups)
    needs_sort = np.minimum.reduceat(digits, run_starts) != np.maximum.reduceat(
        digits, run_starts
    )
    order = np.arange(len(groups))
    unsorted_idx = np.flatnonzero(np.repeat(needs_sort, run_lengths))
    by_digit = unsorted_idx[np.argsort(digits[unsorted_idx])]
    order[unsorted_idx] = by_digit[np.argsort(groups[by_digit], kind="stable")]
    return order


def _rank_phrase_suffixes(phrase_ids: np.ndarray, num_after: np.ndarray) -> np.ndarray:
    """Rank each suffix of the phrase sequence by prefix doubling."""
    ranks, prefix_len = phrase_ids, 1
    while prefix_len <= num_after.max(initial=0):
        next_ranks = np.where(
            num_after >= prefix_len, np.roll(ranks, -prefix_len) + 1, 0
        )
        ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
        prefix_len *= 2
    return ranks
