"""Brute-force reference implementations of the corpus operators."""

from collections.abc import Sequence
from itertools import groupby


def flag_repeated_units(
    texts: dict[int, Sequence], window_size: int
) -> dict[int, list[bool]]:
    """Flag each unit of each text that is covered by a duplicate of an earlier window."""
    seen, flags_by_doc = set(), {}
    for doc_id in sorted(texts):
        units = texts[doc_id]
        flags_by_doc[doc_id] = flags = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            if units[start : start + window_size] in seen:
                flags[start : start + window_size] = [True] * window_size
            seen.add(units[start : start + window_size])
    return flags_by_doc


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the maximal runs of true flags as half-open (start, end) spans."""
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def find_connected_components(
    hashes: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to its component's minimum id; edges have Hamming distance <= `max_distance`."""
    component = {}
    for root in sorted(hashes):
        queue = [] if root in component else [root]
        component.setdefault(root, root)
        for node in queue:
            for candidate in hashes.keys() - component.keys():
                if (
                    (hashes[node] ^ hashes[candidate]) % 2**64
                ).bit_count() <= max_distance:
                    component[candidate] = root
                    queue.append(candidate)
    return component
