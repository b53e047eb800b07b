"""Vectorized NumPy helpers for processing a batch of texts without looping over bytes or words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in small slices.
SLICE_BYTES = 1 << 20

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer:
    """Contiguous buffer of byte strings, each followed by a newline that its span excludes."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.raw = b"\n".join([*texts, b"\n" * 8])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.octets = self.rolling("<u8")

    def rolling(self, dtype: str) -> np.ndarray:
        """Return a zero-copy view that reads one `dtype` value at every byte offset."""
        return np.ndarray(
            len(self.raw) - np.dtype(dtype).itemsize + 1, dtype, self.raw, strides=(1,)
        )

    def is_space(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def count_in_each(self, positions: np.ndarray) -> np.ndarray:
        """Count the `positions` that fall within each text. They must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.ends, "right"), prepend=0)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        return [
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        hashes = self._hash_octets(starts, ends - starts)
        long_spans = np.flatnonzero(ends - starts > 8)
        span_idx, block_idx = expand_groups(
            (ends[long_spans] - starts[long_spans] - 1) // 8
        )
        block_starts = starts[long_spans][span_idx] + 8 * (block_idx + 1)
        np.add.at(
            hashes,
            long_spans[span_idx],
            self._hash_octets(block_starts, ends[long_spans][span_idx] - block_starts),
        )
        return hashes

    def _hash_octets(self, positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = self.octets[positions] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(blocks + bytes_left.astype(np.uint64) * ODD_MULTIPLIER)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses every input bit across the output."""
    mixed = values * ODD_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= ODD_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of consecutive groups, return each element's group id and offset in it."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def sums(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the values by group, for group ids 0 to `num_groups` - 1."""
    return np.bincount(group_ids, values, num_groups).astype(float, copy=False)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def iter_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Split a text column into row ranges of about `SLICE_BYTES`; a longer text is never split."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 1
    starts, _ = find_equal_runs(np.cumsum(sizes) // SLICE_BYTES)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(column)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `SLICE_BYTES` in `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )
