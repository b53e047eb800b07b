"""Find which hashed keys in each chunk of a corpus also occur elsewhere.

There is roughly one key per word in the corpus, far too many to shuffle as rows. Each key is
reduced to a bucket and a 32-bit tag, and a chunk emits one row of packed tags per bucket, without
positions. Tag collisions cause false positives, which cost a later check, but no false negatives.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinetally.llm.arrays import find_equal_runs

TAG_SCHEMA = "chunk int, bucket long, indexed boolean, tags binary"

KeyPredicate = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeyExchange:
    """Finds shared keys: those occurring at least twice in the corpus and once in the index."""

    buckets: int

    def offer(
        self, chunk_id: int, hashes: Iterable[np.ndarray], indexed: bool
    ) -> pa.Table:
        """Pack a chunk's tags into one row per bucket. Even a hot key is emitted at most twice."""
        keys = np.sort(np.concatenate([self._keys(batch) for batch in hashes]))
        keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
        starts, counts = find_equal_runs(keys >> 32)
        return pa.table(
            {
                "chunk": np.full(len(starts), chunk_id, np.int32),
                "bucket": (keys[starts] >> 32).astype(np.int64),
                "indexed": np.full(len(starts), indexed),
                "tags": _pack_tags(keys.astype(np.uint32), counts),
            }
        )

    @staticmethod
    def answer(offers: DataFrame) -> DataFrame:
        """Filter the rows produced by `offer` down to the shared tags."""
        return offers.groupBy("bucket").applyInArrow(_find_shared_in_bucket, TAG_SCHEMA)

    def key_test(self, shared_tags: pa.Table) -> KeyPredicate:
        """Build a membership predicate for a chunk's hashes from its shared tags."""
        tags, counts = _unpack_tags(shared_tags["tags"])
        buckets = np.repeat(shared_tags["bucket"].to_numpy().astype(np.uint64), counts)
        shared_keys = pd.Index(pd.unique(buckets << 32 | tags))
        return lambda hashes: shared_keys.get_indexer(self._keys(hashes)) >= 0

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        bucket = ((hashes >> 32) * self.buckets) >> 32
        return (bucket << 32) | (hashes & 0xFFFFFFFF)


def _find_shared_in_bucket(offers: pa.Table) -> pa.Table:
    tags, counts = _unpack_tags(offers["tags"])
    row_idx = np.repeat(np.arange(len(offers)), counts)
    sorted_tags = np.sort(tags)
    indexed_tags = tags[offers["indexed"].to_numpy()[row_idx]]
    is_shared = _is_in(
        tags,
        indexed_tags[
            _is_in(indexed_tags, sorted_tags[1:][sorted_tags[1:] == sorted_tags[:-1]])
        ],
    )
    starts, counts = find_equal_runs(row_idx[is_shared])
    matched_rows = offers.drop_columns("tags").take(row_idx[is_shared][starts])
    return matched_rows.append_column("tags", _pack_tags(tags[is_shared], counts))


def _is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    return pd.Index(values).isin(lookup_values)


def _pack_tags(tags: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (tags.itemsize * np.append(0, np.cumsum(counts))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tags)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _unpack_tags(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    tags = np.frombuffer(b"".join(packed.to_pylist()), np.uint32)
    return tags, pc.binary_length(packed).to_numpy() // tags.itemsize
