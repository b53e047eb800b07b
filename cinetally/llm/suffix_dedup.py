"""Exact substring deduplication using suffix arrays built with prefix-free parsing.

The whole corpus is parsed into phrases. A substring that contains a globally unique phrase cannot
be a duplicate, so only the remaining suffixes are sorted. They are sharded by content, and each
shard builds its own suffix array, in which equal substrings are adjacent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.arrays import (
    TextBuffer,
    find_equal_runs,
    expand_groups,
    mix64,
    sliding_minimum,
)
from cinetally.llm.prefix_free import TRIGGER_BYTES, parse, sort_suffixes
from cinetally.llm.repeats import Excerpts, TaskSizes, with_repeated_spans
from cinetally.llm.rows import with_results
from cinetally.llm.shared_keys import KeyPredicate

# Windows are sharded by their minimizer: the substring of this length with the smallest hash.
# Shorter minimizers would match common natural-language phrases and skew the shards.
_ROUTING_BYTES = 24

# Periodic text has the same routing key however long it is. Splitting it into chunks bounds the
# row size and lets identical chunks be deduplicated.
_MAX_EXCERPT_WINDOWS = 240


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    spacing: int = 12,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that also occurs earlier.

    Earlier means in a document with a smaller doc_id, or at a smaller offset in the same text.
    Substrings may overlap, never cross documents, and are matched against the original input.
    `spacing`, the mean distance between triggers, affects only performance. Adds these columns:

    - `n_bytes`, `n_removed`;
    - `removed_spans`: the maximal removed ranges, as zero-based byte offsets with `end` exclusive;
    - `kept_bytes`, and `kept_text`, in which a partially removed character becomes U+FFFD.

    Null text is treated as empty. Null ids sort last; different texts with the same id are ordered
    by hash; rows with the same id and text count as one document and get the same result. Texts are
    never truncated. Other columns pass through unless an output column has the same name, and empty
    input produces no rows.
    """
    if length < TRIGGER_BYTES or spacing < 1:
        raise ValueError(
            f"length must be at least {TRIGGER_BYTES} and spacing at least 1"
        )
    kept_starts = F.array_prepend(F.col("spans.end"), 0)
    kept_ends = F.array_append(F.col("spans.start"), F.length("text"))
    kept_segments = F.zip_with(
        kept_starts,
        kept_ends,
        lambda start, end: F.substr("text", start + 1, end - start).cast("string"),
    )
    spans_df = with_repeated_spans(docs, ParsedSuffixStrategy(length, spacing), sizes)
    return with_results(
        spans_df.withColumn("kept", F.concat_ws("", kept_segments)),
        n_bytes=F.length("text").cast("long"),
        n_removed=F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed_spans=F.col("spans"),
        kept_bytes=F.col("kept").cast("binary"),
        kept_text=F.make_valid_utf8("kept"),
    )


@dataclass(frozen=True)
class ParsedSuffixStrategy:
    """Suffix array implementation of `repeats.DedupStrategy`."""

    window: int
    spacing: int

    def keys(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every phrase, for the corpus-wide phrase dictionary."""
        phrases = parse(texts, self.spacing)
        return texts.hash_spans(phrases.starts, phrases.ends), np.empty(0, np.uint64)

    def excerpts(self, texts: TextBuffer, is_shared: KeyPredicate) -> Excerpts:
        """Extract candidate windows, which contain no unique phrase and no document boundary."""
        starts, ends = self._inner_phrases(texts)
        is_unique = ~is_shared(texts.hash_spans(starts, ends))
        lows = np.sort(np.concatenate([[-1], starts[is_unique], texts.ends]))[:-1] + 1
        highs = np.sort(np.concatenate([ends[is_unique] - 1, texts.ends]))
        lows, highs = (
            lows[highs - lows >= self.window],
            highs[highs - lows >= self.window],
        )

        segments = TextBuffer(texts.cut(lows, highs))
        segment_idx, offsets = expand_groups(highs - lows - self.window + 1)
        routing_keys = self._routes(segments)[segments.starts[segment_idx] + offsets]
        run_starts, run_sizes = find_equal_runs(segment_idx, routing_keys)
        run_idx, chunk_idx = expand_groups(-(-run_sizes // _MAX_EXCERPT_WINDOWS))
        chunk_offsets = chunk_idx * _MAX_EXCERPT_WINDOWS
        first_window = run_starts[run_idx] + chunk_offsets
        window_counts = np.minimum(
            run_sizes[run_idx] - chunk_offsets, _MAX_EXCERPT_WINDOWS
        )
        excerpt_starts = lows[segment_idx[first_window]] + offsets[first_window]
        doc_idx = np.searchsorted(texts.ends, excerpt_starts)
        return Excerpts(
            document=doc_idx,
            start=excerpt_starts - texts.starts[doc_idx],
            windows=window_counts,
            lead=np.zeros_like(window_counts),
            route=routing_keys[first_window],
            text=texts.cut(
                excerpt_starts, excerpt_starts + window_counts + self.window - 1
            ),
        )

    def first_occurrences(self, shard: pa.Table) -> np.ndarray:
        """Flag the earliest suffix in each suffix array range that starts with the same window."""
        texts = TextBuffer(shard["text"].to_pylist())
        excerpt_idx, offsets = expand_groups(shard["windows"].to_numpy())
        positions = texts.starts[excerpt_idx] + offsets
        order = sort_suffixes(texts, positions, self.spacing, self.window)

        suffixes = positions[order]
        match_idx = np.arange(1, len(order))
        windows = texts.rolling(f"S{self.window}")
        # Compare the last 8 bytes first: it is much faster and rules out most adjacent pairs.
        for view in (texts.octets[self.window - 8 :], windows):
            match_idx = match_idx[
                view[suffixes[match_idx]] == view[suffixes[match_idx - 1]]
            ]
        is_first = np.zeros(len(order), bool)
        is_first[
            np.minimum.reduceat(order, np.delete(np.arange(len(order)), match_idx))
        ] = True
        return is_first

    def window_texts(self, excerpt: Column, offsets: Column) -> Column:
        """Return the bytes of the window at each offset."""
        return F.transform(
            offsets, lambda offset: F.substr(excerpt, offset + 1, F.lit(self.window))
        )

    def _inner_phrases(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of phrases that must repeat whenever a window containing them does."""
        starts, ends, before, after = parse(texts, self.spacing)
        is_inner = (before > 0) & (after > 0) & (ends - starts <= self.window)
        return starts[is_inner], ends[is_inner]

    def _routes(self, texts: TextBuffer) -> np.ndarray:
        minimizer_bytes = min(_ROUTING_BYTES, self.window) // 8 * 8
        hashes = mix64(texts.octets)
        for offset in range(8, minimizer_bytes, 8):
            hashes = mix64(hashes[:-8] + texts.octets[offset:])
        return sliding_minimum(hashes, self.window - minimizer_bytes + 1)
