"""Exact substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, and only these anchors are
indexed. Every window contains a complete anchor, so if the window repeats, the rolling block at
the matching offset hits the index. Hits are then extended word by word in both directions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.evaluation import pushdown_barrier
from cinetally.llm.arrays import (
    ODD_MULTIPLIER,
    TextBuffer,
    find_equal_runs,
    expand_groups,
    factorize,
    sliding_minimum,
    find_true_runs,
)
from cinetally.llm.repeats import Excerpts, TaskSizes, with_repeated_spans
from cinetally.llm.rows import with_results
from cinetally.llm.shared_keys import KeyPredicate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NO_HIT = np.iinfo(np.uint64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    keep_spacing: bool = True,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier.

    Words are split on ASCII whitespace. "Earlier" means under a smaller doc_id or at a smaller
    offset in the same text; windows are matched against the original input. Adds these columns:

    - `n_words`, `n_removed`;
    - `removed_spans`: the maximal duplicate ranges, as zero-based word indices, `end` exclusive;
    - `kept_text`: the remaining text, with original spacing if `keep_spacing`, else single spaces.

    A null text has no words and yields an empty string. Null ids sort last; different texts with
    the same id are ordered by hash; rows with the same id and text are one document and get the
    same result. Texts are never truncated. Other columns pass through unless an output column has
    the same name. Empty input yields no rows.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1 word, not {window}")

    @F.arrow_udf("n_words long, text binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_spans(t.as_py(), s, keep_spacing)
            for t, s in zip(texts, spans.to_pylist())
        ]
        return pa.array(
            results, pa.struct({"n_words": pa.int64(), "text": pa.binary()})
        )

    docs_with_spans = with_repeated_spans(docs, BlockAnchorStrategy(window), sizes)
    return with_results(
        docs_with_spans.select(
            "row", "spans", pushdown_barrier(kept=remove_spans_udf("text", "spans"))
        ),
        n_words=F.col("kept.n_words"),
        n_removed=F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed_spans=F.col("spans"),
        kept_text=F.col("kept.text").cast("string"),
    )


@dataclass(frozen=True)
class BlockAnchorStrategy:
    """Implementation of `repeats.DedupStrategy` using fixed-block anchors."""

    window: int

    @property
    def block(self) -> int:
        """The largest block size, in words, for which every window contains a complete block."""
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words by which a hit must be extended to fill a window."""
        return self.window - self.block

    def keys(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the anchors and of the rolling blocks between them."""
        words = _Words(texts, self.block)
        is_anchor = words.position % self.block == 0
        is_full_block = words.remaining >= self.block
        return (
            words.block_hashes[is_full_block & is_anchor],
            words.block_hashes[is_full_block & ~is_anchor],
        )

    def excerpts(self, texts: TextBuffer, is_shared: KeyPredicate) -> Excerpts:
        """Extract hits with their context. `lead` is the number of words before the block.

        A window with several hits is extended only from the one with the minimum hash. Duplicates
        of the window contain the same hits, so they select the same one.
        """
        words = _Words(texts, self.block)
        hits = np.flatnonzero(
            is_shared(words.block_hashes) & (words.remaining >= self.block)
        )
        priority = np.full(len(words.starts) + self.reach, _NO_HIT)
        priority[hits] = words.block_hashes[hits] << 32 | hits.astype(np.uint64)
        minimizers = sliding_minimum(priority, self.reach + 1)
        minimizers[words.remaining < self.window] = _NO_HIT
        run_starts, run_lengths = find_equal_runs(minimizers)
        run_starts, run_lengths = (
            run_starts[minimizers[run_starts] != _NO_HIT],
            run_lengths[minimizers[run_starts] != _NO_HIT],
        )
        hit_idx = (minimizers[run_starts] & 0xFFFFFFFF).astype(np.int64)
        return Excerpts(
            document=words.document[run_starts],
            start=words.position[run_starts],
            windows=run_lengths,
            lead=hit_idx - run_starts,
            route=words.block_hashes[hit_idx],
            text=texts.cut(
                words.starts[run_starts],
                words.ends[run_starts + run_lengths + self.window - 2],
            ),
        )

    def first_occurrences(self, shard: pa.Table) -> np.ndarray:
        """Flag first occurrences by extending a block's hits together, splitting on mismatches.

        This is linear in the number of hits, whereas pairwise extension would be quadratic.
        """
        lead = shard["lead"].to_numpy()
        window_counts = shard["windows"].to_numpy()
        words = pc.ascii_split_whitespace(
            shard["text"].combine_chunks().view(pa.string())
        )
        hit_idx, position = expand_groups(pc.list_value_length(words).to_numpy())
        aligned = np.zeros((self.window + self.reach, len(shard)), np.int64)
        aligned[self.reach - lead[hit_idx] + position, hit_idx] = (
            factorize(words.flatten()) + 1
        )

        def refine_groups(groups: np.ndarray, next_words: np.ndarray) -> np.ndarray:
            return factorize(groups << 32 | next_words)

        block_groups = reduce(refine_groups, aligned[self.reach : self.window])
        left_groups = list(
            accumulate(aligned[: self.reach][::-1], refine_groups, initial=block_groups)
        )
        right_groups = list(
            accumulate(aligned[self.window :], refine_groups, initial=block_groups)
        )

        is_first = np.zeros(window_counts.sum(), bool)
        base_offsets = np.cumsum(window_counts) - window_counts
        for num_left in range(self.reach + 1):
            offset = lead - num_left
            valid_hits = np.flatnonzero((offset >= 0) & (offset < window_counts))
            window_keys = (
                left_groups[num_left][valid_hits] << 32
                | right_groups[self.reach - num_left][valid_hits]
            )
            earliest = valid_hits[np.unique(window_keys, return_index=True)[1]]
            is_first[base_offsets[earliest] + offset[earliest]] = True
        return is_first

    def window_texts(self, excerpt: Column, offsets: Column) -> Column:
        """Return each window's words. Latin-1 can decode any byte, even in invalid UTF-8."""
        words = F.regexp_extract_all(
            F.decode(excerpt, "ISO-8859-1"), F.lit(WORD_PATTERN), 0
        )

        def build_windows(tokens: Column) -> Column:
            return F.transform(
                offsets,
                lambda offset: F.concat_ws(
                    " ", F.slice(tokens, offset + 1, self.window)
                ),
            )

        return F.transform(F.array(words), build_windows)[0]


class _Words:
    """Word offsets for a batch of texts, with the hash of the block starting at each word."""

    def __init__(self, texts: TextBuffer, block_size: int):
        self.starts, self.ends = find_true_runs(~texts.is_space())
        word_counts = texts.count_in_each(self.starts)
        self.document, self.position = expand_groups(word_counts)
        self.remaining = word_counts[self.document] - self.position
        word_hashes = np.append(
            texts.hash_spans(self.starts, self.ends), np.zeros(block_size, np.uint64)
        )
        self.block_hashes = np.zeros(len(self.starts), np.uint64)
        for offset in range(block_size):
            self.block_hashes *= ODD_MULTIPLIER
            self.block_hashes += word_hashes[offset : offset + len(self.starts)]


def _remove_spans(
    text: bytes, spans: list[dict], keep_spacing: bool
) -> tuple[int, bytes]:
    """Return the original word count and `text` without the spans or their trailing whitespace."""
    words = text.split()
    if not spans:
        return len(words), text if keep_spacing else b" ".join(words)
    word_starts = np.append(
        find_true_runs(~TextBuffer([text]).is_space())[0], len(text)
    )
    boundaries = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    if spans[-1]["end"] == len(words):
        kept_text = kept_text.rstrip()
    return len(words), kept_text if keep_spacing else b" ".join(kept_text.split())
