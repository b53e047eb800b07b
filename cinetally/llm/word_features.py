"""Word-level feature hashing over batches of texts, used by the linear models."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cinetally.llm.arrays import TextBuffer, factorize, mix64, sums, find_true_runs

HASH_BITS = 20
NUM_HASH_BUCKETS = 1 << HASH_BITS

_IS_ASCII_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class WordFeatures:
    """The byte offsets of each word and the hash buckets of its features.

    A word's features are the word itself and some of its prefixes and suffixes, so that a model
    can generalize to unseen word forms. Features are computed once per distinct word.
    """

    starts: np.ndarray
    ends: np.ndarray
    spelling: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls,
        texts: TextBuffer,
        prefix_lengths: Sequence[int],
        suffix_lengths: Sequence[int],
        plain: bool,
    ) -> "WordFeatures":
        """Tokenize `texts` and hash the features of each word.

        Affix lengths are in bytes. If `plain`, also split on punctuation and lowercase the words.
        """
        is_separator = (
            texts.is_space() | _is_punctuation(texts.data)
            if plain
            else texts.is_space()
        )
        starts, ends = find_true_runs(~is_separator)
        vocab_ids = factorize(texts.hash_spans(starts, ends))
        example_idx = np.zeros(vocab_ids.max(initial=-1) + 1, np.int64)
        example_idx[vocab_ids] = np.arange(len(vocab_ids))
        vocab = texts.cut(starts[example_idx], ends[example_idx])
        if plain:
            vocab = b" ".join(vocab).decode(errors="replace").lower().encode().split()
        return cls(
            starts,
            ends,
            vocab_ids,
            _hash_features(TextBuffer(vocab), prefix_lengths, suffix_lengths),
        )

    def totals(
        self, weights: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Sum the feature weights per group; `group_ids` maps each word to its group."""
        return sums(
            group_ids, weights[self.slots].sum(axis=0)[self.spelling], num_groups
        )

    def uses(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and the index into `buckets` for every occurrence of `buckets`."""
        bucket_to_idx = np.full(NUM_HASH_BUCKETS, -1, np.int32)
        bucket_to_idx[buckets] = np.arange(len(buckets))
        indices = bucket_to_idx[self.slots][:, self.spelling]
        return np.nonzero(indices >= 0)[1], indices[indices >= 0]

    def gradient(self, group_grad: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of the group totals to the weights."""
        vocab_grad = sums(self.spelling, group_grad[group_ids], self.slots.shape[1])
        return sums(
            self.slots.ravel(), np.tile(vocab_grad, len(self.slots)), NUM_HASH_BUCKETS
        )


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes of ASCII punctuation, U+0080-U+00BF and U+2000-U+203F."""
    mask = _IS_ASCII_PUNCTUATION[data]
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = True
    return mask


def _hash_features(
    words: TextBuffer, prefix_lengths: Sequence[int], suffix_lengths: Sequence[int]
) -> np.ndarray:
    starts, ends = words.starts, words.ends
    features = [
        words.hash_spans(starts, ends),
        *(
            words.hash_spans(starts, np.minimum(starts + length, ends))
            for length in prefix_lengths
        ),
        *(
            words.hash_spans(np.maximum(ends - length, starts), ends)
            for length in suffix_lengths
        ),
    ]
    salts = mix64(np.arange(len(features), dtype=np.uint64))[:, None]
    return (mix64(np.stack(features) + salts) >> (64 - HASH_BITS)).astype(np.int64)
