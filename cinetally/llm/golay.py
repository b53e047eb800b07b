"""Fuzzy hashing with the binary Golay code, which has 4,096 codewords of 23 bits.

It is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one codeword. A
word's indices are the 12-bit messages of all codewords within distance 4, of which there are one
or six. Two words within distance 2 of each other always share an index.
"""

from collections import defaultdict
from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

MAX_INDICES = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return a row of `MAX_INDICES` indices per word, repeating the index if there is only one."""
    return (words[:, None] ^ _ERROR_PATTERNS[syndromes(words)]) >> CHECK_BITS


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits."""
    patterns = np.array(
        [
            sum(bits)
            for weight in range(5)
            for bits in combinations(1 << np.arange(WORD_BITS), weight)
        ]
    )
    by_syndrome = defaultdict(list)
    for syndrome, pattern in zip(syndromes(patterns).tolist(), patterns.tolist()):
        by_syndrome[syndrome].append(pattern)
    return np.array(
        [np.resize(by_syndrome[s], MAX_INDICES) for s in range(1 << CHECK_BITS)]
    )


_ERROR_PATTERNS = _build_error_patterns()
