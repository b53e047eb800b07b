"""Byte-level BPE that encodes with a priority queue of merges and decodes by concatenation."""

import heapq
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from cinetally.llm.arrays import split_batches
from cinetally.llm.rows import utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level pre-tokenization regex. Merges apply only within the pieces it matches. L, N and S are
# placeholders for the Unicode letter, number and whitespace classes.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Limits of the per-task token id cache: number of pieces, and characters per cached piece.
_REMEMBERED_PIECES = 600_000
_REMEMBERED_LENGTH = 64

_DECODE_BATCH_ROWS = 256

_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class Vocabulary:
    """A trained tokenizer. `merges` maps `left << 32 | right` to `rank << 32 | merged` ids."""

    strings: list[bytes]
    byte_ids: list[int]
    merges: dict[int, int]
    special_ids: dict[str, int]
    basic_pattern: str
    full_pattern: str

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its token ids, in O(n log n) time.

        Symbols form a doubly linked list, and a heap orders the candidate merges by rank and
        position. Stale entries, whose symbols have since changed, are skipped when popped.
        """
        get_merge, length = self.merges.get, len(piece)
        # The trailing sentinel never merges, and also serves as the symbol at index -1.
        symbols = [*map(self.byte_ids.__getitem__, piece), -1]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 2))
        heap = [
            (rule, i)
            for i in range(length)
            if (rule := get_merge(symbols[i] << 32 | symbols[i + 1]))
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            second_pos = next_pos[pos]
            if get_merge(symbols[pos] << 32 | symbols[second_pos]) != rule:
                continue
            merged_id = rule & 0xFFFFFFFF
            left = prev_pos[pos]
            right = next_pos[second_pos]
            symbols[pos], symbols[second_pos] = merged_id, -1
            next_pos[pos], prev_pos[right] = right, pos
            if rule := get_merge(symbols[left] << 32 | merged_id):
                heapq.heappush(heap, (rule, left))
            if rule := get_merge(merged_id << 32 | symbols[right]):
                heapq.heappush(heap, (rule, pos))
        return [symbol for symbol in symbols if symbol >= 0]


class Codec(dict):
    """Per-task encoder and decoder. The dict itself caches the packed token ids of each piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._basic = re.compile(vocabulary.basic_pattern)
        self._full = re.compile(vocabulary.full_pattern)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._strings = pa.array([*vocabulary.strings, b""], pa.binary())

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self._vocabulary.merge(piece.encode())).tobytes()
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _REMEMBERED_LENGTH:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Encode a text as token ids packed into 32-bit integers."""
        # Prefer the BMP-only pattern, whose character classes compile to table lookups.
        pattern = self._full if _NON_BMP_PATTERN.search(text) else self._basic
        packed = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                packed.append(
                    array("I", [self._vocabulary.special_ids[part]]).tobytes()
                )
            else:
                packed += map(self.__getitem__, pattern.findall(part))
        return b"".join(packed)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        token_bytes = self._strings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_lists = _to_list_array(
            id_lists.value_lengths().fill_null(0).to_numpy(), token_bytes
        )
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format, by default from `$TOKENIZER_DIR`."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    config = json.loads(tokenizer_path.read_bytes())
    _require_supported(config)
    token_to_id = config["model"]["vocab"]
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {
        chr(code_point): byte
        for code_point, byte in enumerate(remapped_bytes, start=0x100)
    }
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        i: bytes(char_to_byte[c] for c in text) for text, i in token_to_id.items()
    }
    id_to_bytes |= {i: text.encode() for text, i in special_ids.items()}
    merge_pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    char_classes = _character_classes()
    return Vocabulary(
        strings=[id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
        byte_ids=[
            token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ],
        merges={
            token_to_id[left] << 32
            | token_to_id[right]: rank << 32
            | token_to_id[left + right]
            for rank, (left, right) in enumerate(merge_pairs, start=1)
        },
        special_ids=special_ids,
        basic_pattern=_build_pretokenize_pattern(char_classes, 0xFFFF),
        full_pattern=_build_pretokenize_pattern(char_classes, sys.maxunicode),
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Encode each row as (doc_id, n_tokens, token_ids), with no added tokens, truncation or padding.

    `token_ids` is an array or, if `packed`, a binary value of little-endian 32-bit integers.
    `decode_again` appends a `decoded_text` column, decoded from the ids in the same pass. Special
    token strings in the text encode to their token ids. Null text is treated as empty, and invalid
    UTF-8 is replaced with U+FFFD. Each row is encoded in full and independently, regardless of its
    id; other columns are dropped.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(Vocabulary(**broadcast_vocab.value))
        for batch in split_batches(batches, "text"):
            packed_rows = [
                codec.encode(t.decode(errors="replace"))
                for t in batch["text"].to_pylist()
            ]
            token_counts = np.array([len(row) // 4 for row in packed_rows])
            id_lists = _to_list_array(
                token_counts, pa.array(np.frombuffer(b"".join(packed_rows), np.int32))
            )
            columns = {"doc_id": batch["doc_id"], "n_tokens": token_counts}
            columns["token_ids"] = (
                pa.array(packed_rows, pa.binary()) if packed else id_lists
            )
            if decode_again:
                columns["decoded_text"] = codec.decode(id_lists)
            yield pa.record_batch(columns)

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded_text string" if decode_again else schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows with array or packed `token_ids` into (doc_id, text).

    Null and out-of-vocabulary ids are skipped, a null list is treated as empty, and invalid UTF-8
    is replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))
    packed = encoded.select("token_ids").dtypes[0][1] == "binary"

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(Vocabulary(**broadcast_vocab.value))
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                doc_ids, id_lists = batch[start : start + _DECODE_BATCH_ROWS].columns
                if packed:
                    packed_rows = [row or b"" for row in id_lists.to_pylist()]
                    id_lists = pa.array(
                        [
                            np.frombuffer(row, "<i4", len(row) // 4)
                            for row in packed_rows
                        ]
                    )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": codec.decode(id_lists)}
                )

    token_ids_df = encoded.select(F.col("doc_id").cast("long"), "token_ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, which keeps text as it is, is supported"
        )


def _build_pretokenize_pattern(
    char_classes: dict[str, list[int]], max_code_point: int
) -> str:
    def format_ranges(code_points: list[int]) -> str:
        in_range = (point for point in code_points if point <= max_code_point)
        runs = (
            [p for _, p in run]
            for _, run in groupby(enumerate(in_range), lambda x: x[1] - x[0])
        )
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    return _PRETOKENIZE_TEMPLATE.format(
        **{name: format_ranges(points) for name, points in char_classes.items()}
    )


def _character_classes() -> dict[str, list[int]]:
    """Return the code points of the letter, number and whitespace classes.

    Uses `tokenizers`, which defines the file format, as the classes vary between Unicode versions.
    """

    def filter_chars(char_class: str, text: str) -> str:
        return normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(text)

    class_patterns = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    # Unicode has no letters, numbers or whitespace beyond its first four planes.
    candidates = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    return {
        name: list(map(ord, filter_chars(pattern, candidates)))
        for name, pattern in class_patterns.items()
    }
