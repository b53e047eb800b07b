"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinetally.llm import queries
from cinetally.llm.bpe import (
    DEFAULT_TOKENIZER,
    Codec,
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from cinetally.llm.tables import read_corpus_table
from tests.llm.corpora import documents, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "'",
    "42",
    "the",
    "aaa",
    "é",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|endoftext",
    "😀",
    "中文",
    "\U00020000",
    "́",
    "\0",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
    ).map("".join)
)
def test_encode_matches_reference_on_arbitrary_text(codec, library, text):
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == encode_with_reference(
        library, text
    )


def test_encode_matches_reference_across_unicode_range(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000, 7),
        *range(0x40000, 0x110000, 997),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == encode_with_reference(
        library, text
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, library, packed):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 50_000),
    ]
    rows += [
        (5, generate_text(random.Random(0), 200_000)),
        (6, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    encoded = encode_documents(documents(spark, rows), vocabulary, packed)
    token_counts = [
        (doc_id, len(encode_with_reference(library, text))) for doc_id, text in rows
    ]
    assert_rows_equal(encoded.select("doc_id", "n_tokens"), token_counts)
    assert_rows_equal(
        decode_documents(encoded, vocabulary), [(n, text or "") for n, text in rows]
    )


def test_decode_matches_reference_on_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(0)
    rows = [
        (n, [rng.randrange(rng.choice([256, 60_000])) for _ in range(20)])
        for n in range(300)
    ]
    expected = [(n, library.decode(ids, skip_special_tokens=False)) for n, ids in rows]
    edge_cases = [(-1, None), (-2, [None, -5, 64])]
    encoded = create_df(spark, "doc_id long, token_ids array<int>", rows + edge_cases)
    assert_rows_equal(
        decode_documents(encoded, vocabulary), [*expected, (-1, ""), (-2, "a")]
    )


def test_empty_table(spark, vocabulary):
    encoded = encode_documents(documents(spark, []), vocabulary)
    assert decode_documents(encoded, vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_on_supplied_documents(spark, medium_dir, library):
    expected = []
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        ids = encode_with_reference(library, doc.text)
        buffers = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in buffers))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, medium_dir), expected)
