"""Tests for suffix array construction by prefix-free parsing and for byte-level deduplication."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm import queries
from cinetally.llm.arrays import TextBuffer, expand_groups
from cinetally.llm.prefix_free import sort_suffixes
from cinetally.llm.repeats import TaskSizes
from cinetally.llm.suffix_dedup import remove_repeated_bytes
from cinetally.llm.tables import read_corpus_table
from tests.llm.brute_force import flag_repeated_units, flags_to_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    generate_corpus_with_duplicates,
)
from tests.support.compare import assert_rows_equal

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\n", b"\xff", b"abracadabra", b"mississippi" * 2]
)


def expected_rows(rows, min_length):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    for doc_id, flags in flag_repeated_units(texts, min_length).items():
        kept_bytes = bytes(
            byte for byte, is_removed in zip(texts[doc_id], flags) if not is_removed
        )
        yield doc_id, len(flags), sum(flags), kept_bytes, flags_to_spans(flags)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join), min_size=1), st.integers(1, 12))
def test_prefix_free_parsing_sorts_all_suffixes(strings, spacing):
    texts = TextBuffer(strings)
    string_ids, offsets = expand_groups(texts.ends - texts.starts)
    order = sort_suffixes(
        texts, texts.starts[string_ids] + offsets, spacing, depth=len(texts.raw)
    )
    suffixes = [strings[string_ids[n]][offsets[n] :] for n in order]
    assert suffixes == sorted(suffixes)
    assert np.array_equal(np.sort(order), np.arange(len(offsets)))


@pytest.mark.parametrize(
    ("length", "spacing", "sizes"),
    [
        (100, 12, TaskSizes()),
        (100, 60, TaskSizes(20_000, 9_000, 600)),
        (13, 2, TaskSizes()),
    ],
)
def test_matches_brute_force(spark, as_if_large, length, spacing, sizes):
    rows = generate_corpus_with_duplicates()
    result = remove_repeated_bytes(documents(spark, rows), length, spacing, sizes)
    columns = ["doc_id", "n_bytes", "n_removed", "kept_bytes", "removed_spans"]
    assert_rows_equal(result.select(*columns), expected_rows(rows, length))


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(0), 60).encode("ascii", "ignore").decode()[:120]
    result = remove_repeated_bytes(
        documents(spark, [(1, text[:60]), (2, text[60:]), (3, text)])
    )
    assert [row.n_removed for row in result.collect()] == [0, 0, 0]


def test_null_and_duplicate_ids_and_split_multibyte_character(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=120))
    rows = [(7, text + "é"), (7, text + "é"), (None, text + "è"), (None, None)]
    result = remove_repeated_bytes(documents(spark, rows))
    expected = [(7, 0, text + "é"), (7, 0, text + "é"), (None, 121, "�"), (None, 0, "")]
    assert_rows_equal(result.select("doc_id", "n_removed", "kept_text"), expected)
    assert [result.first()[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_on_sample_documents(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*id_and_counts, len(spans), hashlib.sha256(kept_bytes).hexdigest(), spans)
        for *id_and_counts, kept_bytes, spans in expected_rows(rows, 100)
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, medium_dir), expected)
