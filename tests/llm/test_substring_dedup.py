"""Tests for substring deduplication, using a brute-force sliding-window search as the reference."""

import hashlib
import random

import pytest

from cinetally.llm import queries
from cinetally.llm.repeats import TaskSizes
from cinetally.llm.substring_dedup import remove_repeated_passages
from cinetally.llm.tables import read_corpus_table
from tests.llm.brute_force import flag_repeated_units, flags_to_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    generate_corpus_with_duplicates,
)
from tests.support.compare import assert_rows_equal


def expected_rows(rows, window):
    words = {doc_id: tuple((text or "").encode().split()) for doc_id, text in rows}
    for doc_id, flags in flag_repeated_units(words, window).items():
        kept_bytes = b" ".join(
            word for word, is_removed in zip(words[doc_id], flags) if not is_removed
        )
        yield doc_id, len(flags), sum(flags), kept_bytes.decode(), flags_to_spans(flags)


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (20, TaskSizes()),
        (20, TaskSizes(20_000, 9_000, 600)),
        (5, TaskSizes()),
        (1, TaskSizes()),
    ],
)
def test_matches_brute_force(spark, as_if_large, window, sizes):
    rows = generate_corpus_with_duplicates()
    result = remove_repeated_passages(documents(spark, rows), window, False, sizes)
    columns = ["doc_id", "n_words", "n_removed", "kept_text", "removed_spans"]
    assert_rows_equal(result.select(*columns), expected_rows(rows, window))


def test_kept_text_preserves_whitespace(spark):
    rows = [(1, " a  b\tc\n"), (2, "x\ny a b\nc z\n\nw a b c\n")]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    assert_rows_equal(
        result.select("doc_id", "kept_text"), [(1, " a  b\tc\n"), (2, "x\ny z\n\nw")]
    )


def test_null_and_duplicate_ids(spark):
    text = generate_text(random.Random(0), 25)
    other_text = generate_text(random.Random(1), 25)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (None, None),
        (8, other_text),
        (8, other_text + " more"),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    expected = [(7, 0), (7, 0), (None, 25), (None, 0), (8, 0), (8, 25)]
    assert_rows_equal(result.select("doc_id", "n_removed"), expected)
    assert [result.first()[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_on_sample_documents(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*id_and_counts, hashlib.sha256(kept_text.encode()).hexdigest(), spans)
        for *id_and_counts, kept_text, spans in expected_rows(rows, 20)
    ]
    assert_rows_equal(queries.substring_dedup(spark, medium_dir), expected)


def test_span_join_uses_shuffled_hash_join_without_sort(spark, as_if_large, capsys):
    remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), window=3
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan
