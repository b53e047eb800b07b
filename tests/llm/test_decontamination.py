"""Tests for spaced-seed decontamination, using brute-force alignment as the reference."""

import random
import re
from unittest.mock import patch

import pytest

from cinetally.llm import decontamination, queries
from cinetally.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    flag_contamination,
)
from cinetally.llm.tables import read_corpus_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df


def benchmark(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def find_all_overlaps(doc_text: str, item_text: str):
    doc, item = (re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text))
    width, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    for shift in range(-len(item), len(doc)) if len(item) >= 7 else []:
        aligned = (n for n in range(len(item)) if 0 <= n + shift < len(doc))
        mismatches = {n: item[n] != doc[n + shift] for n in aligned}
        window_starts = [
            n
            for n in mismatches
            if sum(mismatches.get(n + step, 99) for step in range(width))
            <= max_mismatches
        ]
        if window_starts:
            span = range(window_starts[0], window_starts[-1] + width)
            yield span[0] + shift, span[0], len(span), sum(mismatches[n] for n in span)


@pytest.mark.parametrize(
    "plan", [{}, {"broadcast_tokens": 0}, {"crowded_from": 1}], ids=str
)
def test_matches_brute_force(spark, as_if_large, plan):
    rng = random.Random(3)
    items = [words(rng, length) for length in (3, 6, 7, 12, 13, 13, 14, 25, 60)] + [
        ["la"] * 15
    ]
    texts = []
    for _ in range(250):
        excerpt = list(rng.choice(items))[rng.choice([0, 0, 4]) :]
        for _ in range(rng.randint(0, 4) * bool(excerpt)):
            excerpt[rng.randrange(len(excerpt))] = "changed"
        tokens = [
            *words(rng, rng.choice([0, 9])),
            *excerpt,
            *words(rng, rng.choice([0, 9])),
        ]
        texts.append(rng.choice([" ", ", ", "!!\n"]).join(tokens).title())
    docs, items = list(enumerate(texts)), list(enumerate(map(" ".join, items)))
    expected = [
        (d, i, *o)
        for d, doc in docs
        for i, t in items
        for o in find_all_overlaps(doc, t)
    ]
    assert {row[-1] for row in expected} >= {0, 1, 2, 3}
    result = benchmark_overlaps(documents(spark, docs), benchmark(spark, items), **plan)
    assert_rows_equal(result, expected)


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark):
    rng = random.Random(4)
    phrase = generate_text(rng, 9)
    duplicate_item = generate_text(rng, 20)
    items = [f"{phrase} {generate_text(rng, 15)}" for _ in range(200)] + [
        duplicate_item
    ] * 100
    texts = [f"{generate_text(rng, 5)} {phrase} and so on and on" for _ in range(300)]
    texts += [
        f"{phrase} changed twice {' '.join(items[0].split()[11:13])}",
        duplicate_item,
    ]
    with patch.object(
        decontamination, "_verify", wraps=decontamination._verify
    ) as verify_spy:
        result = flag_contamination(
            documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
        )
    flagged_df = result.filter("contaminated").select(
        "doc_id", "n_items", "longest_overlap"
    )
    assert_rows_equal(flagged_df, [(300, 1, 13), (301, 100, 20)])
    assert verify_spy.call_args.args[0].count() == 2


def test_document_containing_all_items_is_verified_in_excerpts(spark):
    rng = random.Random(5)
    items = [generate_text(rng, 20) for _ in range(1000)]
    with patch.object(
        decontamination, "_verify", wraps=decontamination._verify
    ) as verify_spy:
        result = flag_contamination(
            documents(spark, [(1, "\n".join(items))]),
            benchmark(spark, enumerate(items)),
        )
    assert_rows_equal(result.select("n_items", "longest_overlap"), [(1000, 20)])
    assert_rows_equal(
        verify_spy.call_args.args[0].selectExpr("sum(size(tokens))"), [(20_000,)]
    )


def test_edge_case_rows(spark):
    rng = random.Random(0)
    item = generate_text(rng, 30)
    clean_text = generate_text(rng, 50_000)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, f"{clean_text} {item}"),
        (None, item),
        (None, item),
    ]
    result = flag_contamination(documents(spark, rows), benchmark_df)
    expected = [(1, False, 0, 0), (2, False, 0, 0), (3, False, 0, 0), (3, True, 2, 30)]
    expected += [(None, True, 2, 30)] * 2
    assert_rows_equal(
        result.select("doc_id", "contaminated", "n_items", "longest_overlap"), expected
    )
    assert [result.first()[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_empty_tables(spark):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result = flag_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert not result.first().contaminated


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_query_flags_exact_matches_without_false_positives(spark, medium_dir):
    items = [
        row.text for row in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    result = queries.benchmark_decontamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    assert (
        len(result) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    for doc in docs:
        if doc.doc_id in flagged_ids - exact_match_ids:
            assert any(list(find_all_overlaps(doc.text, item)) for item in items)
