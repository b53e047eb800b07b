"""Tests for SimHash near-duplicate grouping, using all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cinetally.llm import queries
from cinetally.llm.golay import nearby_indices
from cinetally.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from cinetally.llm.tables import read_corpus_table
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import documents, generate_text, words
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[n : n + 3] for n in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def collect_fingerprint_links(spark, values, max_distance, hot_key_threshold):
    fingerprints_df = create_df(spark, "fingerprint long", zip(map(signed, values)))
    return fingerprint_links(fingerprints_df, max_distance, hot_key_threshold).collect()


def test_words_within_hamming_distance_two_share_a_codeword():
    # The Golay code is linear, so testing one word per syndrome covers all words.
    coset_reps = np.arange(2048) ^ 0x5A5800
    for mask_a, mask_b in combinations([0, *(1 << bit for bit in range(23))], 2):
        matches = (
            nearby_indices(coset_reps)[:, :, None]
            == nearby_indices(coset_reps ^ mask_a ^ mask_b)[:, None]
        )
        assert matches.any(axis=(1, 2)).all()


def test_links_fingerprints_differing_in_any_two_bits(spark):
    rng = random.Random(0)
    bases = {flips: rng.getrandbits(64) for flips in combinations(range(64), 2)}
    pairs = [(base, base ^ 1 << a ^ 1 << b) for (a, b), base in bases.items()]
    links = collect_fingerprint_links(
        spark, [value for pair in pairs for value in pair], 2, 32
    )
    assert set(map(frozenset, links)) == {
        frozenset(map(signed, pair)) for pair in pairs
    }


@pytest.mark.parametrize(
    ("max_distance", "crowded_from"), [(2, 10**6), (2, 8), (1, 8), (0, 8)]
)
def test_hot_keys_preserve_connected_components(
    spark, as_if_large, max_distance, crowded_from
):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    flips = (rng.sample(range(3, 64, 2), rng.randint(2, 5)) for _ in range(700))
    values = {signed(base ^ sum(1 << bit for bit in bits)) for bits in flips}
    groups = {value: {value} for value in values}
    for a, b in collect_fingerprint_links(spark, values, max_distance, crowded_from):
        assert ((a ^ b) % 2**64).bit_count() <= max_distance
        groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    expected = find_connected_components(
        {value: value for value in values}, max_distance
    )
    assert {value: min(group) for value, group in groups.items()} == expected


def test_groups_match_brute_force(spark, as_if_large):
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one", "one TWO", "É", "é"]
    tokens = words(rng, 600)
    for _ in range(40):
        tokens[rng.randrange(600)] = "changed"
        texts.append(" ".join(tokens))
    rows = list(zip(rng.sample(range(1000), 49), [*texts, generate_text(rng, 30_000)]))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, signed(fingerprints[doc_id]), group_id)
        for doc_id, group_id in find_connected_components(fingerprints, 2).items()
    ]
    assert_rows_equal(near_duplicate_groups(documents(spark, rows)), expected)


def test_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (None, "A B C D"),
        (9, "a b c d"),
        (None, "other"),
    ]
    docs_df = documents(spark, rows)
    expected = [(5, 5), (5, 5), (None, 5), (9, 5), (None, None)]
    assert_rows_equal(near_duplicate_groups(docs_df).drop("fingerprint"), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(5, "a b c d"), (None, "other")]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_on_sample_documents(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").collect()
    fingerprints = {doc.doc_id: fingerprint(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in find_connected_components(fingerprints, 2).items()
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, small_dir), expected)
