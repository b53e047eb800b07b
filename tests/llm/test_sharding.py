"""Tests for jump consistent hashing, using the published algorithm as the reference."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinetally.llm import queries
from cinetally.llm.sharding import assign_shards, jump_hash, write_shards
from cinetally.llm.tables import read_corpus_table
from cinetally.session import scoped_settings
from tests.llm.corpora import documents
from tests.support.data import create_df


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    keys = [0, 1, -1, 2**63 - 1, -(2**63), -(2**63) + 2**32 - 1, 2**63 - 2**32]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    shard_cols = [jump_hash(F.col("key"), count) for count in shard_counts]
    for key, *actual in (
        create_df(spark, "key long", zip(keys)).select("key", *shard_cols).collect()
    ):
        assert actual == [jump_consistent_hash(key, count) for count in shard_counts]


def test_adding_shard_moves_proportional_share_of_rows_to_new_shard_only(spark):
    rows = assign_shards(spark.range(17_000), 16, key="id").collect()
    moved_rows = [row for row in rows if row.grown_shard != row.shard]
    assert {row.grown_shard for row in moved_rows} == {16}
    assert 900 < len(moved_rows) < 1100
    assert all(
        950 < size < 1180 for size in Counter(row.shard for row in rows).values()
    )
    assert_contiguous_slots(rows)


def test_edge_case_slots_are_independent_of_partitioning(spark, as_if_large):
    rows = [(None, None), (None, "a"), (1, ""), (2, "x" * 10**6), *[(3, "copy")] * 40]
    docs_df = documents(spark, rows + [(4, f"hot key {n}") for n in range(200)])
    baseline = assign_shards(docs_df, 4).collect()
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        assert Counter(assign_shards(docs_df.repartition(7), 4).collect()) == Counter(
            baseline
        )
    assert len(baseline) == 244 and {row["order"] for row in baseline} == {"order"}
    assert len({(row.doc_id, row.shard) for row in baseline}) == 5
    assert_contiguous_slots(baseline)


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), 3, key="id"), str(tmp_path / "out"))
    for shard in range(3):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_query_on_sample_documents(spark, small_dir, capsys):
    texts = dict(
        row[:2] for row in read_corpus_table(spark, small_dir, "documents").collect()
    )
    result = queries.jump_sharding(spark, small_dir)
    rows = result.collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert_contiguous_slots(rows)
    result.explain()
    assert "Python" not in capsys.readouterr().out
