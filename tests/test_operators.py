"""Tests for the generic operators against brute-force results, including skewed inputs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally.operators.components import connected_components
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import with_row_number
from cinetally.operators.skew import HotKeys, reduce_clustered
from cinetally.operators.vectors import collect_axis_values, sum_matrices
from cinetally.session import scoped_settings
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_BLOCK_OPTIONS = {"piece_entries": 7, "block_entries": 40}


@pytest.fixture
def skewed(spark):
    """Return 6,000 (key, id) rows, about a third of which have the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(6000).select(key.alias("key"), "id")


@pytest.mark.usefixtures("as_if_large")
def test_detects_only_hot_keys(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert [
        row.key
        for row in skewed.filter(hot_keys.is_hot()).select("key").distinct().collect()
    ] == [0]
    assert not HotKeys.find(skewed, ["id"])
    assert not HotKeys.find(skewed.filter("id < 0"), ["key"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    with scoped_settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 0.22 * 6000


@pytest.mark.usefixtures("as_if_large")
def test_reduce_clustered_matches_direct_aggregation(skewed):
    def sum_ids(df):
        return df.groupBy("key", "part").agg(F.sum("id").alias("id"))

    input_df = skewed.withColumn("part", F.col("id") % 7)
    assert_rows_equal(
        reduce_clustered(input_df, "key", sum_ids), sum_ids(input_df).collect()
    )


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with scoped_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(skewed, [F.desc("key"), "id"], "n")
    sorted_rows = sorted(skewed.collect(), key=lambda row: (-row.key, row.id))
    assert_rows_equal(numbered_df, [(*row, n) for n, row in enumerate(sorted_rows)])


def generate_random_matrix(rng, num_rows, num_columns):
    """Return (row, column, value) entries of a random sparse matrix with dense row 0 and column 0."""
    cells = ((r, c) for r in range(num_rows) for c in range(num_columns))
    populated_cells = [cell for cell in cells if 0 in cell or rng.random() < 0.1]
    return [(*cell, float(rng.randrange(-2, 6))) for cell in populated_cells]


def test_connected_components_on_long_chain_star_and_pair(spark):
    expected = [set(range(60)), set(range(100, 400)), {-(2**63), 2**63 - 1}]
    edges = (
        [(n, n + 1) for n in range(59)]
        + [(n, 399) for n in range(100, 399)]
        + [(*expected[2],)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == sorted(expected, key=len)


def test_sum_matrices_across_partitions_and_chunks(spark):
    base_matrix = np.arange(90_000.0).reshape(300, 300)
    df = spark.range(100, numPartitions=5)
    total = sum_matrices(df, lambda batch: len(batch) * base_matrix, base_matrix.shape)
    np.testing.assert_array_equal(total, 100 * base_matrix)


def test_collect_axis_values_raises_when_limit_exceeded(spark):
    assert collect_axis_values(spark.range(3), "id", limit=3) == [0, 1, 2]
    with pytest.raises(ValueError, match="too many"):
        collect_axis_values(spark.range(4), "id", limit=3)
