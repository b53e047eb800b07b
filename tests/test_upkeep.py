"""Tests for incremental table updates: replays, out-of-order input and interrupted writes."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cinetally.sinks.keyed_table import AppendOnlyTable, KeyedTable
from cinetally.upkeep.catalogue import Catalogue
from cinetally.upkeep.genome import Genome, merge_genome_versions
from cinetally.upkeep.intake import TableVersions, build_movie_overview
from cinetally.upkeep.ratings import CurrentRatings, MovieRatingStats
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df, write_data_folder, write_export
from tests.support.faults import SimulatedCrash, interrupted_write

SCHEMA = "key long, value long"


def delivery(spark, delivery_id, *lines):
    return create_df(
        spark, "rating_lines", [(n, delivery_id, line) for n, line in enumerate(lines)]
    )


def test_keyed_table_supports_upsert_delete_compaction_and_time_travel(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    assert table.version() is None
    assert_rows_equal(table.read(), [])

    table.upsert(create_df(spark, SCHEMA, [(1, 10), (2, 20), (3, 30)]), 0)
    table.upsert(create_df(spark, SCHEMA, [(1, 11), (4, 40)]), 1)
    changes_df = create_df(spark, SCHEMA, [(1, None), (2, 0)]).withColumn(
        "removed", F.col("key") == 2
    )
    table.upsert(changes_df, 2)
    table.upsert(create_df(spark, SCHEMA, [(9, 99)]), 2)
    assert_rows_equal(table.read(), [(1, None), (3, 30), (4, 40)])

    table.add(create_df(spark, SCHEMA, [(2, 5), (3, 5)]), 3)
    assert_rows_equal(table.read(), [(1, None), (2, 5), (3, 35), (4, 40)])
    assert_rows_equal(table.read(version=1), [(1, 11), (2, 20), (3, 30), (4, 40)])
    assert table.obsolete_folders() == []

    (tmp_path / "notes.txt").touch()
    table.upsert(create_df(spark, SCHEMA, []), 4)
    assert len(table.obsolete_folders()) == 4


@pytest.mark.usefixtures("as_if_large")
def test_small_batches_avoid_full_scan_and_rewrite_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    table.replace(
        spark.range(2_000_000).select(F.xxhash64("id"), "id").toDF("key", "value"), 0
    )
    for version in range(1, 6):
        table.add(create_df(spark, SCHEMA, [(version % 2, version)]), version)
    (snapshot_dir,) = tmp_path.glob("*-snapshot")
    assert list(tmp_path.glob("*-changes-from-1"))

    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    bytes_before = sum(stats.getBytesRead() for stats in fs_stats)
    assert_rows_equal(
        table.lookup(create_df(spark, "key long", [(0,), (1,)])), [(0, 6), (1, 9)]
    )
    bytes_read = sum(stats.getBytesRead() for stats in fs_stats) - bytes_before
    assert (
        0
        < bytes_read
        < 0.1 * sum(part_file.stat().st_size for part_file in snapshot_dir.iterdir())
    )
    assert_rows_equal(
        table.lookup(create_df(spark, "key long", [(1,)]), version=2), [(1, 1)]
    )


def test_export_is_published_atomically(spark, tmp_path):
    stored_dir = write_data_folder(
        tmp_path / "stored",
        movies=[(1, "Old", "X"), (2, "Kept", "")],
        ratings=[(1, 1, 2.0, 10), (None, 1, 5.0, 10)],
        genome_tags=[(5, "calm")],
        genome_scores=[(1, 5, 0.5), (2, 5, 0.25), (2, 6, 1.0)],
        user_tags=[(1, 1, "", 3)],
        movie_links=[(1, "0009", 9)],
    )
    export_files = {
        "movies.csv": ["1,New,Y", "bad"],
        "ratings.csv": ["1,1,4.0,11", "2,1,3.0,1"],
    }
    export_files |= {"genome-tags.csv": ["1,calm"], "genome-scores.csv": ["1,1,0.125"]}
    export_files |= {"tags.csv": ["1,1,,3", "1,3,fun,3"]}
    versions = TableVersions(spark, str(tmp_path / "versions"), stored_dir)
    with pytest.raises(FileNotFoundError, match="links.csv"):
        versions.apply_export(write_export(tmp_path / "in", export_files))
    in_dir = write_export(tmp_path / "in", {"links.csv": ["1,0001,"]})
    with patch("cinetally.files.write_note", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        versions.apply_export(in_dir)
    assert versions.published() == [stored_dir]

    for _ in range(2):
        versions.apply_export(in_dir)
        assert_rows_equal(
            build_movie_overview(versions.read()),
            [
                (1, "New", "Y", 2, 3.5, 1, 0.125, 1, "0001", 9),
                (2, "Kept", None, 0, None, 1, 0.25, 0, None, None),
                (3, None, None, 0, None, 0, None, 1, None, None),
            ],
        )
    assert_rows_equal(versions.read(0)["movie_links"], [(1, "0009", 9)])
    quarantined_df = spark.read.parquet(f"{versions.published()[1]}/quarantine.parquet")
    expected = [("movies.csv", "fields"), ("stored ratings", "incomplete")]
    assert_rows_equal(
        quarantined_df.drop("line"),
        [*expected, ("stored genome_scores", "unnamed tag")],
    )


def test_catalogue_merge_is_atomic_and_idempotent(spark, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))
    catalogue.create(create_df(spark, "movies", [(1, "A", "x"), (2, "B", "")]))
    lines_df = create_df(
        spark, "movie_lines", enumerate(["1,A,y", "3,C,z", "bad line"])
    )
    with interrupted_write("catalogue"), pytest.raises(SimulatedCrash):
        catalogue.merge(lines_df)
    assert_rows_equal(catalogue.read().drop("change"), [(1, "A", "x"), (2, "B", None)])

    catalogue.merge(lines_df)
    catalogue.merge(lines_df)
    assert_rows_equal(
        catalogue.read(),
        [
            (1, "A", "y", "unchanged"),
            (2, "B", None, "kept"),
            (3, "C", "z", "unchanged"),
        ],
    )


def test_current_ratings_handles_out_of_order_and_replayed_deliveries(spark, tmp_path):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.create(
        create_df(
            spark, "ratings", [(1, 1, 2.0, 100), (1, 2, 2.0, 100), (1, 3, 2.0, None)]
        )
    )
    newer_df = delivery(spark, 2, "1,1,3.0,300", "2,1,1.0,200", ",1,4.0,300")
    older_df = delivery(
        spark, 1, "1,1,5.0,200", "1,2,5.0,99", "2,1,1.5,200", "1,x,4.0,300"
    )
    for lines_df in (newer_df, older_df, newer_df):
        current_ratings.merge(lines_df)
    assert_rows_equal(
        current_ratings.read(),
        [
            (1, 1, 3.0, 300, "updated"),
            (1, 2, 2.0, 100, "unchanged"),
            (2, 1, 1.5, 200, "inserted"),
        ],
    )
    assert_rows_equal(
        current_ratings.read_set_aside().select("version", "reason"),
        [(0, "incomplete"), (1, "incomplete"), (2, "id"), (3, "incomplete")],
    )


def test_rating_stats_applies_each_delivery_exactly_once_after_crash(spark, tmp_path):
    stats = MovieRatingStats(spark, str(tmp_path))
    stats.create(
        create_df(spark, "ratings", [(1, 1, 1.0, 1), (1, 2, 3.0, 1), (1, 3, None, 1)])
    )
    delivery_3_df = delivery(spark, 3, "1,1,4.0,1", "1,1,4.0,1")
    delivery_1_df = delivery(spark, 1, "1,1,5.0,1")
    stats.add_deliveries(delivery_3_df)
    with interrupted_write("figures"), pytest.raises(SimulatedCrash):
        stats.add_deliveries(delivery_1_df)
    assert_rows_equal(stats.applied_deliveries(), [(3, 1)])

    resumed_stats = MovieRatingStats(spark, str(tmp_path))
    resumed_stats.add_deliveries(delivery_3_df.union(delivery_1_df))
    resumed_stats.add_deliveries(delivery_1_df)
    assert_rows_equal(resumed_stats.read(), [(1, 3.5, 4, 3, 3), (2, 3.0, 1, 0, None)])
    assert_rows_equal(resumed_stats.applied_deliveries(), [(3, 1), (1, 2)])


def test_genome_merge_maps_tag_ids_and_quarantines_scores_without_tag_name(spark):
    def create_genome(tags, scores):
        return Genome(
            create_df(spark, "genome_tags", tags),
            create_df(spark, "genome_scores", scores),
        )

    result = merge_genome_versions(
        create_genome(
            [(1, "a"), (2, "b"), (3, "")], [(7, 1, 0.1), (7, 2, 0.2), (7, 3, 0.3)]
        ),
        create_genome([(1, "b"), (2, "c")], [(7, 1, 0.05), (7, 9, 0.9)]),
    )
    assert_rows_equal(
        result.merged_genome,
        [(7, "a", 0.1, 0.1, "stored"), (7, "b", 0.2, 0.05, "export")],
    )
    assert_rows_equal(
        result.tag_mapping, [("a", [1], []), ("b", [2], [1]), ("c", [], [2])]
    )
    assert_rows_equal(
        result.unnamed_scores.select("source", "tag_id"), [("stored", 3), ("export", 9)]
    )


def test_append_only_table_preserves_duplicates_across_replays_and_compaction(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    assert_rows_equal(table.read(), [])
    for version in (0, 1, 2, 2, 3):
        rows = [(1, 10), (2, version)]
        assert_rows_equal(table.append(create_df(spark, SCHEMA, rows), version), rows)
    assert table.obsolete_folders()
    assert_rows_equal(
        table.read(), [(1, 10)] * 4 + [(2, version) for version in range(4)]
    )
    assert_rows_equal(table.read(1), [(1, 10), (1, 10), (2, 0), (2, 1)])


@pytest.mark.usefixtures("as_if_large")
def test_append_only_table_reads_only_requested_keys_for_small_lookup(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.append(
        create_df(spark, SCHEMA, [(value % 50, value) for value in range(100)]), 0
    )
    assert_rows_equal(
        table.candidates(create_df(spark, "key long", [(7,), (7,)])), [(7, 7), (7, 57)]
    )
