"""Tests for the public release and its exact file contents. All rows and the secret are fake."""

import pytest

from cinetally.plans.release import publish_release
from cinetally.sources.export import EXPORT_FILES
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df, read_output_lines, write_export

ROWS = {
    "ratings": [
        (7, 1, 1.0, 5),
        (7, 1, 4.5, 6),
        (7, 10, 2.0, 9),
        (8, 1, 3.0, 1),
        (8, 4, 3.3, 1),
    ],
    "user_tags": [
        (7, 3, 'a, "b"', 2),
        (7, 3, 'a, "b"', 2),
        (7, 4, "", 2),
        (8, 4, "x", 2),
    ],
    "movies": [(1, "One, Two", "X"), (3, None, "Y"), (4, "Unseen", "Z")],
    "movie_links": [(3, "003", None), (4, "004", 4)],
    "genome_scores": [(1, 1, 0.5), (4, 1, 0.5), (None, 1, 0.5)],
    "genome_tags": [(2, "unscored"), (1, "calm")],
}


@pytest.fixture
def tables(spark):
    return {name: create_df(spark, name, rows) for name, rows in ROWS.items()}


def test_release_contains_only_eligible_users_and_their_movies(spark, tmp_path, tables):
    release_dir = tmp_path / "release"
    private_dir = tmp_path / "private"
    write_export(release_dir / "tags.csv", {"part-99999": ["earlier"]})
    summary_df = publish_release(
        tables, str(release_dir), str(private_dir), "made up", min_movies=2
    )
    assert {
        file.name: read_output_lines(release_dir / file.name) for file in EXPORT_FILES
    } == {
        "ratings.csv": ["userId,movieId,rating,timestamp", "1,1,4.5,6", "1,10,2.0,9"],
        "tags.csv": ["userId,movieId,tag,timestamp", '1,3,"a, ""b""",2'],
        "movies.csv": ["movieId,title,genres", '1,"One, Two",X', "3,,Y"],
        "links.csv": ["movieId,registryCode,archiveId", "3,003,"],
        "genome-scores.csv": ["movieId,tagId,relevance", "1,1,0.5"],
        "genome-tags.csv": ["tagId,tag", "1,calm", "2,unscored"],
    }
    assert_rows_equal(summary_df, [(1, 3, 2, 1, 2, 9)])
    assert_rows_equal(
        spark.read.parquet(str(private_dir / "user_ids.parquet")), [(7, 1)]
    )


def test_rejects_user_id_mapping_inside_release_dir(tmp_path, tables):
    with pytest.raises(ValueError):
        publish_release(tables, str(tmp_path), str(tmp_path / "private"), "made up")
