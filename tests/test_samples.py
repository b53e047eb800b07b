"""Tests for sampling and filtering."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinetally.operators.sampling import filter_rows, sample_by_key, sample_rows
from cinetally.plans import queries, samples
from cinetally.sources import export
from tests.support.compare import assert_rows_equal, fetch_rows
from tests.support.data import create_df, read_output_lines, write_export

INPUT_FILES = {
    "movies.csv": ["movieId,title,genres", *(f"{n},Film,Fable" for n in range(40))],
    "ratings.csv": [
        f"{user_id},{movie_id},3.0,1" for user_id in range(3) for movie_id in range(45)
    ],
    "genome-tags.csv": [f"{n},name" for n in range(20)],
    "genome-scores.csv": [
        f"{movie_id},{tag_id},0.5" for movie_id in range(10) for tag_id in range(20)
    ],
}


def ids(lines, field_index):
    return {line.split(",")[field_index] for line in lines}


@pytest.mark.parametrize("fraction", [0, -0.1, 1.1, math.nan])
def test_fraction_must_be_above_zero_and_at_most_one(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(1), fraction)
    with pytest.raises(ValueError, match="fraction"):
        samples.SampleDesign(score_fraction=fraction)


def test_fraction_one_keeps_every_row(spark):
    assert sample_rows(spark.range(1000), 1).count() == 1000
    assert sample_by_key(spark.range(1000), ["id"], 1, "salt").count() == 1000


def test_ten_percent_sample_is_deterministic_and_samples_duplicates_independently(
    spark, odd_dir
):
    population = Counter(fetch_rows(odd_dir, "SELECT * FROM ratings"))
    sample, second_sample = (
        Counter(map(tuple, queries.sample_ratings(spark, odd_dir).collect()))
        for _ in range(2)
    )
    assert sample == second_sample
    assert sample <= population
    [(duplicate_row, duplicate_count)] = population.most_common(1)
    for sampled, total in [
        (sample.total(), population.total()),
        (sample[duplicate_row], duplicate_count),
    ]:
        assert abs(sampled - total / 10) <= 1.5 * math.sqrt(total) + 1


def test_sample_by_key_depends_on_seed_and_salt_but_not_partitioning(spark):
    def sample_ids(num_partitions, salt="a", seed=1):
        df = spark.range(300).repartition(num_partitions)
        return {row.id for row in sample_by_key(df, ["id"], 0.3, salt, seed).collect()}

    assert sample_ids(1) == sample_ids(4)
    assert sample_ids(1, salt="b") != sample_ids(1) != sample_ids(1, seed=2)


def test_sampled_files_are_consistent_and_overwrite_previous_sample(spark, tmp_path):
    out_dir = write_export(tmp_path / "out", {"ratings.csv": ["earlier"]})
    config = samples.SampleDesign(
        movie_fraction=0.5, tag_fraction=1, score_fraction=0.5
    )
    samples.sample_export(
        spark, write_export(tmp_path / "in", INPUT_FILES, "\r\n"), out_dir, config
    )
    sampled = {name: read_output_lines(tmp_path / "out" / name) for name in INPUT_FILES}

    movie_ids = ids(sampled["movies.csv"], 0)
    assert set() < set(sampled["movies.csv"]) < set(INPUT_FILES["movies.csv"][1:])
    assert sampled["ratings.csv"] == [
        r for r in INPUT_FILES["ratings.csv"] if ids([r], 1) <= movie_ids
    ]
    assert sampled["genome-tags.csv"] == INPUT_FILES["genome-tags.csv"]
    assert 70 < len(sampled["genome-scores.csv"]) < 130
    assert ids(sampled["genome-scores.csv"], 0) - movie_ids


def test_input_is_never_overwritten(spark, tmp_path):
    in_dir = write_export(tmp_path / "in", INPUT_FILES)
    (tmp_path / "link").symlink_to(in_dir)
    for equivalent_path in (
        in_dir,
        f"file://{in_dir}/",
        f"{tmp_path}/x/../in",
        str(tmp_path / "link"),
    ):
        with pytest.raises(ValueError, match="overwrite"):
            samples.sample_export(spark, in_dir, equivalent_path)
        with pytest.raises(ValueError, match="overwrite"):
            samples.filter_file(spark, export.RATINGS, in_dir, equivalent_path)


def test_sampling_requires_all_four_files(spark, tmp_path):
    in_dir = write_export(tmp_path / "in", {"movies.csv": INPUT_FILES["movies.csv"]})
    with pytest.raises(FileNotFoundError, match="ratings.csv"):
        samples.sample_export(spark, in_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_filter_without_condition_drops_only_headers_and_empty_lines(spark, tmp_path):
    lines = ["1,2,3.0,4", "userId,movieId", "", "not a rating"]
    in_dir = write_export(tmp_path / "in", {"ratings.csv": lines})
    samples.filter_file(spark, export.RATINGS, in_dir, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out" / "ratings.csv") == [
        "1,2,3.0,4",
        "not a rating",
    ]


def test_filter_accepts_column_sql_or_pandas_udf_condition(spark):
    @F.pandas_udf("boolean")
    def is_long(line: pd.Series) -> pd.Series:
        return line.str.len() > 1

    lines_df = create_df(spark, "line string", [("a",), ("bb",)])
    for condition in (F.length("line") > 1, "length(line) > 1", is_long("line")):
        assert [row.line for row in filter_rows(lines_df, condition).collect()] == [
            "bb"
        ]


def test_extract_keeps_all_rows_of_movie_when_any_row_matches(spark):
    movies = [(1, "A", "x"), (1, "A", "y"), (1, "B", "z"), (2, "C", "")]
    scores = [(1, 1, 0.5), (2, 1, 0.5), (None, 1, 0.5)]
    tables = {
        "movies": create_df(spark, "movies", movies),
        "genome_scores": create_df(spark, "genome_scores", scores),
    }
    extracted_tables = samples.extract_movies(tables, "title = 'A'")
    assert_rows_equal(extracted_tables["movies"], movies[:3])
    assert_rows_equal(extracted_tables["genome_scores"], scores[:1])


def test_development_sample_is_usable_as_data_dir(spark, small_dir, tmp_path):
    sampled_df = queries.sample_stored_tables(spark, small_dir, str(tmp_path))
    ratings_df = sampled_df.where("table_name = 'ratings' AND rating IS NOT NULL")
    assert queries.genre_ratings(spark, str(tmp_path)).count() > 0
    counts_df = queries.movie_ratings(spark, str(tmp_path)).select(
        "movie_id", "num_ratings"
    )
    assert sorted(counts_df.collect()) == sorted(
        ratings_df.groupBy("movie_id").count().collect()
    )
