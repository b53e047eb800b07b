"""Samples and subsets of the data that preserve referential integrity."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.functions.draws import DEFAULT_SEED, sampling_hash, require_fraction
from cinetally.functions.fields import get_field, integer, strip_carriage_return
from cinetally.operators.aggregates import distinct_keys
from cinetally.operators.joins import semi_join_parents
from cinetally.operators.ranking import top_n_per_group
from cinetally.operators.sampling import filter_rows, sample_by_key, sample_children
from cinetally.operators.sizes import fits_broadcast
from cinetally.plans.ratings import movie_genres
from cinetally.session import run_concurrently
from cinetally.sinks.text import write_lines
from cinetally.sources import export


@dataclass(frozen=True)
class SampleDesign:
    """Settings for sampling movies with all their ratings, and tags with some of their scores.

    Movies and tags are sampled independently, so sampled scores may reference unsampled movies.
    The methods use only the id columns, so they work on both typed tables and raw lines.
    """

    movie_fraction: float = 0.001
    tag_fraction: float = 0.02
    score_fraction: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        for fraction in (self.movie_fraction, self.tag_fraction, self.score_fraction):
            require_fraction(fraction)

    def movies(self, movies: DataFrame) -> DataFrame:
        """Sample rows by `movie_id`."""
        return sample_by_key(
            movies, ["movie_id"], self.movie_fraction, "movies", self.seed
        )

    def ratings(self, ratings: DataFrame, sampled_movies: DataFrame) -> DataFrame:
        """Return all ratings of the movies sampled with this config.

        If the movie ids are too large to broadcast, the ratings are pre-filtered with the same
        sampling predicate to reduce the shuffle.
        """
        if not fits_broadcast(sampled_movies.select("movie_id")):
            ratings = self.movies(ratings)
        return semi_join_parents(ratings, sampled_movies, "movie_id")

    def tags(self, tags: DataFrame) -> DataFrame:
        """Sample rows by `tag_id`."""
        return sample_by_key(tags, ["tag_id"], self.tag_fraction, "tags", self.seed)

    def scores(self, scores: DataFrame, sampled_tags: DataFrame) -> DataFrame:
        """Sample the scores of `sampled_tags` by (movie_id, tag_id)."""
        key_cols = ["movie_id", "tag_id"]
        return sample_children(
            scores,
            sampled_tags,
            "tag_id",
            key_cols,
            self.score_fraction,
            "scores",
            self.seed,
        )


def sample_tables(
    tables: Mapping[str, DataFrame], config: SampleDesign = SampleDesign()
) -> dict[str, DataFrame]:
    """Sample the typed `movies`, `ratings`, `genome_tags` and `genome_scores` tables."""
    movies = config.movies(tables["movies"])
    tags = config.tags(tables["genome_tags"])
    return {
        "movies": movies,
        "ratings": config.ratings(tables["ratings"], movies),
        "genome_tags": tags,
        "genome_scores": config.scores(tables["genome_scores"], tags),
    }


def sample_export(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    config: SampleDesign = SampleDesign(),
) -> None:
    """Copy the sampled lines of an export's four files, unchanged and without headers.

    Only the id fields are validated, so the sample retains the export's data quality issues.
    """
    files.require_paths_exist(spark, *(file.path(in_dir) for file in export.CORE_FILES))
    for file in export.CORE_FILES:
        files.require_disjoint_paths(spark, file.path(in_dir), file.path(out_dir))

    def read_with_ids(
        file: export.ExportFile, folder: str, **field_positions: int
    ) -> DataFrame:
        id_exprs = {
            name: integer(get_field(F.col("line"), n))
            for name, n in field_positions.items()
        }
        return file.read_lines(spark, folder).withColumns(id_exprs)

    # Read each parent sample back after writing it, so the broadcast decision uses its actual size.
    def sample_movies_and_ratings() -> None:
        movies = read_with_ids(export.MOVIES, in_dir, movie_id=1)
        write_lines(config.movies(movies), export.MOVIES.path(out_dir))
        sampled_movies = read_with_ids(export.MOVIES, out_dir, movie_id=1)
        ratings = read_with_ids(export.RATINGS, in_dir, movie_id=2)
        write_lines(
            config.ratings(ratings, sampled_movies), export.RATINGS.path(out_dir)
        )

    def sample_tags_and_scores() -> None:
        tags = read_with_ids(export.GENOME_TAGS, in_dir, tag_id=1)
        write_lines(config.tags(tags), export.GENOME_TAGS.path(out_dir))
        sampled_tags = read_with_ids(export.GENOME_TAGS, out_dir, tag_id=1)
        scores = read_with_ids(export.GENOME_SCORES, in_dir, movie_id=1, tag_id=2)
        write_lines(
            config.scores(scores, sampled_tags), export.GENOME_SCORES.path(out_dir)
        )

    run_concurrently(spark, [sample_movies_and_ratings, sample_tags_and_scores])


def filter_file(
    spark: SparkSession,
    file: export.ExportFile,
    in_dir: str,
    out_dir: str,
    condition: Column | str | None = None,
) -> None:
    """Copy the lines that match a condition on `line`, dropping headers and empty lines."""
    files.require_disjoint_paths(spark, file.path(in_dir), file.path(out_dir))
    lines = file.data_lines(file.read_lines(spark, in_dir))
    write_lines(filter_rows(lines, condition), file.path(out_dir))


def extract_distinct_ids(lines: DataFrame, position: int) -> DataFrame:
    """Return the distinct integer `id`s in the field at `position`, for filtering other files."""
    return distinct_keys(
        lines, get_field(strip_carriage_return(F.col("line")), position)
    )


def filter_by_movie_ids(
    tables: Mapping[str, DataFrame], movie_ids: DataFrame
) -> dict[str, DataFrame]:
    """Filter each table to the rows whose `movie_id` appears in `movie_ids`."""
    return {
        name: semi_join_parents(df, movie_ids, "movie_id")
        for name, df in tables.items()
    }


def extract_movies(
    tables: Mapping[str, DataFrame], condition: Column | str
) -> dict[str, DataFrame]:
    """Filter the tables to movies with at least one row in `movies` that matches `condition`."""
    return filter_by_movie_ids(tables, filter_rows(tables["movies"], condition))


def draw_movies_per_genre(
    movies: DataFrame, sample_size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return (genre, movie_id, draw_no) for up to `sample_size` movies per genre.

    Stratifying by genre ensures that rare genres are covered. A movie has the same sampling hash
    in all its genres, which keeps the overall sample small.
    """
    order_by = [sampling_hash(seed, "movies", "movie_id"), "movie_id"]
    sampled = top_n_per_group(
        movie_genres(movies), ["genre"], order_by, sample_size, rank="draw_no"
    )
    return sampled.select("genre", "movie_id", "draw_no")
