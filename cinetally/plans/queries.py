"""Entry points for the core jobs, which run on the tables in a data directory.

Jobs that read export files restore them from the directory's archived line tables. Jobs that write
use `out_dir`, or a new directory under `spark.checkpoint.dir`, and return the data they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.functions.fields import get_field, finite_number
from cinetally.operators.joins import lookup_join
from cinetally.operators.sampling import sample_rows
from cinetally.operators.unions import union_with_source
from cinetally.plans import loads, ratings, release, reports, samples, tags, trials
from cinetally.sinks.tables import write_tables
from cinetally.sources.archive import restored_export
from cinetally.sources.export import (
    CORE_FILES,
    EXPORT_FILES,
    GENOME_SCORES,
    GENOME_TAGS,
    MOVIE_LINKS,
    MOVIES,
    RATINGS,
    USER_TAGS,
)
from cinetally.sources.tables import read_table, read_tables
from cinetally.workspace import materialize, resolve_output_folder


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating, rating count and genres of every rated movie."""
    return ratings.movie_ratings(*read_tables(spark, data_dir, "movies", "ratings"))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's rating as the unweighted mean of its movies' means."""
    return ratings.genre_ratings(movie_ratings(spark, data_dir))


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue's delimited genre lists into one row per movie and genre."""
    return ratings.movie_genres(read_table(spark, data_dir, "movies"))


def tag_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total relevance of every tag, including tags with no name or no scores."""
    return tags.tag_relevance(
        *read_tables(spark, data_dir, "genome_tags", "genome_scores")
    )


def movie_rating_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the per-movie text report from the export files."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, MOVIES, RATINGS) as in_dir:
        reports.run_movie_stage(spark, in_dir, out_dir)
    return reports.read_movie_report(spark, out_dir)


def genre_rating_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the per-movie and genre text reports from the export files."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, MOVIES, RATINGS) as in_dir:
        reports.write_reports(spark, reports.GENRE_TASK, in_dir, out_dir)
    return reports.read_genre_report(spark, out_dir)


def tag_relevance_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tag text report from the export files."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, GENOME_TAGS, GENOME_SCORES) as in_dir:
        reports.write_reports(spark, reports.TAG_TASK, in_dir, out_dir)
    return reports.read_tag_report(spark, out_dir)


def load_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export's movie file into a typed table."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, MOVIES) as in_dir:
        return loads.load_movies(spark, in_dir, out_dir)


def load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export's rating file into a typed table partitioned by month."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, RATINGS) as in_dir:
        return loads.load_ratings(spark, in_dir, out_dir)


def load_user_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export's user tag file into a typed table, preserving commas and quotes in tags."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, USER_TAGS) as in_dir:
        return loads.load_file(spark, USER_TAGS, in_dir, out_dir)


def load_movie_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export's link file into a typed table, preserving leading zeros in external ids."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, MOVIE_LINKS) as in_dir:
        return loads.load_file(spark, MOVIE_LINKS, in_dir, out_dir)


def load_genome(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export's tag and score files, and left join tag names onto the scores."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, GENOME_TAGS, GENOME_SCORES) as in_dir:
        tables = loads.load_genome(spark, in_dir, out_dir)
    joined = lookup_join(
        tables["genome_scores"], tables["genome_tags"], ["tag_id"], "left"
    )
    return joined.select("movie_id", "tag_id", "relevance", "tag")


def route_genome_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan the tag and score files as one input, and route the lines by field count."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, GENOME_TAGS, GENOME_SCORES) as in_dir:
        paths = [GENOME_TAGS.path(in_dir), GENOME_SCORES.path(in_dir)]
        routed = loads.route_files(spark, paths, out_dir)
    return union_with_source(routed, "route")


def export_dataset_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stored tables as the four CSV files that the report tasks read."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    tables = {
        file.table: read_table(spark, data_dir, file.table) for file in CORE_FILES
    }
    loads.export_tables(tables, out_dir)
    return union_with_source(loads.read_exported_tables(spark, out_dir), "file_name")


def publish_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, secret: str = "42"
) -> DataFrame:
    """Write a pseudonymized public release of users with 20+ rated movies, and their movies.

    Anyone who knows `secret` can reconstruct the user ordering, so override the default.
    """
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    release_dir = files.join(out_dir, "release")
    private_dir = files.join(out_dir, "private")
    tables = {
        file.table: read_table(spark, data_dir, file.table) for file in EXPORT_FILES
    }
    release.publish_release(tables, release_dir, private_dir, secret)
    return release.read_released_events(spark, release_dir)


def distinct_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct ids per file: movie ids for movies/ratings, tag ids for tags/scores."""
    id_fields = {MOVIES: 1, RATINGS: 2, GENOME_TAGS: 1, GENOME_SCORES: 2}
    ids_by_file = {
        file.name: samples.extract_distinct_ids(
            read_table(spark, data_dir, file.line_table), position
        )
        for file, position in id_fields.items()
    }
    return union_with_source(ids_by_file, "file_name")


def filter_rating_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the export's rating lines with a rating of at least 4.5 to the output directory."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    is_top_rated = finite_number(get_field(F.col("line"), 3)) >= 4.5
    with restored_export(spark, data_dir, RATINGS) as in_dir:
        samples.filter_file(spark, RATINGS, in_dir, out_dir, is_top_rated)
    return RATINGS.read_lines(spark, out_dir)


def sample_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a small, deterministic, referentially consistent sample of the four export files."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    with restored_export(spark, data_dir, *CORE_FILES) as in_dir:
        samples.sample_export(spark, in_dir, out_dir)
    return union_with_source(
        {file.name: file.read_lines(spark, out_dir) for file in CORE_FILES}, "file_name"
    )


def sample_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a development sample of the stored tables with 10% of movies and 50% of tags."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    tables = {
        file.table: read_table(spark, data_dir, file.table) for file in CORE_FILES
    }
    config = samples.SampleDesign(movie_fraction=0.1, tag_fraction=0.5)
    return union_with_source(
        write_tables(samples.sample_tables(tables, config), out_dir), "table_name"
    )


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of the rating rows."""
    return sample_rows(read_table(spark, data_dir, "ratings"), 0.1)


def sample_movies_per_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sample up to 20 movies per genre, and write them with all their ratings."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    tables = {name: read_table(spark, data_dir, name) for name in ("movies", "ratings")}
    sampled_movies = materialize(samples.draw_movies_per_genre(tables["movies"]))
    sampled_tables = samples.filter_by_movie_ids(tables, sampled_movies)
    written = write_tables(sampled_tables, out_dir)
    rating_counts = written["ratings"].groupBy("movie_id").count()
    return sampled_movies.join(rating_counts, "movie_id", "left").select(
        *sampled_movies.columns, F.coalesce("count", F.lit(0)).alias("num_ratings")
    )


def extract_genre_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    genre: str = "Suspense",
) -> DataFrame:
    """Write one genre's movies and all rows referencing them; count rows per table and movie."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    table_names = ("movies", "ratings", "genome_scores", "user_tags", "movie_links")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    subset = samples.extract_movies(
        tables, F.array_contains(F.split("genres", r"\|"), genre)
    )
    written = write_tables(subset, out_dir)
    movie_ids = union_with_source(
        {name: df.select("movie_id") for name, df in written.items()}, "table_name"
    )
    return movie_ids.groupBy("table_name", "movie_id").agg(
        F.count("*").alias("num_rows")
    )


def genre_report_on_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the genre task on a 10% sample of movies, and compare it with the full results."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    return trials.genre_report_on_sample(
        *read_tables(spark, data_dir, "movies", "ratings"),
        out_dir,
        samples.SampleDesign(movie_fraction=0.1),
    )
