"""Entry points that backfill each streaming job by replaying the tables in a data directory.

Each returns the job's result once all input is processed. Replayed data is treated as new input,
so `out_dir` must not contain a previous run of the job.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally import files
from cinetally.plans.samples import SampleDesign
from cinetally.sources.tables import read_table, read_tables
from cinetally.streaming import ingest, inputs, reports, votes, windows
from cinetally.streaming.job import StreamJob
from cinetally.workspace import new_folder_path, temporary_folder


def stream_load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest rating files as they arrive, dropping duplicate ratings."""
    job = ingest.RatingLoader(spark, _resolve_job_folder(spark, out_dir))
    with temporary_folder(spark) as staging_dir:
        job.start(
            inputs.replay_deliveries(
                read_table(spark, data_dir, "rating_lines"), staging_dir
            )
        )
        job.wait()
    return job.result()


def stream_sample_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter the rating stream to a 10% sample of the movies."""
    job = ingest.RatingSampler(spark, _resolve_job_folder(spark, out_dir))
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return _backfill(job, ratings, movies, SampleDesign(movie_fraction=0.1))


def stream_tag_rating_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the tag and rating streams where a user tags and rates a movie within an hour."""
    job = ingest.TagRatingMatcher(spark, _resolve_job_folder(spark, out_dir))
    user_tags, ratings = read_tables(spark, data_dir, "user_tags", "ratings")
    with temporary_folder(spark) as staging_dir:
        return _backfill(job, user_tags, inputs.replay_table(ratings, staging_dir))


def stream_movie_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-movie report from the rating stream."""
    job = reports.StreamingMovieReport(spark, _resolve_job_folder(spark, out_dir))
    return _backfill(job, *read_tables(spark, data_dir, "ratings", "movies"))


def stream_genre_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each genre's mean of per-movie averages from the rating stream."""
    job = reports.StreamingGenreReport(spark, _resolve_job_folder(spark, out_dir))
    return _backfill(job, *read_tables(spark, data_dir, "ratings", "movies"))


def stream_tag_relevance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each tag's total relevance from the score stream."""
    job = reports.StreamingTagReport(spark, _resolve_job_folder(spark, out_dir))
    return _backfill(job, *read_tables(spark, data_dir, "genome_scores", "genome_tags"))


def stream_one_vote_per_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain per-movie averages using only each user's latest rating of the movie."""
    job = votes.OneVotePerUser(spark, _resolve_job_folder(spark, out_dir))
    return _backfill(job, read_table(spark, data_dir, "ratings"))


def stream_trending_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the top five movies by rating count in each four-week sliding window."""
    job = windows.TrendingMovies(spark, _resolve_job_folder(spark, out_dir))
    return _backfill(job, read_table(spark, data_dir, "ratings"))


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings, merging sessions when a late rating closes the gap."""
    job = windows.RatingSessions(spark, _resolve_job_folder(spark, out_dir))
    return _backfill(job, read_table(spark, data_dir, "ratings"))


def stream_daily_ratings_with_cutoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily aggregates that are finalized after a week, storing late data separately."""
    job = windows.DailyRatings(spark, _resolve_job_folder(spark, out_dir))
    with temporary_folder(spark) as staging_dir:
        for lines in inputs.split_deliveries_into_batches(
            read_table(spark, data_dir, "rating_lines")
        ):
            inputs.write_deliveries(lines, staging_dir)
            job.start(inputs.read_delivery_stream(spark, staging_dir))
            job.wait()
    return job.result()


def _resolve_job_folder(spark: SparkSession, out_dir: str | None) -> str:
    if out_dir and files.list_child_names(spark, out_dir):
        raise FileExistsError(
            f"{out_dir} is not empty; a replay needs a folder of its own"
        )
    return out_dir or new_folder_path(spark, "stream")


def _backfill(job: StreamJob, source_df: DataFrame, *other_inputs: object) -> DataFrame:
    with temporary_folder(job.spark) as staging_dir:
        job.start(inputs.replay_table(source_df, staging_dir), *other_inputs)
        job.wait()
    return job.result()
