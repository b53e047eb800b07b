"""Run the genre task on a sample to assess how well it approximates the full results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally import files
from cinetally.plans.loads import export_tables
from cinetally.plans.ratings import genre_ratings, movie_ratings
from cinetally.plans.reports import GENRE_REPORT, run_genre_task
from cinetally.plans.samples import SampleDesign
from cinetally.sources import export
from cinetally.sources.lines import read_lines
from cinetally.sources.reports import parse_genre_report


def genre_report_on_sample(
    movies: DataFrame, ratings: DataFrame, out_dir: str, config: SampleDesign
) -> DataFrame:
    """Write a sample to `sample/` and its reports to `reports/`, and compare with the full data.

    Returns one row per genre in the full data; genres absent from the sample have zero sample
    counts.
    """
    spark = movies.sparkSession
    sample_dir = files.join(out_dir, "sample")
    report_dir = files.join(out_dir, "reports")
    sampled_movies = config.movies(movies)
    export_tables(
        {"movies": sampled_movies, "ratings": config.ratings(ratings, sampled_movies)},
        sample_dir,
    )
    run_genre_task(spark, sample_dir, report_dir, movie_file=export.QUOTED_MOVIES)

    full_stats = genre_ratings(movie_ratings(movies, ratings))
    sample_stats = parse_genre_report(
        read_lines(spark, files.join(report_dir, GENRE_REPORT))
    )
    return full_stats.join(sample_stats, "genre", "left").select(
        "genre",
        full_stats.avg_rating,
        full_stats.num_movies,
        sample_stats.avg_rating.alias("sample_avg_rating"),
        F.coalesce(sample_stats.num_movies, F.lit(0)).alias("sample_movies"),
        F.coalesce(sample_stats.num_ratings, F.lit(0)).alias("sample_ratings"),
    )
