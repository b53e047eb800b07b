"""Public data release: active users under pseudonymous ids, and the movies they rated or tagged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.operators.joins import lookup_join, semi_join_parents
from cinetally.operators.ranking import with_row_number
from cinetally.operators.unions import union_with_source
from cinetally.plans.ratings import MAX_RATING, MIN_RATING, current_ratings
from cinetally.session import run_concurrently
from cinetally.sinks.tables import write_tables
from cinetally.sinks.text import write_csv_with_header
from cinetally.sources import export
from cinetally.sources.lines import read_numbered_lines
from cinetally.workspace import materialize


def publish_release(
    tables: Mapping[str, DataFrame],
    release_dir: str,
    private_dir: str,
    secret: str,
    min_movies: int = 20,
) -> DataFrame:
    """Overwrite the six CSV files in `release_dir`, and return a one-row summary of the release.

    Users with valid ratings for at least `min_movies` movies are released with their latest valid
    rating per movie and their deduplicated tags. They are renumbered from 1, ordered by a hash of
    `secret` and their id. The `user_ids` mapping table, which reverses the pseudonymization, and
    the `summary` table are written to `private_dir`.
    """
    spark = tables["ratings"].sparkSession
    files.require_disjoint_paths(spark, release_dir, private_dir)
    rating = F.col("rating")
    is_valid_rating = rating.between(MIN_RATING, MAX_RATING) & (rating % 0.5 == 0)
    latest_ratings = materialize(
        current_ratings(tables["ratings"].dropna().filter(is_valid_rating))
    )
    eligible_users = (
        latest_ratings.groupBy("user_id").count().filter(F.col("count") >= min_movies)
    )
    user_hash = F.sha2(
        F.concat(F.lit(f"{secret}:users:"), F.col("user_id").cast("string")), 256
    )
    numbered = with_row_number(eligible_users, [user_hash], "place")
    user_id_map = materialize(
        numbered.select("user_id", (F.col("place") + 1).alias("released_id"))
    )

    def pseudonymize(df: DataFrame) -> DataFrame:
        remapped = lookup_join(df, user_id_map, ["user_id"]).withColumn(
            "user_id", F.col("released_id")
        )
        return materialize(remapped.select(*df.columns))

    dfs_by_file = {
        export.RATINGS: pseudonymize(latest_ratings),
        export.USER_TAGS: pseudonymize(
            tables["user_tags"].dropna().filter("tag != ''").distinct()
        ),
    }
    events = _union_events(dfs_by_file)
    movie_ids = materialize(events.select("movie_id").distinct())
    for file in (export.MOVIES, export.MOVIE_LINKS, export.GENOME_SCORES):
        dfs_by_file[file] = semi_join_parents(tables[file.table], movie_ids, "movie_id")
    dfs_by_file[export.GENOME_TAGS] = tables["genome_tags"]
    write_tasks = [
        partial(write_csv_with_header, df, file.header, file.path(release_dir))
        for file, df in dfs_by_file.items()
    ]
    run_concurrently(spark, write_tasks)

    summary = events.agg(
        F.lit(user_id_map.count()).cast("long").alias("num_users"),
        F.lit(movie_ids.count()).cast("long").alias("num_movies"),
        F.count("rating").alias("num_ratings"),
        F.count("tag").alias("num_free_tags"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )
    return write_tables({"user_ids": user_id_map, "summary": summary}, private_dir)[
        "summary"
    ]


def read_released_events(spark: SparkSession, release_dir: str) -> DataFrame:
    """Read the data lines of a release's rating and user tag files, numbered from 1 per file."""
    dfs_by_file = {}
    for file in (export.RATINGS, export.USER_TAGS):
        lines = export.filter_valid_lines(
            file.parse(read_numbered_lines(spark, file.path(release_dir)))
        )
        dfs_by_file[file] = lines.select(
            (F.col("line_no") - 1).alias("line_no"), *file.schema.names
        )
    columns = [
        "file_name",
        "line_no",
        "user_id",
        "movie_id",
        "rating",
        "tag",
        "event_at",
    ]
    return _union_events(dfs_by_file).select(*columns)


def _union_events(dfs_by_file: Mapping[export.ExportFile, DataFrame]) -> DataFrame:
    timestamp_renames = dict.fromkeys(["rated_at", "tagged_at"], "event_at")
    renamed = {
        file.name: df.withColumnsRenamed(timestamp_renames)
        for file, df in dfs_by_file.items()
    }
    return union_with_source(renamed, "file_name")
