"""Streaming jobs that incrementally update the movie, genre and tag reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import attach_names
from cinetally.plans.ratings import genre_ratings, with_genres
from cinetally.plans.tags import compute_tag_totals
from cinetally.sinks.keyed_table import KeyedTable
from cinetally.streaming.job import StreamJob

_MOVIE_REPORT_SCHEMA = "movie_id long, avg_rating double, num_ratings long, last_rated_at long, genres string"

# Part of the genre job's storage layout: changing it requires a new job folder.
_NUM_MOVIE_BUCKETS = 4_096


class StreamingMovieReport(StreamJob):
    """Maintains each rated movie's average rating, rating count, latest rating time and genres."""

    @property
    def movie_table(self) -> KeyedTable:
        """One row per movie; each batch upserts the movies that received ratings."""
        return self._table("movie_ratings", _MOVIE_REPORT_SCHEMA, ["movie_id"])

    def start(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Start the job. State is one running aggregate per movie, fed by map-side partial sums."""
        movie_stats = (
            ratings.filter(F.isnotnull("rating"))
            .groupBy("movie_id")
            .agg(
                F.avg("rating").alias("avg_rating"),
                F.count("*").alias("num_ratings"),
                F.max("rated_at").alias("last_rated_at"),
            )
        )
        self._publish(
            movie_stats,
            lambda df, batch_id: self._update(with_genres(df, movies), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self.movie_table.read()

    def _update(self, changed_movies: DataFrame, batch_id: int) -> None:
        self.movie_table.upsert(changed_movies, batch_id)


class StreamingGenreReport(StreamingMovieReport):
    """Maintains each genre's mean of per-movie average ratings.

    Movies are hashed into buckets. Each batch recomputes the genre subtotals of the affected
    buckets from the current movie averages, so stale averages have no effect on the result.
    """

    @property
    def movie_table(self) -> KeyedTable:
        """One row per movie, clustered by bucket."""
        return self._table(
            "movie_ratings",
            f"bucket long, {_MOVIE_REPORT_SCHEMA}",
            ["bucket", "movie_id"],
        )

    @property
    def subtotals(self) -> KeyedTable:
        """One row per bucket, holding the per-genre aggregates of that bucket's movies."""
        entry_type = "struct<genre: string, avg_rating: double, num_movies: long, num_ratings: long>"
        return self._table(
            "genre_subtotals", f"bucket long, entries array<{entry_type}>", ["bucket"]
        )

    @property
    def genre_table(self) -> KeyedTable:
        """One row per genre, overwritten after every batch."""
        schema = "genre string, avg_rating double, num_movies long, num_ratings long"
        return self._table("genre_ratings", schema, ["genre"])

    def result(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self.genre_table.read()

    def _update(self, changed_movies: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("movie_id"), F.lit(_NUM_MOVIE_BUCKETS))
        bucketed_changes = changed_movies.withColumn("bucket", bucket)
        super()._update(bucketed_changes, batch_id)
        bucket_movies = self.movie_table.lookup(
            bucketed_changes.select("bucket").distinct(), batch_id
        )
        entries = F.collect_list(F.struct(*self.genre_table.schema.names)).alias(
            "entries"
        )
        updated_subtotals = (
            genre_ratings(bucket_movies, "bucket").groupBy("bucket").agg(entries)
        )
        self.subtotals.upsert(updated_subtotals, batch_id)

        num_movies = F.sum("num_movies")
        report = (
            self.subtotals.read()
            .select(F.inline("entries"))
            .groupBy("genre")
            .agg(
                (F.sum(F.col("avg_rating") * F.col("num_movies")) / num_movies).alias(
                    "avg_rating"
                ),
                num_movies.alias("num_movies"),
                F.sum("num_ratings").alias("num_ratings"),
            )
        )
        self.genre_table.replace(report, batch_id)


class StreamingTagReport(StreamJob):
    """Maintains total relevance and score count per tag, including unscored and unnamed tags."""

    @property
    def table(self) -> KeyedTable:
        """One row per tag, overwritten after every batch."""
        schema = "tag_id long, tag string, total_relevance double, num_scores long"
        return self._table("tag_relevance", schema, ["tag_id"])

    def start(self, scores: DataFrame, tags: DataFrame) -> None:
        """Start the job. State is one running aggregate per tag."""

        def write_report(totals: DataFrame, batch_id: int) -> None:
            report = attach_names(totals, tags, "tag_id", "tag").fillna(
                0, ["num_scores"]
            )
            self.table.replace(report, batch_id)

        self._publish(compute_tag_totals(scores), write_report, mode="complete")

    def result(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self.table.read()
