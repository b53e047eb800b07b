"""Streaming jobs that ingest rows into append-only tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinetally import schemas
from cinetally.functions.times import HOUR, period_number
from cinetally.operators.joins import sized_join
from cinetally.plans.samples import SampleDesign
from cinetally.session import get_shuffle_partitions
from cinetally.sources.export import RATINGS, filter_invalid_lines
from cinetally.streaming.job import StreamJob
from cinetally.workspace import materialize

_MAX_DUPLICATES_PER_CHUNK = 10_000


class RatingLoader(StreamJob):
    """Parses and deduplicates a stream of raw rating lines into a typed table."""

    def start(self, lines: DataFrame) -> None:
        """Start the job. Deduplication compares parsed values and has no watermark."""
        # Adding zero normalizes -0.0 to 0.0; the state store would treat them as different keys.
        ratings = RATINGS.rows(lines).withColumn("rating", F.col("rating") + 0.0)
        self._append(
            _collapse_duplicates(ratings, "copies").drop("copies").dropDuplicates(),
            "ratings",
        )
        self._append(
            filter_invalid_lines(RATINGS.parse(lines)).select("reason", "line"),
            "quarantine",
        )

    def result(self) -> DataFrame:
        """Return the deduplicated ratings loaded so far."""
        return self._appended("ratings", schemas.RATINGS)

    def quarantined(self) -> DataFrame:
        """Return the invalid lines quarantined so far, with their rejection reasons."""
        return self._appended("quarantine", "reason string, line string")


class RatingSampler(StreamJob):
    """Maintains a consistent sample by appending every rating of the sampled movies."""

    def start(
        self, ratings: DataFrame, movies: DataFrame, sample_config: SampleDesign
    ) -> None:
        """Start the job. The sampling filter is also applied to ratings to reduce join input."""
        sampled_movie_ids = materialize(
            sample_config.movies(movies).select("movie_id").distinct()
        )
        sampled_ratings = sample_config.movies(ratings).join(
            sampled_movie_ids, "movie_id", "left_semi"
        )
        self._append(sampled_ratings.select(*schemas.RATINGS.names), "ratings")

    def result(self) -> DataFrame:
        """Return the ratings sampled so far."""
        return self._appended("ratings", schemas.RATINGS)


class TagRatingMatcher(StreamJob):
    """Joins tags to ratings by the same user for the same movie within a time interval.

    Every row is retained in case a match arrives late, although most are never matched. Both
    histories are therefore Parquet tables, written and joined in bulk, whereas a state store would
    work row by row. They are sorted by time, so a batch that spans few time buckets (`slot`) reads
    only those buckets.
    """

    _KEYS = ("user_id", "movie_id", "slot")
    _TAGS = "user_id long, movie_id long, slot long, tag string, tagged_at long, tag_copies long"
    _RATINGS = "user_id long, movie_id long, slot long, rating double, rated_at long, rating_copies long"
    _SCHEMA = "user_id long, movie_id long, tag string, tagged_at long, rating double, rated_at long"

    def start(
        self, user_tags: DataFrame, ratings: DataFrame, max_gap: int = HOUR
    ) -> None:
        """Start the job. Either side of the join may arrive arbitrarily late.

        The join key includes a time bucket, which spreads the skew from a user who repeatedly rates
        one movie across many tasks, and compares each tag only with ratings close to it in time.
        """
        events = user_tags.dropna().unionByName(
            ratings.dropna(), allowMissingColumns=True
        )
        self._process(
            events, lambda batch_df, batch_id: self._match(batch_df, batch_id, max_gap)
        )

    def result(self) -> DataFrame:
        """Return the tag-rating pairs matched so far."""
        return self._log("matches", self._SCHEMA).read()

    def _match(self, batch_df: DataFrame, batch_id: int, max_gap: int) -> None:
        ratings = batch_df.filter(F.isnotnull("rated_at")).select(
            *schemas.RATINGS.names
        )
        bucketed_ratings = _collapse_duplicates(ratings, "rating_copies").withColumn(
            "slot", period_number(F.col("rated_at"), 2 * max_gap)
        )
        tags = batch_df.filter(F.isnotnull("tagged_at")).select(
            *schemas.USER_TAGS.names
        )
        # A tag's match interval is one bucket wide, so it overlaps two adjacent buckets.
        upper_bucket = period_number(period_number(F.col("tagged_at"), max_gap) + 1, 2)
        bucketed_tags = _collapse_duplicates(tags, "tag_copies").withColumn(
            "slot", F.explode(F.array(upper_bucket - 1, upper_bucket))
        )
        rating_history = self._log("ratings", self._RATINGS, ["slot"])
        tag_history = self._log("tags", self._TAGS, ["slot"])
        new_ratings = rating_history.append(bucketed_ratings, batch_id)
        new_tags = tag_history.append(bucketed_tags, batch_id)

        # Emit each pair exactly once: in the rating's batch, or in the tag's if that is later.
        candidate_tags = tag_history.candidates(new_ratings, batch_id)
        previous_ratings = rating_history.candidates(new_tags, batch_id - 1)
        matches = (
            sized_join(candidate_tags, new_ratings, self._KEYS)
            .unionByName(sized_join(new_tags, previous_ratings, self._KEYS))
            .filter(F.abs(F.col("tagged_at") - F.col("rated_at")) <= max_gap)
            .withColumn("copies", F.col("tag_copies") * F.col("rating_copies"))
            .drop("slot", "tag_copies", "rating_copies")
        )
        self._log("matches", self._SCHEMA).append(
            _expand_duplicates(matches, "copies"), batch_id
        )


def _collapse_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Collapse identical rows within each Arrow batch, storing their count in `count_col`.

    Joins and streaming deduplication do no map-side aggregation before the shuffle, so without
    this all copies of a heavily duplicated row would go to a single task.
    """

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.column_names)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": count_col}).to_batches()

    return df.mapInArrow(
        count_duplicates, StructType(list(df.schema)).add(count_col, "long")
    )


def _expand_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, splitting large counts across tasks to avoid skew."""
    remaining_count = F.explode(
        F.sequence(count_col, F.lit(1), F.lit(-_MAX_DUPLICATES_PER_CHUNK))
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = df.withColumn(count_col, remaining_count).repartition(
        num_partitions, *df.columns
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(count_col, F.lit(_MAX_DUPLICATES_PER_CHUNK)))
    )
    return chunks.withColumn(count_col, copy_index).drop(count_col)
