"""Event-time aggregations over the rating stream: sliding, session and daily windows."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally import files
from cinetally.functions.times import (
    WEEK,
    is_in_calendar_range,
    period_number,
    utc_date,
)
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import top_n_per_group
from cinetally.plans.ratings import filter_timestamped_ratings
from cinetally.sinks.keyed_table import REMOVED, KeyedTable
from cinetally.sinks.tables import write_table
from cinetally.sources.export import RATINGS, filter_valid_lines
from cinetally.streaming.job import StreamJob
from cinetally.workspace import temporary_table

# Number of consecutive windows whose aggregates are packed into one row of streaming state.
_WINDOWS_PER_PAGE = 16


class TrendingMovies(StreamJob):
    """Ranks the most rated movies per sliding window; late ratings update the affected windows."""

    @property
    def table(self) -> KeyedTable:
        """One row per window and rank."""
        schema = "window_start long, rank int, movie_id long, num_ratings long, avg_rating double"
        return self._table("trending_movies", schema, ["window_start", "rank"])

    def start(self, ratings: DataFrame, weeks: int = 4, limit: int = 5) -> None:
        """Start the job. Windows are `weeks` weeks long, epoch-aligned, and slide by one week.

        Each state row holds a movie's aggregates for a `page` of consecutive windows. A rating
        therefore updates about one row, instead of `weeks` rows with one state row per window.
        """
        week = F.col("week")
        pages = F.sequence(
            *(period_number(w, _WINDOWS_PER_PAGE) for w in (week - weeks + 1, week))
        )
        window_aggs = []
        for offset in range(_WINDOWS_PER_PAGE):
            is_in_window = (week - F.col("page") * _WINDOWS_PER_PAGE).between(
                offset, offset + weeks - 1
            )
            window_rating = F.when(is_in_window, F.col("rating"))
            window_aggs.append(
                F.struct(
                    F.count(window_rating).alias("count"),
                    F.sum(window_rating).alias("total"),
                )
            )
        page_stats = (
            filter_timestamped_ratings(ratings)
            .withColumn("week", period_number(F.col("rated_at"), WEEK))
            .withColumn("page", F.explode(pages))
            .groupBy("movie_id", "page")
            .agg(F.array(*window_aggs).alias("windows"))
        )
        self._publish(page_stats, partial(self._update, limit=limit))

    def result(self) -> DataFrame:
        """Return the rankings of all windows, including open ones, as of the last completed batch."""
        return self.table.read()

    def _update(self, page_stats: DataFrame, batch_id: int, limit: int) -> None:
        """Rank the batch's movies together with the stored top N of each affected window.

        Counts only increase, so a movie that is neither ranked nor in this batch cannot enter the
        top N. Windows whose start time would underflow a 64-bit integer are dropped.
        """

        def select_top_movies(df: DataFrame) -> DataFrame:
            return top_n_per_group(
                df, ["window_start"], [F.desc("num_ratings"), "movie_id"], limit
            )

        window_start = F.try_multiply(
            F.col("page") * _WINDOWS_PER_PAGE + F.col("place"), F.lit(WEEK)
        )
        window_stats = (
            page_stats.select(
                "movie_id", "page", F.posexplode("windows").alias("place", "figures")
            )
            .filter((F.col("figures.count") > 0) & F.isnotnull(window_start))
            .select(
                window_start.alias("window_start"),
                "movie_id",
                F.col("figures.count").alias("num_ratings"),
                (F.col("figures.total") / F.col("figures.count")).alias("avg_rating"),
            )
        )
        with temporary_table(select_top_movies(window_stats)) as candidates:
            previous_top_movies = self.table.lookup(
                candidates.select("window_start"), batch_id - 1
            )
            latest_stats = (
                candidates.unionByName(previous_top_movies)
                .groupBy("window_start", "movie_id")
                .agg(
                    F.max("num_ratings").alias("num_ratings"),
                    F.max_by("avg_rating", "num_ratings").alias("avg_rating"),
                )
            )
            self.table.upsert(select_top_movies(latest_stats), batch_id)


class RatingSessions(StreamJob):
    """Groups each user's ratings into sessions separated by an inactivity gap.

    Spark's built-in session windows must either drop late rows or re-emit every session with each
    batch. This job merges each batch into its users' stored sessions and writes only the changes.
    """

    @property
    def table(self) -> KeyedTable:
        """One row per user and session start."""
        schema = "user_id long, started_at long, ended_at long, num_ratings long, total double"
        return self._table("sessions", schema, ["user_id", "started_at"])

    def start(self, ratings: DataFrame, gap: int = 1800) -> None:
        """Start the job. Ratings exactly `gap` seconds apart belong to the same session."""
        self._process(ratings.dropna(), partial(self._update, gap=gap))

    def result(self) -> DataFrame:
        """Return all sessions, including open ones, as of the last completed batch."""
        avg_rating = F.col("total") / F.col("num_ratings")
        return self.table.read().withColumn("avg_rating", avg_rating).drop("total")

    def _update(self, ratings: DataFrame, batch_id: int, gap: int) -> None:
        # Ratings in the same `gap`-second time bucket share a session. Pre-aggregating limits skew
        # in the window functions below: even the most active user has at most one row per bucket.
        time_bucket = period_number(F.col("rated_at"), gap).alias("slot")
        bucket_stats = ratings.groupBy("user_id", time_bucket).agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            F.count("*").alias("num_ratings"),
            F.sum("rating").alias("total"),
        )
        with temporary_table(bucket_stats) as new_buckets:
            bucket_ranges = new_buckets.groupBy("user_id").agg(
                F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
            )
            stored_sessions = self.table.lookup(
                bucket_ranges.select("user_id"), batch_id - 1
            )
            candidate_sessions = stored_sessions.join(bucket_ranges, "user_id").filter(
                (period_number(F.col("ended_at"), gap) >= F.col("first_slot") - 1)
                & (period_number(F.col("started_at"), gap) <= F.col("last_slot") + 1)
            )
            changes = self._merge(
                new_buckets, candidate_sessions.select(*stored_sessions.columns), gap
            )
            self.table.upsert(changes, batch_id)

    @staticmethod
    def _merge(
        new_buckets: DataFrame, stored_sessions: DataFrame, gap: int
    ) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
        user_window = Window.partitionBy("user_id").orderBy("started_at", "slot")
        previous_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.try_subtract("started_at", previous_end) <= gap
        session_window = Window.partitionBy("user_id", "session")
        sessionized = (
            new_buckets.unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("opens", ~F.coalesce(is_within_gap, F.lit(False)))
            .withColumn("session", F.count_if("opens").over(user_window))
            .withColumns(
                {
                    "touched": F.count("slot").over(session_window) > 0,
                    "session_start": F.min("started_at").over(session_window),
                    "ended_at": F.max("ended_at").over(session_window),
                    "num_ratings": F.sum("num_ratings").over(session_window),
                    "total": F.sum("total").over(session_window),
                }
            )
        )
        is_superseded = F.isnull("slot") & (
            F.col("started_at") != F.col("session_start")
        )
        changes = sessionized.filter(
            F.col("touched") & (F.col("opens") | is_superseded)
        )
        return changes.withColumn(REMOVED, is_superseded)


class DailyRatings(StreamJob):
    """Maintains daily rating aggregates with a cutoff, counting and storing late data separately.

    A rating is late if it is more than the allowed delay older than the maximum event time of all
    lower-numbered deliveries. Spark's watermark would depend on micro-batch boundaries and would
    silently drop late rows, so each delivery's maximum event time is tracked in a table instead.
    """

    @property
    def days(self) -> KeyedTable:
        """One row per day, with the count and sum of on-time ratings and the count of late ones."""
        schema = "rating_day date, num_ratings long, total double, num_late long"
        return self._table("days", schema, ["rating_day"])

    @property
    def deliveries(self) -> KeyedTable:
        """One row per delivery, with its maximum event time and its lateness cutoff."""
        return self._table(
            "deliveries", "delivery int, latest_at long, cutoff long", ["delivery"]
        )

    def start(self, lines: DataFrame, allowed_delay: int = WEEK) -> None:
        """Start the job on (line, delivery) rows, which must arrive in ascending delivery order."""
        valid_ratings = filter_valid_lines(RATINGS.parse(lines)).filter(
            is_in_calendar_range(F.col("rated_at"))
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_table(batch_df) as materialized_df:
                self._update(materialized_df, batch_id, allowed_delay)

        self._process(
            valid_ratings.select(*RATINGS.schema.names, "delivery"), process_batch
        )

    def result(self) -> DataFrame:
        """Return (rating_day, num_ratings, avg_rating, num_late) as of the last completed batch."""
        avg_rating = F.try_divide("total", "num_ratings").alias("avg_rating")
        return self.days.read().select(
            "rating_day", "num_ratings", avg_rating, "num_late"
        )

    def late_ratings(self) -> DataFrame:
        """Return the ratings that missed their cutoff."""
        return self.spark.read.parquet(files.join(self.folder, "late_ratings"))

    def _update(self, ratings: DataFrame, batch_id: int, allowed_delay: int) -> None:
        # An unpartitioned window is safe here because there is only one row per delivery.
        preceding_window = Window.orderBy("delivery").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoffs = (
            ratings.select("delivery", F.col("rated_at").alias("latest_at"))
            .union(self.deliveries.read(batch_id - 1).drop("cutoff"))
            .groupBy("delivery")
            .agg(F.max("latest_at").alias("latest_at"))
            .withColumn(
                "cutoff", F.max("latest_at").over(preceding_window) - allowed_delay
            )
        )
        self.deliveries.replace(cutoffs, batch_id)

        ratings_with_cutoff = lookup_join(
            ratings, self.deliveries.read().drop("latest_at"), ["delivery"]
        )
        is_late = F.coalesce(F.col("rated_at") < F.col("cutoff"), F.lit(False))
        late_path = files.join(self.folder, "late_ratings", f"batch={batch_id}")
        write_table(ratings_with_cutoff.filter(is_late), late_path)
        daily_deltas = ratings_with_cutoff.groupBy(
            utc_date(F.col("rated_at")).alias("rating_day")
        ).agg(
            F.count_if(~is_late).alias("num_ratings"),
            F.sum(F.when(is_late, 0).otherwise(F.col("rating"))).alias("total"),
            F.count_if(is_late).alias("num_late"),
        )
        self.days.add(daily_deltas, batch_id)
