"""Streaming per-movie average ratings that count one vote per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally import schemas
from cinetally.sinks.keyed_table import KeyedTable
from cinetally.streaming.job import StreamJob
from cinetally.workspace import temporary_table

_USER_MOVIE_KEY = ["user_id", "movie_id"]


class OneVotePerUser(StreamJob):
    """Counts a user's latest rating of a movie as their vote and retracts the previous one.

    Votes are stored in a table rather than in streaming state because a retraction needs the old
    value. Each batch looks up its (user, movie) keys there and applies only the deltas to the
    movie aggregates.
    """

    @property
    def votes(self) -> KeyedTable:
        """The current vote for each (user, movie) pair."""
        return self._table("votes", schemas.RATINGS, _USER_MOVIE_KEY)

    @property
    def tallies(self) -> KeyedTable:
        """Per (movie, rating), the current vote count and a partial count of the movie's rows.

        The counts are integers, so retractions do not accumulate floating-point error.
        """
        schema = "movie_id long, rating double, num_voters long, num_rows long"
        return self._table("vote_counts", schema, ["movie_id", "rating"])

    @property
    def movie_table(self) -> KeyedTable:
        """One row per movie; each batch upserts the movies that received ratings."""
        schema = (
            "movie_id long, num_voters long, avg_rating double, num_superseded long"
        )
        return self._table("movie_votes", schema, ["movie_id"])

    def start(self, ratings: DataFrame) -> None:
        """Start the job. Rows with a null user, movie, rating or timestamp are dropped."""
        self._process(ratings.dropna(), self._update)

    def result(self) -> DataFrame:
        """Return (movie_id, num_voters, avg_rating, num_superseded) as of the last completed batch."""
        return self.movie_table.read()

    def _update(self, ratings: DataFrame, batch_id: int) -> None:
        """Apply a batch, reading votes as of the previous batch so that replays are idempotent."""
        vote = F.struct("rated_at", "rating")
        latest_votes = ratings.groupBy(*_USER_MOVIE_KEY).agg(
            F.max(vote).alias("vote"), F.count("*").alias("rows")
        )
        with temporary_table(latest_votes) as incoming_votes:
            existing_votes = self.votes.lookup(
                incoming_votes.select(*_USER_MOVIE_KEY), batch_id - 1
            )
            joined = incoming_votes.join(
                existing_votes.select(*_USER_MOVIE_KEY, vote.alias("earlier")),
                _USER_MOVIE_KEY,
            )
            with temporary_table(joined) as matched_votes:
                stale_votes = matched_votes.filter(F.col("vote") <= F.col("earlier"))
                new_votes = incoming_votes.join(
                    stale_votes, _USER_MOVIE_KEY, "left_anti"
                ).select(*_USER_MOVIE_KEY, "vote.*")
                self.votes.upsert(new_votes, batch_id)
                self.tallies.add(
                    _compute_movie_deltas(incoming_votes, matched_votes), batch_id
                )
            vote_counts = self.tallies.lookup(
                incoming_votes.select("movie_id").distinct(), batch_id
            )
            self.movie_table.upsert(_aggregate_movie_stats(vote_counts), batch_id)


def _compute_movie_deltas(
    incoming_votes: DataFrame, matched_votes: DataFrame
) -> DataFrame:
    """Add every incoming vote, then retract the older of the two where the user already voted."""
    additions = incoming_votes.select(
        "movie_id", F.lit(1).alias("sign"), "vote", "rows"
    )
    retractions = matched_votes.select(
        "movie_id", F.lit(-1), F.least("vote", "earlier"), F.lit(0)
    )
    return (
        additions.union(retractions)
        .groupBy("movie_id", F.col("vote.rating").alias("rating"))
        .agg(F.sum("sign").alias("num_voters"), F.sum("rows").alias("num_rows"))
    )


def _aggregate_movie_stats(vote_counts: DataFrame) -> DataFrame:
    num_voters = F.sum("num_voters")
    return vote_counts.groupBy("movie_id").agg(
        num_voters.alias("num_voters"),
        (F.sum(F.col("rating") * F.col("num_voters")) / num_voters).alias("avg_rating"),
        (F.sum("num_rows") - num_voters).alias("num_superseded"),
    )
