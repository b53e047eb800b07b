"""Score accounts by how likely their ratings are an attempt to manipulate a movie's mean rating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.insights.movies import find_burst_days, with_epoch_day
from cinetally.operators.joins import lookup_join
from cinetally.operators.skew import sum_clustered
from cinetally.plans.ratings import MAX_RATING, MIN_RATING, filter_user_ratings
from cinetally.workspace import materialize

# Log-odds weight of each signal (signals range from 0 to 1). There are no labelled accounts, so the
# weights are heuristic: campaign participation counts most, and no other signal suffices alone.
SIGNAL_WEIGHTS = {
    "campaign_evidence": 7.0,
    "repeat_share": 4.0,
    "extreme_share": 2.0,
    "disagreement": 3.0,
    "busiest_day_share": 1.0,
}
BASE_LOG_ODDS = -4.5

# Smooth shares with this many ordinary pseudo-ratings, so a single rating is only weak evidence.
_PRIOR_RATING_COUNT = 2


def suspicious_rater_scores(ratings: DataFrame) -> DataFrame:
    """Return each user's `score` from 0 to 1, its signals and the top contributor (`main_sign`).

    - `campaign_evidence`: extreme votes on days when a movie received a burst of similar votes.
    - `repeat_share`: repeat ratings of the same movie, all of which count towards its mean.
    - `extreme_share`: ratings within half a star of either end of the scale, or out of range.
    - `disagreement`: distance from the other voters' mean, as a fraction of half the scale.
    - `busiest_day_share`: ratings concentrated on the user's busiest day.
    """
    user_ratings = filter_user_ratings(ratings)
    signals = (
        _voting_signals(user_ratings)
        .join(_timing_signals(user_ratings), "user_id", "left")
        .fillna(0.0)
    )
    contributions = [
        (F.col(signal) * weight, signal) for signal, weight in SIGNAL_WEIGHTS.items()
    ]
    log_odds = BASE_LOG_ODDS + sum(amount for amount, _ in contributions)
    top_signal = F.greatest(
        *(F.struct(a.alias("amount"), F.lit(s).alias("sign")) for a, s in contributions)
    )
    return signals.select(
        "user_id",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        F.when(top_signal["amount"] > 0, top_signal["sign"]).alias("main_sign"),
        "num_ratings",
        *SIGNAL_WEIGHTS,
    )


def _extreme_side(rating: Column, margin: float) -> Column:
    """Return 1 for a rating near the top of the scale, -1 near the bottom, and null otherwise."""
    return F.when(rating >= MAX_RATING - margin, 1).when(
        rating <= MIN_RATING + margin, -1
    )


def _voting_signals(user_ratings: DataFrame) -> DataFrame:
    """Compute each user's repeat, extreme-rating and disagreement signals.

    A movie's consensus is a leave-one-out mean: one vote per user, excluding the user being scored.
    """
    pair_measures = {
        "times": F.lit(1),
        "extremes": F.isnotnull(_extreme_side(F.col("rating"), 0.5)).cast("int"),
        "stars": F.col("rating"),
    }
    pair_totals = sum_clustered(user_ratings, ["user_id", "movie_id"], pair_measures)
    votes = materialize(
        pair_totals.withColumn("vote", F.col("stars") / F.col("times")).drop("stars")
    )
    movie_totals = votes.groupBy("movie_id").agg(
        F.sum("vote").alias("total"), F.count("*").alias("voters")
    )
    consensus = F.try_divide(F.col("total") - F.col("vote"), F.col("voters") - 1)
    distance = F.abs(F.col("vote") - consensus) / ((MAX_RATING - MIN_RATING) / 2)
    user_measures = {
        "num_ratings": F.col("times"),
        "repeats": F.col("times") - 1,
        "extremes": F.col("extremes"),
        "distance": distance,
        "compared": F.isnotnull(distance).cast("int"),
    }
    votes_with_totals = lookup_join(votes, movie_totals, ["movie_id"])
    mean_distance = F.col("distance") / (F.col("compared") + _PRIOR_RATING_COUNT)
    smoothed_count = F.col("num_ratings") + _PRIOR_RATING_COUNT
    return sum_clustered(
        votes_with_totals, ["user_id"], user_measures, probe=votes
    ).select(
        "user_id",
        "num_ratings",
        (F.col("repeats") / smoothed_count).alias("repeat_share"),
        (F.col("extremes") / smoothed_count).alias("extreme_share"),
        F.least(F.coalesce(mean_distance, F.lit(0.0)), F.lit(1.0)).alias(
            "disagreement"
        ),
    )


def _timing_signals(user_ratings: DataFrame) -> DataFrame:
    """Compute each user's campaign and busiest-day signals.

    A campaign is a burst whose mean rating is within one star of either end of the scale.
    """
    side = _extreme_side(F.col("avg_rating"), 1.0).alias("side")
    campaigns = materialize(
        find_burst_days(user_ratings).select("movie_id", "day", side).dropna()
    )
    is_campaign_vote = _extreme_side(F.col("rating"), 0.5) == F.col("side")
    busiest_day_share = (F.max("votes") - 1) / (F.sum("votes") + _PRIOR_RATING_COUNT)
    ratings_with_campaigns = lookup_join(
        with_epoch_day(user_ratings), campaigns, ["movie_id", "day"], "left"
    )
    measures = {
        "votes": F.lit(1),
        "campaign_votes": F.when(is_campaign_vote, 1).otherwise(0),
    }
    daily_totals = sum_clustered(
        ratings_with_campaigns,
        ["user_id"],
        measures,
        within=["day"],
        probe=user_ratings,
    )
    return daily_totals.groupBy("user_id").agg(
        (1 - 0.5 ** F.sum("campaign_votes")).alias("campaign_evidence"),
        busiest_day_share.alias("busiest_day_share"),
    )
