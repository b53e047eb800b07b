"""Frequent itemset mining over users' liked movies with FP-Growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import semi_join_parents
from cinetally.plans.ratings import likes
from cinetally.session import get_shuffle_partitions
from cinetally.sources.literals import create_local_df
from cinetally.workspace import checkpoint, materialize


def frequent_liked_sets(
    ratings: DataFrame, min_support: Fraction = Fraction(1, 100), min_users: int = 20
) -> DataFrame:
    """Return every set of two or more liked movies that meets both `min_support` and `min_users`.

    Support is relative to users with at least one like. Baskets contain only individually frequent
    movies. There are at most (mean likes per user) / min_support of those, which bounds even the
    most active user's basket.
    """
    spark = ratings.sparkSession
    user_likes = materialize(likes(ratings))
    num_users = user_likes.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(num_users * min_support))
    frequent_movies = materialize(
        user_likes.groupBy("movie_id").count().filter(F.col("count") >= min_count)
    )
    # Baskets are small but expensive to mine, so their partitions must not be coalesced by size.
    baskets = checkpoint(
        semi_join_parents(user_likes, frequent_movies, "movie_id")
        .repartition(get_shuffle_partitions(spark), "user_id")
        .groupBy("user_id")
        .agg(F.collect_list("movie_id").alias("items"))
        .filter(F.size("items") >= 2)
    )
    num_baskets = baskets.count()
    if num_baskets < min_count:
        itemsets = create_local_df(spark, "items array<bigint>, freq long")
    else:
        # FPGrowth uses ceil(minSupport * num_baskets); subtracting 0.5 avoids rounding errors.
        basket_support = (min_count - 0.5) / num_baskets
        fp_growth = FPGrowth(
            minSupport=basket_support, numPartitions=get_shuffle_partitions(spark)
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(F.size("items") >= 2).select(
        F.array_join(F.sort_array("items").cast("array<string>"), "|").alias(
            "movie_ids"
        ),
        F.size("items").alias("set_size"),
        F.col("freq").alias("num_users"),
        F.try_divide("freq", F.lit(num_users)).alias("support"),
    )
