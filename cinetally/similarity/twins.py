"""Near-duplicate account detection using MinHash LSH with exact Jaccard verification."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import lookup_join
from cinetally.operators.packing import PIECE_ROWS, pack_in_pieces
from cinetally.operators.vectors import from_matrix
from cinetally.plans.ratings import filter_user_ratings
from cinetally.session import get_shuffle_partitions
from cinetally.workspace import checkpoint, materialize


@dataclass(frozen=True)
class DuplicateAccountSearch:
    """Finds pairs of users whose sets of rated movies have a Jaccard index of at least `threshold`.

    Users with fewer than `min_movies` movies are ignored. There are no false positives. The false
    negative rate is `miss_rate` at the threshold, lower above it, and zero for identical sets.
    """

    threshold: Fraction = Fraction(4, 5)
    min_movies: int = 20
    miss_rate: float = 0.005
    tile_rows: int = 1_000
    piece_rows: int = PIECE_ROWS

    def search(self, ratings: DataFrame) -> DataFrame:
        """Return (user_a, user_b, num_shared, jaccard) with user_a < user_b.

        Identical sets are deduplicated first and represented by their smallest user id (`leader`).
        """
        user_movies = filter_user_ratings(ratings).select("user_id", "movie_id")
        packed = pack_in_pieces(
            user_movies.distinct(),
            "user_id",
            {"movies": "movie_id"},
            self.piece_rows,
            probe=user_movies,
        )
        chunks = checkpoint(packed)
        members = checkpoint(self._group_equal_sets(chunks))
        leaders = members.filter(F.col("user_id") == F.col("leader")).drop("leader")
        chunks = checkpoint(chunks.join(leaders, "user_id"))

        buckets = materialize(self._buckets(chunks, leaders.count()))
        near_duplicates = self._verify(self._candidates(buckets), chunks)
        exact_duplicates = leaders.filter(F.col("copies") > 1).select(
            *(F.col("user_id").alias(f"leader_{side}") for side in "ab"),
            *(F.col("copies").alias(f"copies_{side}") for side in "ab"),
            F.col("size").alias("num_shared"),
            F.lit(1.0).alias("jaccard"),
        )
        return self._expand(near_duplicates.unionByName(exact_duplicates), members)

    def _group_equal_sets(self, chunks: DataFrame) -> DataFrame:
        """Return (user_id, size, leader, copies) for every user with at least `min_movies` movies."""
        set_hashes = [
            F.bit_xor(F.xxhash64(F.lit(seed), "movie_id")) for seed in range(2)
        ]
        users = checkpoint(
            chunks.select("user_id", F.explode("movies").alias("movie_id"))
            .groupBy("user_id")
            .agg(F.count("*").alias("size"), F.array(*set_hashes).alias("fingerprint"))
            .filter(F.col("size") >= self.min_movies)
        )
        groups = users.groupBy("fingerprint").agg(
            F.min("user_id").alias("leader"), F.count("*").alias("copies")
        )
        return lookup_join(users, groups, ["fingerprint"]).drop("fingerprint")

    def _buckets(self, chunks: DataFrame, num_sets: int) -> DataFrame:
        """Return (user_id, size, bucket), with one LSH bucket per band of a MinHash signature."""
        # Increase the band length with the data size so random collisions don't grow quadratically.
        band_length = max(5, math.ceil(math.log10(num_sets + 1)) + 1)
        band_match_prob = float(self.threshold) ** band_length
        num_bands = math.ceil(
            math.log(self.miss_rate) / math.log(max(1 - band_match_prob, 1e-9))
        )
        bands = F.posexplode(
            _compute_minhash_bands("movies", num_bands, band_length)
        ).alias("band", "hashes")
        merged_minhashes = [F.min(F.col("hashes")[i]) for i in range(band_length)]
        return (
            chunks.select("user_id", "size", bands)
            .groupBy("user_id", "size", "band")
            .agg(F.xxhash64("band", *merged_minhashes).alias("bucket"))
            .drop("band")
        )

    def _candidates(self, buckets: DataFrame) -> DataFrame:
        """Return (leader_a, leader_b) for sets that share a bucket and have compatible sizes.

        Skewed buckets are salted on `tile` to spread the self-join across tasks.
        """
        bucket_sizes = buckets.groupBy("bucket").agg(F.count("*").alias("occupants"))
        collisions = lookup_join(
            buckets, materialize(bucket_sizes.filter("occupants > 1")), ["bucket"]
        )
        left = collisions.select(
            "bucket",
            self._every_tile("occupants").alias("tile"),
            F.col("user_id").alias("leader_a"),
            F.col("size").alias("size_a"),
        )
        right = collisions.select(
            "bucket",
            self._own_tile("occupants").alias("tile"),
            F.col("user_id").alias("leader_b"),
            F.col("size").alias("size_b"),
        )
        return (
            left.repartition(
                get_shuffle_partitions(buckets.sparkSession), "bucket", "tile"
            )
            .join(right, ["bucket", "tile"])
            .filter(F.col("leader_a") < F.col("leader_b"))
            .filter(
                self._reaches(
                    F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
                )
            )
            .select("leader_a", "leader_b")
            .distinct()
        )

    def _verify(self, candidates: DataFrame, chunks: DataFrame) -> DataFrame:
        """Compute the exact Jaccard index of each candidate pair and filter by the threshold."""
        candidates = pairs = materialize(candidates)
        for side in "ab":
            columns = [
                F.col(name).alias(f"{name}_{side}")
                for name in ("movies", "size", "copies")
            ]
            movie_sets = chunks.select(
                F.col("user_id").alias(f"leader_{side}"), *columns
            )
            candidates = lookup_join(
                candidates, movie_sets, [f"leader_{side}"], probe=pairs
            )
        intersection_size = F.col("num_shared")
        union_size = F.col("size_a") + F.col("size_b") - intersection_size
        return (
            candidates.groupBy(
                "leader_a", "leader_b", "copies_a", "copies_b", "size_a", "size_b"
            )
            .agg(
                F.sum(F.size(F.array_intersect("movies_a", "movies_b"))).alias(
                    "num_shared"
                )
            )
            .filter(self._reaches(intersection_size, union_size))
            .withColumn("jaccard", intersection_size / union_size)
            .drop("size_a", "size_b")
        )

    def _expand(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand leader pairs into user pairs, salting the joins to bound the work per task."""
        num_partitions = get_shuffle_partitions(pairs.sparkSession)
        for side in "ab":
            join_keys = [f"leader_{side}", f"tile_{side}"]
            users = members.select("leader", self._own_tile("copies"), "user_id").toDF(
                *join_keys, side
            )
            salted_pairs = pairs.withColumn(
                f"tile_{side}", self._every_tile(f"copies_{side}")
            )
            pairs = salted_pairs.repartition(num_partitions, *join_keys).join(
                users, join_keys
            )
        is_unique_pair = (F.col("leader_a") != F.col("leader_b")) | (
            F.col("a") < F.col("b")
        )
        return pairs.filter(is_unique_pair).select(
            F.least("a", "b").alias("user_a"),
            F.greatest("a", "b").alias("user_b"),
            "num_shared",
            "jaccard",
        )

    def _reaches(self, numerator: Column, denominator: Column) -> Column:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _own_tile(self, size_col: str) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.ceil(F.col(size_col) / self.tile_rows))

    def _every_tile(self, size_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(size_col) / self.tile_rows) - 1)
        )


def _compute_minhash_bands(ids_col: str, num_bands: int, band_length: int) -> Column:
    """Compute the MinHash signature of an array of ids, split into one array per band."""
    seeds = np.random.default_rng(0).integers(
        2**64, size=num_bands * band_length, dtype=np.uint64
    )
    odd_multipliers = seeds | 1

    @F.arrow_udf("array<array<bigint>>")
    def compute_signature(sets: pa.Array) -> pa.Array:
        hashed_ids = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        minhashes = [
            np.minimum.reduceat((hashed_ids * m).view(np.int64), offsets)
            for m in odd_multipliers
        ]
        bands = from_matrix(np.stack(minhashes, axis=1).reshape(-1, band_length))
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * num_bands, bands
        )

    return compute_signature(F.transform(ids_col, lambda value: F.xxhash64(value)))
