"""Tables derived from the rating history, updated incrementally without rescanning it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.operators.joins import semi_join_parents
from cinetally.plans.ratings import current_ratings
from cinetally.sinks.keyed_table import KeyedTable
from cinetally.sinks.quarantine import cache_parsed_lines
from cinetally.sinks.tables import write_table
from cinetally.sources.export import ERROR_REASONS, VALID, RATINGS, filter_valid_lines
from cinetally.sources.literals import create_local_df
from cinetally.workspace import temporary_table


class CurrentRatings:
    """The latest rating per user and movie.

    Ties within the same second go to the higher rating. The result is independent of merge order,
    so late or duplicate deliveries are safe. `change` is relative to the table's initial
    version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        schema = (
            "user_id long, movie_id long, rating double, rated_at long, change string"
        )
        key_cols = ["user_id", "movie_id"]
        self.table = KeyedTable(
            spark, files.join(folder, "current_ratings"), schema, key_cols
        )

    def create(self, ratings: DataFrame) -> None:
        """Initialize the table from the stored rating history. No-op if it already exists."""
        if self.table.version() is not None:
            return
        incomplete = ratings.filter(~is_complete_rating()).withColumns(
            {"reason": F.lit("incomplete"), "line": F.lit(None).cast("string")}
        )
        self._set_aside(incomplete, 0)
        current = current_ratings(ratings.filter(is_complete_rating()))
        self.table.replace(current.withColumn("change", F.lit("unchanged")), 0)

    def merge(self, lines: DataFrame) -> None:
        """Upsert delivered rating lines, writing only the (user, movie) keys that change."""
        version = self.table.next_version()
        reason = F.when(F.col("verdict").isin(*ERROR_REASONS), F.col("verdict")).when(
            (F.col("verdict") == VALID) & ~is_complete_rating(), "incomplete"
        )
        with cache_parsed_lines(RATINGS, lines) as parsed:
            rejected = parsed.withColumn("reason", reason).filter(F.isnotnull("reason"))
            self._set_aside(rejected, version)
            self._offer(
                filter_valid_lines(parsed).filter(is_complete_rating()), version
            )

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self.table.read()

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined rows and lines, with the `version` that rejected them."""
        return self.spark.read.parquet(files.join(self.folder, "set_aside"))

    def _offer(self, ratings: DataFrame, version: int) -> None:
        recency = F.struct("rated_at", "rating")
        is_new_key = F.isnull("held") | (F.col("change") == "inserted")
        key_cols = self.table.keys
        with temporary_table(current_ratings(ratings)) as incoming:
            existing = self.table.lookup(incoming.select(*key_cols))
            upserts = (
                incoming.join(
                    existing.select(*key_cols, recency.alias("held"), "change"),
                    key_cols,
                    "left",
                )
                .filter(F.isnull("held") | (recency > F.col("held")))
                .withColumn(
                    "change", F.when(is_new_key, "inserted").otherwise("updated")
                )
            )
            self.table.upsert(upserts, version)

    def _set_aside(self, rejected: DataFrame, version: int) -> None:
        path = files.join(self.folder, "set_aside", f"version={version}")
        write_table(rejected.select(*RATINGS.schema.names, "reason", "line"), path)


class MovieRatingStats:
    """Rating sum and count per movie, with a ledger of the deliveries already applied.

    A version's ledger is written first but only takes effect once that version's statistics are
    committed. A failure between the two writes therefore never drops or double-counts a delivery.
    """

    _LEDGER_SCHEMA = "delivery int, version int"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        schema = "movie_id long, total double, num_ratings long, added_ratings long, last_delivery int"
        self.table = KeyedTable(
            spark, files.join(folder, "figures"), schema, ["movie_id"]
        )

    def create(self, ratings: DataFrame) -> None:
        """Initialize the statistics from the stored rating history. No-op if they already exist."""
        history = ratings.withColumn("delivery", F.lit(None).cast("int"))
        self.table.replace(
            _aggregate_rating_stats(history.filter(F.isnotnull("rating"))), 0
        )

    def add_deliveries(self, lines: DataFrame) -> None:
        """Apply the (delivery, line) rows of all deliveries that are not yet in the ledger."""
        version = max(self.table.next_version(), 1)
        applied = self.applied_deliveries()
        unapplied = (
            lines.select("delivery").distinct().join(applied, "delivery", "left_anti")
        )
        ledger = applied.union(unapplied.withColumn("version", F.lit(version)))
        pending = write_table(ledger, self._ledger_path(version)).filter(
            F.col("version") == version
        )
        if pending.isEmpty():
            return
        delta = _aggregate_rating_stats(
            filter_valid_lines(
                RATINGS.parse(semi_join_parents(lines, pending, "delivery"))
            )
        )
        existing = self.table.read()
        additive_cols = ("total", "num_ratings", "added_ratings")
        updated = delta.join(existing, "movie_id", "left").select(
            "movie_id",
            *(
                (delta[name] + F.coalesce(existing[name], F.lit(0))).alias(name)
                for name in additive_cols
            ),
            F.greatest(delta.last_delivery, existing.last_delivery).alias(
                "last_delivery"
            ),
        )
        self.table.upsert(updated, version)

    def applied_deliveries(self) -> DataFrame:
        """Return (delivery, version) for every delivery included in the statistics."""
        version = self.table.version()
        if not version:
            return create_local_df(self.spark, self._LEDGER_SCHEMA)
        return self.spark.read.schema(self._LEDGER_SCHEMA).parquet(
            self._ledger_path(version)
        )

    def read(self) -> DataFrame:
        """Return (movie_id, avg_rating, num_ratings, added_ratings, last_delivery)."""
        avg_rating = (F.col("total") / F.col("num_ratings")).alias("avg_rating")
        return self.table.read().select(
            "movie_id", avg_rating, "num_ratings", "added_ratings", "last_delivery"
        )

    def _ledger_path(self, version: int) -> str:
        return files.join(self.folder, "applied_deliveries", str(version))


def is_complete_rating() -> Column:
    """Check that the fields required for a current rating (user, value, time) are non-null."""
    return F.isnotnull("user_id") & F.isnotnull("rating") & F.isnotnull("rated_at")


def _aggregate_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.sum("rating").alias("total"),
        F.count("*").alias("num_ratings"),
        F.count("delivery").alias("added_ratings"),
        F.max("delivery").alias("last_delivery"),
    )
