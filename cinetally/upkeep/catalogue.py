"""The movie catalogue table: one row per movie, upserted from newer movie files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.functions.fields import empty_to_null
from cinetally.sinks.keyed_table import KeyedTable
from cinetally.sinks.quarantine import with_quarantine
from cinetally.sources.export import MOVIES


class Catalogue:
    """Table of (movie_id, title, genres, change); `change` records the last merge's effect."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "movie_id long, title string, genres string, change string"
        self.table = KeyedTable(
            spark, files.join(folder, "catalogue"), schema, ["movie_id"]
        )

    def create(self, movies: DataFrame) -> None:
        """Initialize the catalogue from stored movie rows. No-op if it already exists."""
        entries = deduplicate_movies(movies, "entry")
        self.table.replace(
            entries.select("movie_id", "entry.*", F.lit("kept").alias("change")), 0
        )

    def merge(self, lines: DataFrame, strict: bool = False) -> None:
        """Upsert a movie file into the catalogue, retaining movies missing from the file.

        Readers see the previous version until the merge is fully written.
        """
        stored = self.read().select(
            "movie_id", F.struct("genres", "title").alias("stored")
        )
        incoming = deduplicate_movies(MOVIES.rows(lines), "newer")
        change_type = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.isnull("newer"), "kept")
            .when(F.col("newer").eqNullSafe(F.col("stored")), "unchanged")
            .otherwise("updated")
        )
        merged = (
            stored.join(incoming, "movie_id", "full_outer")
            .withColumn("entry", F.coalesce("newer", "stored"))
            .select("movie_id", "entry.*", change_type.alias("change"))
        )
        publish = partial(self.table.replace, merged, self.table.next_version())
        with_quarantine(publish, {MOVIES: MOVIES.parse(lines)}, self.folder, strict)

    def read(self) -> DataFrame:
        """Return the current catalogue."""
        return self.table.read()


def deduplicate_movies(movies: DataFrame, output_col: str) -> DataFrame:
    """Keep the maximum (genres, title) struct per movie, treating empty strings as null."""
    entry = F.struct(
        *(empty_to_null(F.col(name)).alias(name) for name in ("genres", "title"))
    )
    return movies.groupBy("movie_id").agg(F.max(entry).alias(output_col))
