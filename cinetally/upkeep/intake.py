"""Full export ingestion: merge all six export files into a new version of the stored tables."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.functions.fields import empty_to_null
from cinetally.operators.aggregates import max_per_key, total_by_key
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import with_row_number
from cinetally.operators.unions import union_with_source, union_all
from cinetally.plans.ratings import current_ratings, compute_movie_avg_ratings
from cinetally.sinks.quarantine import cache_parsed_lines
from cinetally.sinks.tables import write_tables
from cinetally.sources.export import (
    EXPORT_FILES,
    filter_invalid_lines,
    filter_valid_lines,
)
from cinetally.sources.tables import read_table
from cinetally.upkeep.catalogue import deduplicate_movies
from cinetally.upkeep.genome import EXPORT, STORED, Genome, merge_genome_versions
from cinetally.upkeep.ratings import is_complete_rating
from cinetally.workspace import materialize

Tables = Mapping[str, DataFrame]

_PUBLISHED = "_PUBLISHED"


class TableVersions:
    """Versioned data folders, each holding all six tables and that run's `quarantine` table.

    A version is committed by writing a marker file after all its tables, and is immutable from
    then on. Readers therefore see all six new tables or none, and earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_dir: str):
        """`initial_dir` is the data folder to read until the first version is published."""
        self.spark = spark
        self.folder = folder
        self.initial_dir = initial_dir

    def published(self) -> list[str]:
        """Return the data folder of every published version, from initial to current."""
        names = filter(str.isdigit, files.list_child_names(self.spark, self.folder))
        paths = (files.join(self.folder, name) for name in names)
        committed = (
            path
            for path in paths
            if files.exists(self.spark, files.join(path, _PUBLISHED))
        )
        return [self.initial_dir, *committed]

    def read(self, version: int = -1) -> Tables:
        """Read the six tables of a version, defaulting to the current one."""
        data_dir = self.published()[version]
        return {
            file.table: read_table(self.spark, data_dir, file.table)
            for file in EXPORT_FILES
        }

    def apply_export(self, in_dir: str) -> None:
        """Merge an export folder with the current version and publish it. The merge is idempotent."""
        files.require_paths_exist(
            self.spark, *(file.path(in_dir) for file in EXPORT_FILES)
        )
        stored = self.read()
        target_dir = files.join(self.folder, f"{len(self.published()):06d}")
        with ExitStack() as stack:
            parsed = {
                file: stack.enter_context(
                    cache_parsed_lines(file, file.read_lines(self.spark, in_dir))
                )
                for file in EXPORT_FILES
            }
            exported = {
                f.table: filter_valid_lines(df).select(*f.schema.names)
                for f, df in parsed.items()
            }
            invalid = {
                f.name: filter_invalid_lines(df).select("reason", "line")
                for f, df in parsed.items()
            }
            tables, rejected = merge_tables(stored, exported)
            write_tables(
                {
                    **tables,
                    "quarantine": union_with_source(invalid, "source").union(rejected),
                },
                target_dir,
            )
        files.write_note(self.spark, files.join(target_dir, _PUBLISHED), in_dir)


def merge_tables(stored: Tables, exported: Tables) -> tuple[Tables, DataFrame]:
    """Return the six merged tables and the rejected rows as (source, reason, line as JSON)."""
    versions = {STORED: stored, EXPORT: exported}

    def union_versions(name: str) -> DataFrame:
        return union_with_source(
            {f"{label} {name}": dfs[name] for label, dfs in versions.items()}, "source"
        )

    def to_quarantine_rows(df: DataFrame, reason: str) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name != "source"))
        return df.select(
            "source", F.lit(reason).alias("reason"), F.to_json(values).alias("line")
        )

    genome = merge_genome_versions(
        *(Genome(dfs["genome_tags"], dfs["genome_scores"]) for dfs in versions.values())
    )
    numbered_tags = with_row_number(genome.tag_mapping.select("tag"), ["tag"], "place")
    tags = numbered_tags.select((F.col("place") + 1).alias("tag_id"), "tag")
    merged_scores = materialize(
        genome.merged_genome.select("movie_id", "tag", "relevance")
    )
    scores = lookup_join(merged_scores, tags, ["tag"])
    movies = _coalesce_by_movie(
        *(deduplicate_movies(dfs["movies"], "entry") for dfs in versions.values())
    )
    user_tags = (
        union_versions("user_tags")
        .drop("source")
        .withColumn("tag", empty_to_null(F.col("tag")))
    )
    tables = {
        "movies": movies.select("movie_id", "entry.title", "entry.genres"),
        "ratings": current_ratings(
            union_versions("ratings").filter(is_complete_rating())
        ),
        "genome_tags": tags,
        "genome_scores": scores.select("movie_id", "tag_id", "relevance"),
        "user_tags": user_tags.distinct(),
        "movie_links": _coalesce_by_movie(
            *(_deduplicate_links(dfs["movie_links"]) for dfs in versions.values())
        ),
    }
    is_incomplete_score = F.isnull("movie_id") | F.isnull("relevance")
    score_source = F.concat("source", F.lit(" genome_scores"))
    rejected = [
        to_quarantine_rows(
            union_versions("ratings").filter(~is_complete_rating()), "incomplete"
        ),
        to_quarantine_rows(
            union_versions("genome_scores").filter(is_incomplete_score), "incomplete"
        ),
        to_quarantine_rows(
            genome.unnamed_scores.withColumn("source", score_source), "unnamed tag"
        ),
    ]
    return tables, union_all(rejected)


def build_movie_overview(tables: Tables) -> DataFrame:
    """Return one row per movie in any of the tables, with its attributes and aggregates."""
    score_totals = total_by_key(
        tables["genome_scores"],
        "movie_id",
        "relevance",
        "total_relevance",
        "num_scores",
    )
    overview = tables["movies"]
    for per_movie_df in (
        compute_movie_avg_ratings(tables["ratings"]).select(
            "movie_id", "num_ratings", "avg_rating"
        ),
        score_totals.select("movie_id", "num_scores", "total_relevance"),
        tables["user_tags"]
        .groupBy("movie_id")
        .agg(F.count("*").alias("num_free_tags")),
        tables["movie_links"],
    ):
        overview = overview.join(per_movie_df, "movie_id", "full_outer")
    return overview.fillna(0, ["num_ratings", "num_scores", "num_free_tags"])


def _deduplicate_links(links: DataFrame) -> DataFrame:
    normalized = links.withColumn(
        "registry_code", empty_to_null(F.col("registry_code"))
    )
    return max_per_key(normalized, "movie_id", "registry_code", "archive_id")


def _coalesce_by_movie(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join two tables with one row per movie, preferring non-null `new_df` values."""
    values = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name)
        for name in old_df.columns[1:]
    ]
    joined = old_df.alias("old").join(new_df.alias("new"), "movie_id", "full_outer")
    return joined.select("movie_id", *values)
