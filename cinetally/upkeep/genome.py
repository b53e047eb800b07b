"""Merge an export's genome scores into the stored genome."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.aggregates import max_per_key
from cinetally.operators.joins import lookup_join
from cinetally.operators.unions import union_with_source
from cinetally.plans.tags import filter_complete_scores

STORED = "stored"
EXPORT = "export"


class Genome(NamedTuple):
    """One version of the genome. Tag ids are only valid within that version's `tags` table."""

    tags: DataFrame
    scores: DataFrame


class GenomeMergeResult(NamedTuple):
    """The merged scores, each tag's ids in both versions, and the scores with no tag name."""

    merged_genome: DataFrame
    tag_mapping: DataFrame
    unnamed_scores: DataFrame


def merge_genome_versions(stored: Genome, exported: Genome) -> GenomeMergeResult:
    """Merge on tag name, since every export reassigns tag ids. Exported scores take precedence."""
    versions = {STORED: stored, EXPORT: exported}
    tag_names = {
        source: max_per_key(genome.tags.filter(F.col("tag") != ""), "tag_id", "tag")
        for source, genome in versions.items()
    }
    scores = union_with_source(
        {
            source: lookup_join(
                filter_complete_scores(genome.scores),
                tag_names[source],
                ["tag_id"],
                "left",
            )
            for source, genome in versions.items()
        },
        "source",
    )
    merged = (
        scores.filter(F.isnotnull("tag"))
        .groupBy("movie_id", "tag")
        .agg(
            *(
                F.max(_value_from_source(source, "relevance")).alias(source)
                for source in versions
            )
        )
        .select(
            "movie_id",
            "tag",
            F.col(STORED).alias("stored_relevance"),
            F.coalesce(EXPORT, STORED).alias("relevance"),
            F.when(F.isnull(EXPORT), STORED).otherwise(EXPORT).alias("source"),
        )
    )
    tag_mapping = (
        union_with_source(tag_names, "source")
        .groupBy("tag")
        .agg(
            F.sort_array(F.collect_list(_value_from_source(STORED, "tag_id"))).alias(
                "stored_tag_ids"
            ),
            F.sort_array(F.collect_list(_value_from_source(EXPORT, "tag_id"))).alias(
                "exported_tag_ids"
            ),
        )
    )
    return GenomeMergeResult(
        merged, tag_mapping, scores.filter(F.isnull("tag")).drop("tag")
    )


def _value_from_source(source: str, column: str) -> Column:
    return F.when(F.col("source") == source, F.col(column))
