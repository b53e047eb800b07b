"""Data quality audits of the stored tables against their documented constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.catalogue import genre_labels, release_year_text
from cinetally.functions.fields import empty_to_null
from cinetally.operators.skew import reduce_clustered, sum_clustered
from cinetally.operators.unions import union_with_source, union_all
from cinetally.operators.vectors import collect_axis_values, constant_array

VALID_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]

# Maps each id column to its (referencing table, referenced table) pairs.
FOREIGN_KEY_CHECKS = {
    "movie_id": [
        ("ratings", "movies"),
        ("genome_scores", "movies"),
        ("user_tags", "movies"),
        ("movie_links", "movies"),
        ("movies", "ratings"),
    ],
    "tag_id": [("genome_scores", "genome_tags"), ("genome_tags", "genome_scores")],
}


def audit_values(
    ratings: DataFrame, scores: DataFrame, movies: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return (rule, num_rows, num_bad) for each scale, range, completeness and uniqueness rule."""
    rating_rules = {
        "rating_null": _any_null(ratings.columns),
        "rating_scale": ~F.col("rating").isin(VALID_RATINGS),
    }
    score_rules = {
        "score_null": _any_null(scores.columns),
        "score_range": ~F.col("relevance").between(0, 1),
    }
    movie_rules = {
        "movie_year": release_year_text(F.col("title")).isNull(),
        "movie_genres": empty_to_null(F.col("genres")).isNull(),
    }
    tag_rules = {"tag_name": empty_to_null(F.col("tag")).isNull()}
    return union_all(
        [
            count_violations(
                ratings, rating_rules, ["user_id", "movie_id"], "rating_repeat"
            ),
            count_violations(
                scores, score_rules, ["movie_id", "tag_id"], "score_repeat"
            ),
            count_violations(movies, movie_rules, ["movie_id"], "movie_repeat"),
            count_violations(tags, tag_rules, ["tag_id"], "tag_repeat"),
        ]
    )


def count_violations(
    rows: DataFrame,
    rules: Mapping[str, Column],
    key_cols: Sequence[str],
    unique_rule: str,
) -> DataFrame:
    """Count the rows that violate each rule, reporting duplicate non-null keys as `unique_rule`.

    The first row per key is not a duplicate. All rules of a table share one scan and one shuffle.
    """
    violation_flags = {
        name: F.when(predicate, 1).otherwise(0) for name, predicate in rules.items()
    }
    key_counts = sum_clustered(
        rows, key_cols, {"num_rows": F.lit(1), **violation_flags}
    )
    num_duplicates = F.when(~_any_null(key_cols), F.col("num_rows") - 1)
    totals = key_counts.withColumn(unique_rule, num_duplicates).agg(
        *(
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ("num_rows", *rules, unique_rule)
        )
    )
    rule_counts = totals.unpivot("num_rows", [*rules, unique_rule], "rule", "num_bad")
    return rule_counts.select("rule", "num_rows", "num_bad")


def audit_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (found_in, missing_from, id, num_rows) for each id that fails a foreign key check."""
    return union_all(
        _find_orphan_ids(tables, key, checks)
        for key, checks in FOREIGN_KEY_CHECKS.items()
    )


def audit_genome_density(scores: DataFrame) -> DataFrame:
    """Return every (movie_id, tag_id) that does not have exactly one value, with its fault type.

    Missing cells are the set difference between all tags and each movie's tags, which avoids a
    cross join of movies and tags.
    """
    scores = scores.filter(F.isnotnull("movie_id"))
    all_tags = constant_array(collect_axis_values(scores, "tag_id"), "bigint")
    value = F.col("relevance")
    row_stats = {
        "num_values": value.isNotNull().cast("long"),
        "low": value,
        "high": value,
    }
    cells = reduce_clustered(
        scores.withColumns(row_stats).drop(value), "movie_id", _aggregate_cell_ranges
    )
    invalid_cell = F.when(
        F.col("num_values") != 1, F.struct("tag_id", "num_values", "low", "high")
    )
    null_double = F.lit(None).cast("double")
    missing_cells = F.transform(
        F.array_except(all_tags, "present"),
        lambda tag_id: F.struct(
            tag_id.alias("tag_id"),
            F.lit(0).cast("long").alias("num_values"),
            null_double.alias("low"),
            null_double.alias("high"),
        ),
    )
    fault_type = (
        F.when(F.col("num_values") == 0, "missing")
        .when(F.col("low") == F.col("high"), "repeated")
        .otherwise("conflicting")
    )
    return (
        cells.groupBy("movie_id")
        .agg(
            F.collect_list("tag_id").alias("present"),
            F.collect_list(invalid_cell).alias("faulty"),
        )
        .select("movie_id", F.inline(F.concat("faulty", missing_cells)))
        .select(
            "movie_id", "tag_id", "num_values", fault_type.alias("fault"), "low", "high"
        )
    )


def genre_rating_drift(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Compare each genre's average rating between two `movie_ratings` DataFrames.

    `z_score` is the difference divided by its standard error (Welch), or null if there are too few
    movies. Review absolute values above about 3 before publishing the export's report.
    """
    is_stored = F.col("source") == "stored"
    avg_rating = F.col("avg_rating")
    baseline = F.when(is_stored, avg_rating)
    current = F.when(~is_stored, avg_rating)
    variance = sum(
        F.try_divide(F.var_samp(means), F.count(means)) for means in (baseline, current)
    )
    return (
        union_with_source({"stored": stored, "export": exported}, "source")
        .withColumn("genre", F.explode(genre_labels(F.col("genres"))))
        .groupBy("genre")
        .agg(
            F.avg(baseline).alias("stored_avg_rating"),
            F.count(baseline).alias("stored_movies"),
            F.avg(current).alias("export_avg_rating"),
            F.count(current).alias("export_movies"),
            F.try_divide(F.avg(current) - F.avg(baseline), F.sqrt(variance)).alias(
                "z_score"
            ),
        )
    )


def _aggregate_cell_ranges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_id", "tag_id").agg(
        F.sum("num_values").alias("num_values"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(F.lit(False), *map(F.isnull, columns))


def _find_orphan_ids(
    tables: Mapping[str, DataFrame], key: str, checks: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count rows per id and table in one shuffle, then evaluate every check on those counts."""
    names = sorted({name for check in checks for name in check})
    all_ids = union_with_source(
        {name: tables[name].select(F.col(key).alias("id")) for name in names}, "table"
    )
    counts = (
        all_ids.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in names))
    )
    check_results = [
        F.struct(
            F.lit(referencing).alias("found_in"),
            F.lit(referenced).alias("missing_from"),
            F.when(F.col(referenced) == 0, F.col(referencing)).alias("num_rows"),
        )
        for referencing, referenced in checks
    ]
    return (
        counts.select("id", F.inline(F.array(*check_results)))
        .filter(F.col("num_rows") > 0)
        .select("found_in", "missing_from", "id", "num_rows")
    )
