"""DuckDB reference SQL that the tests compare with the data quality queries."""

from cinetally import sql_parts as part


def _rule_query(rule: str, table: str, predicate: str) -> str:
    return f"""SELECT '{rule}' AS rule, count(*) AS num_rows, count(*) FILTER ({predicate}) AS num_bad
    FROM {table}"""


def _duplicate_rule_query(rule: str, table: str, *key_cols: str) -> str:
    numbered = f"(SELECT *, row_number() OVER (PARTITION BY {', '.join(key_cols)}) AS n FROM {table})"
    return _rule_query(
        rule, numbered, " AND ".join(["n > 1", *(f"{c} IS NOT NULL" for c in key_cols)])
    )


def _orphan_ids_query(key: str, found_in: str, missing_from: str) -> str:
    return f"""SELECT '{found_in}' AS found_in, '{missing_from}' AS missing_from, {key} AS id,
        count(*) AS num_rows
    FROM {found_in} ANTI JOIN {missing_from} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""


def _line_counts_query(table: str, valid_rows: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {valid_rows}) AS num_good,
        (SELECT count(*) FROM faulty WHERE table_name = '{table}') AS num_faulty, count(*) AS total
    FROM {table}"""


def _genre_stats_query(movies: str, ratings: str) -> str:
    return f"""(
    SELECT genre, avg(avg_rating) AS mean, count(*) AS n,
           var_samp(avg_rating) / count(*) AS variance
    FROM (SELECT *, unnest({part.labels("genres")}) AS genre
          FROM {part.movie_ratings(movies, ratings)})
    GROUP BY genre)"""


VALIDATE_EXPORT = f"""
SELECT * FROM (
    SELECT 'movie_lines' AS table_name, line_id,
           CASE WHEN len(f) < 3 THEN 'fields'
                WHEN {part.integer("f[1]")} IS NULL THEN 'id' END AS reason, line
    FROM {part.split_lines("movie_lines")} WHERE NOT starts_with(line, 'movieId')
    UNION ALL
    SELECT 'rating_lines', line_id,
           CASE WHEN len(f) < 3 THEN 'fields' WHEN {part.integer("f[2]")} IS NULL THEN 'id'
                WHEN {part.finite_number("f[3]")} IS NULL THEN 'value' END, line
    FROM {part.split_lines("rating_lines")} WHERE NOT starts_with(line, 'userId')
    UNION ALL
    SELECT 'genome_tag_lines', line_id,
           CASE WHEN len(f) < 2 THEN 'fields' WHEN {part.integer("f[1]")} IS NULL THEN 'id' END,
           line
    FROM {part.split_lines("genome_tag_lines")} WHERE lower(f[1]) <> 'tagid'
    UNION ALL
    SELECT 'genome_score_lines', line_id,
           CASE WHEN len(f) <> 3 THEN 'fields' WHEN {part.integer("f[2]")} IS NULL THEN 'id'
                WHEN {part.finite_number("f[3]")} IS NULL
                  OR NOT regexp_matches(f[3], '^[0-9]') THEN 'value' END, line
    FROM {part.split_lines("genome_score_lines", keep_trailing=False)}
    WHERE NOT starts_with(line, 'movieId'))
WHERE line <> '' AND reason IS NOT NULL
"""

EXPORT_LINE_COUNTS = f"""
WITH faulty AS ({VALIDATE_EXPORT})
SELECT table_name, num_good, total - num_good - num_faulty AS num_ignored, num_faulty
FROM ({_line_counts_query("movie_lines", part.FILE_MOVIES)}
      UNION ALL {_line_counts_query("rating_lines", part.FILE_RATINGS)}
      UNION ALL {_line_counts_query("genome_tag_lines", part.FILE_TAGS)}
      UNION ALL {_line_counts_query("genome_score_lines", part.FILE_SCORES)})
"""

GENRE_RATING_DRIFT = f"""
SELECT genre, s.mean AS stored_avg_rating, coalesce(s.n, 0) AS stored_movies,
       e.mean AS export_avg_rating, coalesce(e.n, 0) AS export_movies,
       (e.mean - s.mean) / nullif(sqrt(s.variance + e.variance), 0) AS z_score
FROM {_genre_stats_query("movies", "ratings")} AS s
FULL JOIN {_genre_stats_query(part.FILE_MOVIES, part.FILE_RATINGS)} AS e USING (genre)
"""

AUDIT_VALUES = "\nUNION ALL ".join(
    [
        _rule_query(
            "rating_null",
            "ratings",
            "user_id IS NULL OR rating IS NULL OR rated_at IS NULL",
        ),
        _rule_query(
            "rating_scale",
            "ratings",
            "rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)",
        ),
        _duplicate_rule_query("rating_repeat", "ratings", "user_id", "movie_id"),
        _rule_query(
            "score_null", "genome_scores", "movie_id IS NULL OR relevance IS NULL"
        ),
        _rule_query("score_range", "genome_scores", "relevance < 0 OR relevance > 1"),
        _duplicate_rule_query("score_repeat", "genome_scores", "movie_id", "tag_id"),
        _rule_query("movie_year", "movies", f"{part.release_year('title')} IS NULL"),
        _rule_query("movie_genres", "movies", "coalesce(genres, '') = ''"),
        _duplicate_rule_query("movie_repeat", "movies", "movie_id"),
        _rule_query("tag_name", "genome_tags", "coalesce(tag, '') = ''"),
        _duplicate_rule_query("tag_repeat", "genome_tags", "tag_id"),
    ]
)

AUDIT_REFERENCES = "\nUNION ALL ".join(
    [
        _orphan_ids_query("movie_id", "ratings", "movies"),
        _orphan_ids_query("movie_id", "genome_scores", "movies"),
        _orphan_ids_query("movie_id", "user_tags", "movies"),
        _orphan_ids_query("movie_id", "movie_links", "movies"),
        _orphan_ids_query("movie_id", "movies", "ratings"),
        _orphan_ids_query("tag_id", "genome_scores", "genome_tags"),
        _orphan_ids_query("tag_id", "genome_tags", "genome_scores"),
    ]
)

AUDIT_GENOME_DENSITY = """
WITH scored AS (SELECT * FROM genome_scores WHERE movie_id IS NOT NULL),
expected AS (
    SELECT movie_id, unnest((SELECT list(DISTINCT tag_id) FROM scored)) AS tag_id
    FROM (SELECT DISTINCT movie_id FROM scored))
SELECT movie_id, tag_id, count(relevance) AS num_values,
       CASE count(DISTINCT relevance) WHEN 0 THEN 'missing' WHEN 1 THEN 'repeated'
            ELSE 'conflicting' END AS fault,
       min(relevance) AS low, max(relevance) AS high
FROM expected LEFT JOIN scored USING (movie_id, tag_id)
GROUP BY movie_id, tag_id HAVING count(relevance) <> 1
"""
