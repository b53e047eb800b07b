"""DuckDB SQL reference implementations of the upkeep queries, used as test oracles."""

from cinetally import sql_parts as part


def _deduplicate_movies(movies: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM {movies})
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY genres DESC NULLS LAST, title DESC NULLS LAST) = 1)"""


def _current(ratings: str) -> str:
    return f"""(
    SELECT user_id, movie_id, rating, rated_at FROM {ratings}
    WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)"""


def _named_cells(tags: str, scores: str) -> str:
    return f"""(
    SELECT movie_id, tag, max(relevance) AS relevance
    FROM {scores}
    JOIN (SELECT tag_id, max(tag) AS tag FROM {tags} WHERE tag <> '' GROUP BY tag_id) USING (tag_id)
    WHERE movie_id IS NOT NULL AND relevance IS NOT NULL GROUP BY movie_id, tag)"""


def _deduplicate_links(links: str) -> str:
    return f"""(
    SELECT movie_id, max(nullif(registry_code, '')) AS code, max(archive_id) AS archived
    FROM {links} GROUP BY movie_id)"""


_ALL_RATINGS = (
    f"(SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM {part.FILE_RATINGS})"
)

UPSERT_CATALOGUE = f"""
SELECT coalesce(n.movie_id, s.movie_id) AS movie_id,
       CASE WHEN n.movie_id IS NULL THEN s.title ELSE n.title END AS title,
       CASE WHEN n.movie_id IS NULL THEN s.genres ELSE n.genres END AS genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted' WHEN n.movie_id IS NULL THEN 'kept'
            WHEN n.title IS DISTINCT FROM s.title OR n.genres IS DISTINCT FROM s.genres
            THEN 'updated' ELSE 'unchanged' END AS change
FROM {_deduplicate_movies("movies")} AS s
FULL JOIN {_deduplicate_movies(part.FILE_MOVIES)} AS n ON s.movie_id = n.movie_id
"""

UPSERT_RATINGS = f"""
SELECT user_id, movie_id, n.rating, n.rated_at,
       CASE WHEN s.rating IS NULL THEN 'inserted'
            WHEN s.rating = n.rating AND s.rated_at = n.rated_at THEN 'unchanged'
            ELSE 'updated' END AS change
FROM {_current(_ALL_RATINGS)} AS n LEFT JOIN {_current("ratings")} AS s USING (user_id, movie_id)
"""

REFRESH_MOVIE_RATINGS = f"""
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings,
       count(delivery) AS added_ratings, max(delivery) AS last_delivery
FROM {_ALL_RATINGS} WHERE rating IS NOT NULL GROUP BY movie_id
"""

MERGE_GENOME_VERSIONS = f"""
SELECT movie_id, tag, s.relevance AS stored_relevance,
       coalesce(e.relevance, s.relevance) AS relevance,
       CASE WHEN e.relevance IS NULL THEN 'stored' ELSE 'export' END AS source
FROM {_named_cells("genome_tags", "genome_scores")} AS s
FULL JOIN {_named_cells(part.FILE_TAGS, part.FILE_SCORES)} AS e USING (movie_id, tag)
"""

APPLY_EXPORT = f"""
WITH catalogue AS ({UPSERT_CATALOGUE}),
rated AS (
    SELECT movie_id, count(*) AS votes, avg(rating) AS avg_rating
    FROM ({UPSERT_RATINGS}) GROUP BY movie_id),
scored AS (
    SELECT movie_id, count(*) AS cells, sum(relevance) AS total_relevance
    FROM ({MERGE_GENOME_VERSIONS}) GROUP BY movie_id),
tagged AS (
    SELECT movie_id, count(*) AS uses
    FROM (SELECT * REPLACE (nullif(tag, '') AS tag) FROM user_tags
          UNION SELECT * FROM {part.FILE_USER_TAGS})
    GROUP BY movie_id)
SELECT movie_id, title, genres, coalesce(votes, 0) AS num_ratings, avg_rating,
       coalesce(cells, 0) AS num_scores, total_relevance, coalesce(uses, 0) AS num_free_tags,
       coalesce(e.code, s.code) AS registry_code, coalesce(e.archived, s.archived) AS archive_id
FROM catalogue
FULL JOIN rated USING (movie_id) FULL JOIN scored USING (movie_id) FULL JOIN tagged USING (movie_id)
FULL JOIN {_deduplicate_links("movie_links")} AS s USING (movie_id)
FULL JOIN {_deduplicate_links(part.FILE_LINKS)} AS e USING (movie_id)
"""
