"""DuckDB reference SQL for the core queries, used by the tests to compute expected results."""

from cinetally import sql_parts as part


def _tag_relevance(tags: str, scores: str) -> str:
    return f"""(
    SELECT tag_id, tag, total_relevance
    FROM (SELECT tag_id, max(tag) AS tag FROM {tags} GROUP BY tag_id)
    FULL JOIN (SELECT tag_id, sum(relevance) AS total_relevance FROM {scores} GROUP BY tag_id)
    USING (tag_id))"""


def _line_ids(table: str) -> str:
    first_id = part.integer("f[1]")
    second_id = part.integer("f[2]")
    return f"(SELECT line, {first_id} AS id_1, {second_id} AS id_2 FROM {part.split_lines(table)})"


_SAMPLED_MOVIES = f"""(
    SELECT * FROM movies WHERE {part.is_sampled("'42:movies:' || movie_id", 0.1)})"""

_SAMPLED_RATINGS = (
    f"(SELECT * FROM ratings SEMI JOIN {_SAMPLED_MOVIES} USING (movie_id))"
)

MOVIE_RATINGS = f"SELECT * FROM {part.movie_ratings('movies', 'ratings')}"

GENRE_RATINGS = f"SELECT * FROM {part.genre_ratings('movies', 'ratings')}"

MOVIE_GENRES = (
    f"SELECT * FROM {part.explode_by_genre('(SELECT DISTINCT movie_id FROM movies)')}"
)

TAG_RELEVANCE = f"SELECT * FROM {_tag_relevance('genome_tags', 'genome_scores')}"

MOVIE_RATING_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY movie_id) AS line_no
FROM {part.movie_ratings(part.FILE_MOVIES, part.FILE_RATINGS)}
"""

GENRE_RATING_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY genre) AS line_no
FROM {part.genre_ratings(part.FILE_MOVIES, part.FILE_RATINGS)}
"""

TAG_RELEVANCE_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY CAST(tag_id AS VARCHAR)) AS line_no
FROM {_tag_relevance(part.FILE_TAGS, part.FILE_SCORES)}
"""

LOAD_MOVIES = f"SELECT * FROM {part.FILE_MOVIES}"

LOAD_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rated_at BETWEEN 0 AND 253402300799
            THEN strftime({part.utc_date("rated_at")}, '%Y-%m') ELSE 'unknown' END AS rated_month
FROM {part.FILE_RATINGS}
"""

LOAD_GENOME = f"""
SELECT movie_id, tag_id, relevance, tag
FROM {part.FILE_SCORES}
LEFT JOIN (SELECT tag_id, max(tag) AS tag FROM {part.FILE_TAGS} GROUP BY tag_id) USING (tag_id)
"""

ROUTE_GENOME_LINES = f"""
WITH mixed AS (SELECT line FROM genome_tag_lines UNION ALL SELECT line FROM genome_score_lines)
SELECT CASE len(f) WHEN 2 THEN 'tag' ELSE 'score' END AS route,
       f[1] AS field_1, f[2] AS field_2, f[3] AS field_3
FROM {part.split_lines("mixed", keep_trailing=False)} WHERE len(f) IN (2, 3)
"""

EXPORT_DATASET_CSV = """
SELECT 'movies.csv' AS file_name, movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres
FROM movies
UNION ALL BY NAME SELECT 'ratings.csv' AS file_name, * FROM ratings
UNION ALL BY NAME
SELECT 'genome-tags.csv' AS file_name, tag_id, nullif(tag, '') AS tag FROM genome_tags
UNION ALL BY NAME SELECT 'genome-scores.csv' AS file_name, * FROM genome_scores
"""

DISTINCT_FILE_IDS = f"""
SELECT * FROM (
    SELECT 'movies.csv' AS file_name, id_1 AS id FROM {_line_ids("movie_lines")}
    UNION SELECT 'ratings.csv', id_2 FROM {_line_ids("rating_lines")}
    UNION SELECT 'genome-tags.csv', id_1 FROM {_line_ids("genome_tag_lines")}
    UNION SELECT 'genome-scores.csv', id_2 FROM {_line_ids("genome_score_lines")})
WHERE id IS NOT NULL
"""

FILTER_RATING_LINES = f"""
SELECT line FROM {part.split_lines("rating_lines")}
WHERE NOT starts_with(line, 'userId') AND {part.finite_number("f[3]")} >= 4.5
"""

SAMPLE_DATASET = f"""
WITH kept_movies AS (
    SELECT * FROM {_line_ids("movie_lines")} WHERE {part.is_sampled("'42:movies:' || id_1", 0.001)}),
kept_tags AS (
    SELECT * FROM {_line_ids("genome_tag_lines")} WHERE {part.is_sampled("'42:tags:' || id_1", 0.02)})
SELECT 'movies.csv' AS file_name, line FROM kept_movies
UNION ALL SELECT 'ratings.csv', line FROM {_line_ids("rating_lines")}
    WHERE id_2 IN (SELECT id_1 FROM kept_movies)
UNION ALL SELECT 'genome-tags.csv', line FROM kept_tags
UNION ALL SELECT 'genome-scores.csv', line FROM {_line_ids("genome_score_lines")}
    WHERE id_2 IN (SELECT id_1 FROM kept_tags)
    AND {part.is_sampled("'42:scores:' || id_1 || ':' || id_2", 0.1)}
"""

SAMPLE_STORED_TABLES = f"""
WITH kept_tags AS (SELECT * FROM genome_tags WHERE {part.is_sampled("'42:tags:' || tag_id", 0.5)})
SELECT 'movies' AS table_name, * FROM {_SAMPLED_MOVIES}
UNION ALL BY NAME SELECT 'ratings' AS table_name, * FROM {_SAMPLED_RATINGS}
UNION ALL BY NAME SELECT 'genome_tags' AS table_name, * FROM kept_tags
UNION ALL BY NAME SELECT 'genome_scores' AS table_name, *
    FROM genome_scores SEMI JOIN kept_tags USING (tag_id)
    WHERE {part.is_sampled("'42:scores:' || movie_id || ':' || tag_id", 0.1)}
"""

SAMPLE_MOVIES_PER_GENRE = f"""
SELECT genre, movie_id,
       CAST(row_number() OVER (
           PARTITION BY genre ORDER BY md5('42:movies:' || movie_id), movie_id) AS INT) AS draw_no,
       coalesce(num_rows, 0) AS num_ratings
FROM ({MOVIE_GENRES})
LEFT JOIN (SELECT movie_id, count(*) AS num_rows FROM ratings GROUP BY movie_id) USING (movie_id)
QUALIFY draw_no <= 20
"""

EXTRACT_GENRE_SUBSET = """
SELECT table_name, movie_id, count(*) AS num_rows
FROM (SELECT 'movies' AS table_name, movie_id FROM movies
      UNION ALL SELECT 'ratings', movie_id FROM ratings
      UNION ALL SELECT 'genome_scores', movie_id FROM genome_scores
      UNION ALL SELECT 'user_tags', movie_id FROM user_tags
      UNION ALL SELECT 'movie_links', movie_id FROM movie_links)
WHERE movie_id IN (
    SELECT movie_id FROM movies WHERE list_contains(string_split(genres, '|'), 'Suspense'))
GROUP BY table_name, movie_id
"""

GENRE_REPORT_ON_SAMPLE = f"""
SELECT genre, whole.avg_rating, whole.num_movies, trial.avg_rating AS sample_avg_rating,
       coalesce(trial.num_movies, 0) AS sample_movies,
       coalesce(trial.num_ratings, 0) AS sample_ratings
FROM {part.genre_ratings("movies", "ratings")} AS whole
LEFT JOIN {part.genre_ratings(_SAMPLED_MOVIES, _SAMPLED_RATINGS)} AS trial USING (genre)
"""

LOAD_USER_TAGS = f"SELECT * FROM {part.FILE_USER_TAGS}"

LOAD_MOVIE_LINKS = f"SELECT * FROM {part.FILE_LINKS}"

PUBLISH_RELEASE = """
WITH votes AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
      AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
users AS (
    SELECT user_id, row_number() OVER (ORDER BY sha256('42:users:' || user_id)) AS new_id
    FROM votes GROUP BY user_id HAVING count(*) >= 20),
events AS (
    SELECT 'ratings.csv' AS file_name, user_id, movie_id, rating, rated_at AS event_at FROM votes
    UNION BY NAME
    SELECT 'tags.csv' AS file_name, user_id, movie_id, tag, tagged_at AS event_at FROM user_tags
    WHERE tag <> '' AND tagged_at IS NOT NULL)
SELECT file_name,
       row_number() OVER (
           PARTITION BY file_name ORDER BY new_id, movie_id, tag, event_at) AS line_no,
       new_id AS user_id, movie_id, rating, tag, event_at
FROM events JOIN users USING (user_id)
"""
