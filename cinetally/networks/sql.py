"""Reference DuckDB SQL for the graph queries with exact results, used to verify them in tests."""

from cinetally import sql_parts as part


def _trust_step(n: int) -> str:
    return f"""
weights_{n} AS (
    SELECT user_id, 1 / (0.25 + avg(power(vote - score, 2))) AS weight
    FROM votes JOIN scores_{n - 1} USING (movie_id) GROUP BY user_id),
scores_{n} AS (
    SELECT movie_id, sum(vote * weight) / sum(weight) AS score
    FROM votes JOIN weights_{n} USING (user_id) GROUP BY movie_id)"""


def _influence_step(n: int) -> str:
    return f"""
users_{n} AS (
    SELECT user_id, sum(score / num_fans) / count(*) AS share
    FROM liked JOIN movies_{n - 1} USING (movie_id) GROUP BY user_id),
movies_{n} AS (
    SELECT movie_id, count(*) AS num_fans, 0.15 + 0.85 * sum(share) AS score
    FROM liked JOIN users_{n} USING (user_id) GROUP BY movie_id)"""


TRUST_WEIGHTED_RATINGS = f"""
WITH votes AS (SELECT user_id, movie_id, avg(rating) AS vote FROM {part.USER_RATINGS} GROUP BY ALL),
scores_1 AS (SELECT movie_id, count(*) AS num_voters, avg(vote) AS score FROM votes GROUP BY ALL),
{",".join(_trust_step(n) for n in range(2, 6))}
SELECT movie_id, num_voters, scores_1.score AS plain_rating, scores_5.score AS trusted_rating
FROM scores_1 JOIN scores_5 USING (movie_id)
"""

MOVIE_INFLUENCE_RANK = f"""
WITH liked AS {part.LIKES},
movies_0 AS (SELECT movie_id, count(*) AS num_fans, 1.0::DOUBLE AS score FROM liked GROUP BY ALL),
{",".join(_influence_step(n) for n in range(1, 11))}
SELECT * FROM movies_10
"""

DUPLICATE_MOVIE_GROUPS = """
WITH RECURSIVE clues AS (
    SELECT movie_id, 'title' AS kind, lower(trim(title, ' ')) AS clue FROM movies
    UNION SELECT movie_id, 'registry', registry_code FROM movie_links
    UNION SELECT movie_id, 'archive', CAST(archive_id AS VARCHAR) FROM movie_links),
linked AS (
    SELECT a.movie_id, b.movie_id AS other_id FROM clues AS a JOIN clues AS b USING (kind, clue)
    WHERE clue <> ''),
reached AS (
    SELECT * FROM linked
    UNION
    SELECT r.movie_id, l.other_id FROM reached AS r JOIN linked AS l ON r.other_id = l.movie_id)
SELECT g.movie_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
       count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM reached AS g LEFT JOIN ratings ON g.other_id = ratings.movie_id
GROUP BY g.movie_id HAVING group_size >= 2
"""
