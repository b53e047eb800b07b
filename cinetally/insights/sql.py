"""DuckDB reference queries that produce the expected results for the analytics tests."""

from cinetally import sql_parts as part


def _normalize_term(text: str) -> str:
    return (
        rf"trim(regexp_replace(lower(nfc_normalize({text})), '[ \t]+', ' ', 'g'), ' ')"
    )


_RATED_BY_GENRE = part.explode_by_genre(part.MOVIE_AVG_RATINGS)

_MEAN_OF_MEANS = """avg(avg_rating) AS avg_rating, count(*) AS num_movies,
    CAST(sum(num_ratings) AS BIGINT) AS num_ratings"""

TOP_MOVIES_PER_GENRE = f"""
WITH scored AS (
    SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings,
           (sum(rating) + 20 * (SELECT avg(rating) FROM ratings)) / (count(*) + 20) AS score
    FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, {part.rank("genre", "round(score, 9) DESC, movie_id")}, movie_id, title, score,
       avg_rating, num_ratings
FROM {part.explode_by_genre("scored")} LEFT JOIN {part.CATALOGUE} USING (movie_id)
QUALIFY rank <= 10
"""

GENRE_AUDIENCE = f"""
SELECT * FROM (
    SELECT genre, count(DISTINCT user_id) AS num_users, count(*) AS num_ratings,
           avg(rating) AS weighted_avg
    FROM {part.explode_by_genre("ratings")} WHERE rating IS NOT NULL GROUP BY genre)
JOIN (SELECT genre, avg(avg_rating) AS unweighted_avg FROM {_RATED_BY_GENRE} GROUP BY genre)
USING (genre)
"""

GENRE_RATINGS_BY_MONTH = f"""
WITH movie_months AS (
    SELECT genre, movie_id, {part.utc_month("rated_at")} AS month_start, sum(rating) AS total,
           count(*) AS n
    FROM {part.explode_by_genre(part.TIMESTAMPED_RATINGS)} GROUP BY ALL),
months AS (
    SELECT genre, month_start, CAST(sum(n) AS BIGINT) AS num_ratings, avg(total / n) AS avg_rating
    FROM movie_months GROUP BY ALL),
to_date AS (
    SELECT g.genre, g.month_start, m.movie_id, sum(total) / sum(n) AS mean
    FROM months AS g JOIN movie_months AS m ON g.genre = m.genre AND m.month_start <= g.month_start
    GROUP BY ALL)
SELECT months.*, count(*) AS movies_to_date, avg(mean) AS avg_to_date
FROM months JOIN to_date USING (genre, month_start) GROUP BY ALL
"""

GENRE_DECADE_TOTALS = f"""
WITH dated AS (
    SELECT movie_id, avg_rating, num_ratings,
           coalesce(left({part.release_year("title")}, 3) || '0', 'unknown') AS decade
    FROM {part.MOVIE_AVG_RATINGS} LEFT JOIN {part.CATALOGUE} USING (movie_id)),
labelled AS {part.explode_by_genre("dated")}
SELECT 'genre_decade' AS level, genre, decade, {_MEAN_OF_MEANS} FROM labelled GROUP BY genre, decade
UNION ALL SELECT 'genre', genre, '*', {_MEAN_OF_MEANS} FROM labelled GROUP BY genre
UNION ALL SELECT 'decade', '*', decade, {_MEAN_OF_MEANS} FROM dated GROUP BY decade
UNION ALL SELECT 'total', '*', '*', {_MEAN_OF_MEANS} FROM dated HAVING count(*) > 0
"""

GENRE_PAIR_RATINGS = f"""
WITH labelled AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM {_RATED_BY_GENRE})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS num_movies,
       avg(a.avg_rating) AS avg_rating, CAST(sum(a.num_ratings) AS BIGINT) AS num_ratings,
       count(*) * (SELECT count(*) FROM {part.MOVIE_AVG_RATINGS}) / (a.size * b.size) AS lift
FROM labelled AS a JOIN labelled AS b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
"""

RESTATE_GENRE_RATINGS = f"""
WITH restated AS (
    SELECT * FROM {part.FILE_MOVIES}
    UNION ALL SELECT * FROM movies ANTI JOIN {part.FILE_MOVIES} USING (movie_id))
SELECT genre, o.avg_rating AS old_avg_rating, n.avg_rating AS new_avg_rating,
       coalesce(o.num_movies, 0) AS old_movies, coalesce(n.num_movies, 0) AS new_movies
FROM {part.genre_ratings("movies", "ratings")} AS o
FULL JOIN {part.genre_ratings("restated", "ratings")} AS n USING (genre)
"""

MOVIE_SUMMARY = f"""
SELECT movie_id, title, CAST({part.release_year("title")} AS INTEGER) AS release_year,
       coalesce(list_sort(list_distinct({part.labels("c.genres")})), []) AS genres,
       coalesce(num_ratings, 0) AS num_ratings, avg_rating,
       (SELECT first(tag_id ORDER BY relevance DESC, tag_id) FROM genome_scores AS s
        WHERE s.movie_id = c.movie_id AND relevance IS NOT NULL) AS top_tag_id,
       (SELECT count(*) FROM user_tags AS t WHERE t.movie_id = c.movie_id) AS num_free_tags
FROM {part.CATALOGUE} AS c LEFT JOIN {part.MOVIE_AVG_RATINGS} USING (movie_id)
"""

MOVIE_RATING_SPREAD = """
SELECT movie_id, count(*) AS num_ratings, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3,
       first(rating ORDER BY votes DESC, rating) AS most_common, stddev_samp(rating) AS std_dev
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS votes
      FROM ratings WHERE rating IS NOT NULL)
GROUP BY movie_id
"""

RATING_VS_RUNNING_MEAN = f"""
SELECT *, count(*) OVER earlier AS prior_count, avg(rating) OVER earlier AS prior_mean
FROM {part.TIMESTAMPED_RATINGS}
WINDOW earlier AS (
    PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_BURSTS = f"""
WITH dated AS (SELECT *, {part.utc_date("rated_at")} AS rated_on FROM {part.TIMESTAMPED_RATINGS}),
busy AS (
    SELECT movie_id, rated_on AS burst_day, count(*) AS num_ratings, avg(rating) AS avg_rating,
           count(DISTINCT user_id) AS num_users
    FROM dated GROUP BY ALL HAVING count(*) >= 10)
SELECT busy.*, count(rating) AS prior_ratings, avg(rating) AS prior_avg
FROM busy LEFT JOIN dated
ON busy.movie_id = dated.movie_id AND rated_on BETWEEN burst_day - 28 AND burst_day - 1
GROUP BY ALL HAVING num_ratings > count(rating)
"""

USER_PROFILES = f"""
SELECT user_id, count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies,
       avg(rating) AS avg_rating, avg(m.avg_rating) AS expected_rating, min(rated_at) AS first_at,
       max(rated_at) AS last_at, count(DISTINCT floor(rated_at / 86400)) AS active_days
FROM {part.USER_RATINGS} JOIN {part.MOVIE_AVG_RATINGS} AS m USING (movie_id) GROUP BY user_id
"""

USER_TOP_GENRES = f"""
WITH votes AS (SELECT user_id, movie_id, avg(rating) AS vote FROM {part.USER_RATINGS} GROUP BY ALL)
SELECT user_id, {part.rank("user_id", "count(*) DESC, genre")}, genre, count(*) AS num_movies,
       avg(vote) AS avg_rating
FROM {part.explode_by_genre("votes")} GROUP BY user_id, genre QUALIFY rank <= 3
"""

USER_TOP_TAGS = f"""
SELECT user_id, {part.rank("user_id", "round(sum(relevance), 6) DESC, tag_id")}, tag_id,
       sum(relevance) AS total_relevance, count(*) AS num_movies
FROM {part.LIKES} JOIN {part.GENOME_CELLS} USING (movie_id) GROUP BY user_id, tag_id QUALIFY rank <= 5
"""

COHORT_RETENTION = f"""
WITH actions AS (
    SELECT user_id, {part.utc_month("acted_at")} AS acted_in
    FROM (SELECT user_id, rated_at AS acted_at FROM ratings
          UNION ALL SELECT user_id, tagged_at FROM user_tags)
    WHERE user_id IS NOT NULL AND acted_at IS NOT NULL),
members AS (
    SELECT user_id, min(acted_in) AS cohort_month,
           count(*) OVER (PARTITION BY min(acted_in)) AS cohort_size
    FROM actions GROUP BY user_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, acted_in) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM actions JOIN members USING (user_id) GROUP BY cohort_month, acted_in, cohort_size
"""

GENOME_VECTORS = f"""
WITH cells AS {part.GENOME_CELLS},
positions AS (
    SELECT movie_id, unnest((SELECT list(DISTINCT tag_id) FROM cells)) AS tag_id
    FROM (SELECT DISTINCT movie_id FROM cells))
SELECT movie_id, list(coalesce(relevance, 0) ORDER BY tag_id) AS relevances,
       count(relevance) AS num_cells, sqrt(sum(relevance * relevance)) AS norm
FROM positions LEFT JOIN cells USING (movie_id, tag_id) GROUP BY movie_id
"""

TOP_TAGS = f"""
SELECT CAST(row_number() OVER (ORDER BY round(sum(relevance), 4) DESC, tag_id) AS INTEGER) AS rank,
       tag_id, tag, sum(relevance) AS total_relevance, count(*) AS num_scores
FROM genome_scores LEFT JOIN {part.TAG_NAMES} USING (tag_id)
WHERE relevance IS NOT NULL GROUP BY tag_id, tag QUALIFY rank <= 20
"""

MOVIE_TOP_TAGS = f"""
SELECT movie_id, {part.rank("movie_id", "relevance DESC, tag_id")}, tag_id, tag, relevance
FROM {part.GENOME_CELLS} LEFT JOIN {part.TAG_NAMES} USING (tag_id) QUALIFY rank <= 5
"""

TAG_TOP_MOVIES = f"""
SELECT tag_id, {part.rank("tag_id", "relevance DESC, movie_id")}, movie_id, relevance, title,
       coalesce(num_ratings, 0) AS num_ratings, avg_rating
FROM {part.GENOME_CELLS} LEFT JOIN {part.CATALOGUE} USING (movie_id)
LEFT JOIN {part.MOVIE_AVG_RATINGS} USING (movie_id) QUALIFY rank <= 10
"""

GENRE_TAG_PROFILE = f"""
WITH cells AS (SELECT *, avg(relevance) OVER (PARTITION BY tag_id) AS overall FROM {part.GENOME_CELLS})
SELECT genre, tag_id, tag, count(*) AS num_movies, avg(relevance) AS avg_relevance,
       avg(relevance) / nullif(max(overall), 0) AS lift
FROM {part.explode_by_genre("cells")} LEFT JOIN {part.TAG_NAMES} USING (tag_id) GROUP BY genre, tag_id, tag
"""

TAG_RATING_EFFECT = f"""
SELECT tag_id, tag, count(*) AS num_movies,
       sum(relevance * avg_rating) / nullif(sum(relevance), 0) AS weighted_rating,
       {part.correlation("relevance", "avg_rating")} AS correlation
FROM {part.GENOME_CELLS} JOIN {part.MOVIE_AVG_RATINGS} USING (movie_id)
LEFT JOIN {part.TAG_NAMES} USING (tag_id) GROUP BY tag_id, tag
"""

TAG_CORRELATIONS = f"""
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS num_movies,
       {part.correlation("a.relevance", "b.relevance")} AS correlation
FROM {part.GENOME_CELLS} AS a JOIN {part.GENOME_CELLS} AS b ON a.movie_id = b.movie_id AND a.tag_id < b.tag_id
GROUP BY a.tag_id, b.tag_id HAVING count(*) >= 2
"""

FREE_TAG_VOCABULARY = f"""
SELECT term, count(*) AS num_uses, count(DISTINCT user_id) AS num_users,
       count(DISTINCT movie_id) AS num_movies,
       (SELECT min(tag_id) FROM genome_tags WHERE {_normalize_term("tag")} = term) AS tag_id
FROM (SELECT user_id, movie_id, {_normalize_term("tag")} AS term FROM user_tags)
WHERE term <> '' GROUP BY term
"""

RATING_AT_TAG_TIME = f"""
SELECT t.* EXCLUDE (row_no), r.rating, r.rated_at
FROM (SELECT *, row_number() OVER () AS row_no FROM user_tags) AS t
LEFT JOIN {part.TIMESTAMPED_RATINGS} AS r
ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND r.rated_at <= t.tagged_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY r.rated_at DESC, r.rating DESC) = 1
"""
