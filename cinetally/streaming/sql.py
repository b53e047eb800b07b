"""DuckDB reference queries that give the expected results of the streaming jobs in tests."""

from cinetally import sql_parts as part

_COMPLETE_RATINGS = f"(SELECT * FROM {part.USER_RATINGS} WHERE rated_at IS NOT NULL)"

STREAM_LOAD_RATINGS = f"SELECT DISTINCT * EXCLUDE (delivery) FROM {part.FILE_RATINGS}"

STREAM_SAMPLE_RATINGS = f"""
SELECT * FROM ratings WHERE movie_id IN (
    SELECT movie_id FROM movies WHERE {part.is_sampled("'42:movies:' || movie_id", 0.1)})
"""

STREAM_TAG_RATING_MATCHES = f"""
SELECT user_id, movie_id, tag, tagged_at, rating, rated_at
FROM user_tags JOIN {_COMPLETE_RATINGS} USING (user_id, movie_id)
WHERE tag IS NOT NULL AND abs(tagged_at - rated_at) <= 3600
"""

STREAM_MOVIE_RATINGS = f"""
SELECT movie_id, avg_rating, num_ratings, max(rated_at) AS last_rated_at, genres
FROM {part.movie_ratings("movies", "ratings")} JOIN ratings USING (movie_id)
WHERE rating IS NOT NULL GROUP BY ALL
"""

STREAM_GENRE_RATINGS = f"SELECT * FROM {part.genre_ratings('movies', 'ratings')}"

STREAM_TAG_RELEVANCE = f"""
SELECT tag_id, tag, sum(relevance) AS total_relevance, count(relevance) AS num_scores
FROM {part.TAG_NAMES} FULL JOIN genome_scores USING (tag_id) GROUP BY ALL
"""

STREAM_ONE_VOTE_PER_USER = f"""
SELECT movie_id, count(*) AS num_voters, avg(vote) AS avg_rating,
       CAST(sum(num_rows - 1) AS BIGINT) AS num_superseded
FROM (SELECT movie_id, first(rating ORDER BY rated_at DESC, rating DESC) AS vote,
             count(*) AS num_rows
      FROM {_COMPLETE_RATINGS} GROUP BY user_id, movie_id)
GROUP BY movie_id
"""

STREAM_TRENDING_MOVIES = f"""
SELECT window_start, {part.rank("window_start", "count(*) DESC, movie_id")}, movie_id,
       count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT *, CAST(floor(rated_at / 604800) - unnest([0, 1, 2, 3]) AS BIGINT) * 604800
                AS window_start
      FROM {part.TIMESTAMPED_RATINGS})
GROUP BY window_start, movie_id QUALIFY rank <= 5
"""

STREAM_RATING_SESSIONS = f"""
WITH pauses AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM {_COMPLETE_RATINGS}),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM pauses)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS num_ratings,
       avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
"""

STREAM_DAILY_RATINGS_WITH_CUTOFF = f"""
WITH counted AS (SELECT * FROM {part.FILE_RATINGS} WHERE rated_at BETWEEN 0 AND 253402300799),
marked AS (
    SELECT *, coalesce(rated_at + 604800 < (
        SELECT max(e.rated_at) FROM counted AS e WHERE e.delivery < c.delivery), false) AS late
    FROM counted AS c)
SELECT {part.utc_date("rated_at")} AS rating_day, count(*) FILTER (NOT late) AS num_ratings,
       avg(rating) FILTER (NOT late) AS avg_rating, count(*) FILTER (late) AS num_late
FROM marked GROUP BY rating_day
"""
