"""DuckDB reference SQL that gives the tests exact results for the similarity queries."""

from cinetally import sql_parts as part

SIMILAR_MOVIES_BY_RATINGS = f"""
WITH latest AS (
    SELECT * FROM {part.USER_RATINGS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS num_users,
           {part.correlation("a.rating", "b.rating")} AS similarity
    FROM latest AS a JOIN latest AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 10)
SELECT movie_id, {part.rank("movie_id", "round(similarity, 9) DESC, other_id")}, other_id,
       similarity, num_users
FROM pairs WHERE round(similarity, 9) > 0 QUALIFY rank <= 10
"""

RECOMMEND_BY_CO_LIKES = f"""
WITH neighbours AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS co_likes,
           {part.rank("a.movie_id", "count(*) DESC, b.movie_id")}
    FROM {part.LIKES} AS a JOIN {part.LIKES} AS b
    ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 2 QUALIFY rank <= 20),
scores AS (
    SELECT user_id, other_id AS movie_id, CAST(sum(co_likes) AS BIGINT) AS score
    FROM {part.LIKES} JOIN neighbours USING (movie_id) GROUP BY user_id, other_id)
SELECT user_id, {part.rank("user_id", "score DESC, movie_id")}, movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10
"""

FREQUENT_LIKED_SETS = f"""
WITH RECURSIVE likers AS (SELECT count(DISTINCT user_id) AS total FROM {part.LIKES}),
frequent AS (
    SELECT movie_id, list(user_id) AS fans FROM {part.LIKES} GROUP BY movie_id
    HAVING count(*) >= 20 AND 100 * count(*) >= (SELECT total FROM likers)),
grown AS (
    SELECT [movie_id] AS ids, fans FROM frequent
    UNION ALL
    SELECT list_append(ids, movie_id), list_intersect(grown.fans, frequent.fans) AS common
    FROM grown JOIN frequent ON movie_id > ids[-1]
    WHERE len(common) >= 20 AND 100 * len(common) >= (SELECT total FROM likers))
SELECT array_to_string(ids, '|') AS movie_ids, CAST(len(ids) AS INTEGER) AS set_size,
       len(fans) AS num_users, len(fans) / (SELECT total FROM likers) AS support
FROM grown WHERE len(ids) >= 2
"""

# Ground truth for the approximate search, which may miss a few of these pairs.
EXACT_TWIN_ACCOUNTS = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM {part.USER_RATINGS}) QUALIFY size >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS num_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets AS a JOIN sets AS b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
