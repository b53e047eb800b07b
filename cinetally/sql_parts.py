"""Shared DuckDB SQL fragments used by each package's `sql` module to build reference queries.

The SQL is an independent, deliberately simple implementation of each query. Only tests run it.
"""


def integer(expr: str) -> str:
    """Parse a string as a 64-bit integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def finite_number(expr: str) -> str:
    """Parse a string as a finite double, or null if it is invalid."""
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def unquote(expr: str) -> str:
    """Strip CSV quoting from a field, converting an empty result to null."""
    return f"""nullif(CASE WHEN {expr} LIKE '"%"'
        THEN replace(substr({expr}, 2, length({expr}) - 2), '""', '"') ELSE {expr} END, '')"""


def labels(genres: str) -> str:
    """Split a pipe-delimited genres string into a list, keeping duplicates."""
    return f"string_split(nullif(rtrim(coalesce(nullif({genres}, ''), 'null'), '|'), ''), '|')"


def is_sampled(key_expr: str, fraction: float) -> str:
    """Build a deterministic sampling predicate from the hash of a key."""
    return f"CAST('0x' || substr(md5({key_expr}), 1, 8) AS BIGINT) < {int(fraction * 2**32)}"


def utc_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + CAST(floor({epoch_seconds} / 86400) AS INTEGER))"


def utc_month(epoch_seconds: str) -> str:
    """Convert epoch seconds to the first day of the UTC month."""
    return f"CAST(date_trunc('month', {utc_date(epoch_seconds)}) AS DATE)"


def release_year(title: str) -> str:
    """Extract the trailing release year from a title, as a string."""
    return rf"nullif(regexp_extract({title}, '\(([0-9]{{4}})\) *$', 1), '')"


def rank(partition_by: str, order_by: str) -> str:
    """Build a `rank` column holding the 1-based row number within each partition."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS rank"


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation, or null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def split_lines(table: str, keep_trailing: bool = True) -> str:
    """Strip trailing carriage returns and split each line on commas into the list column `f`."""
    line_expr = "rtrim(line, chr(13))"
    fields_expr = line_expr if keep_trailing else f"rtrim({line_expr}, ',')"
    return f"(SELECT * REPLACE ({line_expr} AS line), string_split({fields_expr}, ',') AS f FROM {table})"


def movie_ratings(movies: str, ratings: str) -> str:
    """Select the average rating, rating count and genres string of each rated movie."""
    return f"""(
    SELECT movie_id, avg_rating, num_ratings, coalesce(nullif(genres, ''), 'null') AS genres
    FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
          FROM {ratings} WHERE rating IS NOT NULL GROUP BY movie_id)
    LEFT JOIN (SELECT movie_id, max(genres) AS genres FROM {movies} GROUP BY movie_id)
    USING (movie_id))"""


def genre_ratings(movies: str, ratings: str) -> str:
    """Compute the mean of the per-movie average ratings for each genre."""
    return f"""(
    SELECT genre, avg(avg_rating) AS avg_rating, count(*) AS num_movies,
           CAST(sum(num_ratings) AS BIGINT) AS num_ratings
    FROM (SELECT *, unnest({labels("genres")}) AS genre FROM {movie_ratings(movies, ratings)})
    GROUP BY genre)"""


def explode_by_genre(table: str) -> str:
    """Explode each row into one row per distinct `genre` of its movie."""
    return f"""(
    SELECT r.*, unnest(list_distinct({labels("c.genres")})) AS genre
    FROM {table} AS r LEFT JOIN {CATALOGUE} AS c ON r.movie_id = c.movie_id)"""


FILE_MOVIES = f"""(
    SELECT * FROM (
        SELECT {integer("f[1]")} AS movie_id, {unquote("title")} AS title,
               nullif(f[-1], '') AS genres
        FROM (SELECT f, regexp_extract(line, ',(.*),', 1) AS title
              FROM {split_lines("movie_lines")} WHERE len(f) >= 3))
    WHERE movie_id IS NOT NULL)"""

FILE_RATINGS = f"""(
    SELECT * FROM (
        SELECT {integer("f[1]")} AS user_id, {integer("f[2]")} AS movie_id,
               {finite_number("f[3]")} AS rating, {integer("f[4]")} AS rated_at, delivery
        FROM {split_lines("rating_lines")} WHERE NOT starts_with(line, 'userId'))
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL)"""

FILE_TAGS = f"""(
    SELECT * FROM (
        SELECT {integer("f[1]")} AS tag_id, {unquote("name")} AS tag
        FROM (SELECT f, regexp_extract(line, ',(.*)', 1) AS name
              FROM {split_lines("genome_tag_lines")} WHERE len(f) >= 2))
    WHERE tag_id IS NOT NULL)"""

FILE_SCORES = f"""(
    SELECT * FROM (
        SELECT {integer("f[1]")} AS movie_id, {integer("f[2]")} AS tag_id,
               {finite_number("f[3]")} AS relevance
        FROM {split_lines("genome_score_lines", keep_trailing=False)}
        WHERE len(f) = 3 AND regexp_matches(f[3], '^[0-9]'))
    WHERE tag_id IS NOT NULL AND relevance IS NOT NULL)"""

FILE_USER_TAGS = f"""(
    SELECT * FROM (
        SELECT {integer("f[1]")} AS user_id, {integer("f[2]")} AS movie_id,
               {unquote("name")} AS tag, {integer("f[-1]")} AS tagged_at
        FROM (SELECT f, array_to_string(f[3:-2], ',') AS name FROM {split_lines("user_tag_lines")}
              WHERE len(f) >= 4 AND NOT starts_with(line, 'userId')))
    WHERE movie_id IS NOT NULL)"""

FILE_LINKS = f"""(
    SELECT * FROM (
        SELECT {integer("f[1]")} AS movie_id, {unquote("f[2]")} AS registry_code,
               {integer("f[3]")} AS archive_id
        FROM {split_lines("movie_link_lines")} WHERE len(f) >= 3)
    WHERE movie_id IS NOT NULL)"""

CATALOGUE = """(
    SELECT movie_id, max(title) AS title, max(genres) AS genres FROM movies GROUP BY movie_id)"""

MOVIE_AVG_RATINGS = """(
    SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
    FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)"""

USER_RATINGS = (
    "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL)"
)

TIMESTAMPED_RATINGS = (
    "(SELECT * FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL)"
)

LIKES = f"(SELECT DISTINCT user_id, movie_id FROM {USER_RATINGS} WHERE rating >= 4)"

TAG_NAMES = "(SELECT tag_id, max(tag) AS tag FROM genome_tags GROUP BY tag_id)"

GENOME_CELLS = """(
    SELECT movie_id, tag_id, max(relevance) AS relevance FROM genome_scores
    WHERE movie_id IS NOT NULL AND relevance IS NOT NULL GROUP BY movie_id, tag_id)"""
