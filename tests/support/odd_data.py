"""Small test tables covering the edge cases that can occur in real data.

All rows are synthetic, and the malformed lines are intentional. The data is skewed: one movie has a
third of the ratings, one user rates every movie, and one row is duplicated hundreds of times.
"""

import random

MAX_LONG = 2**63 - 1
START_TIMESTAMP = 1_600_000_000
SECONDS_PER_DAY = 86_400

HOT_MOVIE_ID = 7
MOVIE_IDS = [*range(1, 61), -4, 2_341, 5_000_000_001, MAX_LONG]
USER_IDS = [*range(1, 49), -3, MAX_LONG]
TAG_IDS = [1, 2, 3, 4, 5, 10, 11, 20, 100, 362, -1, 5_000_000_002]

GENRES = [
    *["Suspense", "Caper|Suspense", "Fable", "Caper|Fable|Quest", "Quest|Caper"] * 3,
    *[
        None,
        "",
        "|",
        "||",
        "|Caper",
        "Caper||Fable",
        "Caper|Caper",
        "Fable||",
        "suspense",
    ],
    *[
        " Suspense",
        "Quest ",
        "1984",
        "Saga:Serial",
        "Slow, quiet",
        'So "dark"',
        '"Fable"',
        "null",
    ],
    *[
        "(no genres listed)",
        "Rêverie|物語",
        "\U0001f3ac|\uffee",
        "*",
        "Tab\there",
        "a\u2028b",
    ],
]
TITLES = [
    *[
        None,
        "",
        " ",
        "Plain",
        "Twice (1990)",
        " TWICE (1990) ",
        "Twíce (1990)",
        "Old (0042)",
    ],
    *[
        'Quoted "X", The (2001)',
        '"',
        '""',
        '"Whole"',
        'Back\\slash, \\" (1975)',
        "#Hash (1999)  ",
    ],
    *[
        "Range (1991–1993)",
        "Digits (١٩٩٠)",
        "Break (1980)\u2028",
        "Long " * 300 + "(2020)",
    ],
]
TAG_NAMES = [
    *[
        (1, "042"),
        (2, "24/7"),
        (2, "another"),
        (3, "slow, quiet"),
        (4, 'say "hi"'),
        (5, None),
    ],
    *[
        (10, "Café"),
        (10, "Café"),
        (11, "café"),
        (362, ""),
        (100, " padded\t"),
        (-1, "042"),
    ],
    (77, "unscored"),
]
FREE_TAGS = [
    *[
        None,
        "",
        " \t ",
        "Café",
        "cafe\u0301",
        " CAFÉ ",
        "cafe",
        "slow,  quiet",
        "Slow,\tquiet",
    ],
    *["042", "padded", "no\u00a0break", "word " * 400],
]
EDGE_CASE_MOVIE_LINES = [
    *[
        "movieId,title,genres",
        "",
        "\r",
        " ",
        "8",
        "9,No genres",
        ",No id,Fable",
        "x1,Bad,Fable",
    ],
    *[
        "9223372036854775808,Too large,Fable",
        "0012,Padded,Quest\r",
        "+13,Signed,Quest",
        "14,,",
    ],
    *[
        " 15,Spaced,Quest",
        "16,Loose, comma (1990),Caper",
        '17,"",Caper',
        '18,",Caper',
        "19;a;b",
    ],
    *[
        "٢٠,Other digits,Caper",
        "21\u2028,Line break,Caper",
        "900,Brand new (2025),Fable|",
        ",,",
    ],
]
EDGE_CASE_RATING_LINES = [
    *[
        "userId,movieId,rating,timestamp",
        "userId,3,4.5,1",
        "",
        "\r",
        "1,2",
        "1;2;3.0;4",
        "2,3,4.0",
    ],
    *["guest,0003,5.0,1600000000\r", ",3,4.0,", "2,3,4.0,1600000000,app"],
    *[
        f"2,{movie_id},4.0,1"
        for movie_id in ("", "m2", " 3", "3.0", MAX_LONG, MAX_LONG + 1)
    ],
    *[
        f"1,2,{rating},4"
        for rating in ("", "NaN", "Infinity", "1e999", "4d", ".", "0x1p2", "4.0x")
    ],
    *[f"1,2,{rating},4" for rating in (" 4.5 ", "\t4.5", "5.", ".5", "-1", "45E-1")],
    *[
        f"2,3,4.0,{ts}"
        for ts in (-1, 253402300799, 253402300800, "2022-01-23T22:17:31")
    ],
]
TAG_LINES = [
    *[
        "tagId,tag\r",
        "TAGID,TAG",
        "tagid",
        "",
        "1,Café\r",
        "2,042",
        "2,041",
        '3,"slow, quiet"',
    ],
    *[
        '4,"say ""hi"""',
        "5,",
        "10,loose, comma",
        "011, padded\t",
        "20",
        ",no id",
        "t9,bad id",
    ],
    *['100,""', "78,unscored", "79,", "362,fresh", "tagIdx,near header"],
]
EDGE_CASE_SCORE_LINES = [
    *[
        "movieId,tagId,relevance\r",
        "movieId,2,0.5",
        "",
        ",,,",
        "1",
        "1,2",
        "1,2,0.5,draft",
    ],
    *[
        ",2,0.125",
        "m1,2,0.125",
        "1,t2,0.5",
        "1,002,0.75\r",
        "1,,0.5",
        "1,2,0.25,,",
        "1,555,0.5",
    ],
    *[
        f"1,2,{relevance}"
        for relevance in (
            "",
            ".5",
            "+1",
            "-0.5",
            " 0.5",
            "0.5 ",
            "2.5E-4",
            "5%",
            "1e999",
        )
    ],
]
USER_TAG_LINES = [
    *[
        "userId,movieId,tag,timestamp\r",
        "userId,2,x,1",
        "",
        "1,2,short",
        "1;2;x;3",
        "1,m2,x,3",
    ],
    *[
        '1,2,"a, ""b""",3',
        "1,2,loose, comma,3\r",
        '1,2,"open,3',
        ",002,007,",
        "x,2,null,soon",
    ],
    *[
        "1,2,,3",
        '1,2,"",3',
        "1,2, \t,3",
        "1,807,back\\slash,3",
        f"999,805,lonely,{START_TIMESTAMP}",
    ],
]
LINK_LINES = [
    *[
        "movieId,registryCode,archiveId",
        "",
        "1,0042",
        "x,1,1",
        "1;2;3",
        "020,0001,\r",
        "21,,5",
    ],
    *['22,"0042",x', "22,42 ,007,extra", '808,"",', f"{MAX_LONG + 1},1,1"],
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all twelve tables, keyed by table name."""
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    return {
        "movies": _generate_movies(rng),
        "ratings": ratings,
        "genome_tags": TAG_NAMES,
        "genome_scores": _scores(rng),
        "user_tags": _generate_user_tags(rng, ratings),
        "movie_links": _generate_links(),
        "movie_lines": _add_line_numbers(_generate_movie_lines(rng)),
        "rating_lines": _generate_rating_lines(rng, ratings),
        "genome_tag_lines": _add_line_numbers(TAG_LINES),
        "genome_score_lines": _add_line_numbers(_generate_score_lines(rng)),
        "user_tag_lines": _add_line_numbers(USER_TAG_LINES * 2),
        "movie_link_lines": _add_line_numbers(LINK_LINES * 2),
    }


def _add_line_numbers(lines: list[str]) -> list[tuple]:
    return [(3 * position + 1, line) for position, line in enumerate(lines)]


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.03 else value


def _generate_movies(rng: random.Random) -> list[tuple]:
    catalog_ids = [
        movie_id for movie_id in MOVIE_IDS if movie_id not in (2, 30, 31)
    ] + [800, 801]
    titles = TITLES + [f"Film {n} ({1950 + n})" for n in range(len(catalog_ids))]
    rows = [
        (movie_id, titles[n], GENRES[n % len(GENRES)])
        for n, movie_id in enumerate(catalog_ids)
    ]
    conflicting_rows = [
        (movie_id, rng.choice(TITLES), rng.choice(GENRES))
        for movie_id in catalog_ids[-15:]
    ]
    return rows + conflicting_rows + rows[:4] + [rows[5]] * 40


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rating_values = [0.5, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0] * 4 + [
        -1.0,
        0.0,
        3.3,
        10.0,
    ]

    def generate_row(user_id: int, movie_id: int, rating: float | None = None) -> tuple:
        ts = (
            START_TIMESTAMP
            + rng.choice([0, 1, 29, 31, 95, 400]) * SECONDS_PER_DAY
            + 900 * rng.randrange(12)
        )
        ts = rng.choice([ts] * 30 + [ts + 1, 0, -1, -SECONDS_PER_DAY - 1])
        rating = rng.choice(rating_values) if rating is None else rating
        user_id, rating, ts = (
            _maybe_null(rng, field) for field in (user_id, rating, ts)
        )
        return user_id, movie_id, rating, ts

    rows = [
        generate_row(user_id, movie_id, {3: 3.3, 4: 4.1}.get(movie_id))
        for user_id in USER_IDS
        for movie_id in MOVIE_IDS
        if user_id == 1 or rng.random() < (0.85 if 0 < movie_id <= 28 else 0.15)
    ]
    rows += [(60, *row[1:]) for row in rows if row[0] == 2] + rng.sample(rows, 60)
    rows += [generate_row(rng.randrange(100, 300), HOT_MOVIE_ID) for _ in range(350)]
    rows += [generate_row(1, HOT_MOVIE_ID) for _ in range(200)] + [
        (1, HOT_MOVIE_ID, 5.0, START_TIMESTAMP + SECONDS_PER_DAY)
    ] * 300
    rows += [(5, 700, None, START_TIMESTAMP), (None, 701, 2.0, None)]
    rng.shuffle(rows)
    return rows


def _scores(rng: random.Random) -> list[tuple]:
    def generate_relevance(tag_id: int) -> float:
        return {20: 0.1, 100: 0.0}.get(
            tag_id, rng.choice([round(rng.random(), 4)] * 9 + [0.5, -0.25])
        )

    cells = [(m, t) for m in [*MOVIE_IDS[:45], MAX_LONG, 802] for t in TAG_IDS]
    sampled_cells = [cell for cell in cells if rng.random() < 0.9] + rng.sample(
        cells, 40
    )
    rows = [
        (_maybe_null(rng, m), t, _maybe_null(rng, generate_relevance(t)))
        for m, t in sampled_cells
    ]
    edge_case_rows = [
        (803, 1, None),
        (804, 1, 0.0),
        (1, 66, None),
        (None, 67, 1.5),
        (2, 68, 1e-7),
    ]
    return rows + rows[:20] + edge_case_rows + [(HOT_MOVIE_ID, 1, 0.75)] * 300


def _generate_user_tags(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    time_offsets = [0, 1, -1, 3600, -3600, 3601, -3601, 1800, 40 * SECONDS_PER_DAY]
    rows = [
        (
            user_id,
            movie_id,
            rng.choice(FREE_TAGS),
            None if ts is None else ts + rng.choice(time_offsets),
        )
        for user_id, movie_id, _, ts in rng.sample(ratings, 200)
    ]
    return (
        rows
        + rows[:15]
        + [(999, 805, "lonely", START_TIMESTAMP - 700 * SECONDS_PER_DAY)]
    )


def _generate_links() -> list[tuple]:
    chained_rows = [
        (movie_id, f"{movie_id // 2:07d}", (movie_id + 1) // 2)
        for movie_id in range(34, 50)
    ]
    edge_case_rows = [
        (1, "", None),
        (3, "", None),
        (20, "007", 900),
        (21, "7", 901),
        (22, None, 7),
    ]
    orphan_and_duplicate_rows = [
        (806, None, 901),
        (23, "0000099", None),
        (23, "0000099", None),
    ]
    return (
        chained_rows
        + edge_case_rows
        + orphan_and_duplicate_rows
        + [(1_000 + n, "0000000", None) for n in range(30)] * 4
    )


def _generate_movie_lines(rng: random.Random) -> list[str]:
    def format_line(movie_id: int, title: str | None, genres: str | None) -> str:
        quoted_title = '"' + (title or "").replace('"', '""') + '"'
        return f"{movie_id},{quoted_title},{genres or ''}" + rng.choice(["", "\r"])

    lines = [format_line(*row) for row in _generate_movies(random.Random(7))[20:75]]
    return EDGE_CASE_MOVIE_LINES + lines + EDGE_CASE_MOVIE_LINES[:8]


def _generate_rating_lines(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    rows = []
    for batch_id in (1, 2, 3, 5, 12):
        for user_id, movie_id, rating, ts in rng.sample(
            [row for row in ratings if None not in row], 120
        ):
            recent_ts = (
                START_TIMESTAMP
                + (420 + 10 * batch_id - rng.randrange(22)) * SECONDS_PER_DAY
            )
            ts = rng.choice([ts, ts - 1, ts + 1, recent_ts, recent_ts, recent_ts])
            line = (
                f"{user_id},{movie_id},{rng.choice([rating, 4.5])},{ts}"
                + rng.choice(["", "\r"])
            )
            rows.append((batch_id, line))
    rows += [(12, line) for line in EDGE_CASE_RATING_LINES * 2] + [
        (12, "5,2341,4.0,1"),
        (13, ""),
    ]
    return [(2 * position, *row) for position, row in enumerate(rows)]


def _generate_score_lines(rng: random.Random) -> list[str]:
    lines = [f"{m},{t},{rng.random():.4f}" for m in MOVIE_IDS[35:] for t in TAG_IDS]
    return EDGE_CASE_SCORE_LINES + lines + lines[:10] + EDGE_CASE_SCORE_LINES
