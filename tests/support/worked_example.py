"""A small synthetic export with hand-computed expected reports.

All values are exactly representable in binary floating point.
"""

INPUT_FILES = {
    "movies.csv": [
        "movieId,title,genres",
        "1,Alpha (1990),Comedy|Drama",
        '2,"Beta, The (1991)",Comedy',
        "3,Gamma à Paris (1992),Western",
        '10,"Delta ""D"", A (1993)",(no genres listed)',
    ],
    "ratings.csv": [
        "userId,movieId,rating,timestamp",
        "1,1,5.0,1000000000",
        "2,1,4.0,1000000001",
        "3,1,3.0,1000000002",
        "1,2,1.0,1000000003",
        "2,10,2.5,1000000004",
        "1,98,3.0,1000000005",
        "2,99,4.0,1000000006",
        "3,99,5.0,1000000007",
    ],
    "genome-tags.csv": [
        "tagId,tag",
        "1,042",
        "2,24/7",
        "3,based on:play",
        "10,1880s",
        "11,unscored",
    ],
    "genome-scores.csv": [
        "movieId,tagId,relevance",
        "1,1,0.25",
        "2,1,0.5",
        "1,2,0.125",
        "2,2,-0.5",
        "1,3,1.0",
        "2,3,.5",
        "1,10,0.75",
        "2,10,0.5,extra",
        "1,20,0.375",
    ],
}

# Comedy is 2.5, the unweighted mean of its two per-movie means; weighting by rating count would give 3.25.
EXPECTED = {
    "genre_join_rating": [
        "1:4.0,3,Comedy|Drama",
        "2:1.0,1,Comedy",
        "10:2.5,1,(no genres listed)",
        "98:3.0,1,null",
        "99:4.5,2,null",
    ],
    "genre_rating": [
        "(no genres listed):2.5,1,1",
        "Comedy:2.5,2,4",
        "Drama:4.0,1,3",
        "null:3.75,2,3",
    ],
    "tags_genome": [
        "1\t042\t0.75",
        "10\t1880s\t0.75",
        "11\tunscored\t",
        "2\t24/7\t0.125",
        "20\t0.375",
        "3\tbased on:play\t1.0",
    ],
}
