"""Synthetic text generators for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.data import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc version row key spans kept score shard order count tokens others copy a.b".split()

_SYLLABLES = "ka lo mi ne su ta vé ro pi dü an el or is um ba".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, varied enough to avoid accidentally repeated sequences."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, each set to its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_corpus_with_duplicates(seed: int = 1) -> list[tuple[int, str | None]]:
    """Generate exact and near duplicates, varied shared passages, periodic text and empty rows."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, length) for length in (9, 10, 15, 19, 20, 21, 29, 30, 64)
    ]
    texts = [None, "", " \t\r\n", "one", "ab " * 900, "x" * 3000, "\0" * 500, "é" * 333]
    texts += [" ".join(rng.choices("ab", weights=(9, 1), k=300)) for _ in range(5)]
    texts += [generate_text(rng, 30_000)]
    for _ in range(120):
        parts = [
            rng.choice([generate_text(rng, rng.randint(1, 40)), *passages])
            for _ in range(4)
        ]
        texts.append(rng.choice([" ", "\n", " \t ", "\x0b\x0c", "\xa0"]).join(parts))
    for text in rng.sample(texts[14:], 30):
        edited = text.split(" ")
        edited.insert(rng.randrange(len(edited)), "edit")
        texts += [text, " ".join(edited), text.replace(" ", "  ")]
    texts.append(texts[13][-5000:])
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
