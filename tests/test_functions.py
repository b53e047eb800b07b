"""Tests for column expressions against hand-computed expected values."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from cinetally.functions import catalogue, draws, fields, times
from cinetally.functions.terms import term
from tests.support.data import create_df

TEXT_CASES = {
    fields.integer: {
        "0042": 42,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "", " 1", "1 ", "1.0", "1e3", "١", "1 ", None]
        ),
    },
    fields.finite_number: {
        "4": 4.0,
        ".5": 0.5,
        "5.": 5.0,
        " -2.5E-4 ": -0.00025,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "-1e999", "0.5%", "4d", ".", "\t4", "", None]
        ),
    },
    fields.unquote: {
        '"a, ""b"""': 'a, "b"',
        '""': "",
        '"': '"',
        '"a': '"a',
        'a""b': 'a""b',
    },
    fields.quote: {"plain ": "plain ", "a,b": '"a,b"', 'a"b': '"a""b"', None: None},
    catalogue.genre_labels: {
        "B|A|B": ["B", "A", "B"],
        "|A||b ||": ["", "A", "", "b "],
        "||": [],
        "": ["null"],
        None: ["null"],
    },
    catalogue.distinct_genre_labels: {"b|B|A|B": ["A", "B", "b"], "|": []},
    catalogue.release_year_text: {
        "A (1990)  ": "1990",
        "B (1980) (0042)": "0042",
        **dict.fromkeys(["C (199)", "D (1990)x", "E (1991–1993)", None]),
    },
    term: {" CAFÉ \t noir ": "café noir", "a b": "a b", " \t": None, None: None},
}

TIME_CASES = {
    times.utc_date: {
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        -1: date(1969, 12, 31),
    },
    times.utc_month: {1_709_251_199: date(2024, 2, 1), 1_709_251_200: date(2024, 3, 1)},
    times.month_label: {
        0: "1970-01",
        times.MAX_CALENDAR_SECOND: "9999-12",
        **dict.fromkeys(
            [-1, times.MAX_CALENDAR_SECOND + 1, 2**63 - 1, -(2**63), None], "unknown"
        ),
    },
}


def apply_column_function(spark, data_type, function, inputs):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_expression(spark, function):
    assert (
        apply_column_function(spark, "string", function, TEXT_CASES[function])
        == TEXT_CASES[function]
    )


@pytest.mark.parametrize("function", TIME_CASES)
def test_time_expression(spark, function):
    assert (
        apply_column_function(spark, "long", function, TIME_CASES[function])
        == TIME_CASES[function]
    )


def test_sampling_uses_md5_of_seed_salt_and_key(spark):
    def should_be_sampled(key):
        return int(hashlib.md5(f"7:salt:{key}".encode()).hexdigest()[:8], 16) < 2**31

    actual = apply_column_function(
        spark, "long", lambda key: draws.is_sampled(0.5, 7, "salt", key), range(-20, 20)
    )
    assert actual == {key: should_be_sampled(key) for key in range(-20, 20)}


def test_null_key_is_never_sampled(spark):
    actual = apply_column_function(
        spark, "long", lambda key: draws.is_sampled(1, 7, "salt", key), [None]
    )
    assert actual == {None: None}
