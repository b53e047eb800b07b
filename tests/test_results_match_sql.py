"""Compare each query that can be expressed in SQL against its reference SQL."""

from importlib import import_module

import pytest

from tests.support.compare import assert_matches_sql

PACKAGES = [
    "plans",
    "quality",
    "upkeep",
    "insights",
    "similarity",
    "networks",
    "streaming",
]


def find_queries_with_sql(*packages: str) -> list:
    test_cases = []
    for package in packages:
        sql_module = import_module(f"cinetally.{package}.sql")
        for name, query in vars(import_module(f"cinetally.{package}.queries")).items():
            if callable(query) and hasattr(sql_module, name.upper()):
                test_cases.append(
                    pytest.param(query, getattr(sql_module, name.upper()), id=name)
                )
    return test_cases


@pytest.mark.parametrize(("query", "sql"), find_queries_with_sql("plans"))
def test_matches_sql_on_provided_tables(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "sql"), find_queries_with_sql(*PACKAGES))
def test_matches_sql_on_edge_case_and_skewed_tables(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
