"""Tests that high-cardinality aggregations scale their partition count with the input size."""

import re

import pytest

from cinetally.cli import available_queries
from cinetally.session import scoped_settings
from tests.support.compare import assert_rows_equal
from tests.support.data import write_data_folder


@pytest.mark.usefixtures("as_if_large")
def test_rating_bursts_scales_partitions_for_join_and_distinct_user_count(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("cinetally.insights.movies.materialize", lambda df: df)
    ratings = [
        (i % 10 or None, movie_id, 5.0, i) for movie_id in range(100) for i in range(20)
    ]
    data_dir = write_data_folder(tmp_path, ratings=ratings)
    with scoped_settings(spark, {"spark.cinetally.taskRows": "100"}):
        bursts_df = available_queries()["rating_bursts"](spark, data_dir)
    bursts_df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert set(re.findall(r"hashpartitioning\(movie_id, day, (\d+)\)", plan)) == {"20"}
    assert "hashpartitioning(movie_id, day, user_id, 20)" in plan
    assert_rows_equal(bursts_df.select("num_ratings", "num_users"), [(20, 9)] * 100)
