"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from cinetally.insights import queries as insights
from cinetally.insights.genome import genome_vectors
from cinetally.plans import queries as plans
from cinetally.sources import export
from cinetally.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("query", [plans.genre_ratings, plans.tag_relevance])
def test_core_queries_avoid_python_udfs_and_aggregate_before_join(
    spark, small_dir, plan_of, query
):
    plan_tree = plan_of(query(spark, small_dir)).split("\n\n")[0]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_tree)
    nodes = re.findall("Join|Aggregate|Exchange|Scan", plan_tree)
    assert [nodes[i - 1] for i, node in enumerate(nodes) if node == "Scan"] == [
        "Aggregate"
    ] * 2


def test_genre_ratings_pushes_down_filter_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(plans.genre_ratings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "movie_id:bigint,rating:double",
        "movie_id:bigint,genres:string",
    }


def test_parser_splits_each_line_once(spark, small_dir, plan_of):
    parsed_df = export.RATINGS.rows(read_table(spark, small_dir, "rating_lines"))
    assert plan_of(parsed_df).count("split(") == 1


@pytest.mark.parametrize(
    "query", [insights.top_movies_per_genre, insights.tag_top_movies]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_dir, plan_of, query
):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(query(spark, small_dir)))


def test_genome_vectors_uses_single_shuffle(spark, small_dir, plan_of):
    vectors_df, _ = genome_vectors(read_table(spark, small_dir, "genome_scores"))
    assert plan_of(vectors_df).count("hashpartitioning") == 1
