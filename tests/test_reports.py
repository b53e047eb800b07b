"""End-to-end tests for the report tasks and their exact output text. All rows are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from cinetally.plans import reports
from cinetally.session import scoped_settings
from cinetally.sinks.quarantine import MalformedInputError, quarantine_path
from cinetally.sinks.text import write_movie_report
from cinetally.sources import export
from cinetally.sources.lines import read_numbered_lines
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df, read_output_lines, write_export
from tests.support.faults import SimulatedCrash
from tests.support.worked_example import EXPECTED, INPUT_FILES


@pytest.fixture
def out(tmp_path):
    """Create an output directory with a completed previous run and an unrelated subdirectory."""
    for name in (*EXPECTED, "unrelated"):
        write_export(
            tmp_path / "out" / name, {"part-00000": ["earlier"], "_SUCCESS": []}
        )
    return tmp_path / "out"


def create_export_with_extra_lines(tmp_path, **extra_lines):
    """Write the example export, appending extra lines to the file of each named table."""
    files = {
        file.name: INPUT_FILES[file.name] + extra_lines.get(file.table, [])
        for file in export.CORE_FILES
    }
    return write_export(tmp_path / "in", files)


def read_report_outputs(out_dir):
    return {name: read_output_lines(out_dir / name) for name in EXPECTED}


@pytest.mark.parametrize(("first_line", "line_end"), [(0, "\n"), (1, "\r\n")])
def test_all_reports_with_and_without_headers(
    spark, tmp_path, out, first_line, line_end
):
    files = {name: lines[first_line:] for name, lines in INPUT_FILES.items()}
    reports.write_reports(
        spark, "all", write_export(tmp_path / "in", files, line_end), str(out)
    )
    assert read_report_outputs(out) == EXPECTED
    assert read_output_lines(out / "unrelated") == ["earlier"]


def test_genre_report_handles_edge_cases(spark, tmp_path, out):
    movies = [
        "2,Again,Horror",
        "96,X,",
        "97,X,1984",
        "98,X,Noir|Noir|",
        "99,Y,|Sci:Fi ",
    ]
    ratings = ["1,96,2,1", "1,97,1.5,1", "4,1,abc,0", ""]
    in_dir = create_export_with_extra_lines(tmp_path, movies=movies, ratings=ratings)
    reports.write_reports(spark, "gr", in_dir, str(out))
    assert read_output_lines(out / "genre_rating") == [
        ":4.5,1,2",
        "(no genres listed):2.5,1,1",
        "1984:1.5,1,1",
        "Comedy:4.0,1,3",
        "Drama:4.0,1,3",
        "Horror:1.0,1,1",
        "Noir:3.0,2,2",
        "Sci:Fi :4.5,1,2",
        "null:2.0,1,1",
    ]
    assert read_output_lines(out / "tags_genome") == ["earlier"]


def test_tag_report_handles_edge_cases(spark, tmp_path, out):
    tags = ["20,1.5", '21,"slow, quiet"', "22,"]
    scores = ["1,11,2.5E-4", "1,3,", "1,021,0.5,"]
    in_dir = create_export_with_extra_lines(
        tmp_path, genome_tags=tags, genome_scores=scores
    )
    reports.write_reports(spark, "gt", in_dir, str(out))
    assert read_output_lines(out / "tags_genome")[2:] == [
        "11\tunscored\t2.5E-4",
        "2\t24/7\t0.125",
        "20\t1.5\t0.375",
        "21\tslow, quiet\t0.5",
        "22\t",
        "3\tbased on:play\t1.0",
    ]
    assert read_output_lines(out / "genre_rating") == ["earlier"]


def test_header_only_files_produce_empty_reports(spark, tmp_path, out):
    files = {name: lines[:1] for name, lines in INPUT_FILES.items()}
    reports.write_reports(spark, "all", write_export(tmp_path / "in", files), str(out))
    assert read_report_outputs(out) == dict.fromkeys(EXPECTED, [])
    assert reports.read_all_reports(spark, str(out)).isEmpty()


def test_strict_mode_quarantines_then_fails_before_writing_reports(
    spark, tmp_path, out
):
    in_dir = create_export_with_extra_lines(
        tmp_path, movies=["abc,X,Drama"], ratings=["1,2", "1,2", "1,2,n/a,3"]
    )
    with pytest.raises(MalformedInputError, match="abc,X,Drama"):
        reports.write_reports(spark, "all", in_dir, str(out), strict=True)
    assert read_report_outputs(out) == dict.fromkeys(EXPECTED, ["earlier"])
    quarantined_df = spark.read.parquet(quarantine_path(str(out), export.RATINGS))
    assert_rows_equal(quarantined_df, [("fields", "1,2", 2), ("value", "1,2,n/a,3", 1)])


def test_strict_mode_tolerates_unparseable_rating(spark, tmp_path, out):
    in_dir = create_export_with_extra_lines(tmp_path, ratings=["1,2,n/a,3"])
    reports.run_movie_stage(spark, in_dir, str(out), strict=True)
    assert read_output_lines(out / "genre_join_rating") == EXPECTED["genre_join_rating"]


def test_unknown_task_or_missing_file_writes_nothing(spark, tmp_path, out):
    in_dir = write_export(
        tmp_path / "in", {k: v for k, v in INPUT_FILES.items() if "tags" not in k}
    )
    with pytest.raises(ValueError, match="unknown task"):
        reports.write_reports(spark, "genres", in_dir, str(out))
    with pytest.raises(FileNotFoundError, match="genome-tags.csv"):
        reports.write_reports(spark, "all", in_dir, str(out))
    assert read_report_outputs(out) == dict.fromkeys(EXPECTED, ["earlier"])


def test_resume_reruns_only_incomplete_stage(spark, tmp_path):
    saved_lines = ["1:0.30000000000000004,3,A:b,c|D", "", "2:1.0,1,D"]
    write_export(
        tmp_path / "genre_join_rating", {"part-00000": saved_lines, "_SUCCESS": []}
    )
    write_export(tmp_path / "genre_rating", {"part-00000": ["half written"]})
    assert reports.resume_genre_task(spark, str(tmp_path)) == ["genre_rating"]
    assert read_output_lines(tmp_path / "genre_rating") == [
        "A:b,c:0.30000000000000004,1,3",
        "D:0.65,2,4",
    ]
    assert read_output_lines(tmp_path / "genre_join_rating") == saved_lines
    assert reports.resume_genre_task(spark, str(tmp_path)) == []

    reports.run_movie_stage(
        spark, create_export_with_extra_lines(tmp_path), str(tmp_path)
    )
    assert reports.resume_genre_task(spark, str(tmp_path)) == ["genre_rating"]
    assert read_output_lines(tmp_path / "genre_rating") == EXPECTED["genre_rating"]


@pytest.mark.parametrize(
    "step", ["plans.reports.checkpoint", "sinks.quarantine.write_table"]
)
def test_resume_after_crash_ignores_stale_output_of_previous_run(
    spark, tmp_path, out, step
):
    old_in_dir = write_export(
        tmp_path / "older", {"movies.csv": ["1,A,Old"], "ratings.csv": ["1,1,1"]}
    )
    reports.write_reports(spark, "gr", old_in_dir, str(out))
    with patch(f"cinetally.{step}", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        reports.write_reports(
            spark, "gr", create_export_with_extra_lines(tmp_path), str(out)
        )
    assert (
        len(
            reports.resume_genre_task(
                spark, str(out), create_export_with_extra_lines(tmp_path)
            )
        )
        == 2
    )
    assert read_output_lines(out / "genre_rating") == EXPECTED["genre_rating"]


def test_rating_format_variants_are_aggregated_before_shuffle(spark):
    variants = ["7,4,1", "07,4.0,2", "+7,4.00,", "7,40e-1", "7, 4 ,x,extra"]
    lines = [
        (f"{user_id},{variant}",) for user_id in range(100) for variant in variants
    ]
    aggregated_df = reports.aggregate_rating_lines(
        create_df(spark, "line string", lines)
    )
    assert_rows_equal(aggregated_df, [("good", 7, None, 2000.0, 500)])


def test_resume_requires_input_when_first_stage_is_incomplete(spark, tmp_path):
    write_export(tmp_path / "genre_join_rating", {"part-00000": ["1:4.0,3,Comedy"]})
    with pytest.raises(FileNotFoundError):
        reports.resume_genre_task(spark, str(tmp_path))
    rerun_stages = reports.resume_genre_task(
        spark, str(tmp_path), create_export_with_extra_lines(tmp_path)
    )
    assert {name: read_output_lines(tmp_path / name) for name in rerun_stages} == {
        name: EXPECTED[name] for name in ("genre_join_rating", "genre_rating")
    }


def test_corrupt_report_line_raises(spark, out):
    with pytest.raises(PySparkException, match="damaged report line: earlier"):
        reports.read_movie_report(spark, str(out)).collect()


def test_order_and_line_numbers_are_preserved_across_files_and_splits(spark, tmp_path):
    movie_ids = sorted((n * 7919) % 10007 - 500 for n in range(2000))
    schema = "movie_id long, avg_rating double, num_ratings long, genres string"
    report_df = create_df(
        spark, schema, [(movie_id, movie_id / 7, 1, "A") for movie_id in movie_ids]
    ).repartition(5)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with scoped_settings(spark, small_partition_conf):
        write_movie_report(report_df, str(tmp_path / reports.MOVIE_REPORT))
        assert len(list((tmp_path / reports.MOVIE_REPORT).glob("part-*"))) > 1
        expected = [
            (movie_id, movie_id / 7, 1, "A", n)
            for n, movie_id in enumerate(movie_ids, 1)
        ]
        assert_rows_equal(
            reports.read_movie_report(spark, str(tmp_path)), expected, tolerance=0
        )


def test_line_numbers_are_stable_when_parallelism_changes(spark, tmp_path):
    write_export(tmp_path, {"part-00000": [str(n) for n in range(1, 5001)]})
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    with scoped_settings(
        spark, {"spark.sql.files.openCostInBytes": "0", parallelism_key: "4"}
    ):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
        spark.conf.set(parallelism_key, "7")
        assert (
            numbered_df.inputFiles() == []
        ), "a second scan would cut the file differently"
        assert_rows_equal(numbered_df, [(str(n), n) for n in range(1, 5001)])
