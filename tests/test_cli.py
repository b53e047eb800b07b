"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from cinetally.cli import main
from cinetally.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.data import read_output_lines, write_data_folder, write_export
from tests.support.worked_example import EXPECTED, INPUT_FILES

pytestmark = pytest.mark.usefixtures("spark")


def test_report_on_full_sample_excludes_only_unlisted_movies(tmp_path, capsys):
    in_dir = write_export(tmp_path / "in", INPUT_FILES)
    sample_dir = tmp_path / "cut"
    out_dir = tmp_path / "out"
    assert (
        main(
            ["sample", in_dir, str(sample_dir), "--movies=1", "--tags=1", "--scores=1"]
        )
        == 0
    )
    assert main(["report", "gr", str(sample_dir), str(out_dir), "--strict"]) == 0
    expected_lines = [
        line for line in EXPECTED["genre_rating"] if not line.startswith("null:")
    ]
    assert read_output_lines(out_dir / "genre_rating") == expected_lines
    assert main(["resume", str(out_dir)]) == 0
    assert "nothing left to do" in capsys.readouterr().out


def test_load_writes_queryable_data_dir(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    assert main(["load", write_export(tmp_path / "in", INPUT_FILES), data_dir]) == 0
    assert main(["run", "genre_ratings", data_dir, "--out-dir", out_dir]) == 0
    result_df = spark.read.parquet(f"{out_dir}/result.parquet")
    assert_rows_equal(result_df.filter("genre = 'Comedy'"), [("Comedy", 2.5, 2, 4)])


def test_intake_prints_version_path_readable_as_data_dir(spark, tmp_path, capsys):
    in_dir = write_export(
        tmp_path / "in", INPUT_FILES | {"tags.csv": [], "links.csv": ["1,001,1"]}
    )
    assert (
        main(
            ["intake", in_dir, write_data_folder(tmp_path / "data"), f"{tmp_path}/new"]
        )
        == 0
    )
    links_df = read_table(spark, capsys.readouterr().out.strip(), "movie_links")
    assert_rows_equal(links_df, [(1, "001", 1)])


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    base_dir = str(tmp_path)
    args_by_error = {
        "missing input": ["report", "all", base_dir, f"{base_dir}/out"],
        "fraction": ["sample", base_dir, f"{base_dir}/out", "--movies=2"],
        "unknown query": ["run", "nothing", base_dir],
        "would overwrite": [
            "run",
            "extract_genre_subset",
            base_dir,
            "--out-dir",
            f"{base_dir}/",
        ],
    }
    for message, args in args_by_error.items():
        assert main(args) == 1
        assert message in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "unweighted mean of its movies' means" in capsys.readouterr().out
