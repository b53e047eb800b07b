"""Tests for loading files into tables and exporting them. All malformed lines are synthetic."""

import itertools

import pytest

from cinetally.plans import loads
from cinetally.quality.validation import validate_export
from cinetally.session import scoped_settings
from cinetally.sinks.quarantine import MalformedInputError, quarantine_path
from cinetally.sources import export
from cinetally.sources.csv import read_csv
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df, read_output_lines, write_export


def test_load_overwrites_all_existing_month_partitions(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    first_dir = write_export(
        tmp_path / "first", {"ratings.csv": ["1,2,3.0,0", "1,2,3.0,never"]}
    )
    second_dir = write_export(
        tmp_path / "second", {"ratings.csv": ["4,05,4.5,1735689600", "1,2,x,3"]}
    )
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        loads.load_ratings(spark, first_dir, out_dir)
        loaded_df = loads.load_ratings(spark, second_dir, out_dir)
    assert_rows_equal(loaded_df, [(4, 5, 4.5, 1735689600, "2025-01")])
    partitions = [
        path.name
        for path in (tmp_path / "out" / "ratings.parquet").glob("rated_month=*")
    ]
    assert partitions == ["rated_month=2025-01"]
    quarantined_df = spark.read.parquet(quarantine_path(out_dir, export.RATINGS))
    assert_rows_equal(quarantined_df, [("value", "1,2,x,3", 1)])


@pytest.mark.parametrize(
    ("load", "file", "good", "bad"),
    [
        (loads.load_movies, export.MOVIES, "1,A,B", "x,A,B"),
        (loads.load_ratings, export.RATINGS, "1,1,3.0,4", "1,x,3.0,4"),
    ],
)
def test_failed_strict_load_preserves_existing_table(
    spark, tmp_path, load, file, good, bad
):
    out_dir = str(tmp_path / "out")
    existing_df = load(
        spark, write_export(tmp_path / "a", {file.name: [good]}), out_dir, strict=True
    )
    with pytest.raises(MalformedInputError):
        load(
            spark,
            write_export(tmp_path / "b", {file.name: [bad]}),
            out_dir,
            strict=True,
        )
    assert [row.movie_id for row in existing_df.collect()] == [1]


def test_strict_load_tolerates_rating_line_with_missing_fields(spark, tmp_path):
    in_dir = write_export(tmp_path / "in", {"ratings.csv": ["1,2", "1,2,3.0"]})
    assert (
        loads.load_ratings(spark, in_dir, str(tmp_path / "out"), strict=True).count()
        == 1
    )


def test_load_preserves_text_in_user_tags_and_links(spark, tmp_path):
    tag_lines = [
        '1,2,"a, ""b""",3',
        "x,02,loose, comma,",
        '1,2,"open,3',
        "1,2,,3",
        "1,2,short",
    ]
    link_lines = ["1,0042,007", '2,"42 ",x,extra', "3,,", "x,1,1"]
    in_dir = write_export(
        tmp_path / "in", {"tags.csv": tag_lines, "links.csv": link_lines}, "\r\n"
    )
    out_dir = str(tmp_path / "out")
    assert_rows_equal(
        loads.load_file(spark, export.USER_TAGS, in_dir, out_dir),
        [
            (1, 2, 'a, "b"', 3),
            (None, 2, "loose, comma", None),
            (1, 2, '"open', 3),
            (1, 2, None, 3),
        ],
    )
    links_df = loads.load_file(spark, export.MOVIE_LINKS, in_dir, out_dir)
    assert_rows_equal(links_df, [(1, "0042", 7), (2, "42 ", None), (3, None, None)])
    with pytest.raises(MalformedInputError, match="1,2,short"):
        loads.load_file(spark, export.USER_TAGS, in_dir, out_dir, strict=True)


def test_load_genome_deduplicates_tags_by_id_and_keeps_unscored_tags(spark, tmp_path):
    files = {
        "genome-tags.csv": ["1,007", "1,006", "2,unscored"],
        "genome-scores.csv": ["x,1,0.5"],
    }
    tables = loads.load_genome(
        spark, write_export(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_rows_equal(tables["genome_tags"], [(1, "007"), (2, "unscored")])
    assert_rows_equal(tables["genome_scores"], [(None, 1, 0.5)])


def test_route_files_splits_lines_into_tables_by_field_count(spark, tmp_path):
    write_export(
        tmp_path, {"a": ["1,name", "1,2,0.5", "1"], "b": [",2,,", "1,,3", "1,2,3,4"]}
    )
    tables = loads.route_files(
        spark, [str(tmp_path / "a"), str(tmp_path / "b")], str(tmp_path)
    )
    assert_rows_equal(tables["tag"], [("1", "name"), ("", "2")])
    assert_rows_equal(tables["score"], [("1", "2", "0.5"), ("1", "", "3")])


def test_export_writes_expected_csv_and_preserves_unrelated_files(spark, tmp_path):
    write_export(tmp_path, {"ratings.csv": ["earlier"], "notes.txt": ["kept"]})
    tables = {
        "movies": create_df(spark, "movies", [(1, 'A "B", C', " x "), (2, "", None)]),
        "ratings": create_df(spark, "ratings", [(None, -1, 0.1 + 0.2, None)]),
    }
    loads.export_tables(tables, str(tmp_path))
    assert read_output_lines(tmp_path / "movies.csv") == ['1,"A ""B"", C", x ', "2,,"]
    assert read_output_lines(tmp_path / "ratings.csv") == [",-1,0.30000000000000004,"]
    assert (tmp_path / "notes.txt").read_text() == "kept\n"


def test_special_characters_round_trip_through_export_and_both_readers(spark, tmp_path):
    alphabet = 'a," \\#\0é'
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [(n, title, texts[(n * 31) % len(texts)]) for n, title in enumerate(texts)]
    rows.append((-1, 'long, "quoted" ' * 20_000, "x"))
    loads.export_tables({"movies": create_df(spark, "movies", rows)}, str(tmp_path))
    assert_rows_equal(export.QUOTED_MOVIES.read(spark, str(tmp_path)), rows)
    assert_rows_equal(
        read_csv(spark, export.MOVIES.path(str(tmp_path)), export.MOVIES.schema), rows
    )


def test_validation_counts_every_line_and_quarantines_malformed_lines(spark, tmp_path):
    movie_lines = [
        "movieId,title,genres",
        "",
        "1,A,B\r",
        "1,A,B",
        "x,A,B\r",
        "x,A,B",
        "1,A",
    ]
    lines_by_file = {
        export.MOVIES: create_df(spark, "movie_lines", enumerate(movie_lines)),
        export.GENOME_TAGS: create_df(spark, "genome_tag_lines", []),
    }
    result = validate_export(lines_by_file, str(tmp_path))
    assert_rows_equal(
        result.line_counts, [("movie_lines", 2, 2, 3), ("genome_tag_lines", 0, 0, 0)]
    )
    assert_rows_equal(
        result.quarantine.drop("table_name"),
        [(4, "id", "x,A,B"), (5, "id", "x,A,B"), (6, "fields", "1,A")],
    )
