"""Tests for restarting streaming jobs after a stop between micro-batches or a mid-batch failure."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cinetally import schemas
from cinetally.functions.times import DAY, WEEK
from cinetally.plans.samples import SampleDesign
from cinetally.session import scoped_settings
from cinetally.streaming import ingest, inputs, reports, votes, windows
from tests.support.compare import assert_rows_equal
from tests.support.data import create_arrow_table, create_df, write_export
from tests.support.faults import interrupted_write


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamInputDirectory:
    """A streaming source directory that tests add Parquet files to."""

    def __init__(self, spark, parent_dir, table):
        self.folder = parent_dir / table
        self.schema = schemas.TABLE_SCHEMAS[table]
        self.numbers = count()
        self.folder.mkdir()
        self.stream = inputs.read_table_stream(spark, str(self.folder), self.schema)

    def add(self, *rows):
        staging_path = self.folder / "_arriving"
        pq.write_table(create_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture
def ratings(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path, "ratings")


@pytest.fixture
def run(spark, tmp_path):
    """Start a new job instance in the test's job directory and process all available input."""

    def run_to_completion(job_class, *job_inputs):
        job = job_class(spark, str(tmp_path / "job"))
        job.start(*job_inputs)
        job.wait()
        return job

    return run_to_completion


@pytest.fixture
def fail_then_run(run):
    """Inject a failure when the job writes to the given table, then restart the job."""

    def fail_and_restart(table_name, write_completed, *job_args):
        with interrupted_write(table_name, write_completed), pytest.raises(
            StreamingQueryException
        ):
            run(*job_args)
        return run(*job_args)

    return fail_and_restart


def test_genre_report_replaces_stale_averages(spark, ratings, run, fail_then_run):
    movies_df = create_df(spark, "movies", [(1, "A", "X|Y"), (2, "B", "X")])
    job_args = (reports.StreamingGenreReport, ratings.stream, movies_df)
    ratings.add((1, 1, 1.0, 50), (1, 2, 2.0, 60))
    assert_rows_equal(run(*job_args).result(), [("X", 1.5, 2, 2), ("Y", 1.0, 1, 1)])
    ratings.add((2, 1, 5.0, 10))
    fail_then_run("genre_ratings", False, *job_args)
    ratings.add((None, 1, 3.0, None), (1, 9, 4.0, 1), (1, 2, None, 99))
    job = run(*job_args)
    assert_rows_equal(
        job.result(), [("X", 2.5, 2, 4), ("Y", 3.0, 1, 3), ("null", 4.0, 1, 1)]
    )
    assert_rows_equal(
        job.movie_table.read().drop("bucket"),
        [(1, 3.0, 3, 50, "X|Y"), (2, 2.0, 1, 60, "X"), (9, 4.0, 1, 1, "null")],
    )


def test_running_job_publishes_as_files_arrive(spark, tmp_path, ratings):
    job = reports.StreamingMovieReport(
        spark, str(tmp_path / "job"), {"processingTime": "1 second"}
    )
    job.start(ratings.stream, create_df(spark, "movies", [(1, "A", "X")]))
    try:
        assert job.result().isEmpty()
        ratings.add((1, 1, 4.0, 50))
        job.queries[0].processAllAvailable()
        assert_rows_equal(job.result(), [(1, 4.0, 1, 50, "X")])
    finally:
        job.stop()
    assert spark.streams.active == []


def test_tag_report_counts_replayed_batch_once(spark, tmp_path, run, fail_then_run):
    scores = StreamInputDirectory(spark, tmp_path, "genome_scores")
    job_args = (
        reports.StreamingTagReport,
        scores.stream,
        create_df(spark, "genome_tags", [(1, "a"), (2, "b")]),
    )
    scores.add((1, 1, 0.25), (1, 3, None))
    fail_then_run("tag_relevance", True, *job_args)
    scores.add((None, 1, 0.5))
    assert_rows_equal(
        run(*job_args).result(),
        [(1, "a", 0.75, 2), (2, "b", None, 0), (3, None, None, 0)],
    )


def test_newer_vote_retracts_previous_vote_exactly_once(ratings, run, fail_then_run):
    job_args = (votes.OneVotePerUser, ratings.stream)
    ratings.add((1, 7, 1.0, 100), (2, 7, 3.0, 100), (2, 7, 2.0, 100))
    assert_rows_equal(run(*job_args).result(), [(7, 2, 2.0, 1)])
    ratings.add((1, 7, 5.0, 200), (2, 7, 0.5, 99), (3, 7, 4.0, 1), (4, 7, 1.0, None))
    assert_rows_equal(
        fail_then_run("movie_votes", False, *job_args).result(), [(7, 3, 4.0, 3)]
    )


def test_superseded_vote_causes_no_precision_loss_in_either_arrival_order(ratings, run):
    job_args = (votes.OneVotePerUser, ratings.stream)
    ratings.add((1, 7, 1e17, 1), (2, 7, 3.0, 1), (1, 8, 4.0, 2))
    run(*job_args)
    ratings.add((1, 8, 1e17, 1), (2, 8, 3.0, 1), (1, 7, 4.0, 2))
    assert_rows_equal(run(*job_args).result(), [(7, 2, 3.5, 1), (8, 2, 3.5, 1)])


def test_trending_movies_handles_extreme_timestamps(ratings, run):
    ratings.add((1, 7, 1.0, -(2**63)), (1, 8, 2.0, 2**63 - 1))
    job = run(windows.TrendingMovies, ratings.stream, 1)
    assert_rows_equal(job.result(), [(2**63 // WEEK * WEEK, 1, 8, 1, 2.0)])


def test_late_rating_merges_two_sessions(ratings, run, fail_then_run):
    job_args = (windows.RatingSessions, ratings.stream)
    ratings.add((1, 7, 1.0, 1000), (1, 7, 3.0, 4600), (1, 7, 5.0, 6401), (2, 7, 2.0, 0))
    assert run(*job_args).result().count() == 4
    ratings.add((1, 7, 2.0, 2800), (1, 7, 2.0, 900), (1, 7, 4.0, 6401))
    assert_rows_equal(
        fail_then_run("sessions", True, *job_args).result(),
        [(1, 900, 4600, 4, 2.0), (1, 6401, 6401, 2, 4.5), (2, 0, 0, 1, 2.0)],
    )


def test_late_ratings_update_published_ranking(ratings, run, fail_then_run):
    window_weeks, top_n = 2, 1
    job_args = (windows.TrendingMovies, ratings.stream, window_weeks, top_n)
    ratings.add((1, 7, 1.0, 0), (2, 7, 1.0, 1), (1, 8, 2.0, WEEK - 1))
    assert_rows_equal(
        run(*job_args).result(), [(-WEEK, 1, 7, 2, 1.0), (0, 1, 7, 2, 1.0)]
    )
    ratings.add((2, 8, 3.0, WEEK), (3, 8, 4.0, WEEK))
    assert_rows_equal(
        fail_then_run("trending_movies", False, *job_args).result(),
        [(-WEEK, 1, 7, 2, 1.0), (0, 1, 8, 3, 3.0), (WEEK, 1, 8, 2, 3.5)],
    )


def test_watermark_advances_per_delivery_not_per_micro_batch(
    spark, tmp_path, run, fail_then_run
):
    def write_delivery(delivery_id, file_name, *timestamps):
        lines = [f"1,7,4.0,{timestamp}" for timestamp in timestamps]
        write_export(tmp_path / "inbox" / f"delivery={delivery_id}", {file_name: lines})

    write_delivery(1, "first half", 10 * DAY)
    job_args = (
        windows.DailyRatings,
        inputs.read_delivery_stream(spark, str(tmp_path / "inbox")),
    )
    run(*job_args)
    write_delivery(1, "second half", 0)
    write_delivery(2, "whole", 3 * DAY, 3 * DAY - 1, 0)
    job = fail_then_run("days", False, *job_args)
    assert_rows_equal(
        job.result(),
        [
            (date(1970, 1, 1), 1, 4.0, 1),
            (date(1970, 1, 3), 0, None, 1),
            (date(1970, 1, 4), 1, 4.0, 0),
            (date(1970, 1, 11), 1, 4.0, 0),
        ],
    )
    assert_rows_equal(job.late_ratings().select("rated_at"), [(0,), (3 * DAY - 1,)])


def test_loader_deduplicates_across_restarts(spark, tmp_path, run):
    # The "broken" line is deliberately malformed so that it is quarantined.
    in_dir = write_export(
        tmp_path / "inbox", {"a": ["userId,movieId", ",7,4,1", "broken"]}
    )
    run(ingest.RatingLoader, inputs.read_line_stream(spark, in_dir))
    write_export(
        tmp_path / "inbox", {"b": ["guest,07,4.0,1", "2,7,4.0,1", "broken"]}, "\r\n"
    )
    job = run(ingest.RatingLoader, inputs.read_line_stream(spark, in_dir))
    assert_rows_equal(job.result(), [(None, 7, 4.0, 1), (2, 7, 4.0, 1)])
    assert_rows_equal(job.quarantined(), [("fields", "broken")] * 2)


def test_loader_treats_positive_and_negative_zero_as_duplicates(spark, tmp_path, run):
    in_dir = write_export(tmp_path / "inbox", {"a": ["1,2,0,5", "1,2,-0.0,5"]})
    assert (
        run(ingest.RatingLoader, inputs.read_line_stream(spark, in_dir))
        .result()
        .count()
        == 1
    )


def test_sampler_appends_each_row_once(spark, ratings, run):
    movies_df = create_df(spark, "movies", [(7, "A", "X")] * 2)
    job_args = (
        ingest.RatingSampler,
        ratings.stream,
        movies_df,
        SampleDesign(movie_fraction=1),
    )
    for _ in range(2):
        ratings.add((None, 7, None, 1), (1, 8, 3.0, 1))
        job = run(*job_args)
    assert_rows_equal(job.result(), [(None, 7, None, 1)] * 2)


def test_matcher_joins_rows_arriving_in_different_runs(spark, tmp_path, ratings, run):
    tags = StreamInputDirectory(spark, tmp_path, "user_tags")
    job_args = (ingest.TagRatingMatcher, tags.stream, ratings.stream)
    tags.add((1, 7, "early", 0))
    ratings.add((2, 7, 5.0, 900 * DAY))
    assert run(*job_args).result().isEmpty()
    tags.add((2, 7, "late", 900 * DAY + 3600))
    ratings.add(*[(1, 7, 1.0, timestamp) for timestamp in (-3601, -3600, 3600, 3601)])
    assert_rows_equal(
        run(*job_args).result().select("tag", "rated_at"),
        [("early", -3600), ("early", 3600), ("late", 900 * DAY)],
    )


def test_matcher_distributes_skewed_duplicate_matches_across_tasks(
    spark, tmp_path, ratings, run
):
    tags = StreamInputDirectory(spark, tmp_path, "user_tags")
    tags.add(*[(1, 7, "again", 0)] * 301)
    ratings.add(*[(1, 7, 5.0, 0)] * 403)
    matches_df = run(ingest.TagRatingMatcher, tags.stream, ratings.stream).result()
    rows_per_file = [
        num_rows
        for _, num_rows in matches_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 301 * 403 > max(rows_per_file)
    assert_rows_equal(matches_df.distinct(), [(1, 7, "again", 0, 5.0, 0)])


def test_matcher_does_not_use_state_store(spark, tmp_path, ratings):
    tags = StreamInputDirectory(spark, tmp_path, "user_tags")
    tags.add((1, 7, "", 0), (1, 7, None, 0))
    ratings.add((1, 7, None, 0), *[(user_id, 7, 5.0, 0) for user_id in range(50)])
    job = ingest.TagRatingMatcher(spark, str(tmp_path / "job"))
    job.start(tags.stream, ratings.stream)
    (query,) = job.queries
    job.wait()
    assert query.lastProgress.stateOperators == []
    assert_rows_equal(job.result(), [(1, 7, "", 0, 5.0, 0)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("table", "finished"), [("ratings", True), ("tags", False), ("matches", True)]
)
def test_matcher_emits_each_match_exactly_once_after_failure(
    spark, tmp_path, ratings, run, fail_then_run, table, finished
):
    tags = StreamInputDirectory(spark, tmp_path, "user_tags")
    job_args = (ingest.TagRatingMatcher, tags.stream, ratings.stream)
    tags.add((1, 7, "first", 0))
    ratings.add((1, 7, 1.0, 10))
    run(*job_args)
    tags.add((1, 7, "second", 20))
    ratings.add((1, 7, 1.0, 10), (1, 7, 2.0, -30))
    assert_rows_equal(
        fail_then_run(table, finished, *job_args).result().select("tag", "rating"),
        [(tag, rating) for tag in ("first", "second") for rating in (1.0, 1.0, 2.0)],
    )
