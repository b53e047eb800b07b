"""The command line: the file jobs on export folders, and any query on a data folder."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from cinetally.plans import loads, reports, samples
from cinetally.session import build_session
from cinetally.sinks.tables import write_table
from cinetally.sources.tables import table_path
from cinetally.upkeep.intake import TableVersions
from cinetally.workspace import resolve_output_folder

QUERY_PACKAGES = (
    "plans",
    "quality",
    "upkeep",
    "insights",
    "similarity",
    "sketches",
    "networks",
    "learning",
    "streaming",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 for invalid input or arguments, else 0."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"cinetally: {error}", file=sys.stderr)
        return 1
    return 0


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"cinetally.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command("report", _report)
    load = add_command("load", _load)
    sample = add_command("sample", _sample)
    report.add_argument(
        "task", choices=reports.TASK_INPUTS, help="genre ratings, tags or both"
    )
    for job_parser in (report, load, sample):
        job_parser.add_argument("in_dir", help="folder with the export's CSV files")
        job_parser.add_argument("out_dir", help="folder for the results")
    for job_parser in (report, load):
        job_parser.add_argument(
            "--strict", action="store_true", help="fail on malformed lines"
        )
    defaults = samples.SampleDesign()
    sample.add_argument(
        "--movies", type=float, default=defaults.movie_fraction, help="fraction"
    )
    sample.add_argument(
        "--tags", type=float, default=defaults.tag_fraction, help="fraction"
    )
    sample.add_argument(
        "--scores", type=float, default=defaults.score_fraction, help="fraction"
    )
    sample.add_argument("--seed", type=int, default=defaults.seed)

    resume = add_command("resume", _resume)
    resume.add_argument("out_dir", help="output folder of the stopped run")
    resume.add_argument(
        "--in-dir", help="export folder, needed if the first stage is unfinished"
    )

    intake = add_command("intake", _intake)
    intake.add_argument("in_dir", help="folder with the export's six CSV files")
    intake.add_argument(
        "data_dir", help="folder with the tables from before the first intake"
    )
    intake.add_argument(
        "versions_dir", help="folder in which the new versions are published"
    )

    add_command("list", _list)
    run = add_command("run", _run)
    run.add_argument("query", help="a name from the list command")
    run.add_argument("data_dir", help="folder with the Parquet tables")
    run.add_argument("--out-dir", help="write result.parquet and all other output here")
    return parser


def _report(options: argparse.Namespace) -> None:
    """Write the text reports of an export."""
    spark = build_session()
    reports.write_reports(
        spark, options.task, options.in_dir, options.out_dir, options.strict
    )


def _resume(options: argparse.Namespace) -> None:
    """Finish a genre task that stopped."""
    written = reports.resume_genre_task(
        build_session(), options.out_dir, options.in_dir
    )
    print(f"wrote {', '.join(written)}" if written else "nothing left to do")


def _load(options: argparse.Namespace) -> None:
    """Load an export into a data folder of typed tables."""
    loads.load_export(build_session(), options.in_dir, options.out_dir, options.strict)


def _intake(options: argparse.Namespace) -> None:
    """Merge an export into the latest version of the tables, and name the new version's folder."""
    versions = TableVersions(build_session(), options.versions_dir, options.data_dir)
    versions.apply_export(options.in_dir)
    print(versions.published()[-1])


def _sample(options: argparse.Namespace) -> None:
    """Cut a small, consistent copy of an export."""
    config = samples.SampleDesign(
        options.movies, options.tags, options.scores, options.seed
    )
    samples.sample_export(build_session(), options.in_dir, options.out_dir, config)


def _list(_: argparse.Namespace) -> None:
    """Name and describe the queries."""
    for name, query in available_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a query on a data folder, and write its result or show its first rows."""
    query = available_queries().get(options.query)
    if query is None:
        raise ValueError(
            f"unknown query {options.query!r}; the list command names them"
        )
    spark = build_session()
    if options.out_dir is None:
        query(spark, options.data_dir).show(truncate=60)
        return
    out_dir = resolve_output_folder(spark, options.data_dir, options.out_dir)
    kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(query).parameters else {}
    )
    write_table(query(spark, options.data_dir, **kwargs), table_path(out_dir, "result"))
