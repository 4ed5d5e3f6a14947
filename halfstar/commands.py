"""Shared CLI helpers for registering jobs as subcommands, running them, and saving or showing their results."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from halfstar.errors import DataCheckError
from halfstar.session import get_session
from halfstar.sources.reports import get_latest_report_path

_MAX_DISPLAY_ROWS = 30
_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def add_command(
    subparsers, name: str, job: Callable[..., DataFrame], summary: str
) -> argparse.ArgumentParser:
    """Add a subcommand that passes only explicitly set options to `job`, so the job's own defaults apply."""
    command = subparsers.add_parser(
        name,
        help=summary.replace("%", "%%"),
        description=summary,
        argument_default=argparse.SUPPRESS,
    )
    command.set_defaults(job=job)
    return command


def add_queries(
    subparsers,
    queries: dict[str, Callable[..., DataFrame]],
    option_specs: dict[str, dict],
) -> None:
    """Add the `query NAME` subcommand. `option_specs` maps each query keyword parameter to its argparse settings."""
    summary = "run a query on a folder of Parquet tables"
    parser = subparsers.add_parser("query", help=summary, description=summary)
    query_subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in queries.items():
        command = add_command(query_subparsers, name, query, inspect.getdoc(query))
        command.add_argument(
            "data_dir", help="folder that holds the tables as NAME.parquet"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        for option in list(inspect.signature(query).parameters)[2:]:
            command.add_argument(
                f"--{option.replace('_', '-')}", **option_specs[option]
            )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the job selected by `argv`. Failed data checks and path errors exit with a message instead of a traceback."""
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save", None)
    spark = get_session()
    try:
        _save_or_show(job(spark, **options), save_path)
        if "report_path" in options:
            print(f"Report: {get_latest_report_path(spark, options['report_path'])}")
    except DataCheckError as check_error:
        raise SystemExit(f"halfstar: {check_error}") from None
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERRORS:
            raise
        raise SystemExit(f"halfstar: {error.getMessage()}") from None


def _save_or_show(result: DataFrame, save_path: str | None) -> None:
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
