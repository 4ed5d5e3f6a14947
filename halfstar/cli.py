"""Run a job on raw files, or a query on a data folder. Cluster settings come from spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.catalog import get_all_queries
from halfstar.commands import add_command, add_queries, run_command
from halfstar.jobs.evaluation import run_evaluation
from halfstar.jobs.ingestion import run_ingestion
from halfstar.jobs.movies import run_catalog_merge, run_starter_sheet
from halfstar.jobs.recommendation import run_recommendation
from halfstar.jobs.release import run_release
from halfstar.jobs.statistics import follow_statistics, run_statistics

_QUERY_OPTIONS = {
    "strict": {"action": "store_true", "help": "stop if the check fails"},
    "model_dir": {"help": "folder that keeps the model"},
    "table_dir": {"help": "folder that keeps the table"},
    "output_dir": {
        "help": "folder that keeps what the job writes; a stream that is run again on it resumes"
    },
    "report_path": {"help": "folder for the JSON report"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print or save its result. Exit with status 1 on a failed data check or an invalid path."""
    run_command(_build_parser(), argv)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    statistics = add_command(
        subparsers,
        "statistics",
        run_statistics,
        "profile the global, user and item mean ratings",
    )
    statistics.add_argument(
        "ratings_path", help="tab-separated ratings: a file, folder or glob"
    )
    statistics.add_argument(
        "--expected-lines", type=int, help="stop unless there are this many lines"
    )
    statistics.add_argument(
        "--tolerance",
        type=float,
        help="means nearer to the global mean than this are close",
    )
    _add_report_options(statistics)

    evaluate = add_command(
        subparsers,
        "evaluate",
        _evaluate,
        "measure the four predictors' mean absolute error",
    )
    evaluate.add_argument("train_path", help="ratings files to fit on")
    evaluate.add_argument("test_path", help="ratings files to test on")
    evaluate.add_argument(
        "--expected-train-lines",
        type=int,
        help="stop unless there are this many training lines",
    )
    evaluate.add_argument(
        "--expected-test-lines",
        type=int,
        help="stop unless there are this many test lines",
    )
    timing_group = evaluate.add_mutually_exclusive_group()
    timing_group.add_argument(
        "--timings",
        dest="timings_path",
        help="Parquet table of (method_name, duration_us)",
    )
    timing_group.add_argument(
        "--timed-runs", type=int, help="time each predictor this often for the report"
    )
    _add_report_options(evaluate)

    recommend = add_command(
        subparsers,
        "recommend",
        _recommend,
        "list the best unrated movies for the owner of a sheet",
    )
    recommend.add_argument("ratings_path", help="everyone else's ratings files")
    recommend.add_argument("sheet_path", help="lines of id,title,rating")
    recommend.add_argument(
        "--expected-rating-lines",
        type=int,
        help="stop unless there are this many rating lines",
    )
    recommend.add_argument(
        "--expected-sheet-lines",
        type=int,
        help="stop unless the sheet has this many lines",
    )
    recommend.add_argument("--user-id", type=int, help="id for the sheet's owner")
    recommend.add_argument("-k", type=int, help="length of each list")
    _add_report_options(recommend)

    ingest = add_command(
        subparsers, "ingest", _ingest, "load new ratings files into a typed table"
    )
    ingest.add_argument("inbox", help="folder with one subfolder of files per role")
    ingest.add_argument(
        "output_dir", help="folder for the tables and the record of loaded files"
    )
    ingest.add_argument(
        "--strict",
        action="store_true",
        help="stop on a malformed line instead of setting it aside",
    )

    follow = add_command(
        subparsers,
        "follow",
        follow_statistics,
        "keep the statistics report current as files arrive",
    )
    follow.add_argument("inbox", help="folder in which ratings files arrive")
    follow.add_argument(
        "output_dir", help="folder for the report, the quarantine and the checkpoints"
    )
    follow.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )

    release = add_command(
        subparsers,
        "release",
        run_release,
        "apply a change feed and release everyone's new list",
    )
    release.add_argument("ratings_path", help="Parquet table of the stored ratings")
    release.add_argument("changes_path", help="Parquet table of rating changes")
    release.add_argument("catalog_path", help="Parquet table of movies")
    release.add_argument("release_path", help="folder that keeps the releases")
    release.add_argument("-k", type=int, help="length of each list")

    merge = add_command(
        subparsers,
        "merge-catalog",
        run_catalog_merge,
        "pool the movies listed under several ids",
    )
    merge.add_argument("catalog_path", help="Parquet table of movies")
    merge.add_argument("ratings_path", help="Parquet table of ratings")
    merge.add_argument(
        "output_path", help="folder for the merged tables and the map of ids"
    )

    sheet = add_command(
        subparsers,
        "starter-sheet",
        run_starter_sheet,
        "write the blank rating sheet for new users",
    )
    sheet.add_argument("ratings_path", help="Parquet table of ratings")
    sheet.add_argument("catalog_path", help="Parquet table of movies")
    sheet.add_argument("sheet_path", help="new folder for the sheet")
    sheet.add_argument("-k", type=int, help="number of movies that open the sheet")

    add_queries(subparsers, get_all_queries(), _QUERY_OPTIONS)
    return parser


def _add_report_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--report", dest="report_path", help="folder for the JSON report"
    )
    command.add_argument(
        "--quarantine", dest="quarantine_path", help="folder for rejected lines"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="stop on a malformed line instead of setting it aside",
    )


def _evaluate(
    spark: SparkSession, timings_path: str | None = None, **options
) -> DataFrame:
    return run_evaluation(
        spark,
        timings=spark.read.parquet(timings_path) if timings_path else None,
        **options
    )


def _recommend(spark: SparkSession, **options) -> DataFrame:
    return run_recommendation(spark, **options).orderBy("list_name", "rank")


def _ingest(spark: SparkSession, **options) -> DataFrame:
    return (
        run_ingestion(spark, **options)
        .groupBy("file_role", "status")
        .count()
        .orderBy("file_role", "status")
    )
