"""Run a job or a predefined query from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyplane.jobs.catalogue import export_report
from tallyplane.jobs.measurements import REPORT_FOLDS, regression_report
from tallyplane.jobs.prices import price_mean, price_variance
from tallyplane.jobs.reviews import tfidf_matrix
from tallyplane.operators.tfidf import VOCABULARY_SIZE
from tallyplane.plans import catalogue, prices, regression, reviews, vectors
from tallyplane.sources.outputs import validate_paths, write_result
from tallyplane.sources.tables import ARTISTS_SCHEMA, create_table_if_not_exists
from tallyplane.workspace import create_temp_database

QUERIES = {
    f"{module.__name__.rpartition('.')[2]}.{name}": function
    for module in (catalogue, prices, regression, reviews, vectors)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def artist_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load an artist export into a table in the output directory and show the five rankings."""
    validate_paths(spark, input_path, output_path)
    table_name = f"{create_temp_database(spark)}.artists"
    create_table_if_not_exists(spark, table_name, ARTISTS_SCHEMA, location=output_path)
    return export_report(spark, input_path, table_name)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a predefined query on a directory containing the standard tables."""
    if output is None:
        return QUERIES[name](spark, data_dir)
    validate_paths(spark, data_dir, output)
    return write_result(QUERIES[name](spark, data_dir), output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyplane", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(job: Callable[..., DataFrame], **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            **kwargs,
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_file_job(job: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        subparser = add_command(job)
        subparser.add_argument("input_path", help="a file, a folder or a pattern")
        subparser.add_argument(
            "output_path", help="a folder; an earlier result there is replaced"
        )
        return subparser

    for job in (price_mean, price_variance, artist_report):
        add_file_job(job)
    add_file_job(tfidf_matrix).add_argument("--size", type=int, default=VOCABULARY_SIZE)
    add_file_job(regression_report).add_argument(
        "--folds", type=int, default=REPORT_FOLDS
    )

    query_help = "\n".join(
        f"  {name}\n      {_get_doc_summary(func)}" for name, func in QUERIES.items()
    )
    subparser = add_command(query, epilog=f"queries:\n{query_help}")
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    subparser.add_argument("data_dir", help="the folder of the standard Parquet tables")
    subparser.add_argument(
        "--output", help="also store the whole result in this folder, as Parquet"
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed, and show the result."""
    args = vars(_build_parser().parse_args(argv))
    job, n_rows = args.pop("job"), args.pop("rows")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyplane").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tallyplane").getOrCreate()
    job(spark, **args).show(n_rows, truncate=False)
