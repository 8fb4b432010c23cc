"""Run one job of the sales study and show or save its result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hectoscope.jobs import JOBS
from hectoscope.session import build_session
from hectoscope.sources.commits import publish
from hectoscope.sources.jdbc import Database
from hectoscope.sources.scratch import scratch_scope
from hectoscope.sources.staging import CatalogSchema, Source


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], dict(args.options)
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    for name, value in options.items():
        if name not in parameters:
            parser.error(
                f"{args.job} has no parameter {name}; it takes {list(parameters)}"
            )
        if isinstance(parameters[name].default, tuple) and not isinstance(value, list):
            options[name] = [value]
    job_writes_output = "output" in parameters
    if job_writes_output:
        options.setdefault("output", args.output)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hectoscope").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    with scratch_scope(spark):
        result = job(spark, _resolve_source(spark, args), **options)
        if args.output and not job_writes_output:
            result = publish(result, args.output, args.job)
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    jobs = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="hectoscope",
        description=__doc__,
        epilog="jobs:\n" + jobs,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", metavar="FOLDER", help="folder with <table>.parquet"
    )
    source.add_argument("--catalog", metavar="SCHEMA", help="schema of a Spark catalog")
    source.add_argument(
        "--database",
        action="store_true",
        help="the database in spark.hectoscope.jdbc.*",
    )
    parser.add_argument("--output", metavar="FOLDER", help="where to save the result")
    parser.add_argument(
        "--set",
        dest="options",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument("--master", help="Spark master, when not run by spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show"
    )
    return parser


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.database:
        return Database.from_config(spark)
    return CatalogSchema(args.catalog) if args.catalog else args.source


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
