"""Run attendance jobs, query a warehouse with SQL, or compact its event table."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gatebook.catalog import SECTIONS, Job, describe_job, get_jobs
from gatebook.functions.dates import Period
from gatebook.operators.keys import ConstraintViolation
from gatebook.plans.events import compact_events
from gatebook.session import build_session
from gatebook.sources.inputs import CSV_DIALECT, FORMATS
from gatebook.sources.table import UnfinishedTable
from gatebook.sources.warehouse import Warehouse


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for a scalar, optional or sequence type annotation."""
    value_type = next(iter(get_args(annotation)), annotation)
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _create_session(args: Namespace) -> SparkSession:
    return build_session(args.local, dict(args.conf or []))


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output is None:
        df.show(args.show, truncate=40)
    else:
        df.write.save(
            args.output, args.format, **(CSV_DIALECT if args.format == "csv" else {})
        )


def _list_jobs(args: Namespace) -> None:
    for section in SECTIONS:
        print(f"{section}:")
        for name, job in get_jobs(section).items():
            print(f"  {name:28}{describe_job(job).splitlines()[0]}")


def _run_job(args: Namespace) -> None:
    job = get_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    _output_result(job(_create_session(args), args.data_dir, **options), args)


def _run_sql(args: Namespace) -> None:
    spark = _create_session(args)
    Warehouse(spark, args.warehouse_dir).create_views()
    _output_result(spark.sql(args.statement), args)


def _run_compaction(args: Namespace) -> None:
    warehouse = Warehouse(_create_session(args), args.warehouse_dir)
    compact_events(warehouse, Period(args.first, args.last))


def build_parser() -> ArgumentParser:
    """Build the argument parser, exposing each job's parameters as command-line options."""
    session_parser = ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    session_parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    output_parser = ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new folder"
    )
    output_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of --output"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = ArgumentParser(prog="gatebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run_parser = commands.add_parser("run", help="run a job on a data folder")
    run_parser.set_defaults(action=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, parents=[output_parser], description=describe_job(job)
        )
        job_parser.add_argument(
            "data_dir", help="the folder of input tables, or a warehouse"
        )
        for option in _get_job_options(job):
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(option.annotation),
            )

    sql_parser = commands.add_parser(
        "sql", parents=[output_parser], help="run SQL on a warehouse's tables"
    )
    sql_parser.set_defaults(action=_run_sql)
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("statement")

    compact_parser = commands.add_parser(
        "compact", parents=[session_parser], help="merge small event files"
    )
    compact_parser.set_defaults(action=_run_compaction)
    compact_parser.add_argument("warehouse_dir")
    compact_parser.add_argument("first", type=date.fromisoformat)
    compact_parser.add_argument("last", type=date.fromisoformat)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gatebook").setLevel(logging.INFO)
    try:
        args.action(args)
    except (FileNotFoundError, ConstraintViolation, UnfinishedTable) as error:
        parser.exit(1, f"gatebook: {error}\n")
