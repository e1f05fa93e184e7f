"""Command-line interface: ``python -m duedesk <job> <data_dir> [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from duedesk.jobs import JOBS, Job
from duedesk.session import build_session
from duedesk.sources.manifest import ConcurrentPublishError
from duedesk.sources.scratch import clear_scratch

_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Decimal: Decimal,
    int: int,
    float: float,
    str: str,
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    arg_types = typing.get_args(type_hint) or (type_hint,)
    if bool in arg_types:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    converter = next(
        parse for arg_type, parse in _ARG_PARSERS.items() if arg_type in arg_types
    )
    nargs = "+" if typing.get_origin(type_hint) is Sequence else None
    parser.add_argument(
        flag,
        type=converter,
        nargs=nargs,
        default=default,
        help="default: '%(default)s'",
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duedesk", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    now = datetime.now().replace(microsecond=0)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "data_dir",
            help="the export to read; jobs without --store-dir also read a store",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in _get_job_parameters(job):
            if dataclasses.is_dataclass(param.default):
                defaults = dataclasses.asdict(param.default) | {"clock": now}
                for field, type_hint in typing.get_type_hints(
                    type(param.default)
                ).items():
                    _add_option(subparser, field, type_hint, defaults[field])
            else:
                _add_option(
                    subparser,
                    param.name,
                    typing.get_type_hints(job)[param.name],
                    param.default,
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command on the given Spark session."""
    job, arg_values = args.function, vars(args)
    options = {}
    for param in _get_job_parameters(job):
        if dataclasses.is_dataclass(param.default):
            fields = {
                field.name: arg_values[field.name]
                for field in dataclasses.fields(param.default)
            }
            options[param.name] = dataclasses.replace(param.default, **fields)
        else:
            options[param.name] = arg_values[param.name]
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("duedesk").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    except (AnalysisException, ConcurrentPublishError, ValueError) as error:
        sys.exit(f"duedesk: {error}")
    except KeyboardInterrupt:
        sys.exit("duedesk: stopped; run the same command to go on")
    finally:
        clear_scratch(spark)
        spark.stop()
