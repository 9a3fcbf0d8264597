"""Command-line interface for manual and scheduled runs: ``daymill <group> <job> [arguments]``.

Each job is a function whose signature defines its arguments. Parameters without a default are positional and the
rest are options. For a DataFrame parameter, pass a table name or a Parquet path containing a slash.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from daymill.commands import GROUPS
from daymill.plans.inspection import plan_text
from daymill.session import local_mode_settings, start_session
from daymill.sources.tables import replace_table

MAX_DISPLAY_ROWS = 50

# Use the Hive metastore, since tables in Spark's in-memory catalog do not persist after the process exits.
PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}

_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DataFrame: str,
}


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _get_argparse_options(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argparse_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Mapping:
        return {"type": _pairs, "metavar": "KEY=VALUE,..."}
    if origin in (Collection, Sequence):
        return {**_get_argparse_options(type_args[0]), "nargs": "+"}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": _TYPE_PARSERS.get(annotation, annotation)}
    )


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    for name, parameter in signature.parameters.items():
        if parameter.annotation is SparkSession:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name, **_get_argparse_options(parameter.annotation))
        else:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                **_get_argparse_options(parameter.annotation),
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            metavar="TABLE",
            help="replace this table with the result instead of showing it",
        )
        parser.add_argument(
            "--explain", action="store_true", help="also print the plan of the result"
        )
    parser.set_defaults(job=job)


def build_parser(
    job_groups: Mapping[str, ModuleType] = GROUPS,
) -> argparse.ArgumentParser:
    """Build the argument parser, with subcommands for each group and its jobs."""
    parser = argparse.ArgumentParser(prog="daymill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings to suit",
    )
    group_parsers = parser.add_subparsers(required=True)
    for group, module in job_groups.items():
        job_parsers = group_parsers.add_parser(
            group, help=module.__doc__
        ).add_subparsers(required=True, metavar="JOB")
        for job in module.JOBS:
            docstring = inspect.getdoc(job)
            name = job.__name__.replace("_", "-")
            _add_arguments(
                job_parsers.add_parser(
                    name, help=docstring.partition("\n")[0], description=docstring
                ),
                job,
            )
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation is DataFrame:
        return spark.read.parquet(value) if "/" in value else spark.table(value)
    return value


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        print(plan_text(result))
    if args.save:
        replace_table(result, args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def main(
    argv: Sequence[str] | None = None, job_groups: Mapping[str, ModuleType] = GROUPS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(job_groups).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daymill").setLevel(logging.INFO)
    local_settings = local_mode_settings(args.local) if args.local else {}
    settings = (
        PERSISTENT_CATALOG_CONF
        | local_settings
        | dict(setting.split("=", 1) for setting in args.conf)
    )
    spark = SparkSession.getActiveSession() or start_session(
        f"daymill {args.job.__name__}", settings
    )
    parameters = inspect.signature(args.job).parameters.values()
    result = args.job(
        **{
            parameter.name: _resolve_argument(spark, parameter, args)
            for parameter in parameters
        }
    )
    if isinstance(result, DataFrame):
        _save_or_show(result, args)
