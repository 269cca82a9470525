"""Command-line interface: ``python -m broadloom <job> <folders> [--option value]``.

Arguments and help text are generated from each job's signature and docstring, so they stay in sync with the code.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from broadloom.plans import (
    audit,
    diagnose,
    evaluate,
    explore,
    export,
    ingest,
    predict,
    publish,
    reduce,
    reshape,
    sample,
    train,
)
from broadloom.session import build_session
from broadloom.streaming import arrivals, learning, requests
from broadloom.streaming.feeds import Pace

BATCH_MODULES = (
    ingest,
    audit,
    reshape,
    sample,
    export,
    reduce,
    publish,
    diagnose,
    train,
    predict,
    evaluate,
    explore,
)
MODULES = (*BATCH_MODULES, arrivals, learning, requests)


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs keyed by name. A job is a public function whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, flag = parameter.annotation, f"--{parameter.name.replace('_', '-')}"
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is Pace:
        for field in inspect.signature(Pace).parameters.values():
            _add_argument(parser, field)
    elif arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **option_kwargs
        )
    elif get_origin(arg_type) is Sequence:
        parser.add_argument(
            flag, type=get_args(arg_type)[0], nargs="+", **option_kwargs
        )
    else:
        parser.add_argument(flag, type=arg_type, **option_kwargs)


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="broadloom", description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="a new folder for the job's result as Parquet; otherwise 20 rows are shown",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = Pace(
            **{name: options.pop(name) for name in inspect.signature(Pace).parameters}
        )
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
