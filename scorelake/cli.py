"""Command-line interface: ``python -m scorelake <job> <data_dir> [options]``.

A job is a function in ``plans``, ``reports``, ``models`` or ``streaming`` whose first parameters
are ``spark`` and ``data_dir``. The others become options, and its docstring becomes the help text.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

from scorelake import models, plans, reports, streaming
from scorelake.errors import ScorelakeError
from scorelake.session import build_session
from scorelake.sources.scratch import staging_scope

log = logging.getLogger(__name__)

JOB_PACKAGES = (plans, reports, models, streaming)


def find_jobs(packages: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions found in ``packages``, keyed by name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and _is_public_in_module(
                    module, function
                ):
                    jobs[name] = function
    return jobs


def build_parser(packages: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="scorelake", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
        for option in _get_cli_parameters(job):
            is_dataclass = dataclasses.is_dataclass(_get_parameter_type(option))
            for parameter in (
                _get_cli_parameters(_get_parameter_type(option))
                if is_dataclass
                else [option]
            ):
                _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> int:
    """Run the selected job. On a data error, log a short message and return exit code 1."""
    args = build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scorelake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with staging_scope(spark):
            result_df = args.job(spark, args.data_dir, **_values(args.job, args))
            if args.save:
                result_df.write.parquet(args.save)
            else:
                result_df.show(args.show)
    except ScorelakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _is_public_in_module(module: ModuleType, function: Callable) -> bool:
    return function.__module__ == module.__name__ and not function.__name__.startswith(
        "_"
    )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters exposed as CLI options. Keyword-only parameters are internal."""
    parameters = inspect.signature(function).parameters.values()
    positional_params = [
        param for param in parameters if param.kind is not param.KEYWORD_ONLY
    ]
    return [
        param for param in positional_params if param.name not in ("spark", "data_dir")
    ]


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's type annotation with any ``| None`` removed."""
    is_optional = isinstance(parameter.annotation, UnionType)
    return (
        typing.get_args(parameter.annotation)[0]
        if is_optional
        else parameter.annotation
    )


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type, *_ = typing.get_args(_get_parameter_type(parameter)) or [
        _get_parameter_type(parameter)
    ]
    origin_type = typing.get_origin(_get_parameter_type(parameter))
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if value_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif origin_type is typing.Literal:
        kwargs["choices"] = typing.get_args(parameter.annotation)
    else:
        kwargs["type"] = (
            datetime.fromisoformat if value_type is datetime else value_type
        )
        kwargs["nargs"] = "+" if origin_type is Sequence else None
    command.add_argument(flag, **kwargs)


def _values(function: Callable, args: argparse.Namespace) -> dict:
    """Build the keyword arguments for ``function`` from the parsed CLI arguments."""
    return {
        option.name: _resolve_option_value(option, args)
        for option in _get_cli_parameters(function)
    }


def _resolve_option_value(
    option: inspect.Parameter, args: argparse.Namespace
) -> object:
    """Return an option's value, building dataclasses from their per-field options.

    If every dataclass field has its default value, return the parameter's own default instead.
    """
    option_type = _get_parameter_type(option)
    if not dataclasses.is_dataclass(option_type):
        return getattr(args, option.name)
    instance = option_type(**_values(option_type, args))
    return option.default if instance == option_type() else instance
