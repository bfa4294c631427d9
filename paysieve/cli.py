"""Run any job from the command line: ``python -m paysieve JOB DATA_DIR [options]``.

CLI options are generated from each job's function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from paysieve.plans import (
    drift,
    evaluation,
    experiments,
    features,
    ingest,
    operations,
    outcomes,
    sampling,
    scoring,
    training,
)
from paysieve.runtime import create_session
from paysieve.settings import Policy
from paysieve.sources.outputs import publish
from paysieve.streaming import jobs as streams

_JOB_MODULES = (
    ingest,
    sampling,
    features,
    experiments,
    training,
    scoring,
    evaluation,
    outcomes,
    operations,
    drift,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_argparse_options(kind: type, default: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a parameter type, or ``None`` if the CLI does not support it."""
    if isinstance(kind, UnionType):
        kind = typing.get_args(kind)[0]
    if typing.get_origin(kind) is Mapping:
        return None
    if typing.get_origin(kind) is Sequence:
        return {"type": typing.get_args(kind)[0], "nargs": "+"}
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if kind is Policy:
        return {
            "type": lambda raw_json: Policy.resolve(**json.loads(raw_json)),
            "metavar": "JSON",
        }
    if is_dataclass(kind):
        return {
            "type": lambda raw_json: replace(default, **json.loads(raw_json)),
            "metavar": "JSON",
        }
    return {"type": kind}


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="paysieve", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder that holds the input")
        command.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result as a table instead of showing it",
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if arg_options := _get_argparse_options(
                type_hints[parameter.name], parameter.default
            ):
                flag = f"--{parameter.name.replace('_', '-')}"
                # Require output_dir: results would otherwise go to the shared scratch directory, which may be wiped.
                required = (
                    parameter.default is parameter.empty
                    or parameter.name == "output_dir"
                )
                help_text = None if required else f"default: {parameter.default}"
                command.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                    **arg_options,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments, run the selected job, and show or save its result."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("save_result")
    result_df = job(create_session(job.__name__), **options)
    if output_path:
        publish(result_df, output_path)
    else:
        result_df.show(truncate=40)
