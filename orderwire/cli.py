"""Command-line interface: ``python -m orderwire JOB INPUT_DIR OUTPUT_DIR [--parameter value ...]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from orderwire import models, plans, reports, streaming
from orderwire.plans import upkeep
from orderwire.session import build_session
from orderwire.sources.landing import FORMATS

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming, reports, models)
    for name in package.__all__
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if param_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        parse = (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
        is_optional = param_type is not str and type(None) in typing.get_args(
            parameter.annotation
        )
        type_kwargs = {
            "type": (
                (lambda text: None if text == "none" else parse(text))
                if is_optional
                else parse
            )
        }
    if parameter.default is parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="orderwire", description="Supplier EDI traffic and order reconciliation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in [
        *JOBS.values(),
        upkeep.read_table,
        upkeep.merge_into_table,
        upkeep.rewrite_table,
    ]:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_dir", help="folder with the landed data and the starting tables"
        )
        subparser.add_argument(
            "output_dir", help="folder that holds what jobs write; keep it between runs"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the job's result to this new folder instead of showing its top",
        )
        subparser.add_argument("--result-format", choices=FORMATS, default="parquet")
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    arguments = vars(build_parser().parse_args(argv))
    job, result_dir, result_format = (
        arguments.pop(name) for name in ("job", "result_dir", "result_format")
    )
    result_df = job(build_session(f"orderwire {job.__name__}"), **arguments)
    if result_dir:
        result_df.write.save(result_dir, result_format)
    else:
        result_df.show(truncate=60)
