"""CLI entry point, which builds an argument parser from the command function signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from carelake.cli import analysis, loading, reporting
from carelake.session import build_session

COMMANDS: Sequence[Callable[..., None]] = (
    *loading.COMMANDS,
    *reporting.COMMANDS,
    *analysis.COMMANDS,
)

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_kwargs(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+"}
    return {"type": _CONVERTERS.get(annotation, annotation)}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter after `spark`."""
    parser = argparse.ArgumentParser(
        prog="carelake", description="Health-programme analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _spark_param, *params = inspect.signature(command).parameters.values()
        for param in params:
            required_or_default = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, **required_or_default, **_get_argument_kwargs(param.annotation)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    command(build_session(f"carelake {command.__name__}"), **options)
