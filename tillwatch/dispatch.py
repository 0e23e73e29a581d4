"""Build a CLI from functions, exposing their keyword-only parameters as options."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tillwatch.session import start_session

Commands = Mapping[str, Callable[..., None]]


def dispatch(
    program: str,
    description: str,
    commands: Commands,
    arguments: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Parse the arguments and run the selected command, passing a session if it takes ``spark``."""
    parser = _build_parser(program, description, commands)
    args, unknown_args = parser.parse_known_args(arguments)
    if unknown_args:
        # Schedulers inject their own arguments, so unknown ones are not treated as errors.
        print(f"Ignoring {' '.join(unknown_args)}", file=sys.stderr)
    command = commands[args.command]
    options = _resolve_options(command, vars(args))
    if missing := [
        name for name, value in options.items() if value is inspect.Parameter.empty
    ]:
        parser.error(f"{args.command} needs {' and '.join(map(_to_cli_flag, missing))}")
    if "spark" not in inspect.signature(command).parameters:
        command(**options)
    elif spark:
        command(spark, **options)
    else:
        with start_session(f"{program} {args.command}") as session:
            command(session, **options)


def _build_parser(
    program: str, description: str, commands: Commands
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in commands.items():
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, allow_abbrev=False
        )
        subparser.add_argument("--config", help="a file of name=value lines")
        for option in _get_option_defaults(command):
            subparser.add_argument(_to_cli_flag(option), dest=option)
    return parser


def _resolve_options(
    command: Callable, cli_args: Mapping[str, str | None]
) -> dict[str, object]:
    """Resolve options in order of precedence: CLI, environment, config file, default.

    The first value found is used, even if it is invalid.
    """
    config = _read_config(cli_args["config"]) if cli_args["config"] else {}
    options = {}
    for name, default in _get_option_defaults(command).items():
        env_value = os.environ.get(f"TILLWATCH_{name.upper()}")
        candidates = (cli_args[name], env_value, config.get(name.replace("_", ".")))
        options[name] = next(
            (value for value in candidates if value is not None), default
        )
    return options


def _get_option_defaults(command: Callable) -> dict[str, object]:
    """Map a command's keyword-only parameters to their defaults."""
    params = inspect.signature(command).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.kind is param.KEYWORD_ONLY
    }


def _to_cli_flag(option: str) -> str:
    first, *rest = option.split("_")
    return f"--{first}{''.join(word.capitalize() for word in rest)}"


def _read_config(path: str) -> dict[str, str]:
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    entries = (line.partition("=") for line in lines if "=" in line)
    return {name.strip(): value.strip() for name, _, value in entries}
