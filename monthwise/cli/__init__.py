"""Command-line interface with one subcommand per job. Each prints a JSON report on success."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from monthwise.cli.commands import COMMANDS
from monthwise.cli.options import OPTIONS, Inputs
from monthwise.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="monthwise",
        description="Prepare, forecast and evaluate panels of monthly series on Spark.",
        epilog="An input whose path ends in .parquet is read as a Parquet table.",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            # A trailing question mark makes an option optional for this command.
            flag = option.rstrip("?")
            overrides = {"required": False} if option != flag else {}
            subparser.add_argument(flag, **(OPTIONS[flag] | overrides))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    report = options.run(Inputs(build_session(options.master), options), options)
    if report is not None:
        print(json.dumps(report, indent=2, default=str))
