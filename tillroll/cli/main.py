"""Parse command-line arguments, run the selected command and print its reports."""

import argparse
import re
import sys
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tillroll.cli.commands import COMMANDS
from tillroll.cli.options import OPTIONS, Invocation
from tillroll.errors import TillrollError
from tillroll.runtime.session import build_session, configure_shuffle_partitions

# Matches the error Spark raises mid-job when a file is corrupt or contains a value of the wrong type.
_FAILED_READ_PATTERN = re.compile(r"\[FAILED_READ_FILE[^]]*\] (.*?) +SQLSTATE")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Customer segmentation from invoice lines."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option_spec in command.required:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in option_spec.split("|"):
                exclusive_group.add_argument(f"--{option}", **OPTIONS[option])
        for option in command.optional:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    context = Invocation(build_session(f"tillroll {options.command}"), options)
    configure_shuffle_partitions(context.spark, context.input_bytes)
    try:
        for title, report_df in COMMANDS[options.command].run(context).items():
            print(title.replace("_", " ").capitalize())
            report_df.show(report_df.count(), truncate=False)
        return 0
    except TillrollError as error:
        error_message = str(error)
    except (Py4JJavaError, PySparkException) as error:
        if not (failed_read_match := _FAILED_READ_PATTERN.search(str(error))):
            raise
        error_message = failed_read_match[1]
    print(f"tillroll {options.command}: {error_message}", file=sys.stderr)
    return 1
