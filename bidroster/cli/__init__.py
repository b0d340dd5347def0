"""Command-line interface. Run `python -m bidroster --help` to list the jobs."""

import os
from collections.abc import Mapping, Sequence

from bidroster.cli.arguments import build_parser
from bidroster.jobs.ranking import ExcessiveTurnoverError
from bidroster.storage.history import EmptyHistoryError


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> None:
    """Run one command. If the job fails validation, print the error and exit with status 2."""
    parser = build_parser(environment)
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, EmptyHistoryError, ExcessiveTurnoverError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
