"""Command-line interface with one subcommand per job. Paths can be any URI that Spark supports."""

from __future__ import annotations

from collections.abc import Sequence

from wardcast.cli import analysis, loading, serving, streams
from wardcast.cli.common import build_parser, execute

COMMANDS = (*loading.COMMANDS, *analysis.COMMANDS, *serving.COMMANDS, *streams.COMMANDS)


def main(argv: Sequence[str] | None = None) -> None:
    execute(build_parser("wardcast", __doc__, COMMANDS), argv)
