"""Finds brute force, password spraying and suspicious successes in OpenSSH logs.

Exits with 0 after a finished run, with 1 if --fail-on-alert is given and anything alerted, and
with 2 for bad settings, unreadable input or unwritable output.
"""

import argparse
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

import sshsift
from sshsift.reporting.console import CONSOLE_REPORTS, format_banner
from sshsift.reporting.run import ExitCode, RunError, run_detection
from sshsift.session import get_session
from sshsift.settings import DEFAULT_SETTINGS, SETTING_NAMES, DetectionSettings
from sshsift.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        settings = DetectionSettings(
            **{name: getattr(args, name) for name in SETTING_NAMES}
        )
    except ValueError as error:
        return _fail(error)

    try:
        return run_job(
            get_session(),
            args.input,
            settings,
            output_format=args.format,
            output=args.output,
            assumed_year=args.year,
            fail_on_alert=args.fail_on_alert,
        ).value
    except RunError as error:
        return _fail(error)


def run_job(
    spark: SparkSession,
    input_path: str,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    *,
    output_format: str = "table",
    output: str | None = None,
    assumed_year: int | None = None,
    fail_on_alert: bool = False,
) -> ExitCode:
    """Run the CLI job programmatically, emitting the full report before computing the exit code."""
    format_report = CONSOLE_REPORTS[output_format]
    with scratch_scope(spark):
        run = run_detection(spark, input_path, settings, assumed_year)
        if output:
            run.write(output, output_format)
            print(format_banner(run), f"Report: {output}", sep="\n", file=sys.stderr)
        else:
            for line in format_report(run):
                print(line)
    return run.exit_code(fail_on_alert)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("sshsift", description=__doc__)
    parser.add_argument(
        "input", help="a log file, folder or glob, on any store that Spark reads"
    )
    parser.add_argument(
        "--version", action="version", version=f"sshsift {sshsift.__version__}"
    )
    parser.add_argument(
        "--year", type=int, help="the year of syslog times (default: this year)"
    )
    parser.add_argument(
        "--fail-on-alert", action="store_true", help="exit with 1 on any alert"
    )

    report_group = parser.add_argument_group("report")
    report_group.add_argument(
        "--format", choices=list(CONSOLE_REPORTS), default="table"
    )
    report_group.add_argument(
        "--output", metavar="FOLDER", help="write here instead of printing"
    )

    rule_group = parser.add_argument_group("rule settings, with windows in minutes")
    for name, value in asdict(DEFAULT_SETTINGS).items():
        flag = "--" + name.removesuffix("_minutes").replace("_", "-")
        help_text = f"default: {value}"
        rule_group.add_argument(
            flag, dest=name, type=int, default=value, metavar="N", help=help_text
        )
    return parser


def _fail(error: Exception) -> int:
    print(f"sshsift: {error}", file=sys.stderr)
    return ExitCode.FAILED.value
