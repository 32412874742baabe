"""Command-line options for parameters shared across jobs."""

import argparse
import inspect
import json
from collections.abc import Callable
from datetime import UTC, date, datetime

from sshsift.settings import DetectionSettings


def add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each shared parameter in the job's signature, using the job's default."""
    year_option = ("--year", int, "the year of syslog times")
    option_specs = {
        "year": year_option,
        "assumed_year": year_option,
        "cutoff": (
            "--cutoff",
            _parse_timestamp,
            "an ISO date or time; UTC unless it has an offset",
        ),
        "hours_after_session": (
            "--hours-after-session",
            int,
            "how far a timeline passes a logout",
        ),
        "dates": (
            "--dates",
            _parse_dates,
            "UTC dates to run again, separated by commas",
        ),
        "settings": (
            "--settings",
            _settings,
            'JSON, such as {"brute_force_threshold": 8}',
        ),
    }
    for name, parameter in inspect.signature(job).parameters.items():
        if name in option_specs:
            flag, arg_type, help_text = option_specs[name]
            parser.add_argument(
                flag,
                dest=name,
                type=arg_type,
                default=parameter.default,
                help=help_text,
            )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _parse_dates(text: str) -> list[date]:
    return list(map(date.fromisoformat, text.split(",")))


def _settings(text: str) -> DetectionSettings:
    try:
        return DetectionSettings(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
