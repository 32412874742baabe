"""Run a streaming job on directories of incoming Parquet files, resuming from its checkpoint."""

import argparse
import inspect
from collections.abc import Sequence

from sshsift.job_options import add_job_options
from sshsift.session import get_session
from sshsift.sources.replay import read_parquet_stream
from sshsift.streaming.activity import LiveHostRates, LiveSourceSessions
from sshsift.streaming.alerts import LiveAlerts, LiveLogAlerts
from sshsift.streaming.ingest import LiveDistinctEvents, LiveIngest
from sshsift.streaming.second_factor import LiveLoginsWithoutMfa

# Maps each job name to its class and input tables.
LIVE_JOBS = {
    "ingest": (LiveIngest, ["log_lines"]),
    "log_alerts": (LiveLogAlerts, ["log_lines"]),
    "event_alerts": (LiveAlerts, ["auth_events"]),
    "distinct_events": (LiveDistinctEvents, ["auth_events"]),
    "host_rates": (LiveHostRates, ["auth_events"]),
    "source_spells": (LiveSourceSessions, ["auth_events"]),
    "logins_without_mfa": (LiveLoginsWithoutMfa, ["auth_events", "identity_events"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_class, tables = LIVE_JOBS[options["job"]]
    job_params = inspect.signature(job_class).parameters
    spark = get_session()
    job = job_class(
        spark, **{name: value for name, value in options.items() if name in job_params}
    )
    streams = [
        read_parquet_stream(spark, options[table], table, options["max_files"])
        for table in tables
    ]
    if options["every"]:
        job.start(*streams, processingTime=options["every"]).awaitTermination()
    else:
        job.drain(*streams)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m sshsift.streaming", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, (job_class, tables) in LIVE_JOBS.items():
        description = inspect.getdoc(job_class)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for table in tables:
            subparser.add_argument(table, help="the folder in which these rows arrive")
        subparser.add_argument(
            "path", help="the folder for the job's checkpoint and tables"
        )
        subparser.add_argument(
            "--every", help='such as "1 minute"; by default, catch up and stop'
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most files to take in one batch"
        )
        add_job_options(subparser, job_class)
    return parser


if __name__ == "__main__":
    main()
