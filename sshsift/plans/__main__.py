"""Run a built-in job over a directory of Parquet tables, or list the jobs if none is given."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from sshsift.job_options import add_job_options
from sshsift.plans.catalog import JOBS, describe_job
from sshsift.session import get_session
from sshsift.sources.scratch import scratch_scope
from sshsift.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    if job_name is None:
        parser.print_help()
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("sshsift").setLevel(logging.INFO)
    job = JOBS[job_name]
    output = options.get("output")
    job_params = inspect.signature(job).parameters
    spark = get_session()
    with scratch_scope(spark):
        result = job(
            spark, **{key: value for key, value in options.items() if key in job_params}
        )
        if output:
            write_table(result, f"{output}/result")
        else:
            result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m sshsift.plans", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=describe_job(name), description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds <table>.parquet"
        )
        job_parser.add_argument(
            "--output", help="where the result and the job's own tables go"
        )
        add_job_options(job_parser, job)
    return parser


if __name__ == "__main__":
    main()
