"""Runs a corpus job over a folder of Parquet tables, and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from sshsift.llm import jobs
from sshsift.llm.token_counts import UnigramTokenizer
from sshsift.session import get_session
from sshsift.sources.filesystem import to_absolute_path
from sshsift.sources.scratch import scratch_scope

_JOBS = (
    jobs.token_counts,
    jobs.document_languages,
    jobs.repeated_line_removal,
    jobs.near_duplicates,
    jobs.nearest_neighbours,
    jobs.page_texts,
    jobs.source_mix,
    jobs.quality_grades,
    jobs.benchmark_leaks,
    jobs.toxicity_scores,
    jobs.document_fingerprints,
    jobs.source_divergence,
    jobs.shared_openings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m sshsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job, tokenizer=None)
        if job is jobs.token_counts:
            subparser.add_argument(
                "--tokenizer", metavar="FILE", help="a SentencePiece model"
            )
            subparser.add_argument(
                "--bpe", action="store_true", help="its scores are merge ranks"
            )
    args = parser.parse_args(argv)
    job_kwargs = {}
    if args.tokenizer:
        job_kwargs["tokenizer"] = UnigramTokenizer.from_file(args.tokenizer, args.bpe)
    spark = get_session()
    with scratch_scope(spark):
        args.job(spark, args.data_dir, **job_kwargs).write.parquet(
            to_absolute_path(spark, args.output)
        )


if __name__ == "__main__":
    main()
