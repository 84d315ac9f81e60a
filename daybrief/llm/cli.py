"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybrief.llm import queries
from daybrief.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: Mapping[str, Job] = {
    "quality_verdicts": queries.quality_verdicts,
    "sentence_dedup": queries.sentence_dedup,
    "repeat_dedup": queries.repeat_dedup,
    "language_predictions": queries.language_predictions,
    "simhash_groups": queries.simhash_groups,
    "bpe_round_trip": queries.bpe_round_trip,
    "toxicity_scores": queries.toxicity_scores,
    "packed_pieces": queries.packed_pieces,
}


def main(
    jobs: Mapping[str, Job] = JOBS, arguments: Sequence[str] | None = None
) -> None:
    """Run one of the `jobs` and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Run a job over the table `documents`."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("save_to", help="a new folder for the result")
    args = parser.parse_args(arguments)
    jobs[args.job](build_session(), args.data_dir).write.parquet(args.save_to)
