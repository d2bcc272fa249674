"""Run a job by name: ``python -m deskwatch score_requests /data --workspace /output``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deskwatch.errors import DeskwatchError
from deskwatch.operators.encoders import (
    HashingEncoder,
    TextEncoder,
    transformer_encoder,
)
from deskwatch.plans import (
    drift,
    embedding,
    evaluation,
    features,
    ingestion,
    lifecycle,
    outcomes,
    profiling,
    quality,
    requests,
    rescoring,
    scoring,
    training,
)
from deskwatch.session import create_local_session
from deskwatch.sources.runs import FAILED, Run
from deskwatch.sources.workspace import open_workspace
from deskwatch.streaming import backfill

_JOB_MODULES = (
    ingestion,
    quality,
    profiling,
    outcomes,
    drift,
    features,
    embedding,
    training,
    lifecycle,
    evaluation,
    requests,
    scoring,
    rescoring,
    backfill,
)
_JOB_OPTIONS = (
    "workspace",
    "resume",
    "run",
    "day",
    "table",
    "load",
    "encoder",
    "model_dir",
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in pipeline order."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def _create_encoder(choice: str) -> TextEncoder:
    return HashingEncoder() if choice == "hashed" else transformer_encoder(choice)


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in get_jobs().items()
    )
    parser = argparse.ArgumentParser(
        "deskwatch",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--workspace", help="folder for the tables and runs that the job writes"
    )
    parser.add_argument(
        "--resume", metavar="RUN", help="name of a stopped training run to finish"
    )
    parser.add_argument(
        "--run",
        help="name of the run to score with, or whose held-out scores to evaluate",
    )
    parser.add_argument(
        "--day", type=date.fromisoformat, help="the one day of the worklist to replace"
    )
    parser.add_argument("--table", help="name of the database table")
    parser.add_argument(
        "--no-load",
        dest="load",
        action="store_false",
        default=None,
        help="use the table as it is",
    )
    parser.add_argument(
        "--encoder",
        type=_create_encoder,
        help="to train with: 'hashed', or a language model's folder",
    )
    parser.add_argument("--model-dir", help="folder of a pretrained language model")
    parser.add_argument(
        "--output",
        help="new folder to write the job's result to as Parquet, instead of printing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default 20)",
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="start a local session instead of using spark-submit's",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Exit with a non-zero status if a check or quality gate fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = get_jobs()[args.job]
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    parameters = inspect.signature(job).parameters
    if unsupported := options.keys() - parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unsupported))}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskwatch").setLevel(logging.INFO)
    spark = create_local_session() if args.local else SparkSession.builder.getOrCreate()
    try:
        workspace = open_workspace(spark, args.workspace)
        previously_failed_runs = list(Run.ended(workspace, FAILED))
        if "workspace" in parameters:
            options["workspace"] = workspace.path
        result_df = job(spark, args.data_dir, **options)
    except (DeskwatchError, AnalysisException) as error:
        raise SystemExit(f"{args.job} failed: {error}") from error
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)
    for run in Run.ended(workspace, FAILED):
        if run not in previously_failed_runs or run.name == args.resume:
            raise SystemExit(f"{args.job} failed: {run.outcome()['message']}")
