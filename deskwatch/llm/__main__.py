"""Run a corpus job by name: ``python -m deskwatch.llm near_copy_groups /data /output/groups``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deskwatch.llm import jobs
from deskwatch.session import create_local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    jobs_help = "\n".join(
        f"  {name:26}{inspect.getdoc(getattr(jobs, name))}" for name in jobs.__all__
    )
    parser = argparse.ArgumentParser(
        "deskwatch.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs.__all__, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder to write the result to as Parquet")
    parser.add_argument(
        "--local",
        action="store_true",
        help="start a local session instead of using spark-submit's",
    )
    args = parser.parse_args(argv)
    spark = create_local_session() if args.local else SparkSession.builder.getOrCreate()
    getattr(jobs, args.job)(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
