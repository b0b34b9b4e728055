"""Run a corpus job from the command line: ``python -m tallygraph.llm JOB DATA_DIR OUT_DIR``."""

import argparse
from collections.abc import Sequence

from tallygraph.llm import jobs
from tallygraph.plans.catalog import discover_jobs
from tallygraph.session import build_session

JOBS = {
    name: job
    for name, job in discover_jobs(jobs).items()
    if job is not jobs.training_labels
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Write a job's result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tallygraph.llm", description=main.__doc__
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[*]; by default that of spark-submit",
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("out_dir", help="a folder that does not exist yet")
    options = parser.parse_args(arguments)
    JOBS[options.job](build_session(options.master), options.data_dir).write.parquet(
        options.out_dir
    )


if __name__ == "__main__":
    main()
