"""Load invoices into a schema-validated graph, and run jobs that query, update and maintain it."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallygraph.models import INVOICE_GRAPH
from tallygraph.operators.loading import load_staged
from tallygraph.plans.catalog import JOB_MODULES, JOBS, Job, discover_jobs
from tallygraph.plans.csv_exports import read_export
from tallygraph.plans.database import snapshot_source
from tallygraph.plans.loads import load_source
from tallygraph.session import build_session
from tallygraph.sources.csv_files import BadLineError
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.jdbc import Database
from tallygraph.sources.tables import read_source

logger = logging.getLogger(__name__)

# Exit code for a load aborted by invalid data. Unlike a crash, retrying alone will not fix it.
EXIT_DATA_ERROR = 3

_CREDENTIAL_ENV_VARS = {
    "user": "TALLYGRAPH_DB_USER",
    "password": "TALLYGRAPH_DB_PASSWORD",
}
_PARAMETER_PARSERS = {bool: json.loads, date: date.fromisoformat}


class UsageError(Exception):
    """Raised when arguments parse successfully but are invalid in combination."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallygraph").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except BadLineError as error:
        logger.error("nothing was loaded: %s", error)
        return EXIT_DATA_ERROR
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallygraph", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load = add_command("load", _load)
    load.add_argument(
        "out_dir", help="folder that holds the staged documents and the graph"
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables",
        metavar="FOLDER",
        help="folder with the Parquet tables invoices and invoice_items",
    )
    source.add_argument(
        "--csv", metavar="FOLDER", help="folder with invoices.csv and invoice-items.csv"
    )
    source.add_argument(
        "--jdbc",
        metavar="URL",
        help=f"database; log in through {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    source.add_argument(
        "--staged",
        action="store_true",
        help="skip the extract and load what it staged last",
    )
    load.add_argument("--on-error", choices=["stop", "quarantine"], default="stop")
    load.add_argument(
        "--resume",
        action="store_true",
        help="skip the invoices that are already stored",
    )

    add_command("jobs", _list_jobs)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "data_dir", help="folder of input tables, or a graph written by another job"
    )
    run.add_argument("--out-dir", help="where a job that writes keeps its tables")
    run.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the result there as Parquet instead of showing its top",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    add_command("status", _status).add_argument(
        "path", help="a written data set, such as OUT_DIR/graph"
    )
    add_command("compact", _compact).add_argument(
        "path", help="a written data set, such as OUT_DIR/graph"
    )
    return parser


def _load(options: argparse.Namespace) -> int:
    """Extract invoices from a source and load them into a graph."""
    if options.staged and options.resume:
        raise UsageError(
            "--resume needs a source; with --staged, use --on-error quarantine to pass stored invoices"
        )
    spark = build_session(options.master)
    if options.staged:
        store = GraphStore(spark, f"{options.out_dir}/graph", INVOICE_GRAPH)
        result = load_staged(store, f"{options.out_dir}/staged", options.on_error)
    else:
        result = load_source(
            *_read_source_tables(spark, options),
            options.out_dir,
            options.on_error,
            options.resume,
        )
    print(json.dumps(result.report))
    return EXIT_DATA_ERROR if result.report["stopped_at"] else 0


def _read_source_tables(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if options.csv:
        return read_export(spark, options.csv)
    if options.jdbc:
        credentials = {
            name: os.environ[var]
            for name, var in _CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        return snapshot_source(spark, Database(options.jdbc, credentials))
    return read_source(spark, options.tables)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs with their parameters."""
    for module in JOB_MODULES:
        print(f"\n{module.__doc__}")
        for name, job in discover_jobs(module).items():
            defaults = "".join(
                f" [{parameter}={value}]"
                for parameter, value in _get_default_parameters(job).items()
            )
            print(f"  {name}{defaults}\n      {job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of tables."""
    job = JOBS[options.job]
    job_kwargs = dict(_parse_parameter(job, assignment) for assignment in options.set)
    if options.out_dir:
        if "out_dir" not in inspect.signature(job).parameters:
            raise UsageError(
                f"{options.job} writes no tables; use --result to keep its result"
            )
        job_kwargs["out_dir"] = options.out_dir
    result_df = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=40)


def _get_default_parameters(job: Job) -> dict[str, Any]:
    """Return the defaults of the job parameters that ``--set`` can override."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if isinstance(p.default, int | float | str | date)
    }


def _parse_parameter(job: Job, assignment: str) -> tuple[str, Any]:
    name, _, raw_value = assignment.partition("=")
    defaults = _get_default_parameters(job)
    if name not in defaults:
        raise UsageError(
            f"{job.__name__} has no parameter {name!r}; it has {list(defaults)}"
        )
    param_type = type(defaults[name])
    try:
        return name, _PARAMETER_PARSERS.get(param_type, param_type)(raw_value)
    except ValueError:
        raise UsageError(
            f"{name} must be of type {param_type.__name__}, not {raw_value!r}"
        ) from None


def _status(options: argparse.Namespace) -> None:
    """Show a dataset's version, latest report and table row counts."""
    dataset = Dataset(build_session(options.master), options.path)
    row_counts = {name: dataset.count(name) for name in dataset.tables}
    print(
        json.dumps(
            {"version": dataset.version, "report": dataset.report, "rows": row_counts},
            indent=2,
        )
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact tables that have accumulated small files from incremental loads."""
    Dataset(build_session(options.master), options.path).compact()
