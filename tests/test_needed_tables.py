"""Test that jobs run on a directory containing only their required tables."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tallygraph.plans.catalog import JOBS
from tallygraph.plans.sql import load_statement
from tallygraph.workspace import run_concurrently
from tests import tables
from tests.comparison import assert_same_table, run_sql

REQUIRED_TABLES = {
    "upsert_invoices": "invoice_changes invoice_nodes",
    "update_invoices": "invoice_changes invoice_nodes",
    "replay_invoice_changes": "invoice_changes invoice_nodes",
    "rename_invoices": "invoice_changes invoice_nodes belongs_to",
    "update_items": "item_changes item_nodes",
    "update_arithmetic": "item_changes item_nodes",
    "create_items": "item_changes invoice_nodes item_nodes",
    "disconnect_items": "item_changes belongs_to",
    "load_invoice_documents": "invoice_documents invoice_nodes",
    "incremental_load": "invoice_documents invoice_nodes",
    "create_invoices_from_requests": "invoice_requests invoice_nodes",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows_by_table = tables.generate_edge_case_tables()
    root = tmp_path_factory.mktemp("needed")

    def run_job(job):
        for table_name in REQUIRED_TABLES[job].split():
            tables.add_file(root / job, table_name, rows_by_table[table_name])
        return JOBS[job](spark, str(root / job)).toArrow()

    return dict(
        zip(
            REQUIRED_TABLES,
            run_concurrently(spark, [partial(run_job, job) for job in REQUIRED_TABLES]),
            strict=True,
        )
    )


@pytest.mark.parametrize("job", REQUIRED_TABLES)
def test_job_runs_with_only_required_tables(results, awkward_dir, job):
    assert_same_table(results[job], run_sql(awkward_dir, load_statement(job)))


def test_missing_required_table_raises(spark, tmp_path):
    tables.add_file(tmp_path, "invoice_changes", [])
    with pytest.raises(AnalysisException, match="invoice_nodes"):
        JOBS["upsert_invoices"](spark, str(tmp_path))
