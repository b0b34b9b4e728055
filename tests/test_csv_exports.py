"""Tests for CSV job output: every record is written to either a typed table or a quarantine table."""

import pytest

from tallygraph.operators.audit import graph_violations
from tallygraph.operators.loading import QUARANTINE_TABLE
from tallygraph.plans import csv_exports
from tallygraph.sources.dataset import Dataset
from tests import tables
from tests.comparison import sorted_rows
from tests.support import open_output_store

FILES = {"invoices": "invoices.csv", "invoice_items": "invoice-items.csv"}


@pytest.fixture
def records(awkward_dir):
    """Return the raw text of each non-header line, keyed by export ID, file name and line number."""
    lines = [
        line
        for line in tables.read(awkward_dir, "csv_lines")
        if line["file_name"] in FILES.values()
    ]
    return {
        (x["export_id"], x["file_name"], x["line_no"]): x["line_text"]
        for x in lines
        if x["line_no"] > 1
    }


def test_rejected_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, out_dir, records
):
    file_name = FILES["invoice_items"]
    rows = csv_exports.csv_load_items(spark, awkward_dir, out_dir).collect()
    loaded_keys = {(row.export_id, file_name, row.line_no) for row in rows}
    expected = [
        (*key, text)
        for key, text in records.items()
        if key[1] == file_name and key not in loaded_keys
    ]
    quarantined_df = Dataset(spark, f"{out_dir}/records").read(
        "quarantined_invoice_items"
    )
    assert sorted_rows(quarantined_df.drop("faults")) == sorted(expected)


def test_seeding_writes_no_rows_from_failed_or_skipped_files(
    spark, awkward_dir, out_dir
):
    files = csv_exports.seed_source_tables(spark, awkward_dir, out_dir).collect()
    assert {file.status for file in files} == {"loaded", "failed", "skipped"}
    for table, file_name in FILES.items():
        expected = [
            (file.export_id, file.rows_loaded)
            for file in files
            if file.file_name == file_name and file.rows_loaded
        ]
        row_counts_df = (
            Dataset(spark, f"{out_dir}/source").read(table).groupBy("export_id").count()
        )
        assert sorted_rows(row_counts_df) == sorted(expected)


def test_csv_to_graph_accounts_for_all_records(spark, awkward_dir, out_dir, records):
    csv_exports.csv_to_graph(spark, awkward_dir, out_dir)
    source = Dataset(spark, f"{out_dir}/source")
    store = open_output_store(spark, out_dir)
    assert sum(source.report.values()) == len(records)
    reasons_df = source.read(csv_exports.QUARANTINED_LINES).select("reason").distinct()
    assert sorted_rows(reasons_df) == [
        ("malformed",),
        ("null_key",),
        ("orphan",),
        ("repeated_key",),
    ]

    quarantined_item_count = sum(
        row.entry_count for row in store.read(QUARANTINE_TABLE).collect()
    )
    linked_item_count = (
        source.read("invoice_items").filter("invoice_id is not null").count()
    )
    assert 0 < quarantined_item_count == linked_item_count - store.count("item_nodes")
    assert graph_violations(store.graph, parent_copy="invoice_id").isEmpty()
