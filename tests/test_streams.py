"""Streaming results match batch results regardless of failures or how the input is split across files and runs."""

from pathlib import Path

import pytest

from tallygraph.operators.loading import QUARANTINE_TABLE
from tallygraph.plans.catalog import JOBS
from tallygraph.plans.sql import load_statement
from tallygraph.sources.dataset import Dataset
from tallygraph.streaming.current_table import MergeOnReadTable
from tests import tables
from tests.comparison import sorted_rows, run_sql
from tests.support import create_dataframe, open_output_store

SOURCE_TABLE_BY_JOB = {
    "incremental_load": "invoice_documents",
    "stream_create_requests": "invoice_requests",
    "stream_upsert_invoices": "invoice_changes",
    "stream_request_triage": "invoice_requests",
    "stream_daily_pos_counts": "invoice_documents",
}

# These jobs keep the first record to arrive for each id, so they only match the batch result for in-order input.
ORDER_DEPENDENT_JOBS = ("incremental_load", "stream_create_requests")


def test_rejected_documents_are_quarantined_with_violated_rule(
    spark, awkward_dir, out_dir
):
    JOBS["incremental_load"](spark, awkward_dir, out_dir)
    expected = run_sql(
        awkward_dir,
        f"SELECT seq, rule FROM ({load_statement('admit_documents')}) WHERE rule IS NOT NULL",
    )
    assert sorted_rows(
        open_output_store(spark, out_dir).read(QUARANTINE_TABLE).select("seq", "rule")
    ) == sorted_rows(expected)


def test_triage_forwards_documents_and_keeps_dead_letters_unchanged(
    spark, tmp_path, out_dir
):
    # The second body is intentionally truncated.
    bodies = ['{"input": [7, {"id": "a", "pos": null}]}', '{"input": {"id"', None]
    requests = [(seq, tables.BASE_TIMESTAMP, body) for seq, body in enumerate(bodies)]
    JOBS["stream_request_triage"](
        spark, tables.write(tmp_path, invoice_requests=requests), out_dir
    )
    triage = Dataset(spark, f"{out_dir}/triage")
    assert sorted_rows(triage.read("documents")) == [
        (0, tables.BASE_TIMESTAMP, 1, '{"id":"a","pos":null}')
    ]
    assert sorted_rows(triage.read("dead_letters")) == requests[1:]


def test_small_batches_do_not_rewrite_base_table_until_compaction_threshold(
    spark, out_dir
):
    dataset = Dataset(spark, out_dir)
    table = MergeOnReadTable(dataset, "counts", ["key"], "version", fold_ratio=0.3)
    expected = dict.fromkeys([*range(9), None], 5)

    def merge_and_count_base_writes(batch):
        table.merge(create_dataframe(spark, "key int, version int", batch))
        expected.update(
            {key: max(version, expected.get(key, 0)) for key, version in batch}
        )
        assert dict(sorted_rows(table.read())) == expected
        assert table.read().count() == len(expected)
        return len(list(Path(out_dir, "counts").iterdir()))

    assert merge_and_count_base_writes(list(expected.items())) == 1
    assert merge_and_count_base_writes([(None, 6)]) == 1
    assert merge_and_count_base_writes([(1, 4)]) == 1
    assert merge_and_count_base_writes([(20, 1)]) == 2
