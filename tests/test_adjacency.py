"""Tests that adjacency table reads return the same rows without a join and never use a stale table."""

import pytest
from pyspark.sql.functions import col

from tallygraph.functions import aggregates
from tallygraph.operators import adjacency, traversal
from tallygraph.plans.catalog import JOBS
from tallygraph.plans.sql import load_statement
from tests import tables
from tests.comparison import assert_same_table, sorted_rows, run_sql
from tests.support import executed_plan, open_output_store


@pytest.fixture(scope="module")
def indexed_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("indexed"))
    JOBS["index_graph"](spark, awkward_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "aggregate_items",
        "expand_nested",
        "find_invoices",
        "page_items",
        "where_all",
        "where_none",
        "where_single",
    ],
)
def test_indexed_graph_reads_match_reference_sql(spark, awkward_dir, indexed_dir, name):
    result_df = JOBS[name](spark, f"{indexed_dir}/graph")
    assert_same_table(result_df.toArrow(), run_sql(awkward_dir, load_statement(name)))
    assert [
        file
        for file in result_df.inputFiles()
        if "item_nodes" in file or "belongs_to" in file
    ] == []


def test_invoice_id_filter_is_pushed_down_to_adjacency_scan(spark, indexed_dir):
    hop = adjacency.to_children(open_output_store(spark, indexed_dir))
    plan = executed_plan(
        traversal.aggregate_related(hop, {"items": aggregates.count()}).filter(
            col("id") == "7"
        )
    )
    assert plan.count("EqualTo(id,7)") == plan.count("FileScan") == 2


def test_adjacency_is_invalidated_by_item_moves_but_not_invoice_upserts(
    spark, awkward_dir, out_dir
):
    JOBS["index_graph"](spark, awkward_dir, out_dir)
    JOBS["upsert_invoices"](spark, awkward_dir, out_dir)
    assert adjacency.is_current(open_output_store(spark, out_dir))

    JOBS["move_items"](spark, awkward_dir, out_dir)
    store = open_output_store(spark, out_dir)
    assert adjacency.to_children(store).adjacency is None

    adjacency.refresh(store)
    adjacency.refresh(store)
    assert store.version == 4
    assert sorted_rows(adjacency.to_children(store).adjacency) == sorted_rows(
        traversal.get_neighbours(store.graph.to_children)
    )


def test_adjacency_files_are_balanced_with_skewed_invoice_key(
    spark, tmp_path, out_dir, cluster_like
):
    items = [(str(n), "1", "1", 1.0, 1.0, None) for n in range(3000)]
    edges = [(str(n), "hot" if n % 2 else str(n), None) for n in range(3000)]
    JOBS["index_graph"](
        spark, tables.write(tmp_path, item_nodes=items, belongs_to=edges), out_dir
    )
    rows_per_file_df = (
        open_output_store(spark, out_dir)
        .read(adjacency.ADJACENCY)
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(count for _, count in sorted_rows(rows_per_file_df)) < 900
