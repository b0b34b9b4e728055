"""Tests for projecting nested document fields and batching documents into requests."""

import json

import pytest

from tallygraph import GraphStore
from tallygraph.models import INVOICE_GRAPH
from tallygraph.operators.loading import load_documents
from tallygraph.operators.projection import select_paths
from tallygraph.operators.requests import load_requests
from tallygraph.operators.traversal import get_triplets
from tallygraph.plans import documents
from tallygraph.plans.common import open_invoice_store
from tallygraph.sources.tables import read_table
from tests import tables
from tests.comparison import sorted_rows


def test_select_paths_preserves_nesting_and_nulls(spark, awkward_dir):
    def project_path(value, path):
        if value is None or not path:
            return value
        if isinstance(value, list):
            return [project_path(element, path) for element in value]
        return {path[0]: project_path(value[path[0]], path[1:])}

    path = "items.create.node.itemId"
    selected_df = select_paths(
        read_table(spark, awkward_dir, "invoice_documents"), ["seq", path]
    )
    source_rows = tables.read(awkward_dir, "invoice_documents")
    expected = [
        {"seq": row["seq"], **project_path(row, path.split("."))} for row in source_rows
    ]
    assert selected_df.toArrow().sort_by("seq").to_pylist() == expected


@pytest.mark.parametrize("path", ["colour", "items.create.colour", "pos.colour"])
def test_unknown_path_is_rejected(spark, awkward_dir, path):
    with pytest.raises(ValueError, match="no field 'colour'"):
        documents.select_fields(spark, awkward_dir, [path])


def test_packed_requests_are_size_bounded_ordered_and_match_direct_load(
    spark, awkward_dir, tmp_path, cluster_like
):
    direct_load = load_documents(
        read_table(spark, awkward_dir, "invoice_documents"),
        open_invoice_store(spark, awkward_dir, f"{tmp_path}/direct"),
        "quarantine",
    )
    loaded_ids = [
        row.id
        for row in direct_load.outcome.filter("status = 'loaded'")
        .orderBy("seq")
        .collect()
    ]

    requests_df = documents.pack_requests(spark, awkward_dir, request_bytes=1000)
    requests = requests_df.orderBy("seq").collect()
    batches = [json.loads(request.body)["input"] for request in requests]
    assert [document["id"] for batch in batches for document in batch] == loaded_ids
    assert [request.documents for request in requests] == [
        len(batch) for batch in batches
    ]
    assert 1 < len(requests) < len(loaded_ids) / 3
    assert max(len(request.body.encode()) for request in requests) < 1400

    request_graph = load_requests(
        requests_df, GraphStore(spark, f"{tmp_path}/copy", INVOICE_GRAPH)
    ).added
    assert sorted_rows(request_graph.parents) == sorted_rows(direct_load.added.parents)
    assert sorted_rows(
        get_triplets(request_graph.to_children).drop("uid")
    ) == sorted_rows(get_triplets(direct_load.added.to_children).drop("uid"))
