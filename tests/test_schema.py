"""Invalid schema declarations are rejected on construction, and stored graphs are validated against the schema."""

from dataclasses import replace
from math import inf

import pytest

from tallygraph import Field, Kind
from tallygraph.models import INVOICE, INVOICE_GRAPH, INVOICE_SOURCE, ITEM
from tallygraph.plans.upkeep import check_stored_graph
from tests import tables
from tests.comparison import sorted_rows


@pytest.mark.parametrize(
    ("declaration", "change", "message"),
    [
        (
            INVOICE_GRAPH,
            {"parent": replace(INVOICE, key="pos")},
            "must be a required ID field",
        ),
        (INVOICE_GRAPH, {"child": replace(ITEM, key="item_id")}, "is generated"),
        (
            INVOICE_GRAPH,
            {"child": replace(ITEM, fields=(Field("pos", Kind.STRING),))},
            "use stored_as",
        ),
        (
            INVOICE_SOURCE,
            {"parent_fields": {"id": "id", "colour": "pos"}},
            "unknown members",
        ),
        (INVOICE_SOURCE, {"child_fields": {"itemId": "id"}}, "unmapped required"),
        (
            INVOICE_SOURCE,
            {"parent_fields": {"id": "pos"}},
            "must be mapped from the primary key",
        ),
    ],
)
def test_rejects_invalid_declarations(declaration, change, message):
    with pytest.raises(ValueError, match=message):
        replace(declaration, **change)


def test_check_stored_graph_reports_each_violation_type(spark, tmp_path):
    data_dir = tables.write(
        tmp_path,
        invoice_nodes=[
            ("a", None, None),
            ("b", None, None),
            ("b", None, "again"),
            (None, None, None),
        ],
        item_nodes=[
            ("fine", "1", "b", 1.0, 1.0, None),
            ("odd", "2", "a", None, 1.0, inf),
            ("lost", "3", "gone", 1.0, 1.0, None),
            ("moved", "4", "b", 1.0, 1.0, None),
        ],
        belongs_to=[
            (*pair.split(), None)
            for pair in ("fine b", "odd a", "lost gone", "moved a", "ghost a")
        ],
    )
    assert sorted_rows(check_stored_graph(spark, data_dir)) == [
        ("BELONGS_TO", "ghost", "src", "dangling"),
        ("BELONGS_TO", "lost", "dst", "dangling"),
        ("BELONGS_TO", "moved", "dst", "disagrees"),
        ("Invoice", "b", "id", "repeated_key"),
        ("InvoiceItem", "lost", "BELONGS_TO", "one_parent"),
        ("InvoiceItem", "odd", "price", "missing"),
        ("InvoiceItem", "odd", "total", "not_finite"),
        ("Invoice", None, "id", "missing"),
    ]
