"""Tests against hand-computed results on a small synthetic dataset covering each job's boundaries, ties and nulls."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from functools import partial
from math import nan

import pytest

from tallygraph.plans.catalog import JOBS
from tallygraph.workspace import run_concurrently
from tests import tables
from tests.comparison import sorted_rows

WEB_POS = "WEB-0001"
ITEM_LINES = ["1,99,1,1", '1," +007",1,1', "1,,1,1", '1,"",1,1', "1,,1", "1,x,1,1"]


def change(seq, op, **values):
    return {"seq": seq, "sent_at": tables.BASE_TIMESTAMP, "op": op, **values}


INVOICES = [
    ("7", date(2025, 1, 1), WEB_POS),
    ("W-1", None, WEB_POS),
    ("W-2", date(2026, 1, 1), WEB_POS),
    ("W-3", date(2025, 3, 1), None),
    ("a", date(2025, 4, 1), ""),
    ("b", date(2026, 7, 1), "NULL"),
    ("c", date(2026, 6, 30), "web-%_02"),
    ("d", None, None),
]
INPUT_ROWS = {
    "invoice_nodes": INVOICES,
    "item_nodes": [
        ("u1", "L-1", "7", 100.0, 3.0, 10.0),
        ("u2", "9", "7", 100.5, 1.0, None),
        ("u3", "8", "é", 5.0, 24.0, 0.0),
        ("u4", "l-1", "zz", -2.0, 0.5, 50.5),
    ],
    "belongs_to": [
        (*edge.split(), None)
        for edge in ("u1 7", "u1 7", "u1 a", "u2 7", "u3 W-2", "u3 b", "u4 gone")
    ],
    "invoices": [(key, None, None) for key in (10, 2, 7, 9, 11)],
    "invoice_items": [
        (key, key, nan if key == 9 else 1.0, Decimal(1)) for key in (2, 7, 9, 10)
    ],
    "invoice_changes": [
        change(1, "upsert", id="d"),
        *[change(2, "upsert", id="d", pos="x")] * 2,
        change(3, "delete", id="d"),
        change(4, "upsert", id="d", pos="x"),
        change(5, "upsert", id="gone"),
    ],
    "item_changes": [
        *[change(1, "create", total=0.0)] * 2,
        change(2, "create"),
        change(3, "update", total=5.0, set_fields=["total"]),
        change(4, "update", set_fields=["total"]),
        change(5, "update", total=5.0, set_fields=["Total"]),
        change(6, "delete", uid="u2"),
        change(7, "connect", uid="u4", target_id="c"),
    ],
    "csv_lines": [
        (2, "invoice-items.csv", 2, "1,,1,1"),
        *(
            (1, "invoice-items.csv", line_no, line)
            for line_no, line in enumerate(ITEM_LINES, 1)
        ),
    ],
    "raw_nodes": [
        (1, ["Invoice"], '{"id": "a", "n": 1}'),
        (2, ["Invoice", "Invoice"], '{"id": 5, "n": null}'),
        (3, ["B", "A"], '{"x.y": []}'),
        (4, [], "{}"),
    ],
    "raw_edges": [
        (1, "E", 3, 1, '{"d": true}'),
        (2, "E", 3, 1, "{}"),
        (3, "E", 3, 99, "{}"),
        (4, "F", 4, 2, "{}"),
    ],
}

EXPECTED_FILTER_MATCHES = {
    "filter_equal": {
        "pos_equal": "7 W-1 W-2",
        "pos_not": "a b c",
        "pos_absent": "W-3 d",
        "issued_equal": "7",
        "quantity_equal": "u1",
        "total_present": "u1 u3 u4",
    },
    "filter_in": {
        "pos_in": "a b",
        "pos_not_in": "7 W-1 W-2 c",
        "issued_in": "7",
        "quantity_not_in": "u3 u4",
    },
    "filter_range": {
        "issued_march": "W-3",
        "issued_after": "b",
        "price_above": "u2",
        "quantity_below": "u4",
        "total_between": "u1",
    },
    "filter_string": {
        "pos_starts": "7 W-1 W-2",
        "pos_not_starts": "a b c",
        "pos_ends": "c",
        "pos_contains": "c",
        "pos_not_contains": "a b",
        "id_not_ends": "W-1 W-2 W-3 a b c d",
        "item_id_starts": "u1",
    },
}

EXPECTED = {
    "filter_boolean": INVOICES[3:7],
    "numeric_summary": [
        ("all", "price", 4, -2.0, 100.5, 50.875, 203.5),
        ("all", "quantity", 4, 0.5, 24.0, 7.125, 28.5),
        ("all", "total", 4, 0.0, 50.5, 60.5 / 3, 60.5),
        *(
            ("bulk", name, 1, *[value] * 4)
            for name, value in (("price", 5.0), ("quantity", 24.0), ("total", 0.0))
        ),
        *(
            ("no_total", name, 1, *[value] * 4)
            for name, value in (("price", 100.5), ("quantity", 1.0))
        ),
        ("no_total", "total", 1, None, None, None, 0.0),
    ],
    "string_extremes": [("item_id", "8", "l-1"), ("invoice_id", "7", "zz")],
    "where_parent": [
        ("u1", "L-1", 100.0, "invoice"),
        ("u2", "9", 100.5, "invoice"),
        ("u3", "8", 5.0, "invoice_not"),
        ("u4", "l-1", -2.0, "invoice_not"),
    ],
    "where_aggregate": [
        *(("empty", key, 0) for key in ("W-1", "W-3", "c", "d")),
        *(
            (name, key, 1)
            for name in ("cheap", "bulk", "short_ids")
            for key in ("W-2", "b")
        ),
    ],
    "aggregate_invoice": [
        ("u1", 2, "7", "a", "", WEB_POS),
        ("u2", 1, "7", "7", WEB_POS, WEB_POS),
        ("u3", 1, "W-2", "W-2", WEB_POS, WEB_POS),
        ("u4", 0, None, None, None, None),
    ],
    "pos_monthly_amounts": [
        (WEB_POS, date(2025, 1, 1), 1, 2, 400.5),
        (WEB_POS, None, 1, 0, 0.0),
        (WEB_POS, date(2026, 1, 1), 1, 1, 120.0),
        (None, date(2025, 3, 1), 1, 0, 0.0),
        ("", date(2025, 4, 1), 1, 1, 300.0),
        ("NULL", date(2026, 7, 1), 1, 1, 120.0),
        ("web-%_02", date(2026, 6, 1), 1, 0, 0.0),
        (None, None, 1, 0, 0.0),
    ],
    "load_counts": [
        ("first_run", 4, 2, 1, 1),
        ("rerun", 4, 1, 1, 2),
        ("quarantine", 4, 2, 2, 0),
    ],
    # Upserting invoice 'gone' does not make the dangling edge from u4 valid.
    "change_counts": [
        ("Invoice", 8, 1, 1, 8),
        ("InvoiceItem", 4, 0, 1, 3),
        ("BELONGS_TO", 5, 1, 1, 5),
    ],
    "deprecated_usage": [("stored", 4, 3), ("create", 2, 1), ("update", 3, 1)],
    "assign_serial": [(1, 3, 8), (2, 2, 9)],
    "invoice_history": [
        *((key, 1, issued, pos, None, None) for key, issued, pos in INVOICES[:-1]),
        ("d", 1, None, None, None, 2),
        ("d", 2, None, "x", 2, 3),
        ("d", 3, None, "x", 4, None),
        ("gone", 1, None, None, 5, None),
    ],
    "infer_node_schema": [
        ("A:B", "x.y", "array", 1, 1, True),
        ("Invoice", "id", "number,string", 2, 2, True),
        ("Invoice", "n", "number", 1, 2, False),
    ],
    "infer_edge_schema": [
        ("E", "A:B", "Invoice", "d", 2, 1, "boolean"),
        ("F", "", "Invoice", None, 1, 0, None),
    ],
    "infer_edge_cardinality": [
        ("", "out", "F", "Invoice", 1, 1, 0, 1, "exactly_one"),
        ("A:B", "out", "E", "Invoice", 1, 1, 0, 1, "exactly_one"),
        ("Invoice", "in", "E", "A:B", 2, 1, 0, 1, "at_most_one"),
        ("Invoice", "in", "F", "", 2, 1, 0, 1, "at_most_one"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tables.write(tmp_path_factory.mktemp("by_hand"), **INPUT_ROWS)
    job_names = [*EXPECTED_FILTER_MATCHES, *EXPECTED]
    actions = [
        partial(lambda job: sorted_rows(job(spark, data_dir)), JOBS[name])
        for name in job_names
    ]
    return dict(zip(job_names, run_concurrently(spark, actions), strict=True))


@pytest.mark.parametrize("name", EXPECTED_FILTER_MATCHES)
def test_filters_match_expected_nodes(results, name):
    keys_by_filter = defaultdict(list)
    for filter_name, key in results[name]:
        keys_by_filter[filter_name].append(key)
    assert {
        filter_name: " ".join(keys) for filter_name, keys in keys_by_filter.items()
    } == EXPECTED_FILTER_MATCHES[name]


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert Counter(results[name]) == Counter(EXPECTED[name])
