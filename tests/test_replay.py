"""Test that bulk replay of interdependent requests matches sequential replay."""

from collections import Counter
from random import Random

import pytest

from tallygraph.operators import sequencing
from tallygraph.operators.nested_mutations import OPERATIONS, apply_nested
from tallygraph.operators.replay import replay_change_logs
from tallygraph.plans.changes import apply_nested_requests, replay_all_changes
from tallygraph.sources.tables import read_invoice_graph, read_table
from tests import tables
from tests.comparison import sorted_rows
from tests.one_by_one import InMemoryGraph, apply_and_get_status
from tests.support import contents, create_dataframe, open_output_store

REQUEST_SCHEMA = (
    "seq bigint, id string, issued date, pos string, set_fields array<string>"
)
OPERATION_SCHEMA = """seq bigint, position int, op string, uid string, item_id string, invoice_id string,
    price double, quantity double, total double, edge_date date, set_fields array<string>"""


def assert_same_graph(graph, expected_graph):
    for name, rows in contents(graph).items():
        assert Counter(rows) == Counter(expected_graph.contents()[name]), name


def replay_sequentially(data_dir, key_prefix):
    graph = InMemoryGraph(data_dir, key_prefix)
    logs = {"Invoice": "invoice_changes", "InvoiceItem": "item_changes"}
    handlers = {"Invoice": graph.change_invoice, "InvoiceItem": graph.change_item}
    requests = {
        (r["sent_at"], node_type, r["seq"]): r
        for node_type, log in logs.items()
        for r in tables.read(data_dir, log)
    }
    statuses = [
        (node_type, seq, apply_and_get_status(handlers[node_type], request))
        for (_, node_type, seq), request in sorted(requests.items())
    ]
    return graph, sorted(statuses)


def test_sample_log_replay_matches_sequential_replay(spark, small_dir, out_dir):
    outcome_df = replay_all_changes(spark, small_dir, out_dir)
    expected_graph, statuses = replay_sequentially(small_dir, "g1")
    store = open_output_store(spark, out_dir)
    assert sorted_rows(outcome_df.select("node_type", "seq", "status")) == statuses
    assert_same_graph(store.graph, expected_graph)
    assert (
        store.report["refused"]
        == store.read("refused_changes").filter("reason is not null").count()
        > 0
    )


def test_batched_replay_of_interdependent_logs_matches_sequential_replay(
    spark, awkward_dir, cluster_like
):
    logs = (
        read_table(spark, awkward_dir, name)
        for name in ("invoice_changes", "item_changes")
    )
    change = replay_change_logs(
        read_invoice_graph(spark, awkward_dir), *logs, "g8", leg_length=200
    )
    expected_graph, statuses = replay_sequentially(awkward_dir, "g8")
    assert sorted_rows(change.outcome.select("node_type", "seq", "status")) == statuses
    assert {"unique_id", "one_parent", "price: missing", "overflow"} <= {
        row.reason for row in change.outcome.collect()
    }
    assert_same_graph(change.graph, expected_graph)


def test_invoice_can_be_deleted_after_items_are_implicitly_detached(
    spark, tmp_path, out_dir
):
    def make_request(minute, **fields):
        return {
            "seq": minute,
            "sent_at": tables.BASE_TIMESTAMP.replace(minute=minute),
            **fields,
        }

    data_dir = tables.write(
        tmp_path,
        invoice_nodes=[("a", None, None), ("other", None, None)],
        item_nodes=[(uid, "1", "a", 1.0, 1.0, None) for uid in ("moves", "goes")],
        belongs_to=[("moves", "a", None), ("goes", "a", None)],
        invoice_changes=[
            make_request(1, op="rename", id="a", new_id="b"),
            make_request(3, op="delete", id="b"),
            make_request(5, op="delete", id="b"),
        ],
        item_changes=[
            make_request(2, op="move", uid="moves", target_id="other"),
            make_request(4, op="delete", uid="goes"),
        ],
    )
    outcome_df = replay_all_changes(spark, data_dir, out_dir)
    assert sorted_rows(
        outcome_df.filter("status <> 'applied'").select("seq", "reason")
    ) == [(3, "one_parent")]
    assert contents(open_output_store(spark, out_dir).graph)["invoice_nodes"] == [
        ("other", None, None)
    ]


def test_rejected_deletes_and_renames_do_not_merge_hot_key_requests_into_one_group(
    spark, tmp_path, monkeypatch
):
    def make_request(second, **fields):
        return {
            "seq": second,
            "sent_at": tables.BASE_TIMESTAMP.replace(second=second),
            **fields,
        }

    uids = [f"n{n}" for n in range(40)]
    group_sizes = []
    original_legs = sequencing.legs
    data_dir = tables.write(
        tmp_path,
        invoice_nodes=[("hot", None, None), ("other", None, None)],
        item_nodes=[(uid, "1", "hot", 1.0, 1.0, None) for uid in ["untouched", *uids]],
        belongs_to=[("untouched", "hot", None)],
        invoice_changes=[
            make_request(0, op="delete", id="hot"),
            make_request(9, op="rename", id="other", new_id="hot"),
        ],
        item_changes=[
            make_request(n, op="connect", uid=uid, target_id="hot")
            for n, uid in enumerate(uids)
        ],
    )

    def record_group_sizes(rows, *args):
        group_sizes.extend(size for _, size in rows.groupBy("group").count().collect())
        return original_legs(rows, *args)

    monkeypatch.setattr(sequencing, "legs", record_group_sizes)
    outcome_df = replay_all_changes(spark, data_dir)
    assert (
        sorted_rows(outcome_df.select("node_type", "seq", "status"))
        == replay_sequentially(data_dir, "g1")[1]
    )
    assert sorted_rows(outcome_df.select("reason").dropna()) == [
        ("one_parent",),
        ("unique_id",),
    ]
    assert max(group_sizes) == 1


def test_sample_nested_requests_match_sequential_replay(spark, small_dir, out_dir):
    outcome_df = apply_nested_requests(spark, small_dir, out_dir)
    expected_graph = InMemoryGraph(small_dir, "g1")
    statuses = []
    for request in sorted(
        tables.read(small_dir, "nested_requests"), key=lambda request: request["seq"]
    ):
        indexed_steps = enumerate(request["operations"] or [])
        steps = [
            {"seq": request["seq"], "position": n, "op": None, **(step or {})}
            for n, step in indexed_steps
        ]
        statuses.append(
            (
                request["seq"],
                apply_and_get_status(expected_graph.run_nested, request, steps),
            )
        )
    assert sorted_rows(outcome_df.select("seq", "status")) == statuses
    assert_same_graph(open_output_store(spark, out_dir).graph, expected_graph)


@pytest.mark.parametrize("seed", [1, 2])
def test_nested_requests_apply_atomically_and_in_order(spark, tmp_path, seed):
    rng = Random(seed)
    invoice_ids = ["a", "b", "c"]
    uids = [f"n{n}" for n in range(30)]
    data_dir = tables.write(
        tmp_path,
        invoice_nodes=[(key, None, "old") for key in invoice_ids],
        item_nodes=[(uid, "1", "a", 1.0, 1.0, None) for uid in uids],
        belongs_to=[
            (uid, rng.choice(invoice_ids), None)
            for uid in uids
            for _ in range(rng.randrange(4))
        ],
    )
    requests = [
        (
            seq,
            rng.choice([*invoice_ids * 4, "gone", None]),
            None,
            f"p{seq}",
            rng.choice([["pos"], None]),
        )
        for seq in range(120)
    ]
    operations = [
        (seq, position, rng.choices([*OPERATIONS, "merge"], [8, 2, 8, 8, 3, 0.3])[0])
        + (rng.choice([*uids, "gone", None]),)
        + (
            "9",
            "x",
            rng.choice([2.0, 3.0] * 8 + tables.INVALID_NUMBERS),
            1.0,
            None,
            rng.choice(tables.DATES),
        )
        + (rng.choice([["price"], ["item_id", "total"], None]),)
        for seq in range(120)
        for position in range(rng.randrange(4))
    ]
    requests = create_dataframe(spark, REQUEST_SCHEMA, requests)
    operations = create_dataframe(spark, OPERATION_SCHEMA, operations)

    change = apply_nested(
        read_invoice_graph(spark, data_dir), requests, operations, "g1"
    )

    expected_graph = InMemoryGraph(data_dir, "g1")
    steps = operations.toArrow().to_pylist()
    statuses = []
    for request in requests.toArrow().sort_by("seq").to_pylist():
        request_steps = [step for step in steps if step["seq"] == request["seq"]]
        statuses.append(
            (
                request["seq"],
                apply_and_get_status(expected_graph.run_nested, request, request_steps),
            )
        )
    assert sorted_rows(change.outcome.select("seq", "status")) == statuses
    assert_same_graph(change.graph, expected_graph)
    assert min(change.report.values()) > 0
