"""Test that replay minimizes shuffling of nodes and edges that no request references."""

from tallygraph.plans.changes import replay_all_changes
from tests import tables
from tests.support import settings, count_shuffled_rows, open_output_store
from tests.test_replay import assert_same_graph, replay_sequentially

NUM_ITEMS = 20_000


def test_unreferenced_items_and_edges_are_excluded_from_sequencing(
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
        item_nodes=[(f"n{n}", "1", "a", 1.0, 1.0, None) for n in range(NUM_ITEMS)],
        belongs_to=[(f"n{n}", "a", None) for n in range(NUM_ITEMS)],
        invoice_changes=[
            make_request(1, op="rename", id="a", new_id="b"),
            make_request(5, op="delete", id="b"),
        ],
        item_changes=[
            make_request(2, op="move", uid="n0", target_id="other"),
            make_request(3, op="delete", uid="n1"),
            make_request(4, op="add", uid="n2", field_name="price", operand=1.0),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_row_count = count_shuffled_rows(
            spark, lambda: replay_all_changes(spark, data_dir, out_dir)
        )
    # The shuffle budget covers joining item keys to edge keys, both tables to the log, and edges to renames.
    assert shuffled_row_count < 5.1 * NUM_ITEMS
    assert_same_graph(
        open_output_store(spark, out_dir).graph, replay_sequentially(data_dir, "g1")[0]
    )
