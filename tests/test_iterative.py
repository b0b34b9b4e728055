"""Test iterative operators against brute-force references, using inputs that require many iterations."""

import math
from random import Random

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tallygraph.models import ITEM
from tallygraph.operators.arithmetic import OPERATIONS, apply_arithmetic
from tallygraph.operators.chains import resolve_renames
from tallygraph.operators.claims import find_rejected_requests
from tallygraph.operators.components import connected_components
from tallygraph.plans.sql import load_statement
from tallygraph.session import LEG_LENGTH
from tallygraph.sources.tables import read_invoice_graph, read_table
from tests import support, tables
from tests.comparison import sorted_rows, run_sql
from tests.one_by_one import ARITHMETIC_OPERATORS
from tests.support import create_dataframe

pytestmark = pytest.mark.usefixtures("cluster_like")

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(
    st.lists(
        st.sets(st.integers(0, 25), min_size=1, max_size=3), min_size=20, max_size=50
    )
)
@example([{n, n + 1} for n in range(200)])
@example([{0, 1}, {1, 2}, *[{2}] * 100])
def test_rejected_requests_match_sequential_processing(spark, requests):
    claimed_keys, expected = set(), []
    for seq, keys in enumerate(requests):
        if claimed_keys & keys:
            expected.append((seq,))
        else:
            claimed_keys |= keys
    claims = [(seq, str(key)) for seq, keys in enumerate(requests) for key in keys]
    assert (
        sorted_rows(
            find_rejected_requests(
                create_dataframe(spark, "seq bigint, key string", claims)
            )
        )
        == expected
    )


def test_simple_conflicts_resolve_without_sequential_scan(spark, monkeypatch):
    monkeypatch.delattr("tallygraph.operators.claims._walk_ranges")
    claims = [(seq, "hot") for seq in range(50)] + [
        (1, "freed"),
        (60, "freed"),
        (61, "freed"),
        (70, "alone"),
    ]
    rejected_df = find_rejected_requests(
        create_dataframe(spark, "seq bigint, key string", claims)
    )
    assert sorted_rows(rejected_df) == [(seq,) for seq in [*range(1, 50), 61]]


def test_key_eviction_does_not_change_sequential_scan_result(spark):
    claims_df = create_dataframe(
        spark,
        "seq bigint, key string",
        [(seq, str(seq + n)) for seq in range(40) for n in (0, 1)],
    )
    with support.settings(
        spark, {LEG_LENGTH.key: "12", "spark.sql.shuffle.partitions": "1"}
    ):
        assert sorted_rows(find_rejected_requests(claims_df)) == [
            (seq,) for seq in range(1, 40, 2)
        ]


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges += [(5000, 5000), (5001, None)]
    expected = []
    for edge in ({a, b} for a, b in edges if b is not None and a != b):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if not nodes & edge] + [
            edge.union(*overlapping)
        ]

    actual = {}
    for node, component in sorted_rows(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_resolves_long_rename_chain_with_cyclic_ids(spark):
    cyclic_renames = [(n, str(n % 3), str((n + 1) % 3)) for n in range(100)]
    renames_df = create_dataframe(
        spark, "seq bigint, id string, new_id string", cyclic_renames
    )
    nodes_df = create_dataframe(spark, "id string", [("0",), ("2",), ("untouched",)])
    assert sorted_rows(resolve_renames(nodes_df, renames_df, "id")) == [
        ("0", "1", 100, 99),
        ("2", "1", 98, 99),
    ]


def test_arithmetic_in_small_batches_exactly_matches_sequential_result(
    spark, awkward_dir
):
    requests_df = read_table(spark, awkward_dir, "item_changes").filter(
        f"op in {OPERATIONS}"
    )
    change = apply_arithmetic(
        read_invoice_graph(spark, awkward_dir), ITEM, requests_df, leg_length=7
    )
    expected = run_sql(awkward_dir, load_statement("update_arithmetic"))
    assert sorted_rows(change.outcome.select(expected.column_names)) == sorted_rows(
        expected
    )
    rejected_rows = change.findings["refused_arithmetic"].collect()
    assert len(rejected_rows) == sum(expected["refused"].to_pylist())
    assert {row.reason for row in rejected_rows} == {
        "unknown_field",
        "bad_operand",
        "zero_divisor",
        "null_value",
        "overflow",
    }


def test_large_arithmetic_batch_with_frequent_overflows(spark, tmp_path):
    rng = Random(2)
    operations = [
        (seq, "n1", rng.choice(["multiply"] * 3 + ["divide"]), "price", 1e100)
        for seq in range(3000)
    ]
    price, overflows = 1.0, []
    for seq, _, op, _, operand in operations:
        result = ARITHMETIC_OPERATORS[op](price, operand)
        if math.isfinite(result):
            price = result
        else:
            overflows.append((seq, "n1", "overflow"))

    graph = read_invoice_graph(
        spark, tables.write(tmp_path, item_nodes=[("n1", "1", "1", 1.0, 1.0, None)])
    )
    requests_df = create_dataframe(
        spark,
        "seq bigint, uid string, op string, field_name string, operand double",
        operations,
    )
    change = apply_arithmetic(graph, ITEM, requests_df)
    assert sorted_rows(change.outcome.select("price", "refused")) == [
        (price, len(overflows))
    ]
    assert sorted_rows(change.findings["refused_arithmetic"]) == overflows
