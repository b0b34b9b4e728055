"""Apply arithmetic requests to numeric fields, strictly in order.

Floating-point operations are not associative, and overflow depends on all preceding steps, so the steps for each
field of a node must run sequentially. They are split into bounded batches (*legs*). The first batches of all fields
run in parallel, then the second batches, and so on, each starting from the previous batch's result. A node with
many requests therefore needs more passes, but never a larger row or task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tallygraph.functions.scalars import null_as_false, is_finite, named, apply_update
from tallygraph.graph import ChangeResult, Graph
from tallygraph.operators.keyed import lookup, filter_by_keys
from tallygraph.operators.updates import merge_into
from tallygraph.operators.windows import legs
from tallygraph.schema import NodeType
from tallygraph.workspace import ScratchTable, materialize, measure

OPERATIONS = ("add", "subtract", "multiply", "divide")

# Spark copies an array on every append. Accumulating failures in chunks of this many steps keeps the copies small.
_STEPS_PER_CHUNK = 500


def apply_arithmetic(
    graph: Graph,
    node_type: NodeType,
    requests: DataFrame,
    leg_length: int | None = None,
) -> ChangeResult:
    """Apply requests ``(seq, key, op, field_name, operand)``, ignoring those for unknown nodes.

    A request that cannot be applied is rejected with a reason, and later ones still apply. The outcome contains each
    targeted node with its final values and its ``applied`` and ``refused`` request counts.
    """
    key = node_type.key
    nodes = graph.nodes(node_type)
    is_valid = col("reason").isNull()
    steps = requests.select("seq", key, "op", "field_name", "operand").distinct()
    steps = materialize(steps.withColumn("reason", step_violation(node_type)))
    target_nodes = materialize(filter_by_keys(nodes, steps, key))
    updated, failed = run_steps(
        target_nodes, node_type, steps.filter(is_valid), leg_length
    )

    rejected = (
        lookup(steps.filter(~is_valid), target_nodes, key, "left_semi")
        .select(failed.columns)
        .union(failed)
    )
    # Count every request as applied, then move one from applied to refused for each rejection.
    deltas = steps.select(key, lit(1).alias("applied"), lit(0).alias("refused"))
    deltas = deltas.union(rejected.select(key, lit(-1), lit(1)))
    counts = deltas.groupBy(key).agg(
        F.sum("applied").alias("applied"), F.sum("refused").alias("refused")
    )
    outcome = measure(updated.join(counts, key))
    change = ChangeResult(
        graph,
        outcome.rows,
        {"refused_arithmetic": rejected},
        {"nodes_addressed": outcome.count},
    )
    return merge_into(change, node_type, outcome.rows, key, overwrites=outcome.count)


def step_violation(node_type: NodeType) -> Column:
    """Return the reason a request is invalid regardless of the field's current value, or null if it is valid."""
    operand = col("operand")
    return (
        when(~null_as_false(col("op").isin(*OPERATIONS)), "unknown_op")
        .when(
            ~null_as_false(
                col("field_name").isin([f.column for f in node_type.numeric_fields])
            ),
            "unknown_field",
        )
        .when(~null_as_false(is_finite(operand)), "bad_operand")
        .when((col("op") == "divide") & (operand == 0), "zero_divisor")
    )


def run_steps(
    nodes: DataFrame,
    node_type: NodeType,
    steps: DataFrame,
    leg_length: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run deduplicated steps that have no ``step_violation``. Also supports the op 'set', which assigns its operand.

    Returns ``nodes`` with their final values, and the failed steps as ``seq``, key and a ``reason`` of
    'null_value' or 'overflow'.
    """
    key = node_type.key
    columns = [field.column for field in node_type.numeric_fields]
    keys = [key, "field_name"]
    values = nodes.unpivot(key, columns, "field_name", "value")
    sorted_steps = sort_array(collect_list(struct("seq", "op", "operand")))

    results = ScratchTable()
    for i, batch in enumerate(
        legs(steps.select(*keys, "seq", "op", "operand"), keys, ["seq"], leg_length)
    ):
        grouped = (
            batch.groupBy(keys)
            .agg(sorted_steps.alias("steps"))
            .join(values.select(*keys, "value"), keys)
        )
        folded = grouped.select(
            *keys,
            lit(i).alias("leg"),
            _fold_steps(col("steps"), col("value")).alias("end"),
        )
        values = results.append(folded.select(*keys, "leg", "end.*")).rows

    last_values = {
        f"_{c}": F.max(when(col("field_name") == c, struct("leg", "value")))
        for c in columns
    }
    final_values = results.read().groupBy(key).agg(*named(last_values))
    updated = nodes.join(final_values, key, "left").withColumns(
        {c: apply_update(f"_{c}", c) for c in columns}
    )
    return updated.select(nodes.columns), results.read().select(
        key, inline("failed")
    ).select("seq", key, "reason")


def _fold_steps(steps: Column, initial: Column) -> Column:
    """Apply an array of steps in order, returning a struct of the final ``value`` and the ``failed`` steps."""
    no_failures = array().cast("array<struct<seq: bigint, reason: string>>")

    def fold_chunk(state: Column, start_index: Column) -> Column:
        return aggregate(
            F.slice(steps, start_index, _STEPS_PER_CHUNK),
            _make_state(state["value"], no_failures),
            _apply_step,
            lambda acc: _make_state(
                acc["value"], concat(state["failed"], acc["failed"])
            ),
        )

    return aggregate(
        sequence(lit(1), size(steps), lit(_STEPS_PER_CHUNK)),
        _make_state(initial, no_failures),
        fold_chunk,
    )


def _apply_step(state: Column, step: Column) -> Column:
    value = state["value"]
    op = step["op"]
    operand = step["operand"]
    result = (
        when(op == "add", value + operand)
        .when(op == "subtract", value - operand)
        .when(op == "multiply", value * operand)
        .when(op == "divide", value / operand)
        .otherwise(operand)
    )
    reason = when(value.isNull(), "null_value").otherwise("overflow")
    failure = struct(step["seq"].alias("seq"), reason.alias("reason"))
    failure_state = _make_state(value, array_append(state["failed"], failure))
    return when(
        (op == "set") | is_finite(result), _make_state(result, state["failed"])
    ).otherwise(failure_state)


def _make_state(value: Column, failed: Column) -> Column:
    return struct(value.alias("value"), failed.alias("failed"))
