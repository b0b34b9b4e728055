"""Derive a node table or its version history from a change log of requests with an ``op`` column.

Requests are ordered by ``seq``; rows with the same ``seq`` are duplicates and are applied once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallygraph.functions.scalars import named, apply_update
from tallygraph.operators.updates import sets
from tallygraph.operators.windows import apply_window_functions
from tallygraph.schema import NodeType
from tallygraph.workspace import materialize


def replay_log(nodes: DataFrame, node_type: NodeType, log: DataFrame) -> DataFrame:
    """Apply all 'upsert', 'update' and 'delete' requests, recording each node's latest request as ``last_seq``.

    No sequential replay is needed. A node exists if its last upsert or delete is an upsert, or if it is stored and
    has neither. An upsert sets every field, so each field takes the last value written to it. Both
    are maxima, computed in a single aggregation with a map-side combine.
    """
    key = node_type.key
    op = col("op")
    seq = col("seq")

    def latest_when(condition: Column, value: Column) -> Column:
        return F.max(when(condition, struct(seq, value.alias("value"))))

    latest_values = {
        f"_{field.column}": latest_when(
            (op == "upsert") | ((op == "update") & sets(field)), col(field.column)
        )
        for field in node_type.value_fields
    }
    exists = latest_when(op != "update", op == "upsert")["value"]
    summary = (
        log.filter(col(key).isNotNull() & op.isin("upsert", "update", "delete"))
        .groupBy(key)
        .agg(
            exists.alias("_exists"), F.max(seq).alias("last_seq"), *named(latest_values)
        )
    )
    values = {
        column: apply_update(f"_{column}", column) for column in node_type.value_columns
    }
    merged = nodes.withColumn("_stored", lit(True)).join(summary, key, "full")
    return merged.filter(coalesce("_exists", "_stored")).select(
        key, *named(values), "last_seq"
    )


def build_version_history(
    nodes: DataFrame, node_type: NodeType, log: DataFrame
) -> DataFrame:
    """Build SCD Type 2 history (``version_no``, ``from_seq``, ``to_seq``) from 'upsert' and 'delete' requests.

    An existing node is the first version, with a null ``from_seq``. Current versions have a null ``to_seq``.
    No-op requests do not create a version. Only nodes that have requests are sorted.
    """
    key = node_type.key
    op = col("op")
    null_seq = lit(None).cast("bigint")
    values = struct(*node_type.value_columns)
    requests = log.filter(col(key).isNotNull() & op.isin("upsert", "delete"))
    affected_keys = requests.select(key).distinct()

    def build_state(node_values: Column) -> Column:
        # The outer struct is never null, which distinguishes 'deleted' from 'no previous state'.
        return struct(node_values.alias("values")).alias("state")

    stored = nodes.join(affected_keys, key, "left_semi").select(
        key, null_seq.alias("seq"), build_state(values)
    )
    requested = requests.select(key, "seq", build_state(when(op == "upsert", values)))
    # A duplicate request matches the state set by the original, so it is dropped like any other no-op.
    states = apply_window_functions(
        stored.union(requested), key, ["seq"], before={"previous": col("state")}
    )
    changes = materialize(
        states.filter(~col("state.values").eqNullSafe(col("previous.values"))).drop(
            "previous"
        )
    )
    exists = col("state.values").isNotNull()
    ranges = apply_window_functions(
        changes,
        key,
        ["seq"],
        after={"to_seq": col("seq")},
        running={"version_no": exists.cast("int")},
    )

    changed = ranges.filter(exists).select(
        key, "version_no", "state.values.*", col("seq").alias("from_seq"), "to_seq"
    )
    unchanged = nodes.join(affected_keys, key, "left_anti").withColumn(
        "version_no", lit(1)
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)
