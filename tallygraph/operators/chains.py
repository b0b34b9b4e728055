"""Resolve chains of any length in a logarithmic number of passes using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tallygraph.operators.keyed import lookup
from tallygraph.operators.windows import apply_window_functions
from tallygraph.workspace import ScratchTable, materialize


def resolve_chain_ends(steps: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``step`` until it is null, returning the ``last`` step and the number of ``hops``.

    Chains may merge but must not contain cycles. Each pass advances an unresolved step past everything its successor
    has covered, doubling the distance. Resolved steps are written once and not reprocessed.
    """
    results = ScratchTable()
    has_next = col("next").isNotNull()
    paths = steps.select(
        "step", "next", col("step").alias("last"), lit(1).cast("bigint").alias("hops")
    )
    while True:
        written = results.append(paths, unfinished=count("next"))
        resolved = results.read().filter(~has_next)
        if not written.metrics["unfinished"]:
            return resolved.drop("next")
        pending = written.rows.filter(has_next)
        successors = (
            pending.union(resolved)
            .select("step", struct("next", "last", "hops"))
            .toDF("next", "onward")
        )
        paths = lookup(pending, successors, "next").select(
            "step",
            "onward.next",
            "onward.last",
            (col("hops") + col("onward.hops")).alias("hops"),
        )


def resolve_renames(nodes: DataFrame, renames: DataFrame, key: str) -> DataFrame:
    """Resolve renames ``(seq, key, new_id)`` to ``final_id``, ``hops`` and ``last_seq`` for each renamed node.

    Each hop follows the first request for the current ID that comes after the previous hop. ID collisions are
    not rejected.
    """
    renames = materialize(renames.select("seq", key, "new_id").dropna().distinct())
    # Each rename is an edge from an old ID to a new ID. Its successor is the next outgoing rename of the new ID.
    # A window over each ID finds it without joining every incoming rename to every outgoing one.
    outgoing = renames.select(col(key).alias("at"), "seq", lit(False).alias("arrives"))
    incoming = renames.select(
        col("new_id").alias("at"), "seq", lit(True).alias("arrives")
    )
    outgoing_seq = when(~col("arrives"), col("seq"))
    timeline = apply_window_functions(
        outgoing.union(incoming), "at", ["seq", "arrives"], after={"next": outgoing_seq}
    )
    ends = resolve_chain_ends(
        timeline.filter("arrives").select(col("seq").alias("step"), "next")
    )

    first_steps = (
        renames.groupBy(key)
        .agg(F.min("seq").alias("step"))
        .join(nodes.select(key), key)
    )
    resolved = lookup(
        first_steps.join(ends, "step"),
        renames.select(col("seq").alias("last"), "new_id"),
        "last",
    )
    return resolved.select(
        key, col("new_id").alias("final_id"), "hops", col("last").alias("last_seq")
    )
