"""Resolve unique-key conflicts between requests as if they were processed sequentially."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, explode, when

from tallygraph.operators.keyed import flag_known_keys, lookup
from tallygraph.session import LEG_LENGTH
from tallygraph.workspace import (
    MaterializedTable,
    materialize,
    measure,
    release_scratch_tables,
)


def find_rejected_requests(claims: DataFrame) -> DataFrame:
    """Return the ``seq`` of every request rejected because an earlier request acquired one of its keys.

    ``claims`` must have distinct ``(seq, key)`` rows. A request acquires all of its keys or none, so a rejected
    request leaves its other keys available. An outcome can therefore depend on a long chain of earlier requests,
    and taking the lowest ``seq`` per key is not sufficient.

    Only contested keys are considered. A request that is earliest on all of its keys is accepted, and one join
    rejects every request that conflicts with an accepted one. This resolves simple conflicts and repeats as long as
    it halves the remaining requests. Long chains then fall back to a sequential scan: each pass range-partitions the
    requests by ``seq``, and each task resolves those that do not depend on another range.
    """
    rejected, resolve = [], _accept_earliest_requests
    while True:
        decisions = _reject_conflicting_requests(
            resolve(_find_conflicting_requests(claims))
        )
        rejected.append(decisions.rows.filter(~col("won")).select("seq"))
        # A single remaining request has nothing to conflict with.
        if decisions.metrics["unsettled"] <= 1:
            return reduce(DataFrame.union, rejected)
        if 2 * decisions.metrics["unsettled"] > decisions.count:
            resolve = _walk_ranges
        claims = decisions.rows.filter(col("won").isNull()).select(
            "seq", explode("keys").alias("key")
        )


def _find_conflicting_requests(claims: DataFrame) -> DataFrame:
    """Return each conflicting request's ``seq``, contested ``keys``, and the lowest ``seq`` claiming any of them."""
    key_stats = claims.groupBy("key").agg(
        F.min("seq").alias("first_seq"), count("*").alias("claimants")
    )
    contested = lookup(claims, key_stats.filter(col("claimants") > 1), "key")
    return contested.groupBy("seq").agg(
        collect_list("key").alias("keys"), F.min("first_seq").alias("first_rival")
    )


def _accept_earliest_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "seq", "keys", when(col("first_rival") == col("seq"), True).alias("won")
    )


def _walk_ranges(requests: DataFrame) -> DataFrame:
    resolve = partial(
        _resolve_partition, most_keys=LEG_LENGTH.read(requests.sparkSession)
    )
    sorted_requests = requests.repartitionByRange("seq").sortWithinPartitions("seq")
    return sorted_requests.mapInArrow(
        resolve, "seq bigint, keys array<string>, won boolean"
    )


def _reject_conflicting_requests(decisions: DataFrame) -> MaterializedTable:
    """Update ``decisions`` to reject every unresolved request that shares a key with an accepted one."""
    decisions = materialize(decisions)
    claims = decisions.select("seq", "won", explode("keys").alias("key"))
    conflicts = lookup(
        claims.filter(col("won").isNull()),
        claims.filter("won").select("key"),
        "key",
        "left_semi",
    )
    flagged = flag_known_keys(
        decisions, conflicts.select("seq").distinct(), "seq", "beaten"
    )
    won = when(col("beaten"), False).otherwise(col("won"))
    result = measure(
        flagged.select("seq", "keys", won.alias("won")),
        unsettled=count_if(col("won").isNull()),
    )
    release_scratch_tables(decisions)
    return result


def _resolve_partition(
    batches: Iterator[pa.RecordBatch], most_keys: int
) -> Iterator[pa.RecordBatch]:
    """Resolve a range of requests in ``seq`` order.

    ``won`` stays null if a key may be held by an earlier range or by an unresolved request. Once ``most_keys`` keys
    are tracked, the state is reset and a new range begins.
    """
    start_seq = None
    acquired_keys = set()
    pending_keys = set()
    for batch in batches:
        decisions = []
        for seq, keys, first_claim_seq in zip(*batch.to_pydict().values(), strict=True):
            if start_seq is None or len(acquired_keys) + len(pending_keys) >= most_keys:
                start_seq = seq
                acquired_keys = set()
                pending_keys = set()
            if not acquired_keys.isdisjoint(keys):
                decisions.append(False)
            elif first_claim_seq < start_seq or not pending_keys.isdisjoint(keys):
                pending_keys.update(keys)
                decisions.append(None)
            else:
                acquired_keys.update(keys)
                decisions.append(True)
        yield batch.drop_columns("first_rival").append_column(
            "won", pa.array(decisions, pa.bool_())
        )
