"""Evaluate requests on ids and links whose outcome depends on earlier requests.

State is a mapping from *slots* to *tokens*. A token is a surrogate key that identifies a parent node even if its id
changes. An id slot holds at most one token, and a child slot holds the tokens of that child's parents.

Two requests can only affect each other through a slot that some request may conditionally clear or fill, so
requests are grouped by the connected components of those slots, and the groups are evaluated in parallel.
An id cannot be cleared if it is never renamed and any delete is blocked by a child that no request references.
A single aggregation resolves such an id for the whole request sequence. It adds no dependencies, so its requests
are distributed across the cluster regardless of their number, and those that read no other slot skip grouping.
Groups that are still large are processed in batches (*legs*) of bounded size, and only the state that later batches
read is carried forward.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    substr,
    when,
)

from tallygraph.graph import Graph
from tallygraph.operators.components import connected_components
from tallygraph.operators.keyed import (
    flag_known_keys,
    max_per_key,
    lookup,
    filter_by_keys,
)
from tallygraph.operators.windows import legs
from tallygraph.workspace import (
    ScratchTable,
    materialize,
    materialize_all,
    release_scratch_tables,
)

LINK_OPERATIONS = ("create", "connect", "connect_or_create", "move")

# Prefixes that distinguish the two slot types and the two token types. ``_CHILD`` alone is a placeholder slot
# that represents all children that no request will reference.
_ID, _CHILD = "id ", "child"
_STORED, _CREATED = "stored ", "created "

# A ledger row records either a request's verdict or, if slot is set, a token added to (+1) or removed from (-1) it.
_LEDGER_SCHEMA = "turn bigint, verdict string, slot string, token string, delta int"
_LEDGER_ARROW_SCHEMA = pa.schema(
    {
        "turn": "int64",
        "verdict": "string",
        "slot": "string",
        "token": "string",
        "delta": "int32",
    }
)


def make_stored_token(key: Column) -> Column:
    """Build the token for the parent stored under ``key`` before the first request."""
    return concat(lit(_STORED), key)


def get_stored_key(token: Column) -> Column:
    """Extract the parent's original key from a token, or return null if a request created the parent."""
    return when(token.startswith(_STORED), substr(token, lit(len(_STORED) + 1)))


def make_created_token(turn: Column) -> Column:
    """Build the token for the parent created by the request with sequence number ``turn``."""
    return concat(lit(_CREATED), turn.cast("string"))


def decide(
    graph: Graph, requests: DataFrame, resting: DataFrame, leg_length: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Evaluate requests in order of ``turn``, a 1-based sequence number.

    Requests must have valid values, and any child they reference must exist. ``graph`` contains the edges of the
    referenced children, and ``resting`` contains all other edges. Neither may contain dangling edges.

    Returns two DataFrames: each ``turn`` with its ``verdict`` ('applied', 'unmatched', 'unique_id' or 'one_parent')
    and target ``token``; and the key and ``token`` of every parent that exists after the last request.
    """
    key = graph.schema.parent.key
    operations = _to_slot_operations(graph, requests)
    op = col("op")
    ids = materialize(_classify_requested_ids(graph, operations, resting))
    parent_state = ids.select("slot", "contested", "token", "turn").toDF(
        "parent", "contested", "held", "since"
    )
    operations, links = materialize_all(
        lookup(operations, parent_state, "parent", "left"),
        _get_stored_links(graph, ids),
    )
    is_independent = op.isin("upsert", "update", "create", "delete") & ~col("contested")
    grouped = materialize(
        _assign_groups(
            operations.filter(~is_independent).drop("held", "since"), ids, links
        )
    )

    initial_state = (
        ids.select("slot", "token", "turn")
        .dropna()
        .union(links.select("slot", "token", lit(0)))
    )
    initial_ledger = initial_state.withColumn("delta", lit(1))
    entries = _process_request_batches(
        list(legs(grouped, "group", ["turn"], leg_length)), initial_ledger
    )

    final_id_state = _compute_slot_state(
        initial_ledger.unionByName(entries.drop("verdict"))
    ).filter(col("slot").startswith(_ID))
    referenced = final_id_state.select(
        substr("slot", lit(len(_ID) + 1)).alias(key), "token"
    )
    unreferenced = (
        _get_stored_ids(graph).join(ids, "slot", "left_anti").select(key, "token")
    )
    verdicts = entries.filter(col("slot").isNull()).select("turn", "verdict", "token")
    return verdicts.union(
        _evaluate_independent_operations(operations.filter(is_independent))
    ), materialize(referenced.union(unreferenced))


def _evaluate_independent_operations(operations: DataFrame) -> DataFrame:
    """Evaluate operations that depend only on an id that no request can clear.

    The id maps to the token in ``held`` from sequence number ``since`` onwards.
    """
    op = col("op")
    token = when(col("turn") >= col("since"), col("held"))
    is_rejected = (op == "delete") | ((op == "create") & token.isNull())
    verdict = (
        when(is_rejected, "one_parent")
        .when(token.isNull(), "unmatched")
        .otherwise("applied")
    )
    return operations.select("turn", verdict.alias("verdict"), token.alias("token"))


def _process_request_batches(batches: list[DataFrame], ledger: DataFrame) -> DataFrame:
    """Process request batches in order, starting from the initial ``ledger``, and return the new ledger rows."""
    entries = ScratchTable()
    later_batch_slots = [
        batch.select(_explode_slots(), lit(index).alias("leg"))
        for index, batch in enumerate(batches)
    ][1:]
    last_uses = (
        materialize(max_per_key(reduce(DataFrame.union, later_batch_slots), "slot"))
        if later_batch_slots
        else None
    )
    for index, batch in enumerate(batches):
        rows = batch.unionByName(
            _get_batch_state(batch, ledger), allowMissingColumns=True
        )
        sorted_rows = rows.repartition("group").sortWithinPartitions(
            "group", "turn", "slot"
        )
        new_entries = entries.append(
            sorted_rows.mapInArrow(_evaluate_groups, _LEDGER_SCHEMA)
        ).rows.drop("verdict")
        if index < len(later_batch_slots):
            previous_ledger = ledger
            ledger = _carried(
                ledger.unionByName(new_entries), last_uses.filter(col("leg") > index)
            )
            release_scratch_tables(previous_ledger)
    return entries.read()


def _carried(ledger: DataFrame, active_slots: DataFrame) -> DataFrame:
    """Compact the ledger to the state of ``active_slots``.

    Other children of the same tokens are aggregated into the placeholder slot.
    """
    state = flag_known_keys(_compute_slot_state(ledger), active_slots, "slot", "used")
    state = filter_by_keys(state, state.filter("used"), "token").filter(
        col("used") | col("slot").startswith(_CHILD)
    )
    return materialize(
        _compute_slot_state(
            state.withColumn("slot", when(col("used"), col("slot")).otherwise(_CHILD))
        )
    )


def _to_slot_operations(graph: Graph, requests: DataFrame) -> DataFrame:
    """Convert each request to an operation on two slots: ``parent`` (the id) and ``other`` (the child or new id)."""
    op = col("op")
    deletes_child = col("of_child") & (op == "delete")
    child_slot = concat(lit(f"{_CHILD} "), graph.schema.child.key)
    new_id_slot = concat(lit(_ID), "new_id")
    may_create = op.isin("upsert", "connect_or_create") | (
        (op == "create") & col("on_create").isNotNull()
    )
    return requests.select(
        "turn",
        when(deletes_child, "delete_child").otherwise(op).alias("op"),
        when(~deletes_child, concat(lit(_ID), graph.schema.parent.key)).alias("parent"),
        when(col("of_child"), child_slot)
        .when(op == "rename", new_id_slot)
        .alias("other"),
        may_create.alias("may_create"),
    )


def _get_stored_ids(graph: Graph) -> DataFrame:
    key = col(graph.schema.parent.key)
    return graph.parents.select(
        key, concat(lit(_ID), key).alias("slot"), make_stored_token(key).alias("token")
    )


def _classify_requested_ids(
    graph: Graph, operations: DataFrame, resting: DataFrame
) -> DataFrame:
    """Return each requested id with its flags and any ``token`` it is guaranteed to hold as of ``turn``.

    An id is ``contested`` if a request may conditionally clear or fill it, and ``anchored`` if the parent stored
    under it has a child that no request references.
    """
    op = col("op")
    id_references = operations.select(
        "*", explode(array("parent", "other")).alias("slot")
    ).filter(col("slot").startswith(_ID))
    summary = id_references.groupBy("slot").agg(
        bool_or((op == "rename") & (col("slot") != col("other"))).alias("renamed"),
        bool_or(op == "delete").alias("deleted"),
        bool_or(op.isin("rename", "delete")).alias("changes_hands"),
        F.min(when(col("may_create"), struct("turn", "op"))).alias("creation"),
    )
    anchored_ids = (
        resting.select(concat(lit(_ID), "dst").alias("slot"))
        .distinct()
        .withColumn("anchored", lit(True))
    )
    summary = (
        summary.join(_get_stored_ids(graph), "slot", "left")
        .join(anchored_ids, "slot", "left")
        .fillna(False, ["anchored"])
    )
    is_stored = col("token").isNotNull()
    may_be_cleared = col("renamed") | (col("deleted") & ~col("anchored"))
    # A connect_or_create may be rejected because of its child, in which case it creates no parent.
    may_be_filled = col("changes_hands") | col("creation.op").eqNullSafe(
        "connect_or_create"
    )
    is_contested = when(is_stored, may_be_cleared).otherwise(may_be_filled)
    return summary.select(
        "slot",
        "anchored",
        is_contested.alias("contested"),
        coalesce(
            "token", when(~is_contested, make_created_token(col("creation.turn")))
        ).alias("token"),
        when(is_stored, 0).otherwise(col("creation.turn")).alias("turn"),
    )


def _get_stored_links(graph: Graph, ids: DataFrame) -> DataFrame:
    """Return the stored links of requested children and contested ids as ``slot`` and ``token``.

    For a link between a requested child and a contested id, ``tied_to`` records the dependency on that id:
    whether the parent can be deleted depends on when the child is unlinked.
    """
    child_slot = concat(lit(f"{_CHILD} "), "src")
    links = graph.edges.select(
        child_slot.alias("slot"), make_stored_token(col("dst")).alias("token")
    ).distinct()
    contested_ids = ids.filter("contested")
    requested_links = lookup(
        links,
        contested_ids.select("token", col("slot").alias("tied_to")),
        "token",
        "left",
    )
    placeholder_links = contested_ids.filter("anchored").select(
        lit(_CHILD).alias("slot"), "token"
    )
    return requested_links.unionByName(placeholder_links, allowMissingColumns=True)


def _assign_groups(
    operations: DataFrame, ids: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each operation a ``group`` based on the connected components of its slot dependencies."""
    # No later request can reference a created child, and a rename to an uncontested id only reads that id.
    uncontested_ids = ids.filter(~col("contested")).select(col("slot").alias("other"))
    dependent_ops = lookup(
        operations.filter(col("contested") & (col("op") != "create")),
        uncontested_ids,
        "other",
        "left_anti",
    )
    dependencies = dependent_ops.select("parent", "other").union(
        links.select("tied_to", "slot")
    )
    # Group by the parent id if it is contested, otherwise by the child. With neither, the operation is its own group.
    group_node = coalesce(
        when(col("contested"), col("parent")), "other", col("turn").cast("string")
    )
    grouped = lookup(
        operations.withColumn("node", group_node),
        connected_components(dependencies),
        "node",
        "left",
    )
    return grouped.select(
        *operations.columns, coalesce("component", "node").alias("group")
    )


def _explode_slots() -> Column:
    return explode(array("parent", "other")).alias("slot")


def _compute_slot_state(ledger: DataFrame) -> DataFrame:
    grouped = ledger.filter(col("slot").isNotNull()).groupBy("slot", "token")
    return grouped.agg(
        F.max("turn").alias("turn"), F.sum("delta").alias("delta")
    ).filter(col("delta") > 0)


def _get_batch_state(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the tokens in each group's slots, with the ``turn`` they were added at and their ``children`` count."""
    state = _compute_slot_state(ledger)
    child_counts = (
        state.filter(col("slot").startswith(_CHILD))
        .groupBy("token")
        .agg(F.sum("delta").alias("children"))
    )
    group_slots = batch.select("group", _explode_slots()).distinct()
    return lookup(
        lookup(group_slots, state.drop("delta"), "slot"), child_counts, "token", "left"
    ).fillna(0, ["children"])


def _evaluate_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process each group's state and requests in order and yield ledger rows, keeping one group in memory at a time."""
    group = None
    for batch in batches:
        entries = []
        for row in batch.to_pylist():
            if group is None or group.name != row["group"]:
                group = _GroupState(row["group"])
            if row["slot"]:
                group.slots[row["slot"]].add(row["token"])
                group.children[row["token"]] = row["children"]
            else:
                entries += group.decide(row)
        yield pa.RecordBatch.from_pylist(entries, _LEDGER_ARROW_SCHEMA)


class _GroupState:
    """State of one group within a request batch: tokens per slot (``slots``) and child counts per token (``children``)."""

    def __init__(self, name: str) -> None:
        self.name = name
        self.slots: dict[str, set[str]] = defaultdict(set)
        self.children: Counter[str] = Counter()

    def decide(self, operation: dict) -> list[dict]:
        """Apply an operation if it is allowed, and return the ledger rows for its verdict and state changes."""
        turn = operation["turn"]
        token = next(
            iter(self.slots[operation["parent"]]),
            f"{_CREATED}{turn}" if operation["may_create"] else None,
        )
        rejection_reason = self._objection(
            operation["op"], token, self.slots[operation["other"]]
        )
        entries = [
            {"turn": turn, "verdict": rejection_reason or "applied", "token": token}
        ]
        if rejection_reason:
            return entries
        for slot, tokens in self._contents_after(operation, token).items():
            for changed_token in tokens ^ self.slots[slot]:
                delta = 1 if changed_token in tokens else -1
                entries.append(
                    {"turn": turn, "slot": slot, "token": changed_token, "delta": delta}
                )
                if slot.startswith(_CHILD):
                    self.children[changed_token] += delta
            self.slots[slot] = tokens
        return entries

    def _objection(self, op: str, token: str | None, other: set[str]) -> str | None:
        """Return the rejection reason for an operation on the parent ``token``, or None if it is allowed.

        ``other`` contains the tokens in the operation's other slot.
        """
        if op == "delete_child":
            return None
        if token is None:
            return "one_parent" if op in ("create", "move") else "unmatched"
        if op == "rename" and other - {token}:
            return "unique_id"
        if op == "disconnect" and token not in other:
            return "unmatched"
        orphans_children = op == "delete" and self.children[token] > 0
        leaves_invalid_parent_count = op == "disconnect" and len(other) != 2
        adds_second_parent = op in ("connect", "connect_or_create") and not other <= {
            token
        }
        return (
            "one_parent"
            if orphans_children or leaves_invalid_parent_count or adds_second_parent
            else None
        )

    def _contents_after(
        self, operation: dict, token: str | None
    ) -> dict[str, set[str]]:
        """Return the tokens in each affected slot after the operation is applied."""
        op = operation["op"]
        parent = operation["parent"]
        other = operation["other"]
        if op == "delete_child":
            return {other: set()}
        if op == "delete":
            return {parent: set()}
        if op == "rename":
            return {parent: set(), other: {token}}
        if op == "disconnect":
            return {other: self.slots[other] - {token}}
        return (
            {parent: {token}, other: {token}}
            if op in LINK_OPERATIONS
            else {parent: {token}}
        )
