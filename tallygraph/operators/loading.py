"""Load documents into a graph store: validate, accept or reject, split into nodes and edges, and commit."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tallygraph.graph import Graph
from tallygraph.operators.keyed import flag_known_keys, lookup
from tallygraph.operators.nesting import (
    extract_documents,
    has_documents,
    get_source_rows,
    split_documents,
)
from tallygraph.operators.validation import (
    validate_documents,
    get_document_errors,
    find_rejected_documents,
)
from tallygraph.schema import SourceMapping
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.staging import (
    is_staged,
    read_staged_documents,
    stage_documents,
    get_staged_identity,
)
from tallygraph.workspace import (
    MaterializedTable,
    materialize,
    measure,
    read_folders,
    run_concurrently,
)

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_documents"
LOAD_LOG_TABLE = "load_log"

OnError = Literal["stop", "quarantine"]


@dataclass(frozen=True, eq=False)
class LoadResult:
    """The result of a load.

    ``outcome`` has one row per document with its ``status`` and the ``rule`` it violates, if any.
    ``added`` holds the new nodes and edges, read back from the store.
    """

    outcome: DataFrame
    added: Graph
    report: dict[str, Any]


@dataclass(frozen=True, eq=False)
class _LoadDecision:
    """The accepted and rejected documents of a load. ``status`` is an expression over ``seq`` and ``rule``."""

    accepted: DataFrame
    rejected: DataFrame
    status: Column
    failed: int
    stopped_at: dict[str, Any] | None = None

    def report(self, extracted: int, processed: int) -> dict[str, Any]:
        return {
            "extracted": extracted,
            "processed": processed,
            "failed": self.failed,
            "unattempted": extracted - processed - self.failed,
            "stopped_at": self.stopped_at,
        }


def extract_and_load(
    parents: DataFrame,
    children: DataFrame,
    mapping: SourceMapping,
    store: GraphStore,
    staging_path: str,
    on_error: OnError = "stop",
    resume: bool = False,
) -> LoadResult:
    """Extract documents from two source tables, stage them at ``staging_path`` and load them into ``store``.

    With ``resume``, documents whose key already exists are counted as 'skipped' and are neither nested nor
    validated, so a rerun costs little more than a scan and leaves existing data unchanged.
    If there are no documents, nothing is written except to clear previously staged data.
    """
    metadata = {}
    if resume:
        keys = _document_keys(parents, children, mapping, store.graph)
        pending = materialize(keys.rows.filter(~col("stored")).select("seq"))
        parents, children = get_source_rows(pending, parents, children, mapping)
        metadata = keys.metrics
    documents = extract_documents(parents, children, mapping)
    identity = mapping.identity_member
    if is_staged(store.spark, staging_path) or has_documents(
        parents, children, mapping
    ):
        stage_documents(documents, staging_path, "parquet", identity)
        documents = read_staged_documents(store.spark, staging_path)
    else:
        documents = read_folders(store.spark, [], documents.schema)
    return load_documents(
        documents,
        store,
        on_error,
        metadata,
        identity=identity,
        keep_stored_edges=resume,
    )


def load_staged(
    store: GraphStore, staging_path: str, on_error: OnError = "stop"
) -> LoadResult:
    """Run only the load step, using documents previously staged at ``staging_path``."""
    documents = read_staged_documents(store.spark, staging_path, columnar=True)
    return load_documents(
        documents,
        store,
        on_error,
        identity=get_staged_identity(store.spark, staging_path),
    )


def load_documents(
    documents: DataFrame,
    store: GraphStore,
    on_error: OnError = "stop",
    metadata: Mapping[str, Any] | None = None,
    batches: Mapping[str, int] | None = None,
    keep_log: bool = False,
    identity: str | None = None,
    keep_stored_edges: bool = False,
) -> LoadResult:
    """Load documents into ``store`` in one commit, as if loading them sequentially by their unique ``seq``.

    A document is rejected if it is invalid or its key already exists. With 'stop', the first rejected document has
    the status 'failed' and all later ones 'unattempted'. With 'quarantine', each rejected one is 'quarantined'.
    In both modes the rest are 'loaded', and rejected documents are written to a quarantine table with their errors.

    ``documents`` is scanned several times and should be read directly from files. ``metadata`` is added to the
    report and ``batches`` is passed to the commit. With ``keep_log``, the outcome is also stored.
    See ``split_documents`` for ``identity``. ``drop_stale_edges`` runs unless ``keep_stored_edges`` is set.
    If there are no documents, nothing is written.
    """
    if on_error not in ("stop", "quarantine"):
        raise ValueError(f"on_error must be 'stop' or 'quarantine', not {on_error!r}")
    schema = store.schema
    key = store.schema.parent.key
    validate = partial(measure, validate_documents(documents, schema))
    validated, key_prefix = run_concurrently(
        documents.sparkSession, [validate, store.new_key_prefix]
    )
    rejected = measure(
        find_rejected_documents(validated.rows, store.graph.parents, key),
        first=F.min(struct("seq", key, "rule")),
    )
    if on_error == "stop" and rejected.count:
        decision = _accept_until_first_error(rejected.metrics["first"], documents)
        logger.warning(
            "the load into %s stopped at %s", store.path, decision.stopped_at
        )
    else:
        decision = _accept_valid_documents(rejected, documents)

    outcome = validated.rows.join(rejected.rows.drop(key), "seq", "left").withColumn(
        "status", decision.status
    )
    added = split_documents(decision.accepted, schema, key_prefix, identity)
    if not validated.count:
        report = {**(metadata or {}), **decision.report(0, 0)}
        logger.info("no documents to load into %s: %s", store.path, report)
        return LoadResult(outcome, added, report)

    audit_tables = {
        QUARANTINE_TABLE: decision.rejected.withColumn(
            "faults", get_document_errors(documents, schema)
        )
    }
    if keep_log:
        audit_tables[LOAD_LOG_TABLE] = outcome
    written = store.write(append=added.tables | audit_tables)
    added = Graph(schema, *(written[name].rows for name in added.tables))
    if not keep_stored_edges:
        drop_stale_edges(store, added)
    store.commit(
        {
            **(metadata or {}),
            **decision.report(validated.count, written[schema.parent.table].count),
        },
        batches,
    )
    return LoadResult(outcome, added, store.report)


def drop_stale_edges(store: GraphStore, added: Graph) -> None:
    """Drop edges left by deleted parents whose keys are reused in ``added``. Call before committing ``added``.

    The edge table is rewritten only if such edges exist.
    """
    table = store.schema.edge.table
    stored_edges = store.graph.edges
    if (
        table in store
        and not lookup(stored_edges, added.parent_ends, "dst", "left_semi").isEmpty()
    ):
        retained_edges = lookup(
            stored_edges, added.parent_ends, "dst", "left_anti"
        ).select(stored_edges.columns)
        store.write(replace={table: retained_edges.unionByName(added.edges)})


def _accept_until_first_error(
    first_rejected: Row, documents: DataFrame
) -> _LoadDecision:
    seq, stop_seq = col("seq"), first_rejected.seq
    return _LoadDecision(
        accepted=documents.filter(seq < stop_seq),
        rejected=documents.filter(seq == stop_seq).withColumn(
            "rule", lit(first_rejected.rule)
        ),
        status=when(seq < stop_seq, "loaded")
        .when(seq == stop_seq, "failed")
        .otherwise("unattempted"),
        failed=1,
        stopped_at=first_rejected.asDict(),
    )


def _accept_valid_documents(
    rejected: MaterializedTable, documents: DataFrame
) -> _LoadDecision:
    violations = rejected.rows.select("seq", "rule")
    return _LoadDecision(
        accepted=lookup(documents, violations, "seq", "left_anti"),
        rejected=lookup(documents, violations, "seq"),
        status=when(col("rule").isNull(), "loaded").otherwise("quarantined"),
        failed=rejected.count,
    )


def _document_keys(
    parents: DataFrame, children: DataFrame, mapping: SourceMapping, graph: Graph
) -> MaterializedTable:
    """Return each source document's ``seq`` and whether it is already ``stored``. Reads only key columns."""
    parent_keys = parents.select(col(mapping.parent_key).cast("bigint").alias("seq"))
    foreign_keys = children.select(
        col(mapping.foreign_key).cast("bigint").alias("seq")
    ).distinct()
    keys = parent_keys.join(foreign_keys, "seq").withColumn(
        "dst", col("seq").cast("string")
    )
    return measure(
        flag_known_keys(keys, graph.parent_ends, "dst", "stored").drop("dst"),
        skipped=count_if("stored"),
    )
