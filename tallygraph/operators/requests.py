"""Parse, validate and load raw create requests: JSON ``{"input": ...}`` in a ``body`` column, ordered by ``seq``.

Each body is parsed once and exploded level by level, from request to document to entry, so that the checks
are plain column expressions over one row per entry.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from tallygraph.functions import json_values as J
from tallygraph.functions.scalars import evaluate_once, named
from tallygraph.graph import Graph
from tallygraph.operators.claims import find_rejected_requests
from tallygraph.operators.keyed import flag_known_keys, filter_by_keys
from tallygraph.operators.loading import LoadResult, drop_stale_edges
from tallygraph.operators.validation import build_error_array
from tallygraph.schema import Field, GraphSchema
from tallygraph.sources.graph_store import GraphStore
from tallygraph.workspace import materialize, measure, run_concurrently

REQUEST_QUARANTINE = "quarantined_requests"
REQUEST_FAULTS = "request_faults"
REQUEST_LOG = "request_log"


def parse_envelopes(requests: DataFrame) -> DataFrame:
    """Add ``form`` ('single', 'list' or 'malformed') and ``inputs``, the input as an array of JSON values."""
    parsed = J.with_json_object(requests, "body", "_members")
    raw_input = col("_members")["input"]
    envelopes = parsed.select(
        *requests.columns,
        evaluate_once({"_list": J.as_array(raw_input), "inputs": J.as_list(raw_input)})
    )
    form = (
        when(col("inputs").isNull(), "malformed")
        .when(col("_list").isNull(), "single")
        .otherwise("list")
    )
    return envelopes.withColumn("form", form).drop("_list")


def explode_documents(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one row per input object, with a ``document`` map and zero-based ``doc_index``."""
    return _explode_inputs(envelopes).filter(col("document").isNotNull())


def get_raw_entries(schema: GraphSchema) -> Column:
    """Return the ``document`` column's entries as an array, wrapping a single entry, or null if they are missing."""
    return J.as_list(J.as_object(col("document")[schema.edge.member])["create"])


def parse_requests(requests: DataFrame, schema: GraphSchema) -> DataFrame:
    """Validate requests against the schema and cast their values, returning one row per entry.

    Rows have ``seq``, ``doc_index``, ``entry_index``, the stored columns of parent, child and edge, and
    ``faults``. A request without documents, or a document without entries, has one row with a null index.
    Each error is reported once, as a path and a rule: 'malformed', 'unknown', 'missing', 'kind' or 'date'.
    Fields nested under an invalid value are not validated.
    """
    entry = col("_entry")
    node = col("_node")
    edge = col("_edge")
    relationship_path = _append_path(_document_path(), schema.edge.member)
    entry_path = concat(
        relationship_path, lit(".create["), col("entry_index").cast("string"), lit("]")
    )
    is_node_missing = entry.isNotNull() & J.is_absent(entry["node"])
    node_path = _append_path(entry_path, "node")
    edge_path = _append_path(entry_path, "edge")
    entry_checks = [
        (entry_path, when(col("entry_index").isNotNull() & entry.isNull(), "kind")),
        (
            node_path,
            when(is_node_missing, "missing").otherwise(
                _check_container_type(entry["node"], node)
            ),
        ),
        (edge_path, _check_container_type(entry["edge"], edge)),
        *_build_field_checks(node, node_path, schema.child.fields),
        *_build_field_checks(edge, edge_path, schema.edge.fields),
    ]
    errors = concat(
        when(_is_first_entry(), col("_document_faults")).otherwise(array()),
        build_error_array(entry_checks),
        _find_unknown_fields(entry, entry_path, ["node", "edge"]),
        _find_unknown_fields(node, node_path, _get_field_names(schema.child.fields)),
        _find_unknown_fields(edge, edge_path, _get_field_names(schema.edge.fields)),
    )
    values = _cast_fields(node, schema.child.fields) | _cast_fields(
        edge, schema.edge.fields
    )
    return (
        _parse_documents(requests, schema)
        .select("*", posexplode_outer("_entries").alias("entry_index", "_element"))
        .withColumn("_entry", J.as_object(col("_element")))
        .withColumns(
            {"_node": J.as_object(entry["node"]), "_edge": J.as_object(entry["edge"])}
        )
        .withColumns(values)
        .select(
            "seq",
            "doc_index",
            "entry_index",
            *schema.parent.columns,
            *values,
            errors.alias("faults")
        )
    )


def find_request_errors(requests: DataFrame, schema: GraphSchema) -> DataFrame:
    """Return one row per validation error found by ``parse_requests``, with ``seq``, ``path`` and ``rule``."""
    return _explode_errors(parse_requests(requests, schema))


def load_requests(
    requests: DataFrame,
    store: GraphStore,
    batches: Mapping[str, int] | None = None,
    keep_log: bool = False,
) -> LoadResult:
    """Load the documents of each raw request atomically, as if requests were processed in ``seq`` order.

    A request's ``status`` is 'invalid' if it has any validation error; otherwise 'duplicate' if one of its keys is
    repeated within it, already exists in the graph or was created by an earlier request; otherwise 'created'.
    Rejected requests are quarantined with their ``reason``, and their errors are written to a separate table.

    ``batches`` is passed through to the commit. If ``keep_log`` is set, the outcome is also persisted.
    """
    schema = store.schema
    key = store.schema.parent.key
    parse = partial(materialize, parse_requests(requests, schema))
    entries, key_prefix = run_concurrently(
        requests.sparkSession, [parse, store.new_key_prefix]
    )
    documents = entries.filter(col("doc_index").isNotNull() & _is_first_entry())

    validated = materialize(_validate_requests(entries, store.graph.parents, key))
    candidates = documents.join(
        validated.filter(col("reason").isNull()), "seq", "left_semi"
    )
    conflicts = find_rejected_requests(candidates.select("seq", col(key).alias("key")))
    reason = coalesce("reason", when(col("_outbid"), "created_earlier"))
    status = (
        when(reason.isNull(), "created")
        .when(reason == "invalid", "invalid")
        .otherwise("duplicate")
    )
    outcome = measure(
        flag_known_keys(validated, conflicts, "seq", "_outbid")
        .withColumns({"status": status, "reason": reason})
        .drop("_outbid"),
        failed=count("reason"),
    )

    rejected = outcome.rows.filter(col("reason").isNotNull()).select("seq", "reason")
    new_entries = entries.filter(col("entry_index").isNotNull()).join(
        rejected, "seq", "left_anti"
    )
    child_key = concat_ws(":", lit(key_prefix), "seq", "doc_index", "entry_index")
    added = Graph(
        schema,
        parents=documents.join(rejected, "seq", "left_anti").select(
            schema.parent.columns
        ),
        children=new_entries.select(
            child_key.alias(schema.child.key), *schema.child.value_columns
        ),
        edges=new_entries.select(
            child_key.alias("src"), col(key).alias("dst"), *schema.edge.value_columns
        ),
    )
    report = {"processed": outcome.count - outcome.metrics["failed"], **outcome.metrics}
    if outcome.count:
        audit_tables = {
            REQUEST_QUARANTINE: requests.join(rejected, "seq"),
            REQUEST_FAULTS: _explode_errors(entries),
        }
        if keep_log:
            audit_tables[REQUEST_LOG] = outcome.rows
        written = store.write(append=added.tables | audit_tables)
        added = Graph(schema, *(written[name].rows for name in added.tables))
        drop_stale_edges(store, added)
        store.commit(report, batches)
    return LoadResult(outcome.rows, added, report)


def profile_field_usage(requests: DataFrame, schema: GraphSchema) -> DataFrame:
    """Count occurrences per field and JSON type, with first and last seen dates and whether the schema declares it.

    ``level`` is 'document' or 'node'; dates are derived from the requests' ``sent_at``.
    """
    nodes = transform(
        get_raw_entries(schema), lambda entry: J.as_object(J.as_object(entry)["node"])
    )
    objects = concat(array("document"), coalesce(nodes, array()))
    is_document_level = col("level") == "document"
    field_name = col("member")
    is_declared = when(
        is_document_level,
        field_name.isin(*_get_field_names(schema.parent.fields), schema.edge.member),
    )
    return (
        explode_documents(parse_envelopes(requests))
        .select(
            col("sent_at").cast("date").alias("day"),
            posexplode(objects).alias("place", "members"),
        )
        .withColumn("level", when(col("place") == 0, "document").otherwise("node"))
        .select("day", "level", explode("members").alias("member", "value"))
        .groupBy("level", "member", J.json_type(col("value")).alias("kind"))
        .agg(
            *named(
                {
                    "occurrences": count("*"),
                    "first_day": F.min("day"),
                    "last_day": F.max("day"),
                }
            )
        )
        .withColumn(
            "declared",
            is_declared.otherwise(
                field_name.isin(_get_field_names(schema.child.fields))
            ),
        )
    )


def _validate_requests(
    entries: DataFrame, stored_parents: DataFrame, key: str
) -> DataFrame:
    """Return each request's document and entry counts and any rejection ``reason`` independent of other requests."""
    key_stats = entries.groupBy("seq", key).agg(
        count_if(col("doc_index").isNotNull() & _is_first_entry()).alias("documents"),
        count("entry_index").alias("entries"),
        bool_or(size("faults") > 0).alias("faulty"),
    )
    reason = (
        when(bool_or("faulty"), "invalid")
        .when(F.max("documents") > 1, "repeated")
        .when(bool_or("stored"), "stored")
    )
    return (
        flag_known_keys(
            key_stats, filter_by_keys(stored_parents, entries, key), key, "stored"
        )
        .groupBy("seq")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("entries").alias("entries"),
            reason.alias("reason"),
        )
    )


def _explode_errors(entries: DataFrame) -> DataFrame:
    # Use inline_outer: with inline, Spark would evaluate the array a second time to pre-filter empty arrays.
    return entries.select("seq", inline_outer("faults")).filter(col("rule").isNotNull())


def _parse_documents(requests: DataFrame, schema: GraphSchema) -> DataFrame:
    """Return one row per request input with the parent columns, raw ``_entries`` and ``_document_faults``."""
    relationship_field = schema.edge.member
    document = col("document")
    relationship = col("_lists")
    path = _document_path()
    relationship_path = _append_path(path, relationship_field)
    checks = [
        (lit("$"), when(col("form") == "malformed", "malformed")),
        (path, when(col("doc_index").isNotNull() & document.isNull(), "kind")),
        *_build_field_checks(document, path, schema.parent.fields),
        (
            relationship_path,
            _check_container_type(document[relationship_field], relationship),
        ),
        (
            _append_path(relationship_path, "create"),
            _check_container_type(relationship["create"], col("_entries")),
        ),
    ]
    errors = concat(
        build_error_array(checks),
        _find_unknown_fields(
            document,
            path,
            [*_get_field_names(schema.parent.fields), relationship_field],
        ),
        _find_unknown_fields(relationship, relationship_path, ["create"]),
    )
    return (
        _explode_inputs(parse_envelopes(requests.select("seq", "body")))
        .withColumns(
            {
                "_lists": J.as_object(document[relationship_field]),
                **_cast_fields(document, schema.parent.fields),
            }
        )
        .withColumn("_entries", J.as_list(relationship["create"]))
        .select(
            "seq",
            "doc_index",
            *schema.parent.columns,
            "_entries",
            errors.alias("_document_faults")
        )
    )


def _document_path() -> Column:
    return concat(lit("input["), col("doc_index").cast("string"), lit("]"))


def _explode_inputs(envelopes: DataFrame) -> DataFrame:
    exploded = envelopes.select(
        "*", posexplode_outer("inputs").alias("doc_index", "input")
    )
    return exploded.select(
        "*", evaluate_once({"document": J.as_object(col("input"))})
    ).drop("inputs")


def _is_first_entry() -> Column:
    return coalesce("entry_index", lit(0)) == 0


def _get_field_names(fields: tuple[Field, ...]) -> list[str]:
    return [field.name for field in fields]


def _append_path(path: Column, field_name: Column | str) -> Column:
    return concat(path, lit("."), lit(field_name))


def _cast_fields(json_object: Column, fields: tuple[Field, ...]) -> dict[str, Column]:
    return {
        field.column: J.as_field(json_object[field.name], field) for field in fields
    }


def _build_field_checks(
    json_object: Column, path: Column, fields: tuple[Field, ...]
) -> list[tuple[Column, Column]]:
    is_present = json_object.isNotNull()
    return [
        (
            _append_path(path, f.name),
            when(is_present, J.field_violation(json_object[f.name], col(f.column), f)),
        )
        for f in fields
    ]


def _check_container_type(raw_value: Column, parsed_value: Column) -> Column:
    return when(parsed_value.isNull() & ~J.is_absent(raw_value), "kind")


def _find_unknown_fields(
    json_object: Column, path: Column, declared_fields: list[str]
) -> Column:
    def build_error(name: Column) -> Column:
        return struct(
            _append_path(path, name).alias("path"), lit("unknown").alias("rule")
        )

    errors = transform(
        array_except(map_keys(json_object), lit(declared_fields)), build_error
    )
    return when(J.has_extra_members(json_object, declared_fields), errors).otherwise(
        array()
    )
