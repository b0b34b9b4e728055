"""Send documents built from two source tables to an external consumer, in requests of bounded size.

A document is sent as one *create* request, ``{"input": {..., items: {create: [...]}}}``. If it is large, *update*
requests append the remaining entries: ``{"where": {id}, "update": {items: {create: [...]}}}``. A request is
identified by its document's ``seq`` and its ``request_no``, which is 1 for the create.
"""

from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallygraph.functions.scalars import named, to_json
from tallygraph.operators.keyed import lookup
from tallygraph.operators.nesting import map_source
from tallygraph.operators.validation import validate_source
from tallygraph.operators.windows import apply_window_functions, find_hot_keys
from tallygraph.schema import Field, SourceMapping
from tallygraph.sources.delivery import Consumer, deliver
from tallygraph.workspace import MaterializedTable, materialize

REQUEST_KEY = ("seq", "request_no")


def deliver_source_documents(
    parents: DataFrame,
    children: DataFrame,
    mapping: SourceMapping,
    consumer: Consumer,
    entries_per_request: int,
) -> tuple[DataFrame, dict[str, Any]]:
    """Deliver documents at least once, stopping before the first invalid one. Return the requests and a load report.

    All creates are delivered before any update, so multiple tasks can send the updates for one large document.
    """
    seq, key = col("seq"), mapping.schema.parent.key
    # Validate and find hot keys in one pass. An orphaned foreign key can be hot even though it produces no document.
    validated = validate_source(parents, children, mapping, orphans=True)
    observation = Observation()
    first_invalid_expr = F.min(
        when(col(key).isNotNull() & ~col("valid"), struct("seq", key))
    )
    validated = validated.filter(seq.isNotNull()).select(
        "seq", key, "valid", col("entry_count").alias("count")
    )
    validated = validated.observe(
        observation,
        count(key).alias("extracted"),
        first_invalid_expr.alias("first_invalid"),
    )
    hot_keys = find_hot_keys(validated.select("seq", "count"))
    extracted = observation.get["extracted"]
    first_invalid = observation.get["first_invalid"]

    mapped_parents, mapped_children = (
        df.filter(seq < first_invalid.seq) if first_invalid else df
        for df in map_source(parents, children, mapping)
    )
    requests = materialize(
        _build_requests(
            mapped_parents,
            mapped_children.filter(seq.isNotNull()),
            hot_keys,
            mapping,
            entries_per_request,
        )
    )

    processed = deliver(requests.filter(col("request_no") == 1), consumer)
    deliver(requests.filter(col("request_no") > 1), consumer)
    failed = int(first_invalid is not None)
    counts = {"extracted": extracted, "processed": processed, "failed": failed}
    stopped_at = first_invalid and {**first_invalid.asDict(), "rule": "invalid"}
    return requests, {
        **counts,
        "unattempted": extracted - processed - failed,
        "stopped_at": stopped_at,
    }


def parse_received_documents(requests: DataFrame, mapping: SourceMapping) -> DataFrame:
    """Parse deduplicated requests into document pieces ready for loading, one piece per request.

    ``creates`` is the number of create requests for the piece's document. Updates whose create has not arrived
    are dropped.
    """
    key = mapping.schema.parent.key
    member = mapping.schema.edge.member
    entries_ddl = f"`{member}`: struct<create: array<struct<node: struct<{_build_fields_ddl(mapping.node_fields)}>>>>"
    create_ddl = (
        f"input struct<{_build_fields_ddl(mapping.head_fields)}, {entries_ddl}>"
    )
    body = from_json(
        "payload",
        f"{create_ddl}, `where` struct<`{key}`: string>, `update` struct<{entries_ddl}>",
    )
    pieces = requests.select(*REQUEST_KEY, inline(array(body))).select(
        "seq",
        (col("request_no") - 1).alias("piece"),
        coalesce(f"input.{key}", f"where.{key}").alias(key),
        coalesce(f"input.{member}", f"update.{member}").alias(member),
        col("input").dropFields(member).alias("head"),
    )
    pieces = materialize(pieces.withColumn("entry_count", size(f"{member}.create")))
    documents = pieces.groupBy(key).agg(
        F.max("head").alias("_head"),
        count("head").alias("_creates"),
        F.sum("entry_count").alias("_entry_count"),
        count("*").alias("_pieces"),
    )
    # Single-request documents are self-contained, so the entries are not shuffled as long as most fit in one request.
    multi_piece_documents = materialize(
        documents.filter(col("_pieces") > 1).drop("_pieces")
    )
    parent = coalesce("_head", "head")
    values = {
        field.name: parent[field.name]
        for field in mapping.head_fields
        if field.name != key
    }
    values |= {
        "creates": coalesce("_creates", lit(1)),
        "entry_count": coalesce("_entry_count", "entry_count"),
    }
    pieces_with_parent = lookup(pieces, multi_piece_documents, key, "left").filter(
        parent[key].isNotNull()
    )
    return pieces_with_parent.select(key, "seq", "piece", member, *named(values))


def _build_requests(
    parents: DataFrame,
    children: DataFrame,
    hot_keys: MaterializedTable,
    mapping: SourceMapping,
    entries_per_request: int,
) -> DataFrame:
    def batch_entries(numbered: DataFrame) -> DataFrame:
        sorted_entries = sort_array(
            collect_list(struct("place", struct("node").alias("entry")))
        )["entry"]
        request_no = ceil(col("place") / entries_per_request).alias("request_no")
        return numbered.groupBy("seq", request_no).agg(sorted_entries.alias("create"))

    batches = apply_window_functions(
        children,
        "seq",
        ["child_key"],
        running={"place": lit(1)},
        hot_keys=hot_keys,
        then=batch_entries,
    )

    entries = struct("create").alias(mapping.schema.edge.member)
    create_body = struct(struct(*parents.drop("seq").columns, entries).alias("input"))
    update_body = struct(
        struct(mapping.schema.parent.key).alias("where"),
        struct(entries).alias("update"),
    )
    payload = when(col("request_no") == 1, to_json(create_body)).otherwise(
        to_json(update_body)
    )
    return lookup(batches, parents, "seq").select(
        *REQUEST_KEY, payload.alias("payload")
    )


def _build_fields_ddl(fields: list[Field]) -> str:
    return ", ".join(f"`{field.name}`: {field.kind.document_type}" for field in fields)
