"""Nest child rows under their parents, and flatten nested documents back into rows.

A document is a parent's fields plus a list of entries, ``{..., items: {create: [{node, edge}]}}``.
A parent with too many children for one row is split into *pieces*: rows that repeat the parent's
fields and each hold a chunk of the list, numbered by ``piece`` from 0. ``entry_count`` is the length
of the whole list.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallygraph.functions.scalars import (
    evaluate_once,
    named,
    to_document_value,
    to_json,
    to_stored_value,
)
from tallygraph.graph import Graph
from tallygraph.operators.keyed import max_per_key, lookup
from tallygraph.schema import Field, GraphSchema, NodeType, SourceMapping
from tallygraph.session import PIECE_SIZE
from tallygraph.workspace import materialize

# Generate piece numbers in batches of this size, so the arrays stay bounded even for very large parents.
_PIECES_PER_RUN = 10_000


def nest(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_key: str,
    entry: Column,
    piece_size: int | None = None,
) -> DataFrame:
    """Collect the children's ``entry`` values into ``entries`` per parent, adding ``piece`` and ``entry_count``.

    A first pass over the key column finds hot keys. Their children are salted by a hash of ``child_key``
    into pieces of about ``piece_size`` entries, which spreads a skewed parent over many tasks. The children are
    then shuffled once, and each piece is sorted by ``child_key``. A childless parent gets an empty list.
    """
    piece_size = piece_size or PIECE_SIZE.read(children.sparkSession)
    children = children.filter(col(key).isNotNull())
    child_counts = children.groupBy(key).agg(count("*").alias("entry_count"))
    hot_keys = materialize(child_counts.filter(col("entry_count") > piece_size))
    num_pieces = coalesce(ceil(col("entry_count") / piece_size), lit(1))

    salted = lookup(children, hot_keys, key, "left").select(
        key,
        pmod(xxhash64(child_key), num_pieces).alias("piece"),
        evaluate_once({"_sortable": struct(child_key, entry.alias("entry"))}),
    )
    grouped_entries = salted.groupBy(key, "piece").agg(
        sort_array(collect_list("_sortable"))["entry"].alias("entries")
    )
    batch_end = least(col("_run") + _PIECES_PER_RUN, num_pieces) - 1
    parent_pieces = (
        parents.join(hot_keys, key, "left")
        .withColumn(
            "_run", explode(sequence(lit(0), num_pieces - 1, lit(_PIECES_PER_RUN)))
        )
        .withColumn("piece", explode(sequence("_run", batch_end)))
    )
    entries = coalesce("entries", array())
    return parent_pieces.join(grouped_entries, [key, "piece"], "left").select(
        *parents.columns,
        "piece",
        coalesce("entry_count", size(entries)).alias("entry_count"),
        entries.alias("entries"),
    )


def map_source(
    parents: DataFrame, children: DataFrame, mapping: SourceMapping
) -> tuple[DataFrame, DataFrame]:
    """Map both source tables to document field names and types, each with the parent key as ``seq``.

    Parents become ``seq`` and their fields; children become ``seq``, ``child_key`` and a ``node`` struct.
    """
    parent_columns = _map_source_columns(mapping.schema.parent, mapping.parent_fields)
    node = struct(*_map_source_columns(mapping.schema.child, mapping.child_fields))
    return (
        parents.select(
            col(mapping.parent_key).cast("bigint").alias("seq"), *parent_columns
        ),
        children.select(
            col(mapping.foreign_key).cast("bigint").alias("seq"),
            col(mapping.child_key).alias("child_key"),
            node.alias("node"),
        ),
    )


def extract_documents(
    parents: DataFrame,
    children: DataFrame,
    mapping: SourceMapping,
    piece_size: int | None = None,
) -> DataFrame:
    """Build one unvalidated document, possibly split into pieces, for each source parent that has children."""
    mapped_parents, mapped_children = map_source(parents, children, mapping)
    nested = nest(
        mapped_parents, mapped_children, "seq", "child_key", struct("node"), piece_size
    )
    return _to_documents(nested.filter(col("entry_count") > 0), mapping.schema)


def has_documents(
    parents: DataFrame, children: DataFrame, mapping: SourceMapping
) -> bool:
    """Return whether extraction would produce any documents.

    Checking a few child rows first almost always avoids a shuffle.
    """
    parent_keys, foreign_keys = (
        df.select("seq") for df in map_source(parents, children, mapping)
    )
    sample_keys = [row.seq for row in foreign_keys.dropna().take(10)]
    return (
        not parent_keys.filter(col("seq").isin(sample_keys)).isEmpty()
        or not parent_keys.join(foreign_keys.distinct(), "seq").isEmpty()
    )


def get_source_rows(
    documents: DataFrame,
    parents: DataFrame,
    children: DataFrame,
    mapping: SourceMapping,
) -> tuple[DataFrame, DataFrame]:
    """Return the parent and child source rows for ``documents``, which are identified by a unique ``seq``."""
    document_keys = documents.select(col("seq").alias("_seq"))

    def filter_source(df: DataFrame, join_key: str) -> DataFrame:
        return lookup(
            df.withColumn("_seq", col(join_key).cast("bigint")),
            document_keys,
            "_seq",
            "left_semi",
        ).drop("_seq")

    return filter_source(parents, mapping.parent_key), filter_source(
        children, mapping.foreign_key
    )


def find_unextracted_rows(
    parents: DataFrame, children: DataFrame, mapping: SourceMapping
) -> tuple[DataFrame, DataFrame]:
    """Return the source rows that are not part of any document: childless parents and orphaned children."""
    parents = parents.withColumn("_parent", col(mapping.parent_key).cast("bigint"))
    children = children.withColumn("_parent", col(mapping.foreign_key).cast("bigint"))
    childless_parents = parents.join(
        children.select("_parent").distinct(), "_parent", "left_anti"
    )
    return childless_parents.drop("_parent"), lookup(
        children, parents, "_parent", "left_anti"
    ).drop("_parent")


def export_documents(graph: Graph, piece_size: int | None = None) -> DataFrame:
    """Export the graph as documents that would recreate it, one per parent and possibly split into pieces.

    Duplicate edges between a child and a parent produce one entry, with the maximum value of each edge field.
    """
    schema, hop = graph.schema, graph.to_children
    links = max_per_key(hop.edges, [hop.start_key, hop.end_key])
    entry_fields = {"node": schema.child.fields, "edge": schema.edge.fields}
    entry = struct(
        *(
            struct(*_to_document_columns(fields)).alias(name)
            for name, fields in entry_fields.items()
            if fields
        )
    )
    children = materialize(lookup(links, hop.end, hop.end_key))
    parents = graph.parents.select(_to_document_columns(schema.parent.fields))
    return _to_documents(
        nest(parents, children, hop.start_key, hop.end_key, entry, piece_size), schema
    )


def get_entries(schema: GraphSchema) -> Column:
    """Return a document's array of entries, or null if it is missing."""
    return col(schema.edge.member)["create"]


def flatten(nested: DataFrame, entries: Column) -> DataFrame:
    """Explode the output of ``nest`` into one row per ``entry``, with one null entry for each childless parent."""
    exploded = nested.withColumn("entry", explode_outer(entries))
    return exploded.filter(col("entry").isNotNull() | (col("entry_count") == 0))


class DocumentLayout:
    """Reads declared fields from documents. Fields missing from their schema are omitted, or null if required."""

    def __init__(self, documents: DataFrame, schema: GraphSchema) -> None:
        self._schema = schema
        self._head_members = documents.columns
        entry_type = (
            documents.schema[schema.edge.member].dataType["create"].dataType.elementType
        )
        self._entry_members = {field.name: field.dataType.names for field in entry_type}

    def head(self) -> dict[Field, Column]:
        """Return the parent's field values."""
        return _get_field_values(self._schema.parent.fields, self._head_members, col)

    def node(self, entry: Column) -> dict[Field, Column]:
        """Return the field values of an entry's child."""
        return _get_field_values(
            self._schema.child.fields,
            self._entry_members.get("node", []),
            entry["node"].getField,
        )

    def edge(self, entry: Column) -> dict[Field, Column]:
        """Return the field values of an entry's edge."""
        return _get_field_values(
            self._schema.edge.fields,
            self._entry_members.get("edge", []),
            entry["edge"].getField,
        )


def split_documents(
    documents: DataFrame,
    schema: GraphSchema,
    key_prefix: str,
    id_field: str | None = None,
) -> Graph:
    """Split valid documents into nodes and edges: one parent per document, and one child and edge per entry.

    A child's key is ``key_prefix`` plus its ``id_field`` value, which must be unique, falling back to the entry's
    position. Keys are deterministic, so they match across the child and edge write jobs and any task retries.
    """
    layout = DocumentLayout(documents, schema)
    entry = col("_entry")
    position_columns = [
        column for column in ("seq", "piece") if column in documents.columns
    ]
    natural_keys = [entry["node"][id_field].cast("string")] if id_field else []
    child_key = concat_ws(
        ":",
        lit(key_prefix),
        coalesce(*natural_keys, concat_ws(":", *position_columns, "_position")),
    )
    exploded = documents.select(
        *position_columns,
        schema.parent.key,
        posexplode(get_entries(schema)).alias("_position", "_entry"),
    )
    parent_columns = _stored(schema.parent.fields, layout.head())
    child_columns = _stored(schema.child.fields, layout.node(entry))
    edge_columns = _stored(schema.edge.fields, layout.edge(entry))
    return Graph(
        schema,
        parents=_filter_first_pieces(documents)
        .select(parent_columns)
        .select(schema.parent.columns),
        children=exploded.select(child_key.alias(schema.child.key), *child_columns),
        edges=exploded.select(
            child_key.alias("src"), col(schema.parent.key).alias("dst"), *edge_columns
        ),
    )


def to_document_json(documents: DataFrame, schema: GraphSchema) -> Column:
    """Serialize a document's declared fields to JSON, including nulls."""
    field_names = [
        field.name for field in schema.parent.fields if field.name in documents.columns
    ]
    return to_json(struct(*field_names, schema.edge.member))


def build_request_body(documents: DataFrame, schema: GraphSchema) -> Column:
    """Build the JSON body of a document's create request, ``{"input": document}``."""
    return concat(lit('{"input":'), to_document_json(documents, schema), lit("}"))


def _to_documents(nested: DataFrame, schema: GraphSchema) -> DataFrame:
    return nested.withColumn(
        schema.edge.member, struct(col("entries").alias("create"))
    ).drop("entries")


def _map_source_columns(
    node_type: NodeType, source_columns: Mapping[str, str]
) -> list[Column]:
    fields = [field for field in node_type.fields if field.name in source_columns]
    return named(
        {
            field.name: to_document_value(col(source_columns[field.name]), field)
            for field in fields
        }
    )


def _to_document_columns(fields: tuple[Field, ...]) -> list[Column]:
    return named(
        {field.name: to_document_value(col(field.column), field) for field in fields}
    )


def _filter_first_pieces(documents: DataFrame) -> DataFrame:
    return (
        documents.filter(col("piece") == 0)
        if "piece" in documents.columns
        else documents
    )


def _get_field_values(
    fields: tuple[Field, ...],
    available_names: list[str],
    get_column: Callable[[str], Column],
) -> dict[Field, Column]:
    values = {
        field: get_column(field.name)
        for field in fields
        if field.name in available_names
    }
    missing_required = [
        field for field in fields if field.required and field not in values
    ]
    return values | {
        field: lit(None).cast(field.kind.document_type) for field in missing_required
    }


def _stored(fields: tuple[Field, ...], values: Mapping[Field, Column]) -> list[Column]:
    return named(
        {
            field.column: to_stored_value(values.get(field, lit(None)), field)
            for field in fields
        }
    )
