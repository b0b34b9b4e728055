"""Validate typed documents against a graph schema. Each document is accepted or rejected as a whole."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    lit,
    posexplode_outer,
    raise_error,
    struct,
    transform,
    when,
)

from tallygraph.functions.scalars import (
    any_of,
    document_value_violation,
    array_size_or_zero,
    conditional_array,
    named,
)
from tallygraph.operators.keyed import lookup, filter_by_keys
from tallygraph.operators.nesting import DocumentLayout, get_entries, map_source
from tallygraph.schema import Field, GraphSchema, SourceMapping


def build_error_array(checks: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of ``(path, rule)`` structs from the checks whose rule is not null."""
    return conditional_array(
        (rule.isNotNull(), struct(path.alias("path"), rule.alias("rule")))
        for path, rule in checks
    )


def get_document_errors(documents: DataFrame, schema: GraphSchema) -> Column:
    """Return all errors in a document or chunk as ``(path, rule)``, where rule is 'missing', 'not_finite' or 'date'.

    Paths look like ``items.create[2].node.price``. The fields of a missing node are not reported.
    """
    layout = DocumentLayout(documents, schema)

    def get_entry_errors(entry: Column, index: Column) -> Column:
        def build_path(member: str) -> Column:
            return concat(
                lit(f"{schema.edge.member}.create["),
                index.cast("string"),
                lit(f"].{member}"),
            )

        return build_error_array(
            (build_path(member), rule)
            for member, rule in _check_entry(layout, entry).items()
        )

    header_errors = build_error_array(
        (lit(member), rule) for member, rule in _check_fields(layout.head()).items()
    )
    return concat(
        header_errors,
        coalesce(flatten(transform(get_entries(schema), get_entry_errors)), array()),
    )


def validate_documents(documents: DataFrame, schema: GraphSchema) -> DataFrame:
    """Return one row per document with ``seq``, its key, ``entry_count``, ``bad_entries`` and a ``valid`` flag.

    The job fails if a document has duplicate or missing chunks, for example when a source has a duplicate primary key.
    Entries are exploded before validation because Spark compiles row expressions but interprets array lambdas.
    """
    layout = DocumentLayout(documents, schema)
    key = schema.parent.key
    if "piece" not in documents.columns:
        documents = documents.withColumns(
            {"piece": lit(0), "entry_count": array_size_or_zero(get_entries(schema))}
        )
    exploded_df = documents.select(
        "*", posexplode_outer(get_entries(schema)).alias("_position", "_entry")
    )

    is_first_row = (col("piece") == 0) & (coalesce("_position", lit(0)) == 0)
    invalid_entry = col("_position").isNotNull() & _has_violations(
        _check_entry(layout, col("_entry")).values()
    )
    invalid_header = is_first_row & _has_violations(
        _check_fields(layout.head()).values()
    )
    is_complete = (count_if(is_first_row) == 1) & (
        count("_position") == F.max("entry_count")
    )
    error = raise_error(
        concat(
            lit("repeated or missing pieces in document "), col("seq").cast("string")
        )
    )
    return exploded_df.groupBy("seq", key).agg(
        count("_position").alias("entry_count"),
        count_if(invalid_entry).alias("bad_entries"),
        when(is_complete, count_if(invalid_entry) + count_if(invalid_header) == 0)
        .otherwise(error)
        .alias("valid"),
    )


def validate_source(
    parents: DataFrame,
    children: DataFrame,
    mapping: SourceMapping,
    orphans: bool = False,
    **summaries: Column,
) -> DataFrame:
    """Like ``validate_documents``, but validate the documents an extract would produce without nesting them.

    Rows also contain the parent's fields; ``bad_values``, a struct of error counts per child field; and any
    ``summaries``, which are aggregates over the children's ``node`` struct. With ``orphans``, each foreign key with
    no matching parent also gets a row, in which the parent's fields are null.
    """
    headers, nodes = map_source(parents, children, mapping)
    node_violations = {
        field.name: document_value_violation(col("node")[field.name], field)
        for field in mapping.node_fields
    }
    header_violations = [
        document_value_violation(col(field.name), field)
        for field in mapping.head_fields
    ]
    counts_df = nodes.groupBy("seq").agg(
        count("*").alias("entry_count"),
        count_if(_has_violations(node_violations.values())).alias("bad_entries"),
        struct(
            *(count(rule).alias(member) for member, rule in node_violations.items())
        ).alias("bad_values"),
        *named(summaries),
    )
    joined_df = headers.join(counts_df, "seq", "right" if orphans else "inner")
    return joined_df.withColumn(
        "valid", ~_has_violations(header_violations) & (col("bad_entries") == 0)
    )


def find_rejected_documents(
    validated_df: DataFrame, stored_parents: DataFrame, key: str
) -> DataFrame:
    """Return ``seq``, key, ``rule`` and ``first_seq`` for each document that the graph rejects.

    In order of precedence, the rule is 'invalid'; 'stored' if the key already exists in the graph; or 'repeated' if a
    valid document with a lower ``seq`` (``first_seq``) has the same key. Invalid documents never cause key conflicts.
    For small batches, the graph's keys are scanned but not shuffled.
    """
    batch_keys_df = validated_df.filter("valid").select("seq", key)
    existing_keys_df = filter_by_keys(stored_parents.select(key), batch_keys_df, key)
    grouped_keys = batch_keys_df.unionByName(
        existing_keys_df, allowMissingColumns=True
    ).groupBy(key)
    duplicate_keys_df = grouped_keys.agg(
        F.min("seq").alias("_first"),
        bool_or(col("seq").isNull()).alias("_stored"),
        count("*").alias("_holders"),
    ).filter(col("_holders") > 1)

    rule = when(col("_stored"), "stored").when(col("seq") > col("_first"), "repeated")
    first_seq = when(~col("_stored"), col("_first"))
    conflicts_df = lookup(batch_keys_df, duplicate_keys_df, key).select(
        "seq", key, rule.alias("rule"), first_seq.alias("first_seq")
    )
    invalid_df = validated_df.filter(~col("valid")).select(
        "seq", key, lit("invalid").alias("rule")
    )
    return conflicts_df.filter(col("rule").isNotNull()).unionByName(
        invalid_df, allowMissingColumns=True
    )


def _check_fields(values: Mapping[Field, Column]) -> dict[str, Column]:
    return {
        field.name: document_value_violation(value, field)
        for field, value in values.items()
    }


def _check_entry(layout: DocumentLayout, entry: Column) -> dict[str, Column]:
    has_node = entry["node"].isNotNull()
    return (
        {"node": when(~has_node, "missing")}
        | {
            f"node.{member}": when(has_node, rule)
            for member, rule in _check_fields(layout.node(entry)).items()
        }
        | {
            f"edge.{member}": rule
            for member, rule in _check_fields(layout.edge(entry)).items()
        }
    )


def _has_violations(rules: Iterable[Column]) -> Column:
    return any_of(rule.isNotNull() for rule in rules)
