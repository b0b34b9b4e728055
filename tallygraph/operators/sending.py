"""Classify resent documents and batch documents into requests for transfer between systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tallygraph.operators.nesting import to_document_json
from tallygraph.operators.validation import get_document_errors
from tallygraph.operators.windows import apply_window_functions
from tallygraph.schema import GraphSchema
from tallygraph.workspace import materialize


def find_resent_documents(documents: DataFrame, schema: GraphSchema) -> DataFrame:
    """Return documents whose key was sent before, with ``seq``, the key, ``send_no``, ``previous_seq`` and ``kind``.

    ``kind`` is 'exact' if all fields match the previous version; otherwise 'invalid' if the document fails schema
    validation; otherwise 'corrected' if the previous version failed it; otherwise 'changed'. A load rejects
    'changed' documents even though their content is new. Only a digest of each document is shuffled.
    """
    key = schema.parent.key
    previous = col("previous")
    versions = documents.filter(col(key).isNotNull()).select(
        "seq",
        key,
        unhex(sha2(to_document_json(documents, schema), 256)).alias("digest"),
        (size(get_document_errors(documents, schema)) == 0).alias("valid"),
    )
    current = struct("seq", "digest", "valid")
    with_previous = apply_window_functions(
        materialize(versions),
        key,
        ["seq"],
        {"previous": current},
        running={"send_no": lit(1)},
    )
    resend_kind = (
        when(col("digest") == previous["digest"], "exact")
        .when(~col("valid"), "invalid")
        .when(~previous["valid"], "corrected")
        .otherwise("changed")
    )
    resends = with_previous.filter(previous.isNotNull())
    return resends.select(
        "seq",
        key,
        "send_no",
        previous["seq"].alias("previous_seq"),
        resend_kind.alias("kind"),
    )


def pack_requests(
    documents: DataFrame, schema: GraphSchema, request_bytes: int
) -> DataFrame:
    """Batch whole documents, in ``seq`` order, into list requests ``{"input": [...]}`` of about ``request_bytes``.

    A request has the ``seq`` of its first document, ``last_seq``, the number of ``documents`` and its ``body``.
    Documents are assigned to fixed-width buckets by their starting byte offset in the concatenated output, so a
    request exceeds the target size by less than one document and batch boundaries do not depend on partitioning.
    """
    serialized = documents.select(
        "seq", to_document_json(documents, schema).alias("text")
    )
    size_bytes = octet_length("text") + len(",")
    with_offsets = apply_window_functions(
        serialized, [], ["seq"], running={"end": size_bytes}
    )
    concatenated_json = array_join(
        sort_array(collect_list(struct("seq", "text")))["text"], ","
    )
    return (
        with_offsets.groupBy(
            floor((col("end") - size_bytes) / request_bytes).alias("cut")
        )
        .agg(
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("documents"),
            concat(lit('{"input":['), concatenated_json, lit("]}")).alias("body"),
        )
        .drop("cut")
    )
