"""Stage documents between extract and load so that the load can be rerun independently."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallygraph.sources.dataset import Dataset
from tallygraph.workspace import materialize

_TABLE = "documents"


def stage_documents(
    documents: DataFrame,
    path: str,
    file_format: Literal["json", "parquet"],
    identity_field: str | None = None,
) -> int:
    """Write chunked documents, replacing any previously staged, and return the document count.

    JSON Lines preserves null fields and suits external tools. Parquet is several times cheaper to write and load.
    ``identity_field`` names a field that is unique across all children; the load derives their keys from it.
    """
    staging = Dataset(documents.sparkSession, path)
    written = staging.write(
        {_TABLE: documents},
        file_format=file_format,
        documents=count_if(col("piece") == 0),
    )
    staging.commit(
        {
            **written[_TABLE].metrics,
            "pieces": written[_TABLE].count,
            "identity": identity_field,
        }
    )
    return staging.report["documents"]


def is_staged(spark: SparkSession, path: str) -> bool:
    """Return whether documents have ever been staged at ``path``."""
    return _TABLE in Dataset(spark, path)


def get_staged_identity(spark: SparkSession, path: str) -> str | None:
    """Return the identity field recorded when the documents at ``path`` were staged."""
    return Dataset(spark, path).report.get("identity")


def read_staged_documents(
    spark: SparkSession, path: str, columnar: bool = False
) -> DataFrame:
    """Read the latest documents staged at ``path`` using their stored schema. Fails on a malformed line.

    With ``columnar``, JSON is parsed once into a scratch table, for callers that scan the documents several times.
    """
    staging = Dataset(spark, path)
    documents = staging.read(_TABLE)
    return (
        materialize(documents)
        if columnar and staging.tables[_TABLE].file_format == "json"
        else documents
    )
