"""DataFrame transformations and column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tallygraph.llm.text import CHUNK_BYTES, chunk_slices, chunks, release_unused_memory
from tallygraph.session import SizeSetting
from tallygraph.workspace import MaterializedTable, materialize, measure

# Row limit for broadcasting a table of a few fixed-width columns, which avoids shuffling the texts.
BROADCAST_ROWS = SizeSetting("spark.tallygraph.broadcastRows", 1_000_000)

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

RecordBatches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array]


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def content_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text_or_empty(text), 256))


def map_texts(
    df: DataFrame,
    func: Callable[[RecordBatches], RecordBatches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` to text rows while limiting off-heap memory use.

    Spark sends batches of up to 64 MB and holds several copies off-heap. Unless the session already has a batch size
    limit, this sets it to two chunks. Python workers are reused, so each task ends by releasing unused memory;
    otherwise a worker would keep its peak memory footprint through all later jobs.
    """
    if df.sparkSession.conf.get(BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES, str(2 * CHUNK_BYTES))

    def process_batches(batches: RecordBatches) -> RecordBatches:
        yield from func(batches)
        release_unused_memory()

    return df.mapInArrow(process_batches, schema)


def compute_text_columns(
    df: DataFrame, compute_fn: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``ddl``, computed by ``compute_fn`` for each chunk of texts."""
    passthrough_schema = df.drop("text").schema.toNullable()
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in passthrough_cols},
                    **compute_fn(chunk["text"]),
                }
            )

    return map_texts(
        df, process_batches, StructType([*passthrough_schema, *StructType.fromDDL(ddl)])
    )


def text_score(
    score_fn: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return a double column computed by applying ``score_fn`` to each chunk of texts."""

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([score_fn(texts[rows]) for rows in chunk_slices(texts)]),
            pa.float64(),
        )

    return arrow_udf(score_texts, "double")(text)


def with_join_hint(table: MaterializedTable, row_count: int | None = None) -> DataFrame:
    """Add a join hint to a narrow table: broadcast if it is small, otherwise shuffle hash to avoid sorting texts."""
    can_broadcast = (
        table.count if row_count is None else row_count
    ) <= BROADCAST_ROWS.read(table.rows.sparkSession)
    return table.rows.hint("broadcast" if can_broadcast else "shuffle_hash")


def match_documents(
    documents: DataFrame, keys: MaterializedTable, how: str
) -> DataFrame:
    """Semi-join or anti-join ``documents`` with ``keys`` on ``doc_id`` and content ``digest``."""
    same_id = documents["doc_id"].eqNullSafe(keys.rows["doc_id"])
    return documents.join(
        with_join_hint(keys),
        same_id & (content_digest(documents["text"]) == keys.rows["digest"]),
        how,
    )


def sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of ``(doc_id, label)`` by id hash and mark the result for broadcast.

    Rows with a null or a label other than 0 or 1 are ignored. An id with both labels resolves to 1.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return broadcast(sample_by_hash(deduplicated, "doc_id", size))


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows whose unique ``key`` hashes lowest. Only about twice that many reach a single task."""
    table = measure(df)
    if table.count <= size:
        return table.rows
    hash_fraction = shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
    return materialize(
        table.rows.filter(hash_fraction < (2 * size + 100) / table.count)
        .orderBy(hash_fraction)
        .limit(size)
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array of ``(start, end)`` and return them sorted.

    With starts and ends sorted independently, there is a gap wherever the n-th end precedes the next start.
    """
    starts = sort_array(spans["start"])
    previous_ends = concat(array(lit(None)), sort_array(spans["end"]))
    boundaries = zip_with(
        previous_ends,
        starts,
        lambda end, start: struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(
        boundaries,
        lambda boundary: coalesce(boundary["end"] < boundary["start"], lit(True)),
    )
    return zip_with(
        array_compact(gaps["start"]),
        array_compact(gaps["end"]),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
