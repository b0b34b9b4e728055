"""Count integer keys, such as word hashes, across a corpus and sum their associated values per document.

The key table grows with the corpus, so it stays distributed. A bounded set of the most frequent keys is sent to
every task, which resolves nearly all occurrences with a map-side lookup. Only occurrences of the remaining keys
are shuffled and joined.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from tallygraph.llm.arrays import to_list_array
from tallygraph.llm.frames import Columns, compute_text_columns, map_texts
from tallygraph.llm.text import chunks
from tallygraph.session import SizeSetting
from tallygraph.workspace import materialize

# Maximum number of keys in each task's map-side lookup table.
FREQUENT_KEYS = SizeSetting("spark.tallygraph.frequentKeys", 750_000)

# A task merges and flushes its partial counts once this many are buffered.
_MAX_BUFFERED_COUNTS = 1_000_000

# Maps texts to a flat array of 64-bit integer keys and the start offset of each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(
    documents: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each ``key`` that ``extract_keys`` finds in the texts, with its corpus-wide ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks(batches):
            buffer.append(np.unique(extract_keys(chunk["text"]), return_counts=True))
            if sum(len(keys) for keys, _ in buffer) >= _MAX_BUFFERED_COUNTS:
                yield _merge_counts(buffer)
                buffer = []
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = map_texts(
        documents.select("text"), count_partition, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def most_frequent(key_counts: DataFrame) -> DataFrame:
    """Return at most ``FREQUENT_KEYS`` rows with the highest ``count``, using a histogram to avoid a global sort."""
    limit = FREQUENT_KEYS.read(key_counts.sparkSession)
    bucket = floor(4 * log2("count"))
    histogram = sorted(
        key_counts.groupBy(bucket.alias("level")).count().collect(), reverse=True
    )
    running_totals = accumulate(num_rows for _, num_rows in histogram)
    top_buckets = [
        row["level"]
        for row, total in zip(histogram, running_totals, strict=True)
        if total <= limit
    ]
    return (
        key_counts.where(bucket >= top_buckets[-1])
        if top_buckets
        else key_counts.limit(0)
    )


def sum_over_keys(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    frequent: DataFrame,
    add_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace the ``text`` column with ``n_keys`` and the sum of each value column over the text's keys.

    ``frequent`` is the output of ``most_frequent``, with ``key`` and the value columns. ``add_values`` adds the same
    value columns to a DataFrame of the remaining keys, which may include hot keys.
    """
    table = frequent.toArrow()
    key_index = pd.Index(table["key"].to_numpy())
    # Missing keys get index -1, which selects the appended zero.
    values = {
        name: np.append(table[name].to_numpy(), 0.0)
        for name in table.column_names
        if name != "key"
    }

    def sum_frequent(texts: pa.Array) -> Columns:
        keys, offsets = extract_keys(texts)
        indices = key_index.get_indexer(keys)
        counts = np.diff(offsets)
        unmatched = np.flatnonzero(indices < 0)
        sums = {
            name: _list_sums(column[indices], offsets)
            for name, column in values.items()
        }
        return {
            "n_keys": counts,
            **sums,
            "rare": to_list_array(keys[unmatched], np.searchsorted(unmatched, offsets)),
        }

    ddl = ", ".join(
        ["n_keys bigint", *(f"{name} double" for name in values), "rare array<bigint>"]
    )
    partial_sums = materialize(
        compute_text_columns(documents, sum_frequent, ddl).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_values = add_values(partial_sums.select("row", explode("rare").alias("key")))
    rare_sums = rare_values.groupBy("row").agg(
        struct(*(F.sum(name).alias(name) for name in values)).alias("rest")
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0.0)) for name in values
    }
    return (
        partial_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "rest")
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    # Each input is already sorted, so a stable sort only has to merge them.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return pa.record_batch(
        {
            "key": keys[group_starts],
            "count": np.add.reduceat(counts[order], group_starts),
        }
    )


def _list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
