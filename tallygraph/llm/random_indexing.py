"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), learned in one pass over a corpus.

Every word has a fixed sparse *index vector* with a few +1 and -1 entries. Its learned vector sums the index vectors
of its neighbours, rotated to distinguish left from right. Each word has two representations with separate vectors:
its exact *form*, and its *shape*, which encodes length, case, punctuation and whether it starts a repeated trigram.
Both are hashed into a fixed-size embedding table, so the model does not grow with the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tallygraph.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_values,
    mix64,
    list_parent_indices,
)
from tallygraph.llm.text import PRESERVE_CASE, Words, chunks, window_hashes

DIMENSIONS = 48
FEATURES = 2 * DIMENSIONS + 3

_FORM_ROWS, _SHAPE_ROWS = 1 << 14, 1 << 12
_ROWS = _FORM_ROWS + _SHAPE_ROWS
_SIGNS = (1, 1, -1, -1)
_WORDS_PER_BATCH = 8192

# Byte classes for word shapes: 'a' for lowercase and non-ASCII, 'A' for uppercase, '0' for digits, else unchanged.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hashed word form or shape."""

    table: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "WordVectors":
        """Fit on every word in the corpus. The sums are integers, so the result is independent of partitioning."""
        partial_sums = documents.select("text").mapInArrow(
            _sum_neighbours, "row int, sums array<bigint>"
        )
        totals = array(
            *(F.sum(col("sums")[dimension]) for dimension in range(DIMENSIONS))
        )
        row_sums = partial_sums.groupBy("row").agg(totals.alias("sums")).toArrow()
        context_vectors, index_vectors = np.zeros((2, _ROWS, DIMENSIONS))
        context_vectors[row_sums["row"].to_numpy()] = flatten_values(
            row_sums["sums"]
        ).reshape(-1, DIMENSIONS)
        for sign, dims in zip(_SIGNS, _index_dimensions(0), strict=True):
            index_vectors[np.arange(_ROWS), dims] += sign
        # Add each word's own index vector to distinguish words with the same neighbours and to cover unseen words.
        return cls(
            _l2_normalize(
                _l2_normalize(context_vectors) + _l2_normalize(index_vectors)
            ).astype(np.float32)
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return ``FEATURES`` values per text: mean form and shape vectors, their norms, and a scaled log word count.

        The more similar the unit vectors, the larger the norm of their mean. A text without words yields all zeros.
        """
        words = Words.split(texts, PRESERVE_CASE)
        rows = np.ascontiguousarray(_table_rows(words).T)
        means = np.zeros((len(texts), 2, DIMENSIONS))
        for i, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            for offset in range(start, end, _WORDS_PER_BATCH):
                means[i] += self.table.take(
                    rows[offset : min(offset + _WORDS_PER_BATCH, end)], axis=0
                ).sum(axis=0)
        means /= np.maximum(words.counts, 1)[:, None, None]
        pooled = means.reshape(len(texts), 2 * DIMENSIONS)
        return np.column_stack(
            [pooled, np.linalg.norm(means, axis=2), np.log1p(words.counts) / 10]
        )


def _table_rows(words: Words) -> np.ndarray:
    """Return the embedding table indices of each word's form and shape as a ``(2, num_words)`` array."""
    hashes = words.hashes()
    text_ids = list_parent_indices(words.counts)
    trigrams = window_hashes(hashes, 3)
    start_ids = text_ids[: len(trigrams)]
    end_ids = text_ids[2:]
    shapes = 2 * np.minimum(words.lengths // 3, 5)
    shapes[: len(trigrams)] += pd.Index(trigrams + mix64(start_ids)).duplicated() & (
        start_ids == end_ids
    )
    for position in (0, words.lengths // 2, words.lengths - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[words.starts + position]]
    return np.stack(
        [hashes & (_FORM_ROWS - 1), (mix64(shapes) & (_SHAPE_ROWS - 1)) + _FORM_ROWS]
    ).view(np.int64)


def _index_dimensions(rotation: int) -> np.ndarray:
    """Return the dimension that each entry of ``_SIGNS`` occupies in each row's rotated index vector."""
    dims = (
        mix64(GOLDEN_RATIO_64 * np.arange(1, len(_SIGNS) * _ROWS + 1, dtype=np.uint64))
        % DIMENSIONS
    )
    return (dims.view(np.int64).reshape(len(_SIGNS), _ROWS) + rotation) % DIMENSIONS


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((_ROWS, DIMENSIONS), np.int64)
    left_dims = _index_dimensions(-1)
    right_dims = _index_dimensions(1)
    for chunk in chunks(batches):
        words = Words.split(chunk["text"], PRESERVE_CASE)
        rows = _table_rows(words)
        bigram_starts = np.flatnonzero(np.diff(list_parent_indices(words.counts)) == 0)
        left = rows.take(bigram_starts, axis=1).ravel()
        right = rows.take(bigram_starts + 1, axis=1).ravel()
        for word_rows, neighbour_rows, index_dims in (
            (left, right, right_dims),
            (right, left, left_dims),
        ):
            row_offsets = word_rows * DIMENSIONS
            for sign, dims in zip(_SIGNS, index_dims, strict=True):
                np.add.at(sums.reshape(-1), row_offsets + dims[neighbour_rows], sign)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    row_sums = to_list_array(
        sums[nonzero_rows].ravel(), DIMENSIONS * np.arange(len(nonzero_rows) + 1)
    )
    yield pa.record_batch({"row": nonzero_rows.astype(np.int32), "sums": row_sums})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
