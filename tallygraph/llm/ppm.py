"""Score texts using prediction by partial matching (PPM) with a pretrained trie of byte contexts.

Each byte is predicted from the longest context seen in training. If the byte never followed that context, the
model applies an escape probability and backs off to the next shorter one, excluding bytes already ruled out (Cleary
and Witten, 1984). The escape count is the number of distinct candidate bytes (method C of Moffat, 1990).

The trie is stored as two distributed tables, so it grows with the corpus and is never pruned. An n-gram (``gram``)
is a context plus the following byte, packed into one integer with the earliest byte least significant.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    log10,
    posexplode,
    shiftright,
    when,
)

from tallygraph.llm.arrays import concat_ranges
from tallygraph.llm.frames import content_digest
from tallygraph.llm.tallies import count_keys, most_frequent, sum_over_keys
from tallygraph.llm.text import sliding_uint64_view, framed_bytes
from tallygraph.operators.keyed import lookup
from tallygraph.workspace import materialize

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text symbol.
START, END = b"\xff", b"\xfe"

_ALPHABET_SIZE = 256
_MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A PPM model stored as a trie of contexts of up to ``order`` bytes.

    ``edges`` holds the ``count`` of each ``gram`` at each ``order``. ``nodes`` holds, per ``context``, the ``total``
    count, the number of distinct ``symbols``, and their total count in the next shorter context (``excluded``).
    """

    edges: DataFrame
    nodes: DataFrame
    order: int
    lower_case: bool

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 4, lower_case: bool = False
    ) -> "PpmModel":
        """Fit on the byte n-grams of all texts, including duplicate rows. ``lower_case`` lowercases ASCII only."""
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
        counts = count_keys(
            documents, lambda texts: _extract_ngrams(texts, order, lower_case)[0]
        )
        edges = materialize(
            _with_suffixes(counts, order)
            .groupBy("order", "gram")
            .agg(F.sum("count").alias("count"))
        )
        suffixes = edges.select(col("order") + 1, "gram", "count").toDF(
            "order", "suffix", "below"
        )
        joined = lookup(
            edges.withColumn("suffix", shiftright("gram", 8)),
            suffixes,
            ["order", "suffix"],
            "left",
        )
        nodes = joined.groupBy("order", _context()).agg(
            F.sum("count").alias("total"),
            count("*").alias("symbols"),
            F.sum("below").alias("excluded"),
        )
        return cls(edges, materialize(nodes), order, lower_case)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, content ``digest``, ``n_symbols`` and ``score`` (log10 probability) for each row.

        The symbols are the text's UTF-8 bytes plus the end symbol, so a null or empty text has one. Scores are always
        finite. A model fitted on no documents assigns a uniform probability to all symbols.
        """
        top_ngrams = most_frequent(
            self.edges.filter(col("order") == self.order)
        ).select("*", _context())
        log_prob = log10(col("count") / (col("total") + col("symbols")))
        scores = sum_over_keys(
            documents.select("doc_id", content_digest().alias("digest"), "text"),
            partial(_extract_ngrams, order=self.order, lower_case=self.lower_case),
            lookup(top_ngrams, self.nodes, ["order", "context"])
            .select("gram", log_prob)
            .toDF("key", "score"),
            lambda df: lookup(
                df, self.log_probabilities(df.select("key").distinct()), "key"
            ),
        )
        return scores.withColumnRenamed("n_keys", "n_symbols")

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Given distinct full-length n-grams in ``key``, return log10 P(last byte | context) as ``score``."""
        levels = _with_suffixes(ngrams, self.order).select("*", _context())
        levels = lookup(
            lookup(levels, self.edges, ["order", "gram"], "left"),
            self.nodes,
            ["order", "context"],
            "left",
        )

        def get_stat(order: int, column: str) -> Column:
            return coalesce(F.max(when(col("order") == order, col(column))), lit(0))

        prob = 1 / (_ALPHABET_SIZE - get_stat(0, "symbols"))
        for order in range(self.order + 1):
            # Longer contexts have a subset of this context's symbols, so the next order alone determines exclusions.
            escape_count = get_stat(order, "symbols") - get_stat(order + 1, "symbols")
            denominator = (
                get_stat(order, "total")
                - get_stat(order + 1, "excluded")
                + escape_count
            )
            backoff_prob = (
                when(escape_count > 0, escape_count / denominator).otherwise(1.0) * prob
            )
            prob = when(
                get_stat(order, "count") > 0, get_stat(order, "count") / denominator
            ).otherwise(backoff_prob)
        return levels.groupBy("key").agg(log10(prob).alias("score"))


def _extract_ngrams(
    texts: pa.Array, order: int, lower_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol, and the start offset of each text's n-grams."""
    raw, offsets = framed_bytes(texts, START * order, END)
    ngrams = sliding_uint64_view(
        (raw.lower() if lower_case else raw) + bytes(7)
    ) & np.uint64((1 << 8 * (order + 1)) - 1)
    cross_boundary_indices = concat_ranges(
        offsets[1:] - order, np.full(len(texts), order)
    )
    return np.delete(ngrams, cross_boundary_indices).view(
        np.int64
    ), offsets - order * np.arange(len(offsets))


def _with_suffixes(ngrams: DataFrame, max_order: int) -> DataFrame:
    """Explode each row into one row per ``order``, with the corresponding suffix of ``key`` as ``gram``."""
    suffixes = [
        shiftright("key", 8 * (max_order - order)) for order in range(max_order + 1)
    ]
    return ngrams.select("*", posexplode(array(*suffixes)).alias("order", "gram"))


def _context() -> Column:
    return expr("gram & (shiftleft(1L, 8 * `order`) - 1)").alias("context")
