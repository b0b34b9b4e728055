"""Learn and match lexicons of hashed *terms*: whole words and their prefix stems."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    greatest,
    lit,
    log,
    when,
)

from tallygraph.llm.arrays import mix64, list_parent_indices
from tallygraph.llm.frames import map_texts
from tallygraph.llm.text import LETTERS_AND_DIGITS, Words, chunks, window_hashes
from tallygraph.workspace import measure, release_scratch_tables

# A word's leading bytes approximate its stem, which matches inflected forms in any language.
STEM_BYTES = (4, 6)

_MIN_PRECISION = 0.7
_COUNT_ERROR = 0.1


@dataclass(frozen=True)
class Hits:
    """Lexicon matches in a batch of texts, with the term, word and text index of each match."""

    terms: np.ndarray
    words: np.ndarray
    texts: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, lexicon: pd.Index) -> "Hits":
        """Look up every word and stem of ``texts`` in ``lexicon``."""
        words = Words.split(texts, LETTERS_AND_DIGITS)
        term_indices = np.stack(
            [lexicon.get_indexer(terms) for terms in _word_and_stem_terms(words)]
        )
        kind, word = np.nonzero(term_indices >= 0)
        return cls(
            term_indices[kind, word],
            word,
            np.searchsorted(words.offsets, word, "right") - 1,
            words.counts,
        )

    def words_per_text(self) -> np.ndarray:
        """Count the matched words in each text."""
        first_indices = np.unique(self.words, return_index=True)[1]
        return np.bincount(self.texts[first_indices], minlength=len(self.text_lengths))


def word_terms(words: Iterable[str]) -> np.ndarray:
    """Return the whole-word term hashes for ``words``."""
    return _word_and_stem_terms(
        Words.split(pa.array([" ".join(words)]), LETTERS_AND_DIGITS)
    )[0]


def select_discriminative_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Select up to ``limit`` terms that predict label 1 in ``examples`` ``(text, label)``, most significant first.

    A term's support is the number of distinct contexts (pairs of neighbouring words) at its first occurrence in each
    text, so duplicate texts or passages count once. A term is selected if most of its support comes from label 1 and
    the association is significant after correcting for multiple comparisons.
    """
    occurrences = map_texts(
        examples.select("text", "label"),
        _first_term_occurrences,
        "term bigint, context bigint, label int",
    )

    def count_contexts(label: int) -> Column:
        return approx_count_distinct(
            when(col("label") == label, col("context")), _COUNT_ERROR
        )

    term_counts = occurrences.groupBy("term").agg(
        count_contexts(1).alias("pro"), count_contexts(0).alias("contra")
    )
    terms = measure(term_counts, pro=F.sum("pro"), contra=F.sum("contra"))
    total_pos = terms.metrics["pro"] or 0
    total_neg = terms.metrics["contra"] or 0
    base_rate = (total_pos + 1) / (total_pos + total_neg + 2)

    pos = col("pro")
    neg = col("contra")
    support = col("pro") + col("contra")
    log_likelihood_ratio = pos * log(pos / support / base_rate) + neg * log(
        greatest(neg, lit(1)) / support / (1 - base_rate)
    )
    # By Zipf's law, about this many terms have the same support, and any of them could score highly by chance.
    n_comparisons = greatest(terms.count / support**2, lit(10.0))
    candidates = terms.rows.where(
        (pos >= 2) & (pos > max(_MIN_PRECISION, base_rate) * support)
    ).withColumn("surprise", log_likelihood_ratio)
    top_terms = (
        candidates.where(col("surprise") > log(n_comparisons))
        .orderBy(desc("surprise"), "term")
        .limit(limit)
        .collect()
    )
    release_scratch_tables(terms.rows)
    return np.array([row["term"] for row in top_terms], np.int64)


def _word_and_stem_terms(words: Words) -> list[np.ndarray]:
    """Return the whole-word term hashes, followed by the stem hashes for each stem length."""
    stems = [words.hashes(length) + np.uint64(length) for length in STEM_BYTES]
    return [hashes.view(np.int64) for hashes in (words.hashes(), *stems)]


def _first_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each term in each text, with a hash of the word and its two neighbours."""
    for chunk in chunks(batches):
        words = Words.split(chunk["text"], LETTERS_AND_DIGITS)
        text_indices = list_parent_indices(words.counts)
        terms_by_kind = _word_and_stem_terms(words)
        padded_hashes = np.insert(terms_by_kind[0].view(np.uint64), words.offsets, 0)
        contexts = window_hashes(padded_hashes, 3).view(np.int64)[
            np.arange(len(text_indices)) + text_indices
        ]
        for terms in terms_by_kind:
            first_indices = np.flatnonzero(
                ~pd.Series(terms + mix64(text_indices).view(np.int64)).duplicated()
            )
            labels = chunk["label"].take(text_indices[first_indices])
            yield pa.record_batch(
                {
                    "term": terms[first_indices],
                    "context": contexts[first_indices],
                    "label": labels,
                }
            )
