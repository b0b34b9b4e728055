"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from tallygraph.llm.frames import content_digest
from tallygraph.llm.tallies import count_keys, most_frequent, sum_over_keys
from tallygraph.llm.text import LOWER_CASE, Words
from tallygraph.operators.keyed import lookup
from tallygraph.workspace import measure

_END_KEY = 0


def unigram_scores(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, content ``digest``, ``n_tokens, n_known, train_tokens`` and ``score`` per document row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null text has only the end
    token. Tokens are identified by a 64-bit hash. The score is the sum of log10((c + 1) / (N + V + 1)), where c is
    the token's count, N the total token count and V the vocabulary size in ``training``. Known tokens have c > 0.
    """
    counts = measure(
        count_keys(training, lambda texts: _token_keys(texts)[0]), tokens=F.sum("count")
    )
    num_tokens = counts.metrics["tokens"] or 0
    count = coalesce("count", lit(0))
    values = {
        "n_known": (count > 0).cast("double"),
        "score": log10((count + 1) / (num_tokens + counts.count + 1)),
    }
    document_totals = sum_over_keys(
        documents.select("doc_id", content_digest().alias("digest"), "text"),
        _token_keys,
        most_frequent(counts.rows).withColumns(values).drop("count"),
        lambda df: lookup(df, counts.rows, "key", "left").withColumns(values),
    )
    return document_totals.select(
        "doc_id",
        "digest",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("bigint"),
        lit(num_tokens).cast("bigint").alias("train_tokens"),
        "score",
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, LOWER_CASE)
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_KEY)
    return keys, words.offsets + np.arange(len(words.offsets))
