"""Test corpus helpers. All words, credentials and insults are synthetic."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "row",
    "size",
    "node",
    "score",
    "spans",
    "key",
    "blob",
    "label",
    "count",
    "offset",
    "a.b",
)

_SYLLABLES = "ba be di do fu ga ke lo mi na or pe ra su ti ul vo wé zü".split()


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, a text longer than a chunk, a very long word, and duplicate texts, IDs and rows."""
    rng = Random(1)
    typical_text = random_text(rng, 40)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "Ünï\u00a0code \U0001f9fe\x00e\u0301 İß",
        "x" * 9000,
        typical_text,
        typical_text,
    ]
    texts.append(random_text(rng, 210_000))
    return [
        *enumerate(texts),
        (6, typical_text),
        (6, random_text(rng, 30)),
        (None, random_text(rng, 20)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with partly null metadata and extra columns to test for name collisions."""
    rows_with_metadata = [
        (
            doc_id,
            text,
            ["en", "de", None][i % 3],
            ["web", "web", "news", None][i % 4],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return (
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows_with_metadata)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def with_task_retries(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task's first attempt after it yields all its batches."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
