"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
Every stage except the last preserves the columns of ``docs``, including any beyond ``doc_id`` and ``text``.
Null text is treated as empty, IDs may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygraph.llm import jobs
from tallygraph.llm.decontamination import drop_contaminated
from tallygraph.llm.near_duplicates import drop_near_duplicates
from tallygraph.llm.secret_scan import redact_secrets
from tallygraph.llm.toxicity import fit_toxicity
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.tables import read_for_parsing, read_table
from tallygraph.workspace import make_unique_path, release_scratch_tables, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on ``docs`` and drop the documents it flags. Identical texts get the same result."""
    model = fit_toxicity(docs, jobs.training_labels(spark, sf_dir, "toxic"))
    return docs.filter(model.score() < jobs.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changes. No rows are dropped.

    Pass the ``ledger_dir`` of a previous run to skip texts that have already been scanned.
    """
    ledger = Dataset(spark, ledger_dir or make_unique_path(spark, "secret-ledger"))
    return redact_secrets(docs, ledger, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, including empty ones, and pack the chunks into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_for_parsing(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs
