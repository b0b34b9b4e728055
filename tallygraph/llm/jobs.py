"""Jobs that run each corpus operator on a full table in a data directory, using production parameters.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``, each as
``<table>.parquet``. Results are flat, with checksums in place of token ids and lists, so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallygraph.llm import (
    decontamination,
    near_duplicates,
    packing,
    search,
    secret_scan,
    sharding,
)
from tallygraph.llm.extraction import Extractor
from tallygraph.llm.ppm import PpmModel
from tallygraph.llm.quality import fit_quality
from tallygraph.llm.tokens import tokenize_into_pieces
from tallygraph.llm.toxicity import fit_toxicity
from tallygraph.llm.unigrams import unigram_scores
from tallygraph.operators.keyed import lookup
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.tables import read_for_parsing, read_table
from tallygraph.workspace import make_unique_path

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_for_parsing(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages with article markup."""
    pages = read_for_parsing(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", Extractor.fit(pages).main_text().alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th id, find the top 20 other embeddings by inner product, with vectors quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards. A new count reshards from scratch, so ``grown_shard`` is null."""
    documents = read_table(spark, data_dir, "documents")
    manifest = sharding.assign_shards(
        documents, ("lang", "source", "n_chars"), shards=16
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its lowest id."""
    return near_duplicates.near_duplicate_classes(
        read_for_parsing(spark, data_dir, "documents")
    ).drop("digest")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    documents = read_for_parsing(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Labels for a third of the ids are held out."""
    documents = read_for_parsing(spark, data_dir, "documents")
    model = fit_quality(documents, training_labels(spark, data_dir, "quality"))
    return _predict(documents, model.score(), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Labels for a third of the ids are held out."""
    documents = read_for_parsing(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    return _predict(documents, model.score(), TOXICITY_THRESHOLD)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and word unigram models. A seventh of ids are held out."""
    documents = read_for_parsing(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    train_documents = documents.filter(~is_held_out)
    ppm_scores = PpmModel.fit(train_documents, lower_case=True).score(documents)
    baseline_scores = unigram_scores(train_documents, documents).withColumnRenamed(
        "score", "base_score"
    )
    join_keys = ["doc_id", "digest"]
    return lookup(
        ppm_scores,
        baseline_scores.dropDuplicates(join_keys),
        join_keys,
        nulls_match=True,
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_symbols",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find the secrets in each document. Texts already recorded in the ledger at ``ledger_dir`` are not rescanned."""
    ledger = Dataset(spark, ledger_dir or make_unique_path(spark, "secret-ledger"))
    findings = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), ledger
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``documents``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the ``labels`` table as ``(doc_id, label)``, excluding held-out ids."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_in_fold(1, of=3)).select(
        "doc_id", col(column).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
