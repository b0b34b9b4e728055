"""End-to-end tests for the pipeline and jobs. All insults and credentials are synthetic."""

from collections import Counter
from functools import partial
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import struct

import corpus_pipeline
from tallygraph.llm import jobs
from tallygraph.llm.__main__ import main
from tallygraph.workspace import materialize, run_concurrently
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    documents,
    with_task_retries,
    edge_case_rows,
    random_text,
)
from tests.support import create_dataframe

INPUT_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

OUTPUT_COLUMNS = {
    jobs.packed_pieces: "doc_id piece:int start length ids_crc32 sequence_id offset",
    jobs.page_texts: "page_id url:string text:string n_chars",
    jobs.nearest_vectors: "query_id rank:int vec_id score",
    jobs.document_shards: "doc_id size text_crc32 law:string shard:int slot grown_shard:int",
    jobs.duplicate_classes: "doc_id class_id class_size is_representative:boolean",
    jobs.benchmark_overlap: "doc_id n_words n_hit n_items items_sha256:string contaminated:boolean",
    jobs.quality_scores: "doc_id held_out:boolean score:double predicted:int",
    jobs.toxicity_scores: "doc_id held_out:boolean score:double predicted:int",
    jobs.language_model_scores: (
        "doc_id held_out:boolean n_tokens n_known train_tokens base_score:double score:double n_symbols"
    ),
    jobs.secret_findings: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    corpus_pipeline.run: "doc_id piece:int start length ids_crc32 sequence_id offset",
}


def write_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        create_dataframe(spark, schema, rows_by_table.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def results_on_empty_tables(spark, tmp_path_factory):
    data_dir = write_tables(spark, tmp_path_factory.mktemp("no_corpus"))

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    return dict(
        zip(
            OUTPUT_COLUMNS,
            run_concurrently(spark, [partial(run_job, job) for job in OUTPUT_COLUMNS]),
            strict=True,
        )
    )


@pytest.mark.parametrize("job", OUTPUT_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(results_on_empty_tables, job):
    expected_dtypes = [
        (name, dtype or "bigint")
        for name, _, dtype in (
            spec.partition(":") for spec in OUTPUT_COLUMNS[job].split()
        )
    ]
    assert results_on_empty_tables[job] == (expected_dtypes, [])


def test_each_stage_produces_expected_output_with_task_retries(spark, tmp_path):
    rng, edge_cases = Random(5), edge_case_rows()
    benchmark_text = random_text(rng, 30)
    clean_rows = [(100 + n, random_text(rng, 80)) for n in range(60)]
    # The insults and password below are synthetic test data.
    toxic_rows = [
        (200 + n, f"{random_text(rng, 40)} stupid {random_text(rng, 40)} idiot")
        for n in range(12)
    ]
    duplicate_rows = [(300, clean_rows[0][1]), (301, clean_rows[1][1] + " postscript")]
    contaminated_row = (400, f"{random_text(rng, 50)} {benchmark_text}")
    secret_row = (500, "the password = 'made-up-value' is here")
    labels = [
        (doc_id, 1, int(doc_id >= 200))
        for doc_id, _ in clean_rows[:30] + toxic_rows[:6]
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )
    docs_df = source_df = documents(
        spark,
        [
            *clean_rows,
            *toxic_rows,
            *duplicate_rows,
            contaminated_row,
            secret_row,
            *edge_cases,
        ],
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        flaky_df = with_task_retries(docs_df.select(struct("*").alias("row"))).select(
            "row.*"
        )
        docs_df = outputs[name] = materialize(stage(spark, flaky_df, data_dir))

    packed_df = outputs.pop("packing")
    assert all(df.dtypes == source_df.dtypes for df in outputs.values())
    row_counts = [
        collect_row_counts(df.select("doc_id", "text"))
        for df in (source_df, *outputs.values())
    ]
    expected_removed = [
        toxic_rows,
        [*duplicate_rows, *(edge_cases[i] for i in (1, 7, 9, 12))],
        [contaminated_row],
        [secret_row],
    ]
    assert [before - after for before, after in pairwise(row_counts)] == [
        Counter(rows) for rows in expected_removed
    ]
    assert row_counts[-1] - row_counts[0] == Counter([(500, "the [REDACTED]' is here")])
    assert collect_row_counts(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_row_counts(outputs["secrets"].select("doc_id"))


def test_cli_writes_job_output(spark, tmp_path, out_dir):
    main(
        [
            "page_texts",
            write_tables(spark, tmp_path, pages=[(1, None, "<p>Some words</p>")]),
            out_dir,
        ]
    )
    assert collect_row_counts(spark.read.parquet(out_dir)) == {
        (1, None, "Some words", 10): 1
    }
