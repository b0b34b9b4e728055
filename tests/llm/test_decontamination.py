import math
from collections import Counter
from random import Random

import pytest

from tallygraph.llm import jobs
from tallygraph.llm.decontamination import drop_contaminated, find_contamination
from tallygraph.llm.sql import BENCHMARK_OVERLAP_SQL
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    edge_case_rows,
    plain_words,
    random_text,
    words,
)
from tests.support import create_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string, words int"


def reference_contamination(text, items, containment):
    doc_words = plain_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        window_size = min(len(item), 13)
        ngram_size = min(window_size, 3)
        for window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            offsets = range(window_size - ngram_size + 1)
            for start in range(len(doc_words) - window_size + 1):
                num_matches = sum(
                    doc_words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return len(doc_words), sorted(matched_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("containment", [1.0, 0.7])
def test_contamination_matches_sliding_window_reference(
    spark, large_corpus, containment
):
    rng = Random(1)
    long_item = words(rng, 30)
    template = words(rng, 14)
    items = [
        " ".join(long_item),
        " ".join([*template, "yes"]),
        " ".join([*template, "no"]),
        "Rare",
        "two Words",
        None,
        "?!",
    ]
    items = [
        *enumerate(items),
        (7, random_text(rng, 6)),
        (7, "la " * 20),
        (None, "an item without an id"),
    ]
    texts = [
        None,
        "",
        "rare",
        "two",
        "words rarely",
        "TWO_words, rare!",
        "la " * 12,
        "la " * 15,
        " ".join(long_item[:12]),
    ]
    for _ in range(40):
        passage = plain_words(rng.choice(items)[1])
        passage = [
            word if rng.random() > 0.04 else "typo"
            for word in passage[rng.choice([0, 0, 3]) :]
        ]
        texts.append(
            ",\n".join(
                words(rng, rng.choice([0, 9]))
                + passage
                + words(rng, rng.choice([0, 9]))
            )
        )

    benchmark_df = create_dataframe(
        spark, BENCHMARK_SCHEMA, [(*item, None) for item in items + items[:1]]
    )
    results = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df, containment=containment
    ).collect()

    assert len(results) == len(texts)
    for row in results:
        matched_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
        ) == reference_contamination(texts[row.doc_id], items, containment)
        assert row.n_hit == len(matched_positions)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng, rows = Random(2), edge_case_rows()
    item = random_text(rng, 13)
    rows += [(20, f"{item} {random_text(rng, 248)}")]
    contaminated_rows = [
        (21, f"{random_text(rng, 247)} {item}"),
        (None, item),
        (6, item),
        (6, item),
    ]
    docs_df = documents(spark, rows + contaminated_rows)
    clean_df = drop_contaminated(
        docs_df,
        create_dataframe(
            spark, BENCHMARK_SCHEMA, [(1, item, None), (2, rows[8][1][-200:], None)]
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df.select("doc_id", "text")) == Counter(rows)


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = find_contamination(
        documents(spark, [(1, "some words")]),
        create_dataframe(spark, BENCHMARK_SCHEMA, []),
    )
    assert [tuple(row) for row in report_df.drop("digest").collect()] == [
        (1, 2, [], 0, [], False)
    ]


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    actual = jobs.benchmark_overlap(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(sample_dir, BENCHMARK_OVERLAP_SQL))
    assert any(actual["contaminated"].to_pylist())
