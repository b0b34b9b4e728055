"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of words, and each window into shingles. A document span *contains*
a window if enough of those shingles match at the same positions. If up to n may be missing, at least one of any
n + 1 must match, so only each window's n + 1 rarest shingles in the corpus are used as join keys (Chaudhuri,
Ganti and Kaushik, 2006). A matching shingle determines the window's alignment. Length and position filters prune
the candidates, and the remaining ones are verified word by word.

The benchmark can be arbitrarily large. Only a Bloom filter of it is sent to every task, so just the words around a
candidate match are shuffled, rather than the full document texts.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallygraph.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from tallygraph.llm.bloom import BloomFilter
from tallygraph.llm.frames import (
    Columns,
    content_digest,
    compute_text_columns,
    match_documents,
    merge_spans,
)
from tallygraph.llm.tallies import count_keys
from tallygraph.llm.text import LETTERS_AND_DIGITS, Words, chunks, window_hashes
from tallygraph.operators.keyed import lookup
from tallygraph.workspace import MaterializedTable, materialize, measure, scratch_scope

SHINGLE_WORDS = 3

_PROBE_SCHEMA = "n_words bigint, probes array<struct<shingle: bigint, place: bigint, first: bigint, around: array<binary>>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    words_per_hit: int = 20,
) -> DataFrame:
    """Report the overlap between each row of ``documents`` and the ``benchmark`` items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; a null text has no words.
    A non-empty item shorter than ``window_words`` forms a single window. ``containment`` is the fraction of a window's
    shingles that must match by position: 1 requires an exact match, and lower values allow word substitutions.

    Returns ``doc_id``, the content ``digest``, ``n_words``, the word ``spans`` covered by matched windows (zero-based,
    end-exclusive), their word count ``n_hit``, the sorted distinct ``item_ids`` of those windows, and a
    ``contaminated`` flag, set if there is a hit and at least one per ``words_per_hit`` words. Duplicate documents are
    evaluated row by row. An item with a null id produces hits but is omitted from ``item_ids``.
    """
    with scratch_scope(documents.sparkSession) as keep:
        item_windows = materialize(_build_item_windows(benchmark, window_words))
        min_overlap = greatest(ceil(F.size("shingles") * containment - 1e-9), lit(1))
        windows = measure(
            item_windows.drop("item_id").distinct().withColumn("needed", min_overlap),
            widths=bit_or(expr(f"shiftleft(1, least(size(words), {SHINGLE_WORDS}))")),
        )
        widths = [
            width
            for width in range(1, SHINGLE_WORDS + 1)
            if (windows.metrics["widths"] or 0) >> width & 1
        ]
        prefixes = measure(_select_prefix_shingles(windows, documents, widths))

        bloom_filter = BloomFilter.of(prefixes.rows.select("shingle"), prefixes.count)
        build_probes = partial(
            _build_probes, wanted=bloom_filter, widths=widths, window_words=window_words
        )
        doc_probes = compute_text_columns(
            documents.select("doc_id", content_digest().alias("digest"), "text"),
            build_probes,
            _PROBE_SCHEMA,
        )
        doc_probes = materialize(
            doc_probes.withColumn("row", monotonically_increasing_id())
        )
        matches = materialize(
            _verify_matches(
                doc_probes.select("row", "n_words", inline("probes")), prefixes.rows
            )
        )

        report = _summarize_by_document(doc_probes, matches, item_windows)
        is_contaminated = (col("n_hit") > 0) & (
            words_per_hit * col("n_hit") >= col("n_words")
        )
        return keep(report.withColumn("contaminated", is_contaminated))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of ``documents`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    return match_documents(
        documents,
        measure(contaminated.select("doc_id", "digest").distinct()),
        "left_anti",
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per window of each item, with its ``words``, hashed ``shingles`` and ``window`` digest."""

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.split(chunk["text"], LETTERS_AND_DIGITS)
            hashes = words.hashes()
            sizes = np.minimum(words.counts, window_words)
            for size in np.unique(sizes[sizes > 0]).tolist():
                window_counts = np.where(sizes == size, words.counts - size + 1, 0)
                starts = concat_ranges(words.offsets[:-1], window_counts)
                width = min(size, SHINGLE_WORDS)
                lengths = np.full(len(starts), size)
                shingles = window_hashes(hashes, width).view(np.int64)[
                    concat_ranges(starts, lengths - width + 1)
                ]
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(
                            list_parent_indices(window_counts)
                        ),
                        "words": to_list_array(
                            words.take(concat_ranges(starts, lengths)),
                            counts_to_offsets(lengths),
                        ),
                        "shingles": to_list_array(
                            shingles, counts_to_offsets(lengths - width + 1)
                        ),
                    }
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    ddl = f"item_id {id_type}, words array<binary>, shingles array<bigint>"
    window_digest = content_digest(array_join(col("words").cast("array<string>"), " "))
    return (
        benchmark.select("item_id", "text")
        .mapInArrow(split_into_windows, ddl)
        .withColumn("window", window_digest)
    )


def _select_prefix_shingles(
    windows: MaterializedTable, documents: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's rarest shingles (any match must contain one), omitting those absent from the corpus."""
    shingles = windows.rows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = BloomFilter.of(shingles.select("shingle"), 2 * windows.count)

    def extract_shingles(texts: pa.Array) -> np.ndarray:
        return _find_shingle_occurrences(
            Words.split(texts, LETTERS_AND_DIGITS), bloom_filter, widths
        )[0]

    shingle_counts = lookup(
        shingles,
        count_keys(documents, extract_shingles).toDF("shingle", "count"),
        "shingle",
        "left",
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "shingle", "offset"
        )
    )
    in_prefix = col("rarity") <= F.size("shingles") - col("needed") + 1
    prefixes = shingle_counts.withColumn("rarity", rarity_rank).filter(
        in_prefix & col("count").isNotNull()
    )
    return prefixes.select("shingle", "offset", "window", "words", "needed")


def _find_shingle_occurrences(
    words: Words, wanted: BloomFilter, widths: Sequence[int]
) -> np.ndarray:
    """Return shingles that pass the Bloom filter, in text order, as three rows: hash, text index, first word index."""
    hashes = words.hashes()
    parts = [np.empty((3, 0), np.int64)]
    for width in widths:
        shingle_hashes = window_hashes(hashes, width)
        starts = wanted.find(shingle_hashes)
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        within_text = starts + width <= words.offsets[text_indices + 1]
        parts.append(
            np.stack([shingle_hashes[starts].view(np.int64), text_indices, starts])[
                :, within_text
            ]
        )
    occurrences = np.concatenate(parts, axis=1)
    return occurrences[:, np.argsort(occurrences[2])]


def _build_probes(
    texts: pa.Array, wanted: BloomFilter, widths: Sequence[int], window_words: int
) -> Columns:
    """Return candidate prefix shingles with their position ``place`` and context ``around``, starting at ``first``."""
    words = Words.split(texts, LETTERS_AND_DIGITS)
    shingles, text_indices, starts = _find_shingle_occurrences(words, wanted, widths)
    text_starts = words.offsets[text_indices]
    context_starts = np.maximum(
        starts - max(window_words - SHINGLE_WORDS, 0), text_starts
    )
    context_lengths = (
        np.minimum(starts + window_words, words.offsets[text_indices + 1])
        - context_starts
    )
    contexts = to_list_array(
        words.take(concat_ranges(context_starts, context_lengths)),
        counts_to_offsets(context_lengths),
    )
    fields = {
        "shingle": shingles,
        "place": starts - text_starts,
        "first": context_starts - text_starts,
        "around": contexts,
    }
    probes = pa.record_batch(fields).to_struct_array()
    return {
        "n_words": words.counts,
        "probes": to_list_array(probes, np.searchsorted(starts, words.offsets)),
    }


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the windows contained in each document ``row``, with the ``span`` of each match."""
    start = col("place") - col("offset")
    size = F.size("words")
    candidates = probes.join(prefixes, "shingle").filter(
        (start >= 0) & (start + size <= col("n_words"))
    )
    doc_words = F.slice(
        "around", greatest(start - col("first") + 1, lit(1)).cast("int"), size
    )
    width = least(size, lit(SHINGLE_WORDS))
    # Scan the window and count a matching shingle wherever the run of equal words is at least the shingle width.
    overlap = aggregate(
        zip_with(doc_words, "words", lambda doc_word, item_word: doc_word == item_word),
        struct(lit(0).alias("run"), lit(0).alias("shared")),
        lambda acc, is_match: struct(
            when(is_match, acc["run"] + 1).otherwise(0).alias("run"),
            (
                acc["shared"]
                + when(is_match & (acc["run"] + 1 >= width), 1).otherwise(0)
            ).alias("shared"),
        ),
    )["shared"]
    span = struct(start.alias("start"), (start + size).alias("end"))
    return candidates.filter(overlap >= col("needed")).select(
        "row", "window", span.alias("span")
    )


def _summarize_by_document(
    doc_probes: DataFrame, matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    spans = matches.groupBy("row").agg(merge_spans(collect_set("span")).alias("spans"))
    window_items = item_windows.select("window", "item_id").distinct()
    matched_items = (
        matches.select("row", "window").distinct().join(window_items, "window")
    )
    item_ids = matched_items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    report = doc_probes.join(spans, "row", "left").join(item_ids, "row", "left")
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return report.select(
        "doc_id", "digest", "n_words", "spans", n_hit.alias("n_hit"), "item_ids"
    )
