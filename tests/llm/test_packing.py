import math
import os
import zlib
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallygraph.llm import jobs
from tallygraph.llm.arrays import list_parent_indices
from tallygraph.llm.packing import (
    assemble_sequences,
    best_fit,
    pack,
    place,
    reduce_instance,
)
from tallygraph.llm.tokens import Encoder, WordTokenCache, tokenize_into_pieces
from tests import tables
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, edge_case_rows
from tests.support import create_dataframe


def tokenizer_file(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            yield doc_id, piece_index, start, token_ids[
                start : start + max_length
            ].tobytes()


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int, room: int = -1) -> int:
    """Return the minimum number of sequences needed to pack the pieces by trying every permutation."""
    sequence_counts = []
    for index, length in enumerate(lengths):
        remaining = lengths[:index] + lengths[index + 1 :]
        fits = length <= room
        sequence_counts.append(
            (not fits)
            + fewest_sequences(
                remaining, capacity, (room if fits else capacity) - length
            )
        )
    return min(sequence_counts, default=0)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("tallygraph.llm.tokens._REMEMBERED_IDS", 500)
    rng = Random(4)
    fragments = [
        *"abS'~1.,ΣİßéJ \n\t\x1c\u00a0\u0301\u030c\U0001f9fe",
        "'ll",
        " ~ ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += [" The", "<|Endoftext|>", "a=\u0338", "!?", "_"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(Path(tokenizer_file(name)).read_text(), WordTokenCache())
    for batch in ([text and text.replace("~", "") for text in texts], texts, [None]):
        token_ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_reduction_preserves_optimal_sequence_count():
    rng, fixed_size_counts = Random(7), Counter()
    for _ in range(400):
        min_length = rng.choice([0, 5, 20, 26])
        lengths = sorted(
            rng.randint(min_length, rng.choice([45, 100]))
            for _ in range(rng.randint(1, 8))
        )
        fixed_sequences, remaining_counts = reduce_instance(np.bincount(lengths), 100)
        remaining_lengths = list_parent_indices(remaining_counts).tolist()
        assert sorted(sum(fixed_sequences, remaining_lengths)) == lengths
        assert all(sum(sequence) <= 100 for sequence in fixed_sequences)
        assert len(fixed_sequences) + fewest_sequences(
            tuple(remaining_lengths), 100
        ) == fewest_sequences(tuple(lengths), 100)
        fixed_size_counts.update(map(len, fixed_sequences))
    assert min(fixed_size_counts[size] for size in (1, 2, 3)) > 10


def test_reduction_fixes_only_provably_optimal_sequences():
    fixed_sequences, remaining_counts = reduce_instance(
        np.bincount([100, 70, 30, 50, 20, 15, 10, 10]), 100
    )
    assert (fixed_sequences, list_parent_indices(remaining_counts).tolist()) == (
        [[100], [70, 30]],
        [10, 10, 15, 20, 50],
    )


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([60, 45, 45, 10], 100) == [[60], [45, 45, 10]]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 0 and 10"):
        place(np.array([3, 11]), 10)


def test_packing_round_trips_edge_case_documents(spark):
    rows = edge_case_rows()
    packed_df = pack(
        tokenize_into_pieces(documents(spark, rows), tokenizer_file(), 1, 1000),
        1000,
        block_pieces=100,
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) <= 1000 and sequence.offsets[0] == 0
        actual.update(
            zip(
                sequence.doc_ids,
                map(bytes, np.split(token_ids, sequence.offsets[1:])),
                strict=True,
            )
        )
    assert actual == Counter(
        (doc_id, token_ids) for doc_id, _, _, token_ids in expected_pieces(rows, 1000)
    )


def test_pack_handles_duplicates_null_lengths_and_column_name_collisions(spark):
    pieces_df = create_dataframe(
        spark,
        "length int, row string, offset int",
        [(5, "a", 9)] * 4 + [(None, "b", 9)],
    )
    packed_df = pack(pieces_df, 10)
    assert packed_df.columns == ["length", "row", "sequence_id", "offset"]
    assert sorted_rows(packed_df.filter("row = 'a'").select("offset")) == [
        (0,),
        (0,),
        (5,),
        (5,),
    ]
    assert packed_df.count() == 5


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir):
    packed = jobs.packed_pieces(spark, sample_dir).toArrow()
    rows = [
        (row["doc_id"], row["text"]) for row in tables.read(sample_dir, "documents")
    ]
    expected = [
        (*piece, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(rows, 4096)
    ]
    assert sorted_rows(
        packed.select(["doc_id", "piece", "start", "length", "ids_crc32"])
    ) == sorted(expected)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted_rows(
        packed.select(["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 1
