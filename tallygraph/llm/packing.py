"""Bin-pack document pieces into as few sequences of bounded length as possible.

The Martello-Toth reduction ("Lower bounds and reduction procedures for the bin packing problem", 1990) fixes sets
of up to three pieces that provably belong to an optimal packing, and best-fit decreasing packs the rest. Pieces
are hash-partitioned into blocks of bounded size, so each block reflects the length distribution of the corpus.
Blocks are packed independently, at a cost of about one partially filled sequence per block.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallygraph.llm.arrays import counts_to_offsets, list_parent_indices
from tallygraph.workspace import measure


def pack(pieces: DataFrame, capacity: int, block_pieces: int = 50_000) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, so no sequence exceeds ``capacity``.

    ``pieces`` must have a ``length`` column, where null counts as 0; a length that cannot fit raises an error. Other
    columns are passed through, but any existing ``sequence_id`` or ``offset`` is replaced. Duplicate rows are packed
    separately, and pieces of equal length are interchangeable. Sequence ids may have gaps; offsets are contiguous.
    """
    indexed = measure(
        pieces.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        )
    )
    num_blocks = max(1, math.ceil(indexed.count / block_pieces))

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        local_ids, offsets = place(block["length"].to_numpy(), capacity)
        sequence_ids = local_ids * num_blocks + block["block"].to_numpy()
        return pa.table(
            {"row": block["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = indexed.rows.select(
        "row",
        pmod(xxhash64("row"), lit(num_blocks)).alias("block"),
        coalesce("piece.length", lit(0)).cast("bigint").alias("length"),
    )
    assignments = lengths.groupBy("block").applyInArrow(
        pack_block, "row bigint, sequence_id bigint, offset bigint"
    )
    passthrough_columns = [
        col("piece")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return indexed.rows.join(assignments, "row").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``ids``, ``doc_ids`` and piece ``offsets`` from packed ``tokenize_into_pieces`` output."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = (
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
    return (
        packed.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack one block and return the block-local sequence id and the offset of each piece."""
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"the length of a piece must be between 0 and {capacity}")
    fixed_sequences, remaining_counts = reduce_instance(np.bincount(lengths), capacity)
    sequences = fixed_sequences + best_fit(
        list_parent_indices(remaining_counts)[::-1].tolist(), capacity
    )

    indices_by_length = defaultdict(list)
    for index, length in enumerate(lengths.tolist()):
        indices_by_length[length].append(index)
    packed_order = np.array(
        [
            indices_by_length[length].pop()
            for sequence in sequences
            for length in sequence
        ]
    )
    piece_counts = np.array([len(sequence) for sequence in sequences])
    sequence_ids = list_parent_indices(piece_counts)
    cumulative_lengths = counts_to_offsets(lengths[packed_order])
    offsets = (
        cumulative_lengths[:-1]
        - cumulative_lengths[counts_to_offsets(piece_counts)[sequence_ids]]
    )
    input_order = np.argsort(packed_order)
    return sequence_ids[input_order], offsets[input_order]


def reduce_instance(
    length_counts: np.ndarray, capacity: int
) -> tuple[list[list[int]], np.ndarray]:
    """Given piece counts by length, return sequences that belong to an optimal packing and the remaining counts."""
    fixed_sequences = []
    length_counts = length_counts.copy()
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        while length_counts[length]:
            length_counts[length] -= 1
            dominant_lengths = _find_dominant_pieces(length_counts, capacity - length)
            if dominant_lengths is None:
                length_counts[length] += 1
                break
            for dominant_length in dominant_lengths:
                length_counts[dominant_length] -= 1
            fixed_sequences.append([length, *dominant_lengths])
    return fixed_sequences, length_counts


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each length, in order, to the sequence where it fits with the least free space remaining."""
    sequences: list[list[int]] = []
    free_slots: list[tuple[int, int]] = []
    for length in lengths:
        best_index = bisect_left(free_slots, (length, 0))
        if best_index == len(free_slots):
            free_slots.append((capacity, len(sequences)))
            sequences.append([])
        free_space, sequence_id = free_slots.pop(best_index)
        sequences[sequence_id].append(length)
        insort(free_slots, (free_space - length, sequence_id))
    return sequences


def _find_dominant_pieces(
    length_counts: np.ndarray, free_space: int
) -> list[int] | None:
    """Return up to two piece lengths that dominate every other way to fill ``free_space``, or None if unproven.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of a distinct piece of A.
    """
    available_lengths = np.flatnonzero(length_counts[: free_space + 1])
    if not len(available_lengths):
        return []
    longest = int(available_lengths[-1])
    if longest == free_space:
        return [longest]
    lengths = np.repeat(
        available_lengths, np.minimum(length_counts[available_lengths], 3)
    )
    if len(lengths) >= 3 and lengths[:3].sum() <= free_space:
        return None

    # At most two pieces fit together. Pair each piece with the longest preceding piece that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(lengths, free_space - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    if (lengths + lengths[pair_indices])[pair_indices >= 0].max(initial=0) <= longest:
        return [longest]
    if pair_indices[-1] < 0:
        return None
    second_length = int(lengths[pair_indices[-1]])
    longer_lengths = lengths[lengths > second_length]
    return (
        [longest, second_length]
        if len(longer_lengths) < 2 or longer_lengths[:2].sum() > free_space
        else None
    )
