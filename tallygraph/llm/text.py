"""Vectorized text processing on flat byte and word arrays, avoiding per-word Python loops."""

import ctypes
import string
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygraph.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
)

# Approximate bytes of text that a task processes at a time. Each row adds a fixed overhead for its results.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256

# ``bytes.translate`` tables that define word boundaries by mapping every delimiter to a space.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in string.ascii_lowercase + string.digits
        else 0x20
    )
    for byte in LOWER_CASE
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    boundaries = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks based on the byte size of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def release_unused_memory() -> None:
    """Release freed memory to the OS, since the allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def framed_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the concatenated bytes and per-text offsets.

    Nulls are treated as empty strings.
    """
    prefix, suffix, empty = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    framed = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()).fill_null(empty), suffix, empty
    )
    offsets = counts_to_offsets(pc.binary_length(framed).to_numpy())
    return (
        framed.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a view of each 8-byte sliding window of ``data`` as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Apply ``translation_table`` to the UTF-8 bytes of ``texts`` and split on spaces."""
        raw, text_offsets = framed_bytes(texts, b" ")
        data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
        in_word = data != 0x20
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[0::2],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if given."""
        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        view = sliding_uint64_view(self.data)
        sums = mix64(
            view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = long_words[list_parent_indices(extra_blocks)]
        offset = 8 * concat_ranges(1, extra_blocks)
        blocks = (
            view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(sums, word_idx, mix64(blocks + mix64(offset)))
        return mix64(sums)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and the per-text offsets.

        A text with fewer than ``width`` words produces one shingle, or none if it has no words.
        """
        counts = np.minimum(self.counts, np.maximum(self.counts - width + 1, 1))
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], width - 1), 0)
        padded_starts = self.offsets[:-1] + (width - 1) * np.arange(len(counts))
        return window_hashes(padded, width)[
            concat_ranges(padded_starts, counts)
        ], counts_to_offsets(counts)

    def values(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        return as_binary(self.data[self.data != 0x20], self.lengths)

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at ``indices``."""
        return self.values().take(indices).cast(pa.binary())


def as_binary(data: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` in a zero-copy Arrow binary array whose values have the given byte ``lengths``."""
    buffers = [None, pa.py_buffer(counts_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
