"""Tokenize documents and split long token sequences into pieces of bounded length."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallygraph.llm.arrays import counts_to_offsets, list_parent_indices, concat_ranges
from tallygraph.llm.frames import map_texts
from tallygraph.llm.text import PRESERVE_CASE, Words, as_binary, chunks, framed_bytes

ID_TYPE = np.dtype("<u4")

_REMEMBERED_IDS = 6_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = "~"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of ``max_length``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). Null or empty text produces one piece containing only ``eos_id``. Rows are
    processed independently, regardless of their ids. ``tokenizer_file`` is a local JSON file in the ``tokenizers``
    format and only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Each Python worker gets its own copy of this dict, which persists across tasks.
    worker_state = documents.sparkSession.sparkContext.broadcast({})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks(batches):
            encoder = encoder or Encoder(
                tokenizer_json, worker_state.value.setdefault("words", WordTokenCache())
            )
            ids, offsets = encoder.encode(chunk["text"])
            yield _pieces(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return map_texts(documents.select("doc_id", "text"), tokenize_partition, ddl)


class WordTokenCache:
    """A cache of token ids keyed by 64-bit word hash. Entries are indexed in insertion order."""

    def __init__(self) -> None:
        self.ids = np.empty(0, ID_TYPE)
        self.offsets = np.zeros(1, np.int64)
        # Sorted by hash. The last entry is a sentinel that keeps binary search results in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._numbers = np.array([-1], np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry index for each word hash, or -1 on a cache miss."""
        positions = np.searchsorted(self._hashes, hashes)
        return np.where(self._hashes[positions] == hashes, self._numbers[positions], -1)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache new words and return their entry indices.

        ``hashes`` must be sorted, and ``ids`` must hold the words' token ids concatenated in the same order.
        """
        pos = np.searchsorted(self._hashes, hashes)
        indices = len(self.offsets) - 1 + np.arange(len(hashes))
        self._hashes, self._numbers = np.insert(self._hashes, pos, hashes), np.insert(
            self._numbers, pos, indices
        )
        self.offsets = np.append(self.offsets, len(self.ids) + np.cumsum(counts))
        self.ids = np.append(self.ids, ids)
        return indices

    def limit(self, max_ids: int) -> None:
        """Shrink the cache to half of ``max_ids`` once it exceeds ``max_ids`` token ids.

        The newest entries are evicted, since frequent words tend to be cached early.
        """
        if len(self.ids) > max_ids:
            self.offsets = self.offsets[self.offsets <= max_ids // 2]
            self.ids, keep_mask = (
                self.ids[: self.offsets[-1]],
                self._numbers < len(self.offsets) - 1,
            )
            self._hashes, self._numbers = (
                self._hashes[keep_mask],
                self._numbers[keep_mask],
            )


class Encoder:
    """A per-task tokenizer wrapper that caches token ids per distinct word if the tokenizer discards whitespace.

    If the tokenizer is also case-insensitive and splits letters from punctuation, texts are normalized that way first
    to reduce the number of distinct words. Both behaviors are detected with a probe string.
    """

    def __init__(self, tokenizer_json: str, cache: WordTokenCache) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._memory = cache
        self._separator = self._ids(_SEPARATOR)
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = np.isin(
            np.arange(256),
            [ord(char) for char in string.punctuation if char not in added_tokens],
        )

        probe = f"One\n\n{_SEPARATOR} \t4 {added_tokens}" + "".join(
            f" It{char}s a{char * 2}" for char in string.punctuation
        )
        self._drops_spaces = len(self._separator) == 1 and self._agrees(
            probe, probe.split()
        )
        self._may_simplify = self._agrees(
            probe, self._simplified(pa.array([probe]))[0].as_py().decode().split()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets."""
        if not self._drops_spaces:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(encoded), counts_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = Words.split(
            self._simplified(texts) if self._may_simplify else texts, PRESERVE_CASE
        )
        unique_hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        cache = self._memory
        cache.limit(_REMEMBERED_IDS)
        cache_idx = cache.find(unique_hashes)
        if (is_miss := cache_idx < 0).any():
            word_idx = np.empty(len(unique_hashes), np.int64)
            word_idx[inverse] = np.arange(len(inverse))
            uncached = words.take(word_idx[is_miss]).to_numpy(zero_copy_only=False)
            batches = map(
                self._encode_words,
                np.array_split(uncached, -(-len(uncached) // _WORDS_PER_CALL)),
            )
            cache_idx[is_miss] = cache.add(
                unique_hashes[is_miss], *map(np.concatenate, zip(*batches, strict=True))
            )
        starts = cache.offsets[cache_idx]
        counts = (cache.offsets[cache_idx + 1] - starts)[inverse]
        return (
            cache.ids[concat_ranges(starts[inverse], counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _agrees(self, text: str, words: list[str]) -> bool:
        return self._ids(text).tobytes() == b"".join(
            self._ids(word).tobytes() for word in words
        )

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a-z and following punctuation, and lowercase any A-Z between a space and a-z."""
        raw, offsets = framed_bytes(texts, b" ")
        data = np.frombuffer(raw, np.uint8).copy()
        is_lower = data - ord("a") < 26
        is_upper = data - ord("A") < 26
        data[1:-1][(data[:-2] == ord(" ")) & is_upper[1:-1] & is_lower[2:]] += ord(
            "a"
        ) - ord("A")
        lowercase_ends = np.flatnonzero(is_lower[:-1] & ~is_lower[1:]) + 1
        splits = lowercase_ends[self._marks[data[lowercase_ends]]]
        return as_binary(
            np.insert(data, splits, ord(" ")),
            np.diff(offsets + np.searchsorted(splits, offsets)),
        )

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word.

        A single call with a separator after each word is twice as fast as one call per word. Falls back to per-word
        calls if a word contains the separator.
        """
        ids = self._ids(
            f" {_SEPARATOR} ".encode().join([*words, b""]).decode(errors="replace")
        )
        separator_idx = np.flatnonzero(ids == self._separator)
        if len(separator_idx) == len(words):
            return np.delete(ids, separator_idx), np.diff(separator_idx, prepend=-1) - 1
        ids_per_word = [self._ids(word.decode(errors="replace")) for word in words]
        return np.concatenate(ids_per_word), np.array(
            [len(ids) for ids in ids_per_word]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_idx = list_parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": as_binary(ids, lengths * ID_TYPE.itemsize).cast(pa.binary()),
        }
    )
