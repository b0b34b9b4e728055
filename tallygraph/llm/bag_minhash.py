"""Bags (multisets) of word shingles, with exact similarity and BagMinHash signatures.

In BagMinHash (Ertl, "BagMinHash - Minwise hashing algorithm for weighted sets", 2018), each element has one Poisson
process per discrete weight level, and a bag includes the processes up to the element's weight. Each point is
assigned to a random signature component, which keeps the minimum. The probability that two signatures match in a
component equals the weighted Jaccard similarity of their bags.

Here the levels are the counts 1, 2, 3 and so on, grouped into tiers (1, 2, 3-4, 5-8, ...). Each tier has one process
whose points are assigned to a random level within it, so the cost is logarithmic in the weight. A process stops
early once its points can no longer lower any component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallygraph.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    list_parent_indices,
    concat_ranges,
)
from tallygraph.llm.text import LOWER_CASE, Words

_MAX_POINTS_PER_BATCH = 32
_COMPONENT_BITS = 24
_TOKENS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and their counts, grouped by text. ``sizes`` holds the total shingle count of each text."""

    elements: np.ndarray
    weights: np.ndarray
    texts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build bags of ``shingle_size``-word shingles, splitting on ASCII whitespace and lowercasing A-Z."""
        shingles, offsets = Words.split(texts, LOWER_CASE).shingles(shingle_size)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        num_distinct = np.diff(np.searchsorted(run_starts, offsets))
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            list_parent_indices(num_distinct),
            np.diff(offsets),
        )

    def tokens(self) -> np.ndarray:
        """Expand the bags into sets with one distinct token per shingle occurrence, preserving intersection sizes."""
        return (
            np.repeat(self.elements, self.weights)
            + mix64(concat_ranges(0, self.weights))
        ).view(np.int64)

    def signatures(self, length: int) -> np.ndarray:
        """Compute one signature of ``length`` components per text. All components are infinite for an empty bag."""
        tier_counts = np.frexp(self.weights - 1)[1] + 1
        elem_idx = list_parent_indices(tier_counts)
        tier = concat_ranges(0, tier_counts)
        levels_below = (1 << tier) >> 1
        rates = np.maximum(levels_below, 1).astype(np.float64)
        accept_probs = (self.weights[elem_idx] - levels_below) / rates
        seeds = self.elements[elem_idx] + mix64(tier)
        text_idx = self.texts[elem_idx]
        times = np.zeros(len(elem_idx))

        min_times = np.full((len(self.sizes), length), np.inf)
        num_drawn = 0
        while len(seeds):
            count = min(max(num_drawn // 2, 1), _MAX_POINTS_PER_BATCH)
            draws = mix64(
                seeds
                + GOLDEN_RATIO_64
                * np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)[
                    :, None
                ]
            )
            points = times - np.cumsum(np.log(_uniform(draws)), axis=0) / rates
            times = points[-1].copy()
            num_drawn = num_drawn + count

            partial_tiers = np.flatnonzero(accept_probs < 1)
            is_accepted = (
                _uniform(mix64(draws[:, partial_tiers])) < accept_probs[partial_tiers]
            )
            points[:, partial_tiers] = np.where(
                is_accepted, points[:, partial_tiers], np.inf
            )
            components = (
                draws.view(np.int64) & ((1 << _COMPONENT_BITS) - 1)
            ) * length >> _COMPONENT_BITS
            np.minimum.at(
                min_times.reshape(-1),
                (text_idx * length + components).ravel(),
                points.ravel(),
            )

            active = np.flatnonzero(times < min_times.max(axis=1)[text_idx])
            seeds = seeds[active]
            text_idx = text_idx[active]
            times = times[active]
            rates = rates[active]
            accept_probs = accept_probs[active]
        # Cast to float32 to mask CPU-dependent differences in the last bit of the logarithm.
        return min_times.astype(np.float32)


def paired_similarities(left: Bags, right: Bags) -> np.ndarray:
    """Compute the weighted Jaccard similarity between bags at the same index in ``left`` and ``right``."""
    pairs = zip(
        *(
            np.split(bags.tokens(), np.cumsum(bags.sizes)[:-1])
            for bags in (left, right)
        ),
        strict=True
    )
    overlaps = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return overlaps / np.maximum(left.sizes + right.sizes - overlaps, 1)


def similarity_matrix(
    bags: Bags, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute weighted Jaccard similarity for all pairs of bags in ``left_idx`` x ``right_idx`` via matrix products."""
    overlaps = np.zeros((len(left_idx), len(right_idx)))
    for block in _iter_incidence_matrices(bags):
        overlaps += block[left_idx] @ block[right_idx].T
    overlaps = np.where(left_idx[:, None] == right_idx, bags.sizes[right_idx], overlaps)
    return overlaps / np.maximum(
        bags.sizes[left_idx, None] + bags.sizes[right_idx] - overlaps, 1
    )


def _iter_incidence_matrices(bags: Bags) -> Iterator[np.ndarray]:
    """Yield column blocks of the bag-token incidence matrix, limited to tokens shared by multiple bags."""
    _, token_ids, counts = np.unique(
        bags.tokens(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[token_ids]
    num_shared = int(is_shared.sum())
    rows = list_parent_indices(bags.sizes)[shared_mask]
    columns = np.cumsum(is_shared)[token_ids[shared_mask]] - 1
    for start in range(0, num_shared, _TOKENS_PER_PRODUCT):
        block = np.zeros(
            (len(bags.sizes), min(_TOKENS_PER_PRODUCT, num_shared - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _TOKENS_PER_PRODUCT)
        block[rows[in_block], columns[in_block] - start] = 1
        yield block


def _uniform(draws: np.ndarray) -> np.ndarray:
    """Map draws to uniform values in the open interval (0, 1), using the bits not reserved for component selection."""
    return ((draws >> _COMPONENT_BITS).view(np.int64) + 0.5) / (
        1 << 64 - _COMPONENT_BITS
    )
