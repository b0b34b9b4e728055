"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

As in Pasternack and Roth ("Extracting article text from the web with maximum subsequence segmentation", 2009),
words get positive scores and tags negative ones, and a linear scan finds the span with the highest sum. Labelled
pages are used to estimate the probability that each kind of word and tag belongs to the main text. A word's score is
that probability, and a tag's penalty increases as its probability decreases.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tallygraph.llm.markup import PROSE_TAGS, Token, tokenize
from tallygraph.llm.text import chunk_slices

# Penalty, in words, for a tag that never appears in the main text.
_TAG_COST = 3.25

# Weight of a token kind's prior probability, as a pseudo-count of labelled tokens.
_PRIOR_WEIGHT = 50

# A page whose best span scores below this has no main text. A word with probability 1 scores 1.
_MIN_SCORE = 0.25


@dataclass(frozen=True)
class Extractor:
    """Main text extractor. ``counts`` maps each token kind to its count in the main text and its total count.

    Token kinds are combinations of a fixed list of names, so there are at most a few hundred.
    """

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame, label_col: str | None = None) -> "Extractor":
        """Fit the extractor by counting the tokens in the ``html`` of all labelled pages.

        ``label_col`` names the column with each page's ground-truth text. A page without one is labelled from its
        markup if that identifies an article, and is ignored otherwise. Each page is also counted as if it had no
        article markup, to learn the weights for unmarked pages.
        """
        ground_truth = col(label_col) if label_col else lit(None).cast("string")
        labelled = pages.select("html", ground_truth.alias("truth"))
        partial_counts = labelled.mapInArrow(
            _count_tokens, "kind string, inside bigint, total bigint"
        )
        totals = partial_counts.groupBy("kind").agg(F.sum("inside"), F.sum("total"))
        return cls({kind: (inside, total) for kind, inside, total in totals.collect()})

    def main_text(self, html: Column | str = "html") -> Column:
        """Return the text blocks of each page's highest-scoring span, one per line. Ties go to the first span.

        The result is empty for null or empty pages and for pages with only boilerplate and links.
        """

        def extract_texts(pages: pa.Array) -> pa.Array:
            text_chunks = (
                [self.extract(page or "") for page in pages[rows].to_pylist()]
                for rows in chunk_slices(pages)
            )
            return pa.concat_arrays(
                [pa.array(chunk, pa.string()) for chunk in text_chunks]
            )

        return arrow_udf(extract_texts, "string")(html)

    def extract(self, html: str) -> str:
        """Extract the main text of a single page. See ``main_text``."""
        tokens = tokenize(html)
        start, end, score = max_subarray([self.weight(token) for token in tokens])
        return (
            "\n".join(token.text for token in tokens[start:end] if token.text)
            if score >= _MIN_SCORE
            else ""
        )

    def weight(self, token: Token) -> float:
        """Return the token's score: positive for a text block, negative for a tag."""
        inside, total = self.counts.get(_token_kind(token), (0, 0))
        probability = (inside + _PRIOR_WEIGHT * _prior_probability(token)) / (
            total + _PRIOR_WEIGHT
        )
        return (
            probability * _token_size(token)
            if token.text
            else -_TAG_COST * (1 - probability)
        )


def max_subarray(scores: Sequence[float]) -> tuple[int, int, float]:
    """Return the start, end and sum of the first maximum-sum subarray, which is empty if no score is positive."""
    best, start, total = (0, 0, 0.0), 0, 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best[2]:
            best = (start, end, total)
    return best


def _token_kind(token: Token) -> str:
    category = "tag" if not token.text else "links" if token.only_links else "words"
    return f"{token.zone} {token.name} {category}"


def _token_size(token: Token) -> int:
    """Return the word count of a text block, or 1 for a tag."""
    return token.text.count(" ") + 1


def _prior_probability(token: Token) -> float:
    if token.zone == "outside" or token.only_links:
        return 0.001
    if token.zone == "inside" or token.text:
        return 0.98
    return 0.9 if token.name in PROSE_TAGS else 0.2


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, total = Counter(), Counter()
    for batch in batches:
        for html, ground_truth in zip(batch["html"], batch["truth"], strict=True):
            tokens = tokenize(html.as_py() or "")
            region = _labelled_region(tokens, ground_truth.as_py())
            for index, token in enumerate(tokens if region is not None else ()):
                size = _token_size(token)
                for kind in {
                    _token_kind(token),
                    _token_kind(token._replace(zone="unmarked")),
                }:
                    total[kind] += size
                    inside[kind] += size * (index in region)
    if total:
        yield pa.RecordBatch.from_pylist(
            [{"kind": k, "inside": inside[k], "total": total[k]} for k in total]
        )


def _labelled_region(tokens: list[Token], ground_truth: str | None) -> range | None:
    """Return the main text's token range, including inner and adjacent tags, or None if the page is unlabelled."""
    if ground_truth is None:
        indices = [
            i
            for i, token in enumerate(tokens)
            if token.zone == "inside" and token.text and not token.only_links
        ]
    else:
        lines = set(ground_truth.split("\n"))
        indices = range(
            *max_subarray(
                [
                    len(token.text) * (1 if token.text in lines else -1)
                    for token in tokens
                ]
            )[:2]
        )
    if not indices:
        return None if ground_truth is None else range(0)
    return range(indices[0] - 1, indices[-1] + 2)
