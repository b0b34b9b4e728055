import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygraph.llm.text import (
    CHUNK_BYTES,
    LETTERS_AND_DIGITS,
    LOWER_CASE,
    Words,
    chunk_slices,
)
from tests.llm.corpus import plain_words, spaced_words

texts = st.lists(
    st.none() | st.text("abZ9_,. \n\x00\x1cé\u00a0\U0001f9fe", max_size=60), max_size=6
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(texts)
def test_tokenization_matches_regex_reference(texts):
    for alphabet, tokenize in (
        (LOWER_CASE, spaced_words),
        (LETTERS_AND_DIGITS, plain_words),
    ):
        words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:], alphabet)
        assert words.values().to_pylist() == [
            word.encode() for text in texts for word in tokenize(text)
        ]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]


@deterministic_settings
@given(texts)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes, _ = Words.split(pa.array(texts, pa.string()), LOWER_CASE).shingles(3)
    tokenized_texts = [words for words in map(spaced_words, texts) if words]
    shingles = [
        tuple(words[i : i + 3])
        for words in tokenized_texts
        for i in range(max(len(words) - 2, 1))
    ]
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n + "\0" * 3 for n in range(20)
    ]
    assert len(
        set(Words.split(pa.array([" ".join(variants)]), LOWER_CASE).hashes())
    ) == len(variants)


def test_chunks_cover_all_rows_and_end_after_oversized_text():
    column = pa.array(["a", None, "x" * 3 * CHUNK_BYTES, "b", "c"])
    assert chunk_slices(column) == [slice(0, 3), slice(3, 5)]
