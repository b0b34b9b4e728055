"""Tests for HTML text extraction. All pages are synthetic, and many are intentionally malformed."""

import html
import re
from collections import Counter
from random import Random

import pytest

from tallygraph.llm import jobs
from tallygraph.llm.extraction import Extractor, max_subarray
from tallygraph.llm.markup import tokenize
from tallygraph.sources.tables import read_table
from tests import tables
from tests.comparison import sorted_rows
from tests.llm.corpus import random_text
from tests.support import create_dataframe

FIRST, SECOND, NOISE = (
    random_text(Random(seed), num_words)
    for seed, num_words in ((1, 30), (2, 25), (3, 90))
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."
MENU = "<ul>" + "<li><a href=/>Some other page</a>" * 5 + "</ul>"

PAGES = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside>{NOISE}</aside></main>",
    "classes": f"<div id=cookie-notice>{NOISE}</div><div class='post'>{BODY}</div><div class=side>{NOISE}</div>",
    "comments": f"<article>{BODY}<section class=comments><article><p>{NOISE}</p></article></section></article>",
    "site_name": f"<div id=content><header><h1>Site</h1></header><article>{BODY.replace('h1>', 'h2>')}</article>",
    "teaser": f"<article>{BODY}</article><article><p>{NOISE}</p></article>",
    "advert_inside": "<article>"
    + BODY.replace("<p>", f"<div class='ad'><p>{NOISE}</div><p>")
    + "</article>",
    "wrapped": f"<form><div class='with-sidebar sidebar-left'><article>{BODY}</article></div></form>",
    "own_header": f"<article><header><h1><a href=/>Title</a></h1></header>{BODY[14:]}{MENU}</article>",
    "no_hints": f"<div>{MENU}</div><div><div>{BODY}</div></div><div><div>Print this</div></div>",
    "unclosed": f"<body><p class=notice>{NOISE}<ARTICLE><h1>Title</h1><P><b>{FIRST}<p>{SECOND}<br>End.",
    "scripts": f"<title>{NOISE}</title><script>a='</p><p>{NOISE}'</script><!-- <p>{NOISE} -->{BODY}<style>{NOISE}",
    "hidden": f"<article>{BODY}<p hidden>{NOISE}</p><form><label>{NOISE}</label></form><button>Go</button></article>",
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return Extractor.fit(read_table(spark, sample_dir, "pages"))


def test_max_subarray_matches_brute_force():
    rng = Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        start, end, total = max_subarray(scores)
        subarray_sums = [
            sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
        ]
        assert total == sum(scores[start:end]) == max(subarray_sums)
    assert max_subarray([2, -9, 2]) == (0, 1, 2)


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(learned, layout):
    assert learned.extract(PAGES[layout]) == Extractor().extract(PAGES[layout]) == TEXT


def test_words_score_positive_and_tags_negative(learned):
    tokens = tokenize("".join(PAGES.values()))
    assert all(
        learned.weight(token) > 0 if token.text else learned.weight(token) < 0
        for token in tokens
    )


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words(learned):
    page = (
        '<article><p title="a>b"> Fi<b>sh</b>\n&amp;lt;  chips&#33; 1 < 2 &eacute;&#'
        + "9" * 5000
        + ";</p>"
    )
    assert learned.extract(page) == "Fish &lt; chips! 1 < 2 é\ufffd"


def test_training_on_labelled_pages_removes_unmarked_boilerplate(spark):
    page = f"<div><p>{FIRST}</p></div><address>{NOISE}</address>"
    assert Extractor().extract(page) == f"{FIRST}\n{NOISE}"
    labelled_df = create_dataframe(
        spark,
        "html string, truth string",
        [(page, FIRST)] * 100 + [(None, ""), (page, None)],
    )
    assert (
        Extractor.fit(labelled_df, "truth").extract(page.replace(FIRST, SECOND))
        == SECOND
    )


def test_main_text_handles_edge_case_pages(spark):
    paragraphs = [f"Paragraph number {n}." for n in range(40_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NOISE}</nav>{MENU}", ""),
        ("plain  words", "plain words"),
        ("<p <", ""),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages_df = create_dataframe(
        spark,
        "html string, text string, kind int",
        [(*case, None) for case in cases + cases[:4]],
    )
    results = pages_df.select("text", Extractor.fit(pages_df).main_text()).collect()
    assert len(results) == len(cases) + 4
    assert all(expected == actual for expected, actual in results)


def test_page_texts_extracts_exact_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in tables.read(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(jobs.page_texts(spark, sample_dir)) == sorted(expected)


def test_high_precision_and_recall_on_held_out_pages_without_semantic_markup(
    spark, sample_dir, learned
):
    pages = [
        (
            re.sub("<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", page["html"]),
            learned.extract(page["html"]),
        )
        for page in tables.read(sample_dir, "pages")
    ]
    extractor = Extractor.fit(
        create_dataframe(spark, "html string, truth string", pages[::2]), "truth"
    )
    word_counts = [
        (Counter(extractor.extract(page).split()), Counter(expected.split()))
        for page, expected in pages[1::2]
    ]
    true_positives = sum(
        (actual & expected).total() for actual, expected in word_counts
    )
    assert true_positives / sum(expected.total() for _, expected in word_counts) > 0.99
    assert true_positives / sum(actual.total() for actual, _ in word_counts) > 0.99
