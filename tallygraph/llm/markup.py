"""Tokenize HTML, which may be malformed, into a sequence of tags and text blocks.

Scripts, styles and comments are dropped. Each boilerplate element (a menu, advert, form or similar, identified by
its tag name or attributes) is collapsed into a single 'furniture' token. Each token's ``zone`` records whether it
is inside the page's main article element, if there is one.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tag names, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote br dd dl dt figcaption figure li ol p pre ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article body caption center details div header hr html main section summary table tbody td th tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th".split())
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | _BOILERPLATE_TAGS

# Common keywords in class, id and role attributes that indicate boilerplate, headers or the main article.
_BOILERPLATE_HINTS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog foot footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_HEADER_HINTS = frozenset(("head", "header"))
_ARTICLE_HINTS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references this long are far outside Unicode, and the longest exceed Python's int parsing limit.
_LONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
# A class such as has-sidebar or tag-cookies describes the page, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


class Token(NamedTuple):
    """A tag, or a block of ``text`` with the ``name`` of its enclosing element.

    ``zone`` is 'inside' or 'outside' the page's article element, or 'unmarked' if it has none. ``only_links`` is
    true if every word in the block is link text.
    """

    name: str
    zone: str
    text: str = ""
    only_links: bool = False


class _Fragment(NamedTuple):
    """A tag, or the text between two tags."""

    name: str
    text: str = ""
    in_link: bool = False


@dataclass
class _Element:
    """An element spanning fragments ``[start, end)``, with its non-link word count and a headline flag."""

    name: str
    role: str | None
    block: str
    in_article: bool
    start: int
    end: int = 0
    words: int = 0
    has_headline: bool = False


def tokenize(html: str) -> list[Token]:
    """Return tags and text blocks in document order, with entities decoded and whitespace normalized."""
    fragments, elements = _TreeBuilder().read(html)
    boilerplate_spans, article = _find_boilerplate_and_article(elements)
    tokens, buffer, index = [], [], 0
    while index < len(fragments):
        fragment = fragments[index]
        if fragment.text:
            buffer.append((index, fragment))
        elif fragment.name in _BLOCK_TAGS:
            if buffer and (
                text := " ".join("".join(part.text for _, part in buffer).split())
            ):
                text_start, name = next(
                    (start, part.name)
                    for start, part in buffer
                    if not part.text.isspace()
                )
                only_links = name not in HEADING_TAGS and _is_link_only(
                    [part for _, part in buffer]
                )
                tokens.append(Token(name, _zone(article, text_start), text, only_links))
            tokens.append(
                Token(
                    "furniture" if index in boilerplate_spans else fragment.name,
                    _zone(article, index),
                )
            )
            buffer = []
        index = boilerplate_spans.get(index, index + 1)
    return tokens


class _TreeBuilder:
    """Tracks tag nesting and inserts the end tags that HTML allows authors to omit."""

    def __init__(self) -> None:
        self._pieces = [_Fragment("html")]
        self._elements = [_Element("", None, "body", False, 0)]
        self._stack = self._elements.copy()
        self._open: Counter[str] = Counter()

    def read(self, html: str) -> tuple[list[_Fragment], list[_Element]]:
        """Parse a page into fragments and elements in document order. The first element is the document root."""
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if name := (match["name"] or "").lower():
                if not match["end"]:
                    self._begin(name, match["attributes"])
                elif self._open[name]:
                    self._end(name)
                else:
                    self._pieces.append(_Fragment(name))
        self._add_text(html[position:])
        while len(self._stack) > 1:
            self._end(self._stack[-1].name)
        return [*self._pieces, _Fragment("html")], self._elements

    def _add_text(self, raw_text: str) -> None:
        if raw_text and (
            text := unescape(_LONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", raw_text))
        ):
            self._pieces.append(
                _Fragment(self._stack[-1].block, text, self._open["a"] > 0)
            )
            self._stack[-1].words += 0 if self._open["a"] else len(text.split())

    def _begin(self, name: str, attributes: str) -> None:
        open_block = self._stack[-1].block
        if (open_block == "p" and name in _BLOCK_TAGS and name != "br") or (
            open_block == name and name in _CLOSED_BY_SIBLING
        ):
            self._end(open_block)
        parent = self._stack[-1]
        self._pieces.append(_Fragment(name))
        if name in _VOID_TAGS or (attributes.endswith("/") and name != "a"):
            return
        block = name if name in _BLOCK_TAGS else parent.block
        in_article = parent.in_article or parent.role == "article"
        element = _Element(
            name,
            _classify_element(name, attributes),
            block,
            in_article,
            len(self._pieces) - 1,
        )
        element.has_headline = name in ("h1", "main")
        self._elements.append(element)
        self._stack.append(element)
        self._open[name] += 1

    def _end(self, name: str) -> None:
        while True:
            element = self._stack.pop()
            self._open[element.name] -= 1
            self._pieces.append(_Fragment(element.name))
            element.end = len(self._pieces)
            self._stack[-1].words += element.words
            self._stack[-1].has_headline |= element.has_headline
            if element.name == name:
                return


def _classify_element(name: str, attributes: str) -> str | None:
    """Classify an element by tag name and attributes as 'furniture' (boilerplate), 'header', 'article' or None."""
    if name in _BOILERPLATE_TAGS or name in _WIDGET_TAGS:
        return "furniture"
    hints = set()
    if attributes and name not in ("html", "body", "main"):
        attr_values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", ""):
            return "furniture"
        hint_text = " ".join(
            attr_values[key] for key in ("class", "id", "role") if key in attr_values
        )
        hints = set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", hint_text)))
    if hints & _BOILERPLATE_HINTS and name not in HEADING_TAGS:
        return "furniture"
    if name == "header" or (hints & _HEADER_HINTS and name in LAYOUT_TAGS):
        return "header"
    return (
        "article"
        if name in ("article", "main")
        or (hints & _ARTICLE_HINTS and name in LAYOUT_TAGS)
        else None
    )


def _find_boilerplate_and_article(
    elements: list[_Element],
) -> tuple[dict[int, int], _Element | None]:
    """Return the boilerplate spans as a start-to-end index mapping, and the most likely article element, if any."""
    root = elements[0]
    boilerplate_spans = {}
    articles = []
    ancestors = []
    skip_until = 0
    total_words = root.words
    for element in elements:
        if element.role is None or element.start < skip_until:
            continue
        while ancestors and ancestors[-1].end <= element.start:
            ancestors.pop()
        is_page_wrapper = (
            element.has_headline
            and 2 * element.words > total_words
            and element.role != "header"
        )
        is_article_header = (
            element.role == "header" and element.in_article and element.has_headline
        )
        if element.role == "article":
            articles.append(element)
            ancestors.append(element)
        elif not (is_page_wrapper or is_article_header):
            boilerplate_spans[element.start] = skip_until = element.end
            for ancestor in (root, *ancestors):
                ancestor.words -= element.words

    candidates = [
        elem
        for elem in articles
        if elem.words and (elem.has_headline or 5 * elem.words >= root.words)
    ]
    return boilerplate_spans, max(candidates, key=_article_score, default=None)


def _article_score(element: _Element) -> int:
    """Score by word count, boosting headlines and semantic tags so that generic wrappers rank lower."""
    return (
        element.words
        * {"article": 4, "main": 2}.get(element.name, 1)
        * (3 if element.has_headline else 1)
    )


def _zone(article: _Element | None, index: int) -> str:
    if article is None:
        return "unmarked"
    return "inside" if article.start < index < article.end - 1 else "outside"


def _is_link_only(parts: list[_Fragment]) -> bool:
    if not any(part.in_link for part in parts):
        return False
    return not any(
        character.isalnum()
        for part in parts
        if not part.in_link
        for character in part.text
    )
