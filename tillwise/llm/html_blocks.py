"""Split an HTML page into text blocks with features derived from markup and DOM position."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements whose content is never article text.
_INVISIBLE_TAGS = set(
    "audio button canvas datalist head iframe noscript object rp script select style svg "
    "template textarea title video".split()
)
# Elements without content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start and end a block.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Block elements that are part of the body text rather than containers for it.
_PROSE_TAGS = _HEADING_TAGS | set("blockquote dd dl dt li ol p pre ul".split())
# Elements allowed in <head>; any other element implicitly closes it.
_HEAD_TAGS = set("base link meta noscript script style template title".split())
# Maps a start tag to the open elements it implicitly closes when end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in class names, ids and roles, that identify boilerplate or article content.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav search".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = set(
    "comment comments discussion disqus replies reply respond responses".split()
)
_ARTICLE_WORDS = set("article articlebody content entry main post story".split())
# Class names with these prefixes describe page state, not the element's role.
_STATE_WORDS = set("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SENTENCE_ENDS = tuple('.!?…。！？"”»')

FEATURES = (
    "bias",
    "length",
    "link_share",
    "sentence",
    "heading",
    "paragraph",
    "in_core",
)


class Block(NamedTuple):
    """A text block with its features and DOM context.

    ``markup`` is 1 inside the marked article, -1 inside marked boilerplate, and 0 otherwise.
    ``distance`` is the DOM tree distance from the previous block's container. ``sibling`` is the
    index of the closest preceding block in the same container, or -1 if there is none.
    """

    text: str
    features: list[float]
    markup: int
    distance: int
    sibling: int


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    depth: int
    role: str = ""
    unseen: bool = False
    linked: bool = False
    box: _Element | None = None
    container: _Element | None = None
    markup: int = 0
    in_core: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    text_scores = Counter()
    for text, link_chars, element in parser.texts:
        text_scores[element] += max(len(text) - 2 * link_chars, 0)
    _mark_boilerplate(parser, text_scores)
    _mark_article(parser, text_scores)
    blocks = []
    last_indices = {}
    prev_container = parser.elements[0]
    for index, (text, link_chars, element) in enumerate(parser.texts):
        features = [
            1.0,
            min(math.log(1 + len(text) / 40), 2.5),
            min(link_chars / len(text), 1.0),
            float(text.endswith(_SENTENCE_ENDS)),
            float(element.tag in _HEADING_TAGS),
            float(element.tag in ("p", "pre", "blockquote")),
            float(element.in_core),
        ]
        distance = _tree_distance(prev_container, element.container)
        sibling = last_indices.get(element.container, -1)
        blocks.append(Block(text, features, element.markup, distance, sibling))
        last_indices[element.container], prev_container = index, element.container
    return blocks


class _PageParser(HTMLParser):
    """Collects the elements in document order, and each block's text, link length and element."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("", None, 0)
        root.box = root.container = root
        self.elements, self.texts = [root], []
        self._top = root
        self._open = Counter()
        self._parts = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._top.tag == "head" and tag not in _HEAD_TAGS:
            self._close(self._top)
        if tag in _BLOCK_TAGS and not self._top.unseen:
            self.end_block()
        while tag in _BLOCK_TAGS and self._top.box.tag in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._close(self._top.box)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent = self._top
        attributes = {name: value or "" for name, value in attrs}
        element = _Element(tag, parent, parent.depth + 1, _infer_role(tag, attributes))
        is_block = tag in _BLOCK_TAGS or ("-" in tag and bool(element.role))
        element.unseen = (
            parent.unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        element.markup = -1 if element.role == "furniture" else parent.markup
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        element.box = element if is_block or tag in _INVISIBLE_TAGS else parent.box
        element.container = (
            element if is_block and tag not in _PROSE_TAGS else parent.container
        )
        self.elements.append(element)
        self._top = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            # An inline element's end tag does not close a block that was left open inside it.
            element = self._top
            closes_blocks = tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS or "-" in tag
            while element.tag != tag and (closes_blocks or element.box is not element):
                element = element.parent
            if element.tag == tag:
                if element.box is element and not element.unseen:
                    self.end_block()
                self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._top.unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._top.linked else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.texts.append((text, self._linked, self._top.box))
        self._parts, self._linked = [], 0

    def _close(self, element: _Element) -> None:
        while self._top is not element.parent:
            self._open[self._top.tag] -= 1
            self._top = self._top.parent


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _infer_role(tag: str, attributes: dict[str, str]) -> str:
    """Infer an element's role. ``suspect`` means boilerplate unless it wraps the article."""
    if tag in ("html", "body"):
        return ""
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    words = set()
    for name in (f"{names} {tag}" if "-" in tag else names).split():
        parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
        if parts and parts[0] not in _STATE_WORDS:
            words.update(parts)
    if tag in _BOILERPLATE_TAGS or words & _COMMENT_WORDS:
        return "furniture"
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return "suspect"
    if tag == "header" or "header" in words:
        return "header"
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return "article"
    return "main" if tag == "main" or words & _ARTICLE_WORDS else ""


def _sum_subtrees(parser: _PageParser, counts: Counter[_Element]) -> Counter[_Element]:
    """Sum ``counts`` over each element's subtree, excluding marked boilerplate."""
    totals = counts.copy()
    for element in reversed(parser.elements[1:]):
        if element.markup >= 0 and element in totals:
            totals[element.parent] += totals[element]
    return totals


def _mark_boilerplate(parser: _PageParser, text_scores: Counter[_Element]) -> None:
    """Mark suspected boilerplate elements, unless they wrap the whole article."""
    subtree_scores = _sum_subtrees(parser, text_scores)
    root = parser.elements[0]
    unmarked = [element for element in parser.elements if element.markup >= 0]
    explicit = [e for e in unmarked if e.role == "article" or e.tag == "main"]
    inferred = [e for e in unmarked if e.role == "main" or e.tag == "h1"]
    landmark_counts = _sum_subtrees(parser, Counter(explicit or inferred))
    inside_landmark = set(explicit or inferred)
    for element in parser.elements[1:]:
        if element.parent in inside_landmark:
            inside_landmark.add(element)
        is_page_header = element.role == "header" and element not in inside_landmark
        if element.parent.markup < 0:
            element.markup = -1
        elif element.role == "suspect" or is_page_header:
            threshold = (
                0.5 * subtree_scores[root]
                if landmark_counts[root]
                else max(0.9 * subtree_scores[root], 500)
            )
            is_wrapper = (
                landmark_counts[element] == landmark_counts[root]
                and subtree_scores[element] > threshold
            )
            element.markup = 0 if is_wrapper else -1


def _mark_article(parser: _PageParser, text_scores: Counter[_Element]) -> None:
    """Mark article elements with over a fifth of the text, falling back to the ``main`` role.

    Also sets ``in_core`` on the main content region: those articles if there are any, otherwise
    the container where the body text is concentrated.
    """
    subtree_scores = _sum_subtrees(parser, text_scores)
    candidates = [
        e for e in parser.elements if e.role in ("article", "main") and e.markup >= 0
    ]
    articles = {
        e
        for e in candidates
        if e.role == "article"
        and 5 * subtree_scores[e] > subtree_scores[parser.elements[0]]
    }
    selected = articles or {element for element in candidates if element.role == "main"}
    for element in parser.elements[1:]:
        if element.markup == 0 and (element in selected or element.parent.markup > 0):
            element.markup = 1
    content_roots = articles or {_find_main_container(parser, text_scores)}
    for element in parser.elements:
        element.in_core = element in content_roots or bool(
            element.parent and element.parent.in_core
        )


def _find_main_container(
    parser: _PageParser, text_scores: Counter[_Element]
) -> _Element | None:
    """Return the top-scoring container, or an ancestor that adds the title or much more text."""
    container_scores, title_counts = Counter(), Counter()
    for element, score in text_scores.items():
        if element.markup >= 0:
            container_scores[element.container] += score * (4 if element.markup else 1)
            title_counts[element.container] += element.tag == "h1"
    if not container_scores.total():
        return None
    subtree_scores, title_counts = _sum_subtrees(
        parser, container_scores
    ), _sum_subtrees(parser, title_counts)
    best = max(
        container_scores,
        key=lambda e: container_scores[e] * (2 if title_counts[e] else 1),
    )
    ancestor = best.parent
    for _ in range(3):
        if ancestor is None or ancestor.tag in ("", "html", "body"):
            break
        adds_text = subtree_scores[ancestor] >= 1.5 * subtree_scores[best]
        if (
            best.tag == "section"
            or not title_counts[best]
            and (title_counts[ancestor] or adds_text)
        ):
            best = ancestor
        ancestor = ancestor.parent
    return best


def _tree_distance(left: _Element, right: _Element, limit: int = 8) -> int:
    """Return the path length between two elements in the DOM tree, capped at ``limit``."""
    for distance in range(limit):
        if left is right:
            return distance
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return limit
