"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that score well or look like prose.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.llm.batches import as_texts, apply_arrow_kernel, text_or_empty


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Matches a comment, tag or declaration. As in a browser, an unclosed one extends to the end of the
# page, which keeps parsing time linear on malformed HTML.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}\b|\Z")
    for tag in _names("script style textarea title")
}
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")

_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _names(
    "p pre li dt dd blockquote caption figcaption summary address"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _names(
    "html body main article section div center ul ol dl table thead tbody tfoot tr td th figure "
    "details fieldset hgroup header footer nav aside form menu dialog"
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements that are implicitly closed by a start tag from the same group.
_END_IMPLIED_BY = {
    tag: group
    for group in map(_names, ("li", "dt dd", "td th", "tr", "a"))
    for tag in group
}
_BOILERPLATE_TAGS = _names(
    "nav menu header footer aside dialog form button select textarea label title script style "
    "noscript template iframe object svg canvas audio video"
)
_BOILERPLATE_ROLES = _names(
    "navigation menu menubar banner contentinfo complementary search form dialog alert alertdialog"
)
# Keywords matched against class names and ids. Layout keywords can also appear on a wrapper around
# the article, and the weak ones apply only when the element has no content hint.
_BOILERPLATE_WORDS = _names(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies "
    "consent comment comments reply replies disqus newsletter subscribe share sharing social "
    "related popup modal breadcrumb breadcrumbs pagination pager notice"
)
_LAYOUT_WORDS = _names("sidebar footer nav navbar navigation menu")
_WEAK_LAYOUT_WORDS = _names(
    "header masthead banner widget side aside foot alert toolbar"
)
_CONTENT_WORDS = _names("article content entry post story")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Content levels: 1 for a content hint, 2 for an article. Each level adds a proportional and a flat
# bonus to the score.
_HINTED, _ARTICLE = 1, 2
_CONTENT_HINT_WEIGHT = 0.5
_CONTENT_HINT_BONUS = 6
_MIN_SIBLING_SCORE = 10
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


@dataclass(eq=False, slots=True)
class _Box:
    """A block element with text statistics for its subtree. ``marks`` is its content level."""

    tag: str
    parent: "_Box | None"
    depth: int = 0
    classes: str = ""
    marks: int = 0
    article: "_Box | None" = None
    characters: int = 0
    link_characters: int = 0
    points: float = 0

    @property
    def link_density(self) -> float:
        return self.link_characters / max(self.characters, 1)

    @property
    def earned(self) -> float:
        """The paragraph score discounted by link density, excluding the content bonus."""
        return self.points * (1 - self.link_density)

    @property
    def score(self) -> float:
        bonus = self.marks * (_CONTENT_HINT_WEIGHT * self.points + _CONTENT_HINT_BONUS)
        return (self.points + bonus) * (1 - self.link_density)

    @property
    def container(self) -> "_Box":
        """The element where score propagation starts for this element's own text."""
        return self.parent if self.tag in _PARAGRAPH_TAGS else self


class _OpenElement(NamedTuple):
    """An element on the parser stack, with flags for whether its text is boilerplate or a link."""

    tag: str
    box: _Box
    furniture: bool
    link: bool


def _classify_element(
    tag: str, attributes: dict[str, str], trust_layout: bool
) -> tuple[bool, int]:
    """Return whether an element is boilerplate, and its content level."""
    if not attributes or tag in ("html", "body", "main"):
        return tag in _BOILERPLATE_TAGS, {"article": _ARTICLE, "main": _HINTED}.get(
            tag, 0
        )
    names = _MODIFIER_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = (
        set()
        if tag in _HEADING_TAGS
        else {word.lower() for word in _WORD.findall(names)}
    )
    role = attributes.get("role")
    has_content_hint = role == "main" or not words.isdisjoint(_CONTENT_WORDS)
    content_level = _ARTICLE if "article" in (tag, role) else _HINTED * has_content_hint
    is_layout = (
        tag == "form"
        or words & _LAYOUT_WORDS
        or (words & _WEAK_LAYOUT_WORDS and not content_level)
    )
    is_boilerplate = (
        (tag in _BOILERPLATE_TAGS and tag != "form")
        or role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
        or words & _BOILERPLATE_WORDS
        or (is_layout and trust_layout)
    )
    return bool(is_boilerplate), content_level


class _Page:
    """A parsed page: its block elements and their non-boilerplate text, in document order."""

    def __init__(self, html: str, trust_layout: bool):
        self._trust_layout = trust_layout
        self.boxes = [_Box("", None)]
        self.blocks: list[tuple[_Box, str]] = []
        self._open = [_OpenElement("", self.boxes[0], furniture=False, link=False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._end_tag(tag)
            elif tag:
                self._start_tag(tag, markup["attributes"])
                if markup["attributes"][-2:] in ("/", " /", '"/', "'/"):
                    self._end_tag(tag)
                elif tag in _RAW_TEXT_ENDS:
                    pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._add_text(html[pos:])

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                box = self._open[-1].box
                box.characters += len(text)
                self.blocks.append((box, text))
            self._pieces = []

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        depth = self._depths[tag][-1] if self._depths[tag] else len(self._open)
        if self._open[-1].box.depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
        for open_tag in {self._open[-1].tag, self._open[-1].box.tag}:
            if open_tag in _END_IMPLIED_BY.get(tag, ()):
                self._close(open_tag)

        parent = self._open[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_boilerplate, content_level = _classify_element(
            tag, attributes, self._trust_layout
        )
        box = parent.box
        if tag in _BLOCK_TAGS:
            classes = attributes.get("class", "")
            box = _Box(tag, parent.box, len(self._open), classes, content_level)
            box.article = box if content_level == _ARTICLE else parent.box.article
            self.boxes.append(box)
        # Keep the headline in an article's header, even though the header itself is boilerplate.
        is_headline = (
            tag in _HEADING_TAGS and parent.tag == "header" and box.article is not None
        )
        if not is_headline or self._open[-2].furniture:
            is_boilerplate |= parent.furniture
        in_link = parent.link or (tag == "a" and "href" in attributes)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, box, is_boilerplate, in_link))

    def _end_tag(self, tag: str) -> None:
        if not self._depths[tag]:
            if tag in ("p", "br"):
                self._add_text(" ")
            return
        element = self._open[self._depths[tag][-1]]
        # Inline formatting opened outside the current block must not close that block.
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or element.furniture
            or element.box is self._open[-1].box
        ):
            self._close(tag)

    def _add_text(self, data: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            data = unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", data))
            self._pieces.append(data)
            if element.link:
                element.box.link_characters += len(" ".join(data.split()))


def _propagate_scores(page: _Page) -> None:
    for box in reversed(page.boxes[1:]):
        box.parent.characters += box.characters
        box.parent.link_characters += box.link_characters
    for box, text in page.blocks:
        points = (
            min(len(text) / 25, 1)
            + min(len(text) // 100, 3)
            + sum(map(text.count, _COMMAS))
        )
        ancestor = box.container
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.points += weight * points
            if (ancestor := ancestor.parent) is None:
                break


def _should_include_sibling(best: _Box, sibling: _Box) -> bool:
    if best.marks == _ARTICLE:
        # An article has an explicit boundary, so only siblings marked as content can extend it.
        if not sibling.marks:
            return False
    elif sibling.tag in _PARAGRAPH_TAGS or (
        sibling.classes and sibling.classes == best.classes
    ):
        return sibling.link_density < _PROSE_LINK_DENSITY
    return sibling.earned >= max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * best.earned)


def _find_best_container(page: _Page) -> _Box | None:
    """Return the highest-scoring container, or its enclosing article if it has one."""
    if not page.blocks:
        return None
    _propagate_scores(page)
    best = max((box for box in page.boxes if box.points), key=lambda box: box.score)
    best = best.article or best
    return best if best.marks or best.link_density < _MENU_LINK_DENSITY else None


def main_text(html: str) -> str:
    """Return a page's article text in document order, with whitespace collapsed to single spaces."""
    if not (best := _find_best_container(page := _Page(html, trust_layout=True))):
        # Retry without layout hints: the article may be in a form or a wrapper named for a sidebar.
        best = _find_best_container(page := _Page(html, trust_layout=False))
        if not best or not best.marks:
            return ""
    # Look for siblings of the outermost wrapper that contains no additional text.
    wrapper = best
    while wrapper.parent and wrapper.parent.characters == best.characters:
        wrapper = wrapper.parent

    selected_boxes = {best}
    for box in page.boxes[1:]:
        if box.parent in selected_boxes:
            if box.tag in _PARAGRAPH_TAGS or box.link_density < _MENU_LINK_DENSITY:
                selected_boxes.add(box)
        elif box.parent is wrapper.parent and _should_include_sibling(best, box):
            selected_boxes.add(box)
    return " ".join(text for box, text in page.blocks if box in selected_boxes)


def extract_main_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, stripped of markup and boilerplate.

    Boilerplate includes menus, adverts and comments. Each row is parsed independently and in full,
    however long, deeply nested or malformed its HTML is. Null, empty and boilerplate-only pages
    produce an empty string. Ties between containers are broken by document order.
    """

    def extract_batch(htmls: pa.Array) -> list[str]:
        return [main_text(html) for html in as_texts(htmls)]

    text = apply_arrow_kernel(
        pages_df, extract_batch, "string", text_or_empty(html_column)
    )
    return pages_df.withColumn("text", text)
