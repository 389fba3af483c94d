"""Parse HTML, including malformed pages, into text blocks grouped by tag path."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from clickloom.llm.html_names import (
    ADVERT_WORDS,
    BOILERPLATE_WORDS,
    descriptive_words,
    element_names,
)

# Elements that start a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as prose.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open blocks it implicitly closes. Any block tag also closes an open paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits. Eight digits already exceed the largest code point.
LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class PathNode(NamedTuple):
    """A node in the tag-path tree, representing the last element of a path.

    ``names`` is the result of ``element_names``. ``heading`` is the highest-level heading in the element's subtree,
    including the element itself. It distinguishes an article's container from unnamed siblings.
    """

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    heading: str = "none"


class TextBlock(NamedTuple):
    path: int
    text: str
    unlinked: str


class _OpenElement(NamedTuple):
    tag: str
    element: int
    block_depth: int
    unseen: bool = False
    linked: bool = False
    inline_furniture: bool = False


def parse_blocks(html: str) -> tuple[list[PathNode], list[TextBlock]]:
    """Return the tag-path tree (root at index 0, parents before children) and the visible blocks in document order."""
    parser = _BlockParser()
    parser.feed(LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    headings = [
        element.tag if element.tag in HEADING_TAGS else element.heading
        for element in parser.elements
    ]
    for index, element in reversed(list(enumerate(parser.elements))):
        headings[element.parent] = min(headings[element.parent], headings[index])
    paths = {parser.elements[0]: 0}
    element_paths = [0]
    for (parent, tag, names, _), heading in zip(parser.elements[1:], headings[1:]):
        element_paths.append(
            paths.setdefault(
                PathNode(element_paths[parent], tag, names, heading), len(paths)
            )
        )
    return list(paths), [
        TextBlock(element_paths[element], *texts) for element, *texts in parser.blocks
    ]


class _BlockParser(HTMLParser):
    """Collect block elements and the text blocks that belong to them. Inline elements never end a block.

    Inline elements are not part of any tag path, so their names are checked here. Inline ads are always dropped. Other
    inline boilerplate, such as a share link, may be part of a sentence and is dropped only if its block has no other text.
    """

    def __init__(self) -> None:
        super().__init__()
        self.elements = [PathNode(0, "html")]
        self.blocks: list[tuple[int, str, str]] = []
        self._open = [_OpenElement("", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        names = element_names(tag, attributes)
        words = descriptive_words(names) if names and tag not in BLOCK_TAGS else ()
        has_boilerplate_word = not BOILERPLATE_WORDS.isdisjoint(words)
        is_block = tag in BLOCK_TAGS or "-" in tag and has_boilerplate_word
        if is_block and not self._open[-1].unseen:
            self._end_block()
        while tag in BLOCK_TAGS and self._is_ended_by(tag):
            self._close_from(self._open[-1].block_depth)
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        element = parent.element
        block_depth = parent.block_depth
        if is_block:
            element = len(self.elements)
            block_depth = len(self._open)
            self.elements.append(PathNode(parent.element, tag, names))
        is_skipped = (
            parent.unseen
            or tag in NON_CONTENT_TAGS
            or bool(is_hidden)
            or not ADVERT_WORDS.isdisjoint(words)
        )
        in_link = parent.linked or tag == "a" and "href" in attributes
        in_inline_boilerplate = not is_block and (
            parent.inline_furniture or has_boilerplate_word
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, element, block_depth, is_skipped, in_link, in_inline_boilerplate
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            self.handle_data(" " if tag in ("br", "p") else "")
            return
        depth = self._depths[tag][-1]
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or "-" in tag
            or self._open[depth].unseen
            or depth > self._open[-1].block_depth
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Without this check, a page truncated inside a tag or comment would emit that markup as text.
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_block()

    def _is_ended_by(self, tag: str) -> bool:
        innermost = self._open[self._open[-1].block_depth]
        if self._open[-1].unseen and not innermost.unseen:
            return False
        return (
            innermost.tag == "p"
            or innermost.tag in HEADING_TAGS
            or innermost.tag in IMPLIED_END_TAGS.get(tag, ())
        )

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth and not self._open[depth].unseen:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if any(
            fragment.strip()
            for fragment, element in self._pieces
            if not element.inline_furniture
        ):
            text = " ".join("".join(fragment for fragment, _ in self._pieces).split())
            unlinked_fragments = [
                fragment for fragment, element in self._pieces if not element.linked
            ]
            unlinked = (
                text
                if len(unlinked_fragments) == len(self._pieces)
                else " ".join("".join(unlinked_fragments).split())
            )
            self.blocks.append((self._open[-1].element, text, unlinked))
        self._pieces.clear()
