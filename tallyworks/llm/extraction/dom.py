"""Parse possibly malformed HTML into a tree of block elements whose leaves are blocks of visible text."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
# Elements nested deeper than this are flattened into siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 100

# HTML tags grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLIED_TAGS = frozenset("body head html".split())
# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"tbody", "td", "th", "thead", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """A block element with its class, id and role tokens in `names`, or a leaf with `text`."""

    tag: str
    names: tuple[str, ...] = ()
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))


class Page(NamedTuple):
    """A parsed page."""

    title: str
    body: Node


def parse_page(html: str | None) -> Page:
    """Parse a page, decoding character references and collapsing whitespace within each block."""
    builder = _TreeBuilder()
    builder.feed((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    return Page("".join(builder.title), builder.body)


def _implicitly_closes(start_tag: str, open_tag: str) -> bool:
    """Return whether `start_tag` closes an open element whose end tag is optional."""
    return (
        open_tag == "p"
        and start_tag in BLOCK_TAGS
        or open_tag in IMPLICIT_CLOSE_RULES.get(start_tag, ())
    )


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the block that receives its text."""

    tag: str
    block: Node
    depth: int
    in_link: bool
    unread: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body, self.title = Node("body"), []
        self._stack = [_OpenElement("body", self.body, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._stack[-1].unread:
            self._end_text()
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            return
        if self._stack[-1].unread and _implicitly_closes(tag, self._stack[-1].tag):
            self.handle_endtag(self._stack[-1].tag)
        if tag in BLOCK_TAGS and not self._stack[-1].unread:
            self._end_text()
            while _implicitly_closes(tag, open_tag := self._stack[-1].block.tag):
                self.handle_endtag(open_tag)

        attributes, parent = dict(attrs), self._stack[-1]
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        skip = parent.unread or hidden or tag in SKIPPED_TAGS
        block, depth = parent.block, parent.depth
        if tag in BLOCK_TAGS and not skip and depth < MAX_DEPTH:
            raw_names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            block = Node(tag, tuple(map(str.lower, _NAME_WORD.findall(raw_names))))
            depth = depth + 1
            parent.block.children.append(block)
        self._stack.append(
            _OpenElement(
                tag,
                block,
                depth,
                parent.in_link or tag == "a" and "href" in attributes,
                skip,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._stack[-1].unread:
            self._end_text()
        closed = not self._open_tags[tag]
        while not closed:
            if self._stack[-1].tag in BLOCK_TAGS and not self._stack[-1].unread:
                self._end_text()
            popped_tag = self._stack.pop().tag
            self._open_tags[popped_tag] -= 1
            closed = popped_tag == tag

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if current.tag == "title":
            self.title.append(data)
        elif not current.unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if current.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._stack[-1].block.children.append(
                Node(TEXT, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0
