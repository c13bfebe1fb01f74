"""Identify which variable slots of a site template contain the article.

Ads, related links and user comments also vary between pages. They are distinguished from the article by their markup,
their link density, and their position outside the first region with substantial variable text across the site's pages.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile

from tallyworks.llm.extraction.dom import HEADINGS, TEXT, Node, Page
from tallyworks.llm.extraction.wrapper import PROSE_TAGS, Slot, SiteTemplate

# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies dialog footer masthead menu menubar modal nav navbar navigation newsletter "
    "notice pagination popup promo recommended related share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
COMMENT_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies reply responses".split()
)
# A token after one of these describes a layout ("has-sidebar") or a topic ("tag-social"), not boilerplate.
QUALIFIERS = frozenset("category has no tag with without".split())
CONTENT_TAGS = frozenset("article main".split())
# Tags that make up body text, and the containers that a site may append to it.
FLOW_TAGS = PROSE_TAGS | {TEXT, "dl", "figure", "ol", "ul"}
BOX_TAGS = frozenset("div section".split())

# The article is in the first child with at least this fraction of the largest child's variable text. The threshold is
# lower from the headline onward, since later content, such as a comment thread, may be longer than the article.
SUBSTANTIAL_SHARE, SHARE_AFTER_HEADLINE = 0.5, 0.2
MAX_LINK_DENSITY = 0.5


def extract_articles(pages: list[Page]) -> list[str]:
    """Extract each page's article as newline-separated text blocks. All pages must come from the same site."""
    site = _SiteModel(pages)
    return ["\n".join(site.blocks(site.article(page.body))) for page in pages]


class _SiteModel:
    """A site template with counts of variable plain-text and link characters under each slot, summed over all pages."""

    def __init__(self, pages: list[Page]):
        self._wrapper = SiteTemplate(pages)
        self._plain: Counter[Slot] = Counter()
        self._linked: Counter[Slot] = Counter()
        # Elements that start with template text, such as the heading "What readers say".
        self._captioned: set[Node] = set()
        for page in pages:
            self._prune(page.body, _count_non_link_chars(page.body), in_content=False)

    def article(self, body: Node) -> list[Node]:
        """Return the nodes of the article's region, preceded by any headline above that region."""
        region, lead = body, []
        while region.tag != "article" and region.children:
            from_h1 = [] if lead else self._from_headline(region)
            children = from_h1 or region.children
            cutoff = (
                SHARE_AFTER_HEADLINE if from_h1 or lead else SUBSTANTIAL_SHARE
            ) * max(map(self._weight, children))
            index = next(
                i for i, child in enumerate(children) if self._weight(child) >= cutoff
            )
            if self._runs_on(children[index], region.children):
                preceding_prose = [
                    child
                    for child in region.children[: -len(children)]
                    if child.tag in PROSE_TAGS
                ]
                return (
                    lead
                    + preceding_prose
                    + self._without_boxes(children, children[index])
                )
            lead += [
                child for child in children[:index] if from_h1 or child.tag in HEADINGS
            ]
            region = children[index]
        return lead + region.children

    def blocks(self, nodes: list[Node]) -> Iterator[str]:
        """Yield the text blocks under `nodes`, skipping non-prose elements with high link density across the site."""
        for node in nodes:
            link_chars = self._linked[self._slot(node)]
            if node.tag == TEXT:
                yield node.text
            elif node.tag in PROSE_TAGS or link_chars <= MAX_LINK_DENSITY * (
                link_chars + self._weight(node)
            ):
                yield from self.blocks(node.children)

    def _from_headline(self, region: Node) -> list[Node]:
        """Return the children from the first h1 onward, or [] if there is no h1 or they contain too little text."""
        from_h1 = list(
            dropwhile(lambda child: not _contains_tag(child, "h1"), region.children)
        )
        return (
            from_h1
            if sum(map(self._weight, from_h1))
            >= SHARE_AFTER_HEADLINE * self._weight(region)
            else []
        )

    def _runs_on(self, node: Node, siblings: list[Node]) -> bool:
        """Return whether the article spans `siblings` rather than being confined to `node`, which is one of them."""
        if node.tag in FLOW_TAGS:
            return True
        if (
            node.tag in CONTENT_TAGS
            or node.tag != "section"
            and not node.names
            and _contains_tag(node, "h1")
        ):
            return False
        main_path = self._spine(node)
        others = (
            other
            for other in siblings
            if other is not node and other not in self._captioned
        )
        return any(
            other.tag == "p" or self._spine(other) == main_path for other in others
        )

    def _without_boxes(self, children: list[Node], content_node: Node) -> list[Node]:
        """Filter out containers that start with template text or are nested more deeply than the article text."""
        max_depth = self._box_depth(content_node) + 1

        def is_boilerplate_container(child: Node) -> bool:
            is_separate = child in self._captioned or self._box_depth(child) > max_depth
            return (
                child.tag in BOX_TAGS
                and is_separate
                and child is not content_node
                and not _contains_tag(child, "h1")
            )

        return [child for child in children if not is_boilerplate_container(child)]

    def _spine(self, node: Node) -> list[tuple]:
        """Return the (tag, names) path from `node` to a leaf, following the child with the most text at each level."""
        subpath = (
            self._spine(max(node.children, key=self._weight)) if node.children else []
        )
        return [(node.tag, node.names), *subpath]

    def _box_depth(self, node: Node) -> int:
        return sum(tag in BOX_TAGS for tag, _ in self._spine(node))

    def _has_headline(self, node: Node) -> bool:
        """Return whether `node` may be the article's header.

        Requires multiple pages, so that a site name in the header is removed as template text.
        """
        return len(self._wrapper.counted) > 1 and any(
            child.tag == "h1" for child in node.children[:2]
        )

    def _slot(self, node: Node) -> Slot:
        return self._wrapper.slots[node]

    def _weight(self, node: Node) -> int:
        return self._plain[self._slot(node)]

    def _prune(self, node: Node, page_chars: int, in_content: bool) -> tuple[int, int]:
        """Remove template text and boilerplate under `node`. Return the remaining plain and link character counts."""
        if node.tag == TEXT and self._wrapper.is_template(node):
            self._captioned.add(node)
            return 0, 0
        in_content = in_content or node.tag in CONTENT_TAGS
        plain_chars = len(node.text) - node.link_chars
        link_chars = node.link_chars
        retained_children = []
        for child in node.children:
            if child.tag != TEXT and _is_boilerplate(
                child, page_chars, in_content or self._has_headline(child)
            ):
                continue
            child_plain_chars, child_link_chars = self._prune(
                child, page_chars, in_content
            )
            if child_plain_chars or child_link_chars:
                plain_chars = plain_chars + child_plain_chars
                link_chars = link_chars + child_link_chars
                retained_children.append(child)
        if node.children and node.children[0] in self._captioned:
            self._captioned.add(node)
        node.children = retained_children
        self._plain[self._slot(node)] += plain_chars
        self._linked[self._slot(node)] += link_chars
        return plain_chars, link_chars


def _is_boilerplate(node: Node, page_chars: int, in_content: bool) -> bool:
    names = {
        name
        for previous, name in zip(("", *node.names), node.names)
        if previous not in QUALIFIERS
    }
    if node.tag in BOILERPLATE_TAGS:
        return not _contains_tag(node, "main")
    if names & COMMENT_NAMES:
        return not _contains_tag(node, "h1")
    is_page_header = not in_content and (node.tag == "header" or "header" in names)
    if node.tag == "main" or not (
        is_page_header or node.tag == "form" or names & BOILERPLATE_NAMES
    ):
        return False
    # Some sites wrap the whole page in a form, or name the outer container after one of its parts.
    has_article = _contains_tag(node, "h1") or _contains_tag(node, "article")
    return not (
        _contains_tag(node, "main")
        or has_article
        and 2 * _count_non_link_chars(node) > page_chars
    )


def _contains_tag(node: Node, tag: str) -> bool:
    return any(descendant.tag == tag for descendant in node.walk())


def _count_non_link_chars(node: Node) -> int:
    return sum(
        len(descendant.text) - descendant.link_chars for descendant in node.walk()
    )
