"""Wrapper induction: merge pages into a single tree of slots using simple tree matching (Yang, 1991).

Text that is constant within its slot across pages belongs to the site template. The other slots hold variable content.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby

import numpy as np

from tallyworks.llm.extraction.dom import HEADINGS, TEXT, Node, Page

# Text is constant if it appears on this fraction of the pages that populate its slot and on at least half of all pages.
TEMPLATE_TEXT_RATIO = 0.8
# Articles occasionally share a line by chance, so plain prose must be constant on more pages than other slots.
MIN_PAGES, MIN_PAGES_FOR_PROSE = 2, 5
# Minimum pages per distinct text for a slot to count as rotating content, such as ads.
PAGES_PER_ROTATING_TEXT = 3
# Text overlap at which pages count as near-duplicates. The threshold is lower when their titles match.
VERSION_SHARE = 0.95
SAME_TITLE_VERSION_SHARE = 0.5
# Layout elements. A short run of these with the same structure is treated as separate sections rather than a list.
LAYOUT_TAGS = frozenset("div section table td tr".split())
MIN_LAYOUT_RUN = 6
PROSE_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre th".split())
# Up to this many child pairs, alignment is faster with Python lists than with NumPy arrays. The result is the same.
FEW_PAIRS = 1024


@dataclass(eq=False)
class Slot:
    """A position in the merged page tree. Consecutive siblings of the same structure, such as paragraphs, share a slot.

    `holder` is the parent element's tag if the parent is a prose element with no class, id or role tokens.
    """

    tag: str
    names: tuple[str, ...]
    holder: str | None = None
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)

    @cached_property
    def rotates(self) -> bool:
        """Whether the slot rotates through a small set of distinct texts."""
        return (
            not self.holder
            and 0 < len(self.texts) * PAGES_PER_ROTATING_TEXT <= self.pages
        )

    def all_texts(self) -> Iterator[str]:
        """Yield the texts recorded for this slot and its descendants."""
        yield from self.texts
        for child in self.children:
            yield from child.all_texts()


class SiteTemplate:
    """The slot tree induced from one site's pages. Among near-duplicate pages, only the first is counted."""

    def __init__(self, pages: list[Page]):
        self.root = Slot("body", ())
        self.slots: dict[Node, Slot] = {}
        self.counted = _deduplicate_pages(pages)
        self._seen: Counter[str] = Counter()
        distinct_bodies = {page.body for page in self.counted}
        for page in pages:
            _TreeMatcher(self.slots, self._seen).merge(self.root, page.body)
            if page.body in distinct_bodies:
                self._count(page)

    def is_template(self, leaf: Node) -> bool:
        """Return whether a text block from one of the input pages is template text rather than page content."""
        slot = self.slots[leaf]
        is_prose = slot.holder and slot.holder not in HEADINGS
        min_pages = max(
            MIN_PAGES_FOR_PROSE if is_prose else MIN_PAGES, len(self.counted) / 2
        )
        return (
            slot.texts[leaf.text] >= max(min_pages, TEMPLATE_TEXT_RATIO * slot.pages)
            or slot.rotates
            and slot.pages >= min_pages
        )

    def _count(self, page: Page) -> None:
        slot_texts = {
            (self.slots[node], node.text)
            for node in page.body.walk()
            if node.tag == TEXT
        }
        for slot, text in slot_texts:
            slot.texts[text] += 1
            self._seen[text] += 1
        for slot in {slot for slot, _ in slot_texts}:
            slot.pages += 1


class _TreeMatcher:
    """Top-down simple tree matching of one page against the slot tree, preserving sibling order."""

    def __init__(self, slots: dict[Node, Slot], text_counts: Counter[str]):
        self._slots, self._seen = slots, text_counts
        self._heads: dict[Node, list[Node]] = {}
        self._runs: dict[Node, list[list[Node]]] = {}
        self._shapes: dict[Node, tuple] = {}
        self._matchings: dict[tuple[Slot, Node], tuple[int, dict[int, Slot]]] = {}

    def merge(self, slot: Slot, node: Node) -> None:
        """Assign `node` to `slot` and merge its children recursively, creating slots for unmatched children."""
        self._slots[node] = slot
        slot_idx = 0
        matched_slots = self._matching(slot, node)[1]
        for run_idx, run in enumerate(self._runs_of(node)):
            if run_idx in matched_slots:
                slot_idx = slot.children.index(matched_slots[run_idx], slot_idx)
            else:
                parent_tag = (
                    node.tag if node.tag in PROSE_TAGS and not node.names else None
                )
                slot.children.insert(
                    slot_idx, Slot(run[0].tag, run[0].names, parent_tag)
                )
            for member in run:
                self.merge(slot.children[slot_idx], member)
            slot_idx += 1

    def _runs_of(self, node: Node) -> list[list[Node]]:
        """Group consecutive children with the same structure into runs."""
        if node not in self._runs:
            runs = self._runs[node] = []
            for _, group in groupby(node.children, self._shape_of):
                run = list(group)
                is_list = run[0].tag not in LAYOUT_TAGS or len(run) >= MIN_LAYOUT_RUN
                runs.extend([run] if is_list else ([member] for member in run))
        return self._runs[node]

    def _heads_of(self, node: Node) -> list[Node]:
        """Represent each run by the member with the most frequent text, since a list may end with template text."""

        def max_text_frequency(member: Node) -> int:
            return max(
                self._seen.get(descendant.text, 0) for descendant in member.walk()
            )

        if node not in self._heads:
            self._heads[node] = [
                max(run, key=max_text_frequency) if len(run) > 1 else run[0]
                for run in self._runs_of(node)
            ]
        return self._heads[node]

    def _shape_of(self, node: Node) -> tuple:
        if node not in self._shapes:
            self._shapes[node] = (
                node.tag,
                node.names,
                *(self._shape_of(run[0]) for run in self._runs_of(node)),
            )
        return self._shapes[node]

    def _weight(self, slot: Slot, node: Node) -> int:
        """Return the size of the best matching of two subtrees, with tie-breaking bonuses for equal names and text."""
        if slot.tag != node.tag:
            return 0
        return (
            1
            + 2 * (slot.names == node.names)
            + 2 * (node.text in slot.texts)
            + self._matching(slot, node)[0]
        )

    def _matching(self, slot: Slot, node: Node) -> tuple[int, dict[int, Slot]]:
        """Return the weight of the best matching of the children and a mapping from matched run index to slot."""
        if not slot.children or not node.children:
            return 0, {}
        if (slot, node) not in self._matchings:
            slots, heads = slot.children, self._heads_of(node)
            if len(slots) * len(heads) <= FEW_PAIRS:
                total, pairs = max_weight_alignment(
                    [[self._weight(child, head) for head in heads] for child in slots]
                )
            else:
                total, pairs = _max_weight_alignment_low_memory(
                    self._weight_rows(slots, heads), len(heads)
                )
            self._matchings[slot, node] = total, {
                column: slots[row] for row, column in pairs
            }
        return self._matchings[slot, node]

    def _weight_rows(
        self, slots: list[Slot], nodes: list[Node]
    ) -> Iterator[np.ndarray]:
        """Yield each slot's weights against all nodes. Nodes that share no text with it are scored once per shape."""
        shape_to_id: dict[tuple, int] = {}
        shape_ids = np.array(
            [
                shape_to_id.setdefault(self._shape_of(node), len(shape_to_id))
                for node in nodes
            ]
        )
        stripped_nodes = [
            _strip_text(nodes[first_idx])
            for first_idx in np.unique(shape_ids, return_index=True)[1]
        ]
        columns_by_text: defaultdict[str, set[int]] = defaultdict(set)
        for column, node in enumerate(nodes):
            for descendant in node.walk():
                columns_by_text[descendant.text].add(column)
        for slot in slots:
            # Use a temporary cache for each row to avoid holding the matchings of every pair in memory.
            saved_matchings, self._matchings = self._matchings, {}
            row = np.array(
                [self._weight(slot, stripped) for stripped in stripped_nodes]
            )[shape_ids]
            for column in {
                column
                for text in slot.all_texts()
                for column in columns_by_text.get(text, ())
            }:
                row[column] = self._weight(slot, nodes[column])
            self._matchings = saved_matchings
            yield row


def max_weight_alignment(weights: list[list[int]]) -> tuple[int, list[tuple[int, int]]]:
    """Return the total weight and (row, column) pairs of the maximum-weight order-preserving alignment."""
    scores = [[0] * (len(weights[0]) + 1)]
    for row in weights:
        prev_row, curr_row = scores[-1], [0]
        for column, weight in enumerate(row):
            curr_row.append(
                max(curr_row[-1], prev_row[column + 1], prev_row[column] + weight)
            )
        scores.append(curr_row)
    pairs = []
    row = len(weights)
    column = len(weights[0])
    while row and column:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            pairs.append((row, column))
    return scores[-1][-1], pairs[::-1]


def _max_weight_alignment_low_memory(
    weights: Iterable[np.ndarray], columns: int
) -> tuple[int, list[tuple[int, int]]]:
    """Compute `max_weight_alignment` over streamed rows, storing only two bits per cell for the traceback."""
    prev_row = np.zeros(columns + 1, np.int64)
    up_bits = []
    left_bits = []
    for row_weights in weights:
        curr_row = np.append(
            0,
            np.maximum.accumulate(
                np.maximum(prev_row[1:], prev_row[:-1] + row_weights)
            ),
        )
        up_bits.append(
            np.packbits(curr_row[1:] == prev_row[1:], bitorder="little").tobytes()
        )
        left_bits.append(
            np.packbits(curr_row[1:] == curr_row[:-1], bitorder="little").tobytes()
        )
        prev_row = curr_row
    pairs = []
    row = len(up_bits) - 1
    column = columns - 1
    while row >= 0 and column >= 0:
        byte, bit = divmod(column, 8)
        if up_bits[row][byte] >> bit & 1:
            row -= 1
        elif left_bits[row][byte] >> bit & 1:
            column -= 1
        else:
            pairs.append((row, column))
            row, column = row - 1, column - 1
    return int(prev_row[-1]), pairs[::-1]


def _strip_text(node: Node) -> Node:
    return Node(node.tag, node.names, [_strip_text(child) for child in node.children])


def _deduplicate_pages(pages: list[Page]) -> list[Page]:
    """Drop duplicates and near-duplicates of earlier pages, which would make an article look like template text."""
    blocks = {
        page: {node.text for node in page.body.walk() if not node.link_chars}
        for page in pages
    }

    def is_near_duplicate(page: Page, other: Page) -> bool:
        min_overlap = (
            SAME_TITLE_VERSION_SHARE
            if page.title and page.title == other.title
            else VERSION_SHARE
        )
        return sum(map(len, blocks[page] & blocks[other])) >= min_overlap * sum(
            map(len, blocks[page])
        )

    distinct: list[Page] = []
    for page in pages:
        if not any(is_near_duplicate(page, other) for other in distinct):
            distinct.append(page)
    return distinct
