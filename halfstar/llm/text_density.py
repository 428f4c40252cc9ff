"""Composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, weighted to penalize link text. The main content is in the element
whose children have the largest density sum. The minimum density on the path from that element to the body is the
threshold that any other content block must meet.
"""

import math
from collections.abc import Iterable, Sequence

from halfstar.llm.dom import Element, DomTree


class TextDensities:
    """Each element's ``density`` and the ``sum`` of its children's densities, in lists indexed by element number.

    Text in elements flagged as ``discounted`` counts as link text.
    """

    def __init__(self, tree: DomTree, discounted: Sequence[bool]):
        link_mask = [
            in_link or is_discounted
            for in_link, is_discounted in zip(tree.in_link, discounted)
        ]
        self.characters = tree.characters
        self.link_characters = tree.subtree_sums(
            count * is_link for count, is_link in zip(tree.own_characters, link_mask)
        )
        tag_counts = tree.subtree_sums([1] * len(link_mask))
        link_tag_counts = tree.subtree_sums(link_mask)
        self.density = [
            self._composite(
                self.characters[i],
                self.link_characters[i],
                tag_counts[i] - 1,
                link_tag_counts[i] - is_link,
            )
            for i, is_link in enumerate(link_mask)
        ]
        # An element's direct text counts as an additional child.
        self.sum = [
            self._composite(count, count * is_link, 1, 1)
            for count, is_link in zip(tree.own_characters, link_mask)
        ]
        for element in tree.elements[1:]:
            self.sum[element.parent.number] += self.density[element.number]

    def densest(self, elements: Iterable[Element]) -> Element:
        """Return the element with the largest density sum, or the first such element on a tie."""
        return max(elements, key=lambda element: self.sum[element.number])

    def threshold(self, element: Element) -> float:
        """Return the minimum density on the path from an element to the body."""
        return min(self.density[ancestor.number] for ancestor in element.path())

    def unlinked(self, element: Element) -> int:
        """Return the number of non-link characters in an element."""
        return self.characters[element.number] - self.link_characters[element.number]

    def _composite(
        self, chars: int, link_chars: int, tags: int, link_tags: int
    ) -> float:
        if chars == link_chars:
            return 0.0
        tags = tags or 1
        page_link_ratio = max(self.link_characters[0], 1) / self.characters[0]
        # Add 1 to keep the log base away from 1, where short texts on pages without links would outscore long ones.
        base = math.log(
            chars / (chars - link_chars) * link_chars
            + page_link_ratio * chars
            + math.e
            + 1
        )
        return (
            chars
            / tags
            * math.log(1 + chars / (link_chars or 1) * tags / (link_tags or 1), base)
        )
