"""Reference implementation of composite text density that follows the recursive definition, without memoization."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Node(NamedTuple):
    """An element of a synthetic HTML page."""

    tag: str
    content: Sequence["Node | str"]

    def html(self) -> str:
        inner_html = "".join(
            part if isinstance(part, str) else part.html() for part in self.content
        )
        return f"<{self.tag}{' href=x' * (self.tag == 'a')}>{inner_html}</{self.tag}>"

    def children(self) -> list["Node"]:
        return [part for part in self.content if isinstance(part, Node)]

    def paths(self) -> Iterator[list["Node"]]:
        yield [self]
        yield from (
            [self, *path] for child in self.children() for path in child.paths()
        )

    def texts(self) -> list[str]:
        return [
            text
            for part in self.content
            for text in ([part] if isinstance(part, str) else part.texts())
        ]

    def characters(self) -> int:
        return sum(len(text.strip()) for text in self.texts())

    def link_characters(self) -> int:
        return (
            self.characters()
            if self.tag == "a"
            else sum(child.link_characters() for child in self.children())
        )


def reference_main_text(body: Node) -> str:
    """Return the paragraphs of the element with the largest density sum and of blocks that meet the threshold.

    The threshold is the minimum density on the path from ``body`` to that element.
    """
    link_ratio = body.link_characters() / body.characters()

    def density(node: Node) -> float:
        num_chars = node.characters()
        num_link_chars = node.link_characters()
        if num_chars == num_link_chars:
            return 0
        descendant_tags = [path[-1].tag for path in node.paths()][1:]
        num_tags = max(len(descendant_tags), 1)
        num_link_tags = max(descendant_tags.count("a"), 1)
        log_base = math.log(
            num_chars / (num_chars - num_link_chars) * num_link_chars
            + link_ratio * num_chars
            + math.e
            + 1
        )
        return (
            num_chars
            / num_tags
            * math.log(
                1 + num_chars / max(num_link_chars, 1) * num_tags / num_link_tags,
                log_base,
            )
        )

    def get_paragraphs(node: Node) -> list[str]:
        return [
            "".join(path[-1].texts()) for path in node.paths() if path[-1].tag == "p"
        ]

    def extract_content(node: Node) -> list[str]:
        if node in densest_path[:-1]:
            return [
                text for child in node.children() for text in extract_content(child)
            ]
        return (
            get_paragraphs(node)
            if density(node) >= min(map(density, densest_path))
            else []
        )

    densest_path = max(
        body.paths(), key=lambda path: sum(map(density, path[-1].children()))
    )
    return "\n".join(extract_content(body))
