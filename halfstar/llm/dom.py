"""Lenient HTML parsing into a flat list of elements, so that deep nesting cannot hit the recursion limit."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser

# Tag names grouped by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script style svg template title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div footer form header main nav section td".split()
)
LIST_TAGS = frozenset("dl menu ol table ul".split())
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption legend li p pre summary th".split()
)
OTHER_BLOCK_TAGS = frozenset("fieldset figure hgroup hr tbody tfoot thead tr".split())
BLOCK_TAGS = (
    HEADING_TAGS | CONTAINER_TAGS | LIST_TAGS | TEXT_BLOCK_TAGS | OTHER_BLOCK_TAGS
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}

# Eight digits already exceed the Unicode range, and Python's int() rejects strings with thousands of digits.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
FRAGMENT_LINK_PATTERN = re.compile(r"#\w")

# Maximum character and element counts for short text, such as a heading or a notice.
SHORT_CHARACTERS, SHORT_ELEMENTS = 200, 20


class Element:
    """An element with its text and child elements in document order. ``number`` is None if it is not rendered."""

    __slots__ = (
        "number",
        "tag",
        "attributes",
        "parent",
        "block",
        "is_article",
        "content",
    )

    def __init__(
        self,
        number: int | None,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block: str = tag if tag in BLOCK_TAGS else parent.block
        self.is_article = "article" in (tag, attributes.get("role"))
        self.content: list[Element | str] = []

    def children(self) -> Iterator["Element"]:
        """Iterate over the direct child elements."""
        return (node for node in self.content if isinstance(node, Element))

    def path(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


class DomTree:
    """A page's ``elements`` and their statistics, in lists indexed by element number. A subtree is a contiguous range."""

    def __init__(self, html: str):
        self.elements = parse_html(html)
        self._parents = [element.parent.number for element in self.elements[1:]]
        self.ends = [
            index + size
            for index, size in enumerate(self.subtree_sums([1] * len(self.elements)))
        ]
        self.in_link = self.inherited(map(_is_link, self.elements))
        self.first_link = [*self.in_link, True].index(True)
        self.own_characters = [
            sum(len(node.strip()) for node in element.content if isinstance(node, str))
            for element in self.elements
        ]
        self.characters = self.subtree_sums(self.own_characters)
        self.link_characters = self.subtree_sums(
            count * in_link for count, in_link in zip(self.own_characters, self.in_link)
        )

    def within(self, element: Element) -> list[Element]:
        """Return ``element`` and all its descendants."""
        return self.elements[element.number : self.ends[element.number]]

    def holds(self, element: Element, other: Element) -> bool:
        """Return whether ``other`` is ``element`` or one of its descendants."""
        return element.number <= other.number < self.ends[element.number]

    def short_text(self, element: Element) -> str:
        """Return the element's text with whitespace collapsed, or an empty string if the element is too large."""

        def get_text(node: Element | str) -> str:
            return (
                node if isinstance(node, str) else "".join(map(get_text, node.content))
            )

        index = element.number
        is_short = (
            self.characters[index] <= SHORT_CHARACTERS
            and self.ends[index] - index <= SHORT_ELEMENTS
        )
        return " ".join(get_text(element).split()) if is_short else ""

    def subtree_sums(self, values: Iterable[int]) -> list[int]:
        """Return each element's value plus the values of all its descendants."""
        sums = list(values)
        for index in range(len(sums) - 1, 0, -1):
            sums[self._parents[index - 1]] += sums[index]
        return sums

    def inherited(self, values: Iterable[float], combine: Callable = max) -> list:
        """Return each element's value combined with the values of all its ancestors."""
        combined = list(values)
        for index, parent in enumerate(self._parents, 1):
            combined[index] = combine(combined[index], combined[parent])
        return combined


def parse_html(html: str) -> list[Element]:
    """Return the body and its descendants in pre-order, excluding non-rendered elements."""
    builder = _TreeBuilder()
    builder.feed(
        OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    builder.close()
    return builder.elements


def _is_link(element: Element) -> bool:
    """Return whether the element is a hyperlink. Fragment links in headings are permalinks and do not count."""
    if element.tag != "a" or "href" not in element.attributes:
        return False
    return element.block not in HEADING_TAGS or not FRAGMENT_LINK_PATTERN.match(
        element.attributes["href"] or ""
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element(0, "body", {}, None)
        self.elements = [self.current]
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body", "meta", "link", "base"):
            return
        # A non-rendered element is opened but not attached, so it closes with its parent if its end tag is missing.
        is_hidden = tag in NON_RENDERED_TAGS or self.current.number is None
        element = (
            Element(None, tag, {}, self.current)
            if is_hidden
            else self._attach(tag, dict(attrs))
        )
        if tag not in VOID_TAGS:
            self.open[tag] += 1
            self.current = element

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        self.current.content.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment up to the next ``>``, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _attach(self, tag: str, attributes: dict[str, str | None]) -> Element:
        while tag in BLOCK_TAGS and (
            self.current.block == "p"
            or self.current.block in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(self.current.block)
        if tag == "a" and self.open["a"]:
            self._end("a")
        element = Element(len(self.elements), tag, attributes, self.current)
        self.elements.append(element)
        self.current.content.append(element)
        return element

    def _end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.current = self.current.tag, self.current.parent
            self.open[closed_tag] -= 1
