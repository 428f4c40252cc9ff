"""Detect boilerplate from DOM position and structure, independent of language, class names and ids."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise, takewhile

from halfstar.llm.dom import (
    HEADING_TAGS,
    SHORT_CHARACTERS,
    SHORT_ELEMENTS,
    Element,
    DomTree,
)

BOX_TAGS = frozenset("div li section".split())
# Input types that accept typed text. An input without a type defaults to text.
TEXT_INPUT_TYPES = frozenset([None, "email", "password", "search", "tel", "text"])


def find_outside_main(tree: DomTree, visible_mains: list[Element]) -> Iterator[Element]:
    """Yield the elements outside the main element, if exactly one outermost visible main has substantial text.

    Elements containing a headline are skipped if the main element has none. An ``<article>`` with a headline is
    always skipped.
    """
    mains = [
        node
        for node in visible_mains
        if tree.characters[node.number] - tree.link_characters[node.number]
        > SHORT_CHARACTERS
    ]
    if not mains or not tree.holds(mains[0], mains[-1]):
        return
    main, headline_counts = mains[0], tree.subtree_sums(
        element.tag == "h1" for element in tree.elements
    )
    if headline_counts[main.number]:
        headline_counts = tree.subtree_sums(
            node.is_article and headline_counts[node.number] > 0
            for node in tree.elements
        )
    for inner, outer in pairwise(main.path()):
        yield from (
            child
            for child in outer.children()
            if child is not inner and not headline_counts[child.number]
        )


def find_comment_threads(tree: DomTree) -> Iterator[Element]:
    """Yield the posts and the heading of each comment thread that follows the article body.

    Posts are sibling containers that start with an author link and end with the same control, or sibling articles
    without headings. If no article body precedes them, as in a forum, they are the main content and are skipped.
    """
    post_groups = defaultdict(list)
    heading_counts = tree.subtree_sums(
        node.tag in HEADING_TAGS for node in tree.elements
    )
    for element in tree.elements:
        if element.is_article and not heading_counts[element.number]:
            post_groups[element.parent, element.tag, None].append(element)
        elif (
            element.tag in BOX_TAGS
            and (control_text := _trailing_control_text(tree, element))
            and _has_author_link(tree, element)
        ):
            post_groups[element.parent, element.tag, control_text].append(element)
    if not (threads := [posts for posts in post_groups.values() if len(posts) > 1]):
        return
    paragraph_chars = (
        count * (node.block == "p")
        for count, node in zip(tree.own_characters, tree.elements)
    )
    chars_before = list(accumulate(paragraph_chars, initial=0))
    headline_index = next(
        (node.number for node in tree.elements if node.tag == "h1"), 0
    )
    headings_by_end = {
        tree.ends[node.number]: node
        for node in tree.elements
        if node.tag in HEADING_TAGS and node.tag != "h1"
    }
    for posts in threads:
        thread_start = posts[0]
        if (
            chars_before[thread_start.number] - chars_before[headline_index]
            > SHORT_CHARACTERS
        ):
            yield from posts
            while (
                thread_start.parent.parent
                and thread_start.parent.number == thread_start.number - 1
            ):
                thread_start = thread_start.parent
            if thread_start.number in headings_by_end:
                yield headings_by_end[thread_start.number]


def find_implicit_forms(tree: DomTree) -> Iterator[Element]:
    """Yield short containers that wrap a text input and so act as forms without a ``<form>`` tag."""
    fields = (
        node
        for node in tree.elements
        if node.tag == "input" and node.attributes.get("type") in TEXT_INPUT_TYPES
    )
    return (
        field.parent
        for field in fields
        if field.parent.tag in BOX_TAGS and tree.short_text(field.parent)
    )


def is_article_header(tree: DomTree, header: Element) -> bool:
    """Return whether a header belongs to an article. A site header has links or sits at the top of the page.

    An article header is short, contains a headline, is the first child of a container that comes after some
    navigation, and is immediately followed by paragraph text.
    """
    parent = header.parent
    header_index = header.number
    if (
        tree.link_characters[header_index]
        or header_index != parent.number + 1
        or not tree.short_text(header)
    ):
        return False
    if (
        not any(node.tag == "h1" for node in tree.within(header))
        or tree.first_link > parent.number
    ):
        return False
    following_indices = range(tree.ends[header_index], tree.ends[parent.number])
    first_text_index = next(
        (index for index in following_indices if tree.own_characters[index]), None
    )
    return (
        first_text_index is not None
        and tree.elements[first_text_index].block == "p"
        and not tree.in_link[first_text_index]
    )


def is_call_to_action(container: Element) -> bool:
    """Return whether a container is a single paragraph followed by buttons, ignoring headings and links."""
    tags = [
        child.tag
        for child in container.children()
        if child.tag != "a" and child.tag not in HEADING_TAGS
    ]
    return tags[:1] == ["p"] and set(tags[1:]) == {"button"}


def is_teaser_box(tree: DomTree, container: Element) -> bool:
    """Return whether most of a container's text is in teasers: articles that start with a link to the full story."""

    def starts_with_link(article: Element) -> bool:
        indices = range(article.number, tree.ends[article.number])
        return next(
            (tree.in_link[index] for index in indices if tree.own_characters[index]),
            False,
        )

    teaser_chars, last_article_end = 0, 0
    for node in tree.within(container):
        if node.is_article and node.number >= last_article_end:
            teaser_chars = teaser_chars + tree.characters[
                node.number
            ] * starts_with_link(node)
            last_article_end = tree.ends[node.number]
    return 2 * teaser_chars > tree.characters[container.number]


def _trailing_control_text(tree: DomTree, container: Element) -> str:
    last = tree.elements[tree.ends[container.number] - 1]
    is_control = tree.in_link[last.number] or last.tag == "button"
    return (
        tree.short_text(last)
        if is_control and not tree.own_characters[last.parent.number]
        else ""
    )


def _has_author_link(tree: DomTree, container: Element) -> bool:
    """A link with text precedes the first paragraph. The entries of a list of things have headings instead."""
    leading_elements = tree.elements[
        container.number : min(
            container.number + SHORT_ELEMENTS, tree.ends[container.number]
        )
    ]
    byline = list(takewhile(lambda node: node.tag != "p", leading_elements))
    has_name = any(
        tree.in_link[node.number]
        and tree.own_characters[node.number]
        and node.tag != "time"
        for node in byline
    )
    return (
        len(byline) < len(leading_elements)
        and has_name
        and not any(node.tag in HEADING_TAGS for node in byline)
    )
