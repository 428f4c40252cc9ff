"""Compute a *content weight* from each element's markup: the confidence that its text is part of the article.

Tags and ARIA roles have standardized semantics, so text they mark as a menu, footer or similar gets a weight of zero.
Class names and ids are only hints: ``share`` may be a row of buttons or a market share. They reduce the weight in
proportion to the fraction of their tokens that indicate boilerplate, but never to zero.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from halfstar.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, DomTree
from halfstar.llm.page_structure import (
    find_comment_threads,
    is_article_header,
    find_implicit_forms,
    find_outside_main,
)

# Tags, ARIA roles, and class name or id tokens that mark boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select textarea".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Matches a comment section heading in English, German, Spanish or French, with an optional count before or after it.
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:comments|replies|kommentare|comentarios|commentaires)[\W\d]*",
    re.IGNORECASE,
)
# Matches a heading made of one word and a count, in any language: "3 Responses" or "Reacties (3)".
COUNT_HEADING_PATTERN = re.compile(r"\d{1,3} [^\W\d]+|[^\W\d]+ ?\(\d+\)")
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Weight of an element whose name tokens all indicate boilerplate.
MIN_CONTENT_WEIGHT = 0.2


def compute_content_weights(tree: DomTree) -> list[float]:
    """Return each element's own content weight, from 0 to 1, without applying the weights of its ancestors."""
    is_main = [element.is_article or element.tag == "main" for element in tree.elements]
    in_main = tree.inherited(is_main)
    # A menu or header with a missing end tag wraps everything after it, including the main content.
    main_content_counts = tree.subtree_sums(
        element.tag == "main"
        or element.is_article
        and any(child.tag == "h1" for child in element.children())
        for element in tree.elements
    )
    visible_mains = [
        node
        for node in tree.elements
        if "main" in (node.tag, node.attributes.get("role")) and not _is_hidden(node)
    ]
    excluded = {
        *_find_comment_sections(tree),
        *_find_nested_articles(tree),
        *find_comment_threads(tree),
        *find_outside_main(tree, visible_mains),
    }
    forms = set(find_implicit_forms(tree))

    def compute_weight(element: Element) -> float:
        if _is_hidden(element) or element in excluded:
            return 0.0
        tokens = (
            _extract_name_tokens(tree, element)
            if element.attributes or "-" in element.tag
            else []
        )
        is_header = element.tag == "header" or "header" in tokens
        is_site_header = (
            is_header
            and not in_main[element.number]
            and not is_article_header(tree, element)
        )
        is_boilerplate = (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        )
        if is_boilerplate or element.tag == "header" and is_site_header:
            return MIN_CONTENT_WEIGHT if main_content_counts[element.number] else 0.0
        if element.tag == "form" or element in forms:
            return MIN_CONTENT_WEIGHT
        boilerplate_count = sum(
            token in BOILERPLATE_WORDS or token == "header" and is_site_header
            for token in tokens
        )
        return (
            max(1 - boilerplate_count / len(tokens), MIN_CONTENT_WEIGHT)
            if boilerplate_count
            else 1.0
        )

    return [compute_weight(element) for element in tree.elements]


def _is_hidden(element: Element) -> bool:
    """Return whether an element is hidden. ``hidden="until-found"`` only collapses it, so that does not count."""
    style = element.attributes.get("style")
    hidden = element.attributes.get("hidden", "until-found")
    return hidden != "until-found" or bool(style and HIDDEN_STYLE_PATTERN.search(style))


def _extract_name_tokens(tree: DomTree, element: Element) -> list[str]:
    """Return the lowercase tokens of an element's class, itemprop, id, custom tag name and ARIA label.

    Inline elements in body text yield no tokens, since their names only affect styling. An ARIA label is free text,
    so it is only matched as a whole.
    """
    if element.tag not in BLOCK_TAGS and (
        tree.own_characters[element.parent.number] or element.block == "pre"
    ):
        return []

    def tokenize_attributes(*keys: str) -> list[str]:
        names = " ".join(filter(None, map(element.attributes.get, keys))).split()
        return _words(
            " ".join(name for name in names if not name.startswith(MODIFIER_PREFIXES))
        )

    label, id_tokens = (
        element.attributes.get("aria-label") or ""
    ).lower(), tokenize_attributes("id")
    if id_tokens and _is_topic_anchor(tree, element, id_tokens):
        id_tokens = []
    tag_tokens = _words(element.tag) if "-" in element.tag else []
    tokens = (
        token
        for token in (
            *tokenize_attributes("class", "itemprop"),
            *id_tokens,
            *tag_tokens,
        )
        if token != element.tag
    )
    return [*tokens, label] if label in BOILERPLATE_WORDS else list(tokens)


def _is_topic_anchor(tree: DomTree, element: Element, id_tokens: list[str]) -> bool:
    """Return whether the id is a link anchor on a heading or text section, and so names a topic rather than a role."""
    children = list(element.children())
    if element.tag in HEADING_TAGS:
        return True
    if not any(child.tag == "p" for child in children) or any(
        child.tag in ("button", "form", "input") for child in children
    ):
        return False
    matches_heading = children[0].tag in HEADING_TAGS and id_tokens == _words(
        tree.short_text(children[0])
    )
    return (
        matches_heading
        or element.tag == "section"
        and not BOILERPLATE_WORDS.issuperset(set(id_tokens) - {"section"})
    )


def _words(text: str) -> list[str]:
    return [word.lower() for word in NAME_TOKEN_PATTERN.findall(text)]


def _find_comment_sections(tree: DomTree) -> Iterator[Element]:
    """Yield each comment section heading and its siblings up to the next heading of the same or a higher level.

    A count heading such as "3 Responses" also qualifies if it is the only subheading with a number and comes after
    the container that holds the headline and the article body.
    """
    heading_texts = {
        element: tree.short_text(element)
        for element in tree.elements
        if element.tag in HEADING_TAGS
    }
    comment_headings = {
        heading
        for heading, text in heading_texts.items()
        if heading.tag != "h1" and COMMENTS_HEADING_PATTERN.fullmatch(text)
    }
    numbered_headings = [
        heading
        for heading, text in heading_texts.items()
        if heading.tag != "h1" and any(map(str.isdigit, text))
    ]
    headline = next((heading for heading in heading_texts if heading.tag == "h1"), None)
    if (
        headline
        and len(numbered_headings) == 1
        and COUNT_HEADING_PATTERN.fullmatch(heading_texts[numbered_headings[0]])
    ):
        ancestors = (
            ancestor
            for ancestor in headline.path()
            if ancestor.tag not in ("header", "section")
        )
        container = next(
            (
                node
                for node in ancestors
                if sum(child.tag == "p" for child in node.children()) > 1
            ),
            None,
        )
        if container and numbered_headings[0].number >= tree.ends[container.number]:
            comment_headings.add(numbered_headings[0])
    for parent in {heading.parent for heading in comment_headings}:
        section_level = None
        for child in parent.children():
            if (
                child in comment_headings
                or section_level
                and child.tag in HEADING_TAGS
                and child.tag <= section_level
            ):
                section_level = child.tag if child in comment_headings else None
            if section_level:
                yield child


def _find_nested_articles(tree: DomTree) -> Iterator[Element]:
    """Yield articles nested in an article with its own paragraphs, which is the standard HTML markup for comments.

    A nested article is treated as the main content and skipped if it contains the outer article's headline, or if it
    is the only nested article and directly follows a single lead paragraph.
    """
    enclosing_articles: list[Element | None] = [None]
    for element in tree.elements[1:]:
        enclosing_articles.append(
            element.parent
            if element.parent.is_article
            else enclosing_articles[element.parent.number]
        )
    inner_to_outer = {
        node: enclosing_articles[node.number]
        for node in tree.elements
        if node.is_article and enclosing_articles[node.number]
    }
    if not inner_to_outer:
        return
    paragraph_counts = Counter(
        enclosing_articles[element.number]
        for element in tree.elements
        if element.tag == "p"
    )
    headlines_before = list(
        accumulate((element.tag == "h1" for element in tree.elements), initial=0)
    )
    nested_counts = Counter(inner_to_outer.values())
    for inner, outer in inner_to_outer.items():
        has_headline = headlines_before[outer.number] == headlines_before[inner.number]
        has_headline &= (
            headlines_before[inner.number] < headlines_before[tree.ends[inner.number]]
        )
        is_body = (
            inner.parent is outer
            and paragraph_counts[outer]
            == nested_counts[outer]
            == 1
            < paragraph_counts[inner]
        )
        if paragraph_counts[outer] and not has_headline and not is_body:
            yield inner
