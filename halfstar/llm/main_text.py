"""Extract the main text of web pages using composite text density (:mod:`halfstar.llm.text_density`).

1. If an ``<article>`` contains the headline, the search is restricted to it, regardless of how much text follows.
2. The first pass treats all text under a likely boilerplate label (:mod:`halfstar.llm.page_labels`) as link text.
3. The second pass ignores name-based labels and overrides any that suppressed the densest prose in a plausible
   article position. A name therefore only penalizes an element's density and never excludes it on its own.
4. The subtree with the largest density sum is the core. Other elements are added if they meet the body-path threshold.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, takewhile
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.batches import Columns, with_computed_columns
from halfstar.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    DomTree,
)
from halfstar.llm.page_labels import MIN_CONTENT_WEIGHT, compute_content_weights
from halfstar.llm.page_structure import is_call_to_action, is_teaser_box
from halfstar.llm.text_density import TextDensities

# Prose length bounds in characters: less than LINE is no evidence of an article, and the evidence is capped at STORY.
LINE, STORY = 40, 1200
COPYRIGHT_PATTERN = re.compile("©|^copyright\\b", re.IGNORECASE)
CONTENT_TAGS = HEADING_TAGS | TEXT_BLOCK_TAGS | LIST_TAGS


class ScoredPage:
    """A parsed page with per-element content weights (``trust``) and ``densities``, corrected for mislabeling."""

    def __init__(self, html: str):
        self.tree = tree = DomTree(html)
        self.labels = compute_content_weights(tree)
        self.trust = tree.inherited(self.labels, min)
        in_heading = tree.inherited(
            element.tag in HEADING_TAGS for element in tree.elements
        )
        features = zip(tree.own_characters, self.trust, tree.in_link, in_heading)
        self.prose = [
            count if weight and not link and not heading else 0
            for count, weight, link, heading in features
        ]
        self.headings = [
            el
            for el in tree.elements
            if el.tag in HEADING_TAGS and self.trust[el.number]
        ]
        self.weighed_before = list(
            accumulate(map(mul, self.prose, self.trust), initial=0)
        )
        headlines = [heading for heading in self.headings if heading.tag == "h1"]
        unlinked = [
            el
            for el in headlines
            if tree.link_characters[el.number] < tree.characters[el.number]
        ]
        self.headlines = [
            el
            for el in headlines
            if not unlinked or not self._is_teaser_title(el, unlinked[0])
        ]

        self.scope = self._marked_article() or tree.elements[0]
        self._overrule(list(self.scope.path()))
        if mislabeled := [*self._hidden_story(), *self._hidden_passages()]:
            self._overrule(mislabeled)

    def main_text(self) -> str:
        """Return the article's text blocks, one per line."""
        densest = self.densities.densest(self.tree.within(self.scope))
        if not self.densities.sum[densest.number]:
            return ""
        blocks = (" ".join(block.split()) for block in _Article(self, densest).blocks())
        return "\n".join(filter(None, blocks))

    def _is_teaser_title(self, title: Element, headline: Element) -> bool:
        """Return whether a title is entirely link text and follows the article body of the unlinked ``headline``."""
        is_link = (
            self.tree.link_characters[title.number]
            == self.tree.characters[title.number]
        )
        return (
            is_link
            and 2
            * (self.weighed_before[title.number] - self.weighed_before[headline.number])
            > STORY
        )

    def _overrule(self, elements: Sequence[Element]) -> None:
        for element in elements:
            self.labels[element.number] = 1.0
        self.trust = self.tree.inherited(self.labels, min)
        self.densities = TextDensities(self.tree, [weight < 1 for weight in self.trust])
        trusted_counts = (
            count * (weight == 1) for count, weight in zip(self.prose, self.trust)
        )
        self.prose_before = list(accumulate(trusted_counts, initial=0))

    def _marked_article(self) -> Element | None:
        """Find the ``<article>`` that has the headline or most of the prose, or is the first one after the headline."""
        tree = self.tree
        prefix_sums = self.weighed_before
        headlines = set(self.headlines)
        articles = (
            el
            for el in tree.elements
            if el.is_article and self.trust[el.number] > MIN_CONTENT_WEIGHT
        )
        sizes = {
            el: size
            for el in articles
            if (size := prefix_sums[tree.ends[el.number]] - prefix_sums[el.number])
        }
        if not sizes:
            return None
        headline_counts = tree.subtree_sums(el in headlines for el in tree.elements)
        article = max(sizes, key=lambda el: (headline_counts[el.number] > 0, sizes[el]))
        if headline_counts[article.number]:
            nested = (
                el
                for el in reversed(sizes)
                if tree.holds(article, el) and 2 * sizes[el] > sizes[article]
            )
            return next(
                el
                for el in nested
                if headline_counts[el.number] == headline_counts[article.number]
            )
        start = self.headlines[-1].number if self.headlines else 0
        if start > article.number or 2 * (
            prefix_sums[article.number] - prefix_sums[start]
        ) > min(sizes[article], STORY):
            return None
        # A linked title indicates a teaser for another article.
        title = next(
            (heading for heading in self.headings if tree.holds(article, heading)), None
        )
        is_full_article = (
            not any(tree.in_link[title.number : tree.ends[title.number]])
            if title
            else len(sizes) == 1
        )
        return (
            article if is_full_article or 2 * sizes[article] > prefix_sums[-1] else None
        )

    def _hidden_story(self) -> list[Element]:
        """Return the mislabeled elements wrapping the article, others with the same signature, and related siblings.

        A candidate must have the largest density sum even after the label penalty. Comment sections can be longer
        than the article but follow it, so a candidate must also outweigh the prose between the headline and itself.
        """
        tree = self.tree
        region_by_element = {}
        region_indices = {}
        for element in tree.within(self.scope):
            if 0 < self.trust[element.number] < 1:
                region_by_element[element] = (
                    element
                    if self.labels[element.number] < 1
                    else region_by_element[element.parent]
                )
                region_indices.setdefault(region_by_element[element], []).append(
                    element.number
                )
        start = next(
            (el.number for el in self.headlines if tree.holds(self.scope, el)),
            self.scope.number,
        )

        raw_densities, best_region, best_chars = None, None, 0
        best_score = self.densities.sum[
            self.densities.densest(tree.within(self.scope)).number
        ]
        for region, indices in region_indices.items():
            weight = self.trust[region.number]
            chars = sum(self.prose[idx] for idx in indices)
            preceding_chars = (
                max(self.prose_before[region.number] - self.prose_before[start], 0)
                + best_chars
            )
            if tree.ends[region.number] > start and weight**2 * min(
                chars, STORY
            ) > preceding_chars + LINE * (region.number > start):
                raw_densities = raw_densities or TextDensities(
                    tree, [not w for w in self.trust]
                )
                if (
                    score := weight * max(raw_densities.sum[idx] for idx in indices)
                ) > best_score:
                    best_region, best_chars, best_score = region, chars, score
        if not best_region:
            return []
        signatures = {_element_signature(element) for element in best_region.path()}
        return [
            region
            for region in region_indices
            if _element_signature(region) in signatures
            or self._is_fellow(region, best_region, tree.elements[start])
        ]

    def _is_fellow(self, region: Element, article: Element, headline: Element) -> bool:
        """Return whether a sibling has a variant of the article's CSS classes, or shares one and has the headline."""
        shared_classes = _css_classes(region) & _css_classes(article)
        is_variant = len(shared_classes) > 1 and shared_classes in (
            _css_classes(region),
            _css_classes(article),
        )
        return (
            bool(shared_classes)
            and region.parent is article.parent
            and (is_variant or self.tree.holds(region, headline))
        )

    def _hidden_passages(self) -> Iterator[Element]:
        """Yield weakly penalized elements within ``<article>`` prose that are paragraph-sized even after the penalty."""
        tree, prefix_sums = self.tree, self.prose_before
        subtree = tree.within(self.scope) if self.scope.is_article else []
        if candidates := [
            element
            for element in subtree
            if MIN_CONTENT_WEIGHT < self.labels[element.number] < 1
        ]:
            start = prefix_sums[self.scope.number]
            end = prefix_sums[subtree[-1].number + 1]
            sizes = tree.subtree_sums(self.prose)
            avg_paragraph_chars = (end - start) / max(
                sum(el.tag == "p" and self.trust[el.number] == 1 for el in subtree), 1
            )
            for element in candidates:
                idx = element.number
                if (
                    start < prefix_sums[idx] < end
                    and avg_paragraph_chars / self.labels[idx]
                    <= sizes[idx]
                    < end - start
                ):
                    yield element


class _Article:
    """The core container around the densest element, extended with related content and stripped of boilerplate."""

    def __init__(self, page: ScoredPage, densest: Element):
        self.page = page
        self.tree = page.tree
        self.densities = page.densities
        path = list(densest.path())
        self.threshold = page.densities.threshold(densest)
        article = (
            page.scope
            if page.scope.parent
            else next((el for el in path if el.is_article), None)
        )
        self.on_path = set(path)
        self.core = article or next(el for el in path if el.tag in CONTAINER_TAGS)
        self.writing = self.tree.subtree_sums(
            element.tag in CONTENT_TAGS for element in self.tree.elements
        )

        prose_elements = (
            el
            for el in self.tree.within(self.core)
            if page.prose[el.number] and self._is_trusted(el)
        )
        prose_start = next(prose_elements, self.core).number
        titles = [
            el
            for el in page.headings
            if self.tree.ends[el.number] <= prose_start and self._is_trusted(el)
        ]
        self.is_titled = bool(titles) and self.tree.holds(self.core, titles[-1])
        self.headline = next(
            (heading for heading in reversed(titles) if heading.tag == "h1"), None
        )

    def blocks(self) -> Iterator[str]:
        """Yield the raw text of each block, skipping penalized elements and low-density link containers."""
        stack: list[Element | str | None] = [None]
        for region in sorted(self._regions(), key=lambda element: -element.number):
            stack += [region, None]
        fragments = []
        boilerplate = self._margins()
        after_break = False
        while stack:
            node = stack.pop()
            if node is None:
                yield "".join(fragments)
                fragments = []
            elif isinstance(node, str):
                fragments.append(node)
                after_break = after_break and node.isspace()
            elif node.tag == "br":
                stack.append(None if after_break else " ")
                after_break = True
            else:
                content = (
                    node.content[::-1]
                    if self._is_shown(node) and node not in boilerplate
                    else []
                )
                stack.extend(
                    [None, *content, None] if node.tag in BLOCK_TAGS else content
                )

    def _regions(self) -> Iterator[Element]:
        """Yield the core, its headline and, unless it is an ``<article>``, siblings along its path that continue it."""
        yield self.core
        is_headline_outside = self.headline and not self.tree.holds(
            self.core, self.headline
        )
        if self.core.is_article:
            yield from (
                [self.headline] if is_headline_outside and not self.is_titled else []
            )
            return
        wrapper, start = self.core, self.headline.number if self.headline else 0
        if is_headline_outside:
            header = next(
                el for el in self.headline.path() if el.parent in self.on_path
            )
            wrapper = header.parent if header.parent.parent else self.core
            if (
                wrapper is header.parent
                or header is self.headline
                or not self.is_titled
                or self._continues(header, wrapper)
            ):
                yield header
        siblings = (
            el for ancestor in list(self.core.path())[1:] for el in ancestor.children()
        )
        candidates = (
            el for el in siblings if el not in self.on_path and el.number > start
        )
        yield from (el for el in candidates if self._continues(el, wrapper))

    def _continues(self, element: Element, wrapper: Element) -> bool:
        """Return whether an element continues the core, based on its density and markup.

        Outside the ``wrapper`` of the headline and core, an element with different markup and its own heading
        is treated as separate content. So is a teaser box, regardless of its position.
        """
        tag, css_class, _ = _element_signature(element)
        matches_core = (tag, css_class) == _element_signature(self.core)[:2]
        shares_container = element.parent is self.core.parent and element.parent.parent
        if shares_container and (
            tag in CONTENT_TAGS or matches_core and (css_class or tag == "section")
        ):
            return not self._is_notice(element)
        if self.densities.density[element.number] < self.threshold or self._is_margin(
            element
        ):
            return False
        if is_teaser_box(self.tree, element):
            return False
        return (
            matches_core
            or self.tree.holds(wrapper, element)
            or not any(el.tag in HEADING_TAGS for el in self.tree.within(element))
        )

    def _margins(self) -> set[Element]:
        """Return the leading and trailing children that are page boilerplate, if the core spans the whole page."""
        if (
            self.core.is_article
            or self.tree.characters[self.core.number] < self.tree.characters[0]
        ):
            return set()
        children = [
            child
            for child in self.core.children()
            if self.densities.unlinked(child) and self._is_shown(child)
        ]
        boilerplate = {
            *takewhile(self._is_margin, children),
            *takewhile(self._is_margin, reversed(children)),
        }
        return (
            boilerplate
            if 2 * sum(map(self.densities.unlinked, boilerplate))
            < self.densities.unlinked(self.core)
            else set()
        )

    def _is_margin(self, element: Element) -> bool:
        """Check for a copyright notice, a call to action, or a bare text block next to an article with paragraphs."""
        is_bare_text = (
            element.tag in BLOCK_TAGS
            and not self.writing[element.number]
            and self.writing[self.core.number] > 1
        )
        return element not in self.on_path and (
            is_bare_text or is_call_to_action(element) or self._is_notice(element)
        )

    def _is_notice(self, element: Element) -> bool:
        return bool(COPYRIGHT_PATTERN.search(self.tree.short_text(element)))

    def _is_trusted(self, element: Element) -> bool:
        return self.page.trust[element.number] == 1

    def _is_shown(self, element: Element) -> bool:
        idx = element.number
        is_container = (
            element.tag in LIST_TAGS
            or element.tag in CONTAINER_TAGS
            and element.tag != "td"
        )
        is_sparse = (
            is_container
            and element not in self.on_path
            and self.densities.density[idx] < self.threshold
        )
        is_link_box = (
            is_sparse
            and self.densities.unlinked(element) < self.tree.link_characters[idx]
        )
        has_headline = self.headline is not None and self.tree.holds(
            element, self.headline
        )
        is_title = (
            has_headline
            and self.tree.link_characters[idx]
            == self.tree.link_characters[self.headline.number]
        )
        return self._is_trusted(element) and (
            not is_link_box or is_title and self.tree.holds(self.core, element)
        )


def extract_main_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line, entities decoded and whitespace collapsed.

    A single ``<br>`` is whitespace and two end a block. Null, empty or link- and boilerplate-only pages produce
    an empty string. Pages are parsed in full regardless of length or depth, and density ties go to the first
    element. Duplicate rows get the same text, and empty input produces empty output. An existing ``text``
    column is replaced and all other columns are preserved.
    """

    def extract_batch(html_values: pa.Array) -> Columns:
        return [[ScoredPage(html).main_text() for html in html_values.to_pylist()]]

    return with_computed_columns(pages_df, html_col, extract_batch, "text STRING")


def _css_classes(element: Element) -> set[str]:
    return set((element.attributes.get("class") or "").split())


def _element_signature(element: Element) -> tuple[str, str | None, str | None]:
    """Return ``(tag, class, id)``, where the id is only set if the element has no class."""
    css_class = element.attributes.get("class")
    return element.tag, css_class, None if css_class else element.attributes.get("id")
