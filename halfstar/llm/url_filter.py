"""Allow or block URLs by the most specific matching rule.

Rules are stored in a trie keyed first by host labels in reverse order, then by path segments under
each host. Classifying a URL takes a single traversal, regardless of the number of rules.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.batches import Columns, broadcast, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Limits the size of the broadcast trie to about half a million rules of typical length.
MAX_RULE_CHARACTERS = 16 * 1024 * 1024

HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
FINAL_DOT_AND_PORT = re.compile(r"\.?(:[0-9]*)?\Z")


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class PathNode:
    """A path trie node with the rules that end in this segment, keyed by segment prefix, and its child nodes."""

    __slots__ = ("rules", "lengths", "segments")

    def __init__(self) -> None:
        self.rules: dict[str, UrlRule] = {}
        self.lengths: tuple[int, ...] = ()
        self.segments: dict[str, PathNode] = {}

    def add(self, rule: UrlRule) -> None:
        """Insert a rule under this node. If two rules have the same path, the block rule takes precedence."""
        node, (*parent_segments, prefix) = self, rule.path.split("/")
        for segment in parent_segments:
            node = node.segments.setdefault(segment, PathNode())
        if rule.verdict == BLOCK or prefix not in node.rules:
            node.rules[prefix] = rule
            node.lengths = tuple(sorted({*node.lengths, len(prefix)}))

    def fitting(self, path: str) -> Iterator[UrlRule]:
        """Yield the rules whose path is a prefix of ``path``, from shortest to longest."""
        node = self
        for segment in path.split("/"):
            yield from filter(
                None, (node.rules.get(segment[:length]) for length in node.lengths)
            )
            if (node := node.segments.get(segment)) is None:
                return


class RuleTrie:
    """A host trie node with the rules for one host and the child nodes of its subdomains, keyed by label."""

    __slots__ = ("paths", "labels")

    def __init__(self, rules: Iterable[UrlRule] = ()):
        self.paths: PathNode | None = None
        self.labels: dict[str, RuleTrie] = {}
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or not host or path[:1] not in ("", "/"):
                raise ValueError(f"Not a rule: {verdict} {host}{path}")
            node, host = self, _lower_ascii(host)
            for label in reversed(host.split(".")):
                node = node.labels.setdefault(label, RuleTrie())
            node.paths = node.paths or PathNode()
            node.paths.add(UrlRule(verdict, host, path))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """Return the matching rule with the longest host, breaking ties by longest path, or None if none matches."""
        node, matches = self, [None]
        for label in reversed(host.split(".")):
            if (node := node.labels.get(label)) is None:
                break
            if node.paths:
                matches.extend(node.paths.fitting(path))
        return matches[-1]


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    bare_hosts: bool = False,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (null if none matches) and the ``verdict`` to every row.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and fragment.
    Hosts are matched as is, unless ``bare_hosts`` is set, which strips the user info, port and trailing dot.
    A URL that is null, empty or lacks ``://`` gets an empty host and path and the ``default`` verdict. If allow and
    block rules have the same host and path, block takes precedence. Long URLs and duplicate rows are handled normally,
    empty input gives empty output, and existing columns are preserved unless a new column has the same name.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}")
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"Rules of more than {MAX_RULE_CHARACTERS} characters in all are too many to broadcast"
        )
    trie = broadcast(pages_df.sparkSession, RuleTrie(rules))

    def classify_url(raw_url: str) -> tuple[str, str, str | None, str]:
        parts = HOST_AND_PATH.search(raw_url)
        host, path = (_lower_ascii(parts[1]), parts[2]) if parts else ("", "")
        lookup_host = (
            FINAL_DOT_AND_PORT.sub("", host.rpartition("@")[2]) if bare_hosts else host
        )
        rule = trie.value.longest_match(lookup_host, path)
        return (
            (host, path, rule.host + rule.path, rule.verdict)
            if rule
            else (host, path, None, default)
        )

    def classify_batch(urls: pa.Array) -> Columns:
        return list(zip(*map(classify_url, urls.to_pylist())))

    return with_computed_columns(
        pages_df,
        url,
        classify_batch,
        "host STRING, path STRING, rule STRING, verdict STRING",
    )


def _lower_ascii(text: str) -> str:
    return text.encode().lower().decode()
