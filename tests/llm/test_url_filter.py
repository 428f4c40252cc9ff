from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import url_filter
from halfstar.llm.jobs import CRAWL_RULES
from halfstar.llm.url_filter import ALLOW, BLOCK, UrlRule, RuleTrie, classify_urls
from tests.support import to_multiset, frame

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.just("") | st.text("xy/", max_size=4).map("/".__add__)


@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), hosts, paths), max_size=30
    ),
    hosts,
    paths,
)
def test_trie_matches_linear_scan(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    expected = max(
        matching_rules,
        key=lambda rule: (len(rule.host), len(rule.path), rule.verdict == BLOCK),
        default=None,
    )
    assert RuleTrie(rules).longest_match(host, path) == expected


def test_handles_edge_cases(spark):
    long_path = "/de" + "/a" * 50_000
    expected = [
        (None, "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        ("example.org/", "", "", None, BLOCK),
        ("http://example.org", "example.org", "", None, BLOCK),
        ("http://example.org?/es/", "example.org", "", None, BLOCK),
        (
            "http://Ä.Example.ORG/en/12#top",
            "Ä.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        *[("x://com/fr/?to=y://org/", "com", "/fr/", "com/fr/", ALLOW)] * 2,
        (f"http://a.com{long_path}", "a.com", long_path, "com/de/", BLOCK),
    ]
    urls_df = frame(spark, [row[:1] for row in expected], "url STRING").withColumn(
        "HOST", F.lit(1)
    )
    assert to_multiset(classify_urls(urls_df, CRAWL_RULES, default=BLOCK)) == Counter(
        expected
    )
    assert classify_urls(urls_df.limit(0), CRAWL_RULES).collect() == []
    assert to_multiset(classify_urls(urls_df, []).select("rule", "verdict")) == {
        (None, ALLOW): len(expected)
    }


def test_bare_hosts_strips_userinfo_port_and_trailing_dot(spark):
    urls_df = frame(spark, [("http://me@example.org.:8080/es/",)], "url STRING")
    assert [
        classify_urls(urls_df, CRAWL_RULES, bare_hosts=enabled).first().verdict
        for enabled in (False, True)
    ] == [ALLOW, BLOCK]


def test_rejects_malformed_and_oversized_rules(spark, monkeypatch):
    with pytest.raises(ValueError, match="Not a rule"):
        RuleTrie([UrlRule(BLOCK, "org", "es")])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 10)
    with pytest.raises(ValueError, match="broadcast"):
        classify_urls(frame(spark, [], "url STRING"), CRAWL_RULES)
