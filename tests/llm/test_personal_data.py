"""Tests for PII detection and masking. All addresses and numbers here, including obfuscated forms, are synthetic."""

import hashlib
import re
from collections import Counter

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.deobfuscation import PREFILTER_PATTERN
from halfstar.llm.jobs import personal_data_report
from halfstar.llm.personal_data import find_pii, find_spans, mask_pii
from tests.llm.support import documents, load_sample_table
from tests.support import to_multiset, get_sample_dir


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    return (
        sum(
            sum(digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def plain_spans(text):
    rules = REFERENCE_RULES.items()
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(AT)example.org"),
        ("email", "jane.doe at example.org"),
        ("email", "jane @ example[.]org"),
        ("email", "jаnе＠ехаmрlе．оrg"),
        ("email", "jane\u200b@exam\xadple.org"),
        ("email", "jane  AT  example  DOT  org"),
        ("email", "jane_at_example_dot_org"),
        ("email", "jane-at-example-dot-org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "4111-1l11-1111-111 One"),
        ("card", "vier" + " eins" * 15),
        ("card", "four" + ", one" * 15),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("phone", "plus one two zero two five five five 0142"),
        ("phone", "+١ (2O2) 555–0142"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "😀\u200b one [at] ﬁve: "
    assert find_spans(f"{prefix}{disguise}; two") == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at noon.",
        "one or two dot points",
        "un deux trois",
        "256.1.1.1",
        "4111 1111 1111 1112",
        "We met at the dot matrix printer.",
        "Look at polka-dot-dresses for stay-at-home days.",
    ],
)
def test_text_without_pii_has_no_spans(text):
    assert find_spans(text) == []


FRAGMENTS = [
    *"a.@+- _(0０о\u200b",
    *"a.bc|25|1.2|4111111111111111| at | AT | dot |[at]|one|un un un".split("|"),
]
FRAGMENTS += ["_at_", "-dot-", "oh, oh, oh", "double "]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=20).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == plain_spans(text)
    assert not spans or pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()


def test_job_matches_reference_patterns(spark):
    expected = Counter()
    table = load_sample_table("documents", "sf0.01")
    for doc_id, spans in zip(table.doc_id, map(plain_spans, table.text)):
        serialized, counts = ",".join("%s:%d:%d" % span for span in spans), Counter(
            kind for kind, _, _ in spans
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected[
            doc_id, *(counts[kind] for kind in REFERENCE_RULES), digest, serialized
        ] += 1
    assert (
        to_multiset(personal_data_report(spark, get_sample_dir("sf0.01"))) == expected
    )


def test_edge_case_rows(spark):
    long_text = " ".join(
        fragment * 100_000 for fragment in ("a", "9", "1 ", "a.", " at ", "one ")
    )
    cases = [
        (None, None, 0),
        ("", "", 0),
        (f"{long_text}: a@example.org", f"{long_text}: [EMAIL]", 1),
        *[("😀 a@192.0.2.1, b (at) example.org", "😀 [EMAIL], [EMAIL]", 3)] * 2,
    ]
    df = documents(spark, [case[0] for case in cases]).withColumn("spans", F.lit("x"))
    assert to_multiset(mask_pii(df)) == Counter(
        (doc_id, case[1], "x") for doc_id, case in enumerate(cases)
    )
    result = find_pii(df).orderBy("doc_id").collect()
    assert [len(row.spans) for row in result] == [case[2] for case in cases]
    assert find_pii(df.limit(0)).collect() == []
