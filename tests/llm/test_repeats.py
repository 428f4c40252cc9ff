import hashlib
import heapq
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from operator import mul

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import induced_sort, repeat_shards, repeats
from halfstar.llm.external import SpillQueue, Workspace
from halfstar.llm.induced_sort import descending_suffixes
from halfstar.llm.jobs import repeated_passages
from halfstar.llm.repeats import remove_repeats
from tests.llm.support import DOCUMENTS_SCHEMA, documents, prose, load_sample_table
from tests.support import NO_BROADCAST_CONF, frame, get_sample_dir, settings

REPETITIVE_BYTES = st.lists(
    st.builds(
        mul, st.sampled_from([b"a", b"b", b"c", b"ab", b"acb"]), st.integers(1, 9)
    )
).map(b"".join)


def brute_force_deduplicate(texts, min_bytes):
    """Yield the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + min_bytes]
        for text in encoded
        for i in range(len(text) - min_bytes + 1)
    )
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[text[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def brute_force_shared_spans(documents, ngram_size):
    """For each (id, text) pair, yield the word spans covered by n-grams that also occur in a different pair."""
    tokenized = [(text or "").encode().lower().split() for _, text in documents]
    docs_by_ngram = defaultdict(set)
    for document, words in zip(documents, tokenized):
        for i in range(len(words) - ngram_size + 1):
            docs_by_ngram[b" ".join(words[i : i + ngram_size])].add(document)
    for words in tokenized:
        shared_mask = bytearray(len(words))
        for i in range(len(words) - ngram_size + 1):
            if len(docs_by_ngram[b" ".join(words[i : i + ngram_size])]) > 1:
                shared_mask[i : i + ngram_size] = b"x" * ngram_size
        yield [match.span() for match in re.finditer(b"x+", shared_mask)]


def assert_equals_brute_force(df, min_bytes, ngram_size, **options):
    actual = remove_repeats(df, min_bytes, ngram_size, **options).collect()
    assert len(actual) == df.count()
    expected = list(brute_force_deduplicate([row.text for row in actual], min_bytes))
    assert [
        (list(map(tuple, row.removed_spans)), bytes(row.kept)) for row in actual
    ] == expected
    expected_shared = list(
        brute_force_shared_spans([(row.doc_id, row.text) for row in actual], ngram_size)
    )
    assert [
        list(map(tuple, row.shared_spans)) for row in actual
    ] == expected_shared and any(expected_shared)


@hypothesis_settings(deadline=None, max_examples=200)
@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=150).map(bytes)
    | REPETITIVE_BYTES,
    st.integers(1, 4),
    st.sampled_from([1, 2, 7, 1000]),
    st.sampled_from([8, 256, 1 << 20]),
)
def test_induced_sort_matches_naive_suffix_sort(
    pattern, num_copies, max_lcp, memory_bytes
):
    text = pattern * num_copies
    order = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    lcps = [
        len(os.path.commonprefix([text[a:], text[b:]])[:max_lcp])
        for a, b in zip(order, [*order[1:], len(text)])
    ]
    blocks = descending_suffixes(
        np.frombuffer(text, np.uint8), max_lcp, Workspace(memory_bytes)
    )
    assert [
        pair for block in blocks for pair in zip(block.positions, block.shared)
    ] == list(zip(order, lcps))


@pytest.mark.parametrize("cap", [3, 400])
@pytest.mark.parametrize("memory", [1 << 14, 1 << 20])
def test_in_memory_base_case_matches_fully_recursive_induced_sort(
    monkeypatch, cap, memory
):
    repetitive_text = " ".join(
        f"{prose(30, seed)} {prose(150, seed % 3)} {'ab' * seed}" for seed in range(30)
    )

    def sort_suffixes():
        blocks = descending_suffixes(
            np.frombuffer(repetitive_text.encode(), np.uint8), cap, Workspace(memory)
        )
        return np.hstack([np.stack(block) for block in blocks])

    in_memory_result = sort_suffixes()
    monkeypatch.setattr(induced_sort, "DOUBLED_BITS", 0)
    assert np.array_equal(in_memory_result, sort_suffixes())


def test_shard_sort_peak_memory_is_below_suffix_array_size():
    content = prose(100_000, 1).encode() * 2
    text = np.frombuffer(content, np.uint8)
    num_suffixes = 0
    tracemalloc.start()
    for block in descending_suffixes(text, 400, Workspace(256 * 1024)):
        num_suffixes += len(block.positions)
        larger, smaller = (
            content[i : i + 400] for i in (block.positions[0], block.followers[0])
        )
        lcp = (
            len(os.path.commonprefix([larger, smaller]))
            if block.positions[0] != block.followers[0]
            else 0
        )
        assert larger >= smaller and lcp == block.shared[0]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_suffixes == len(text) and peak_bytes < 8 * len(text)


def test_spill_queue_matches_in_memory_heap():
    rng = random.Random(1)
    queue = SpillQueue(Workspace(512))
    heap = []
    keys = rng.sample(range(100_000), 3000)
    while keys or heap:
        batch, keys = sorted(keys[:40]), keys[40:]
        queue.push(np.array([batch, [-key for key in batch]], np.int64))
        heap = list(heapq.merge(heap, batch))
        smallest = queue.peek(rng.randint(1, 40))
        queue.pop(count := smallest.shape[1])
        assert count and smallest[0].tolist() == (-smallest[1]).tolist() == heap[:count]
        heap = heap[count:]
    assert not queue.peek(1).size


def test_job_matches_brute_force(spark):
    docs_pdf = load_sample_table("documents").sort_values("doc_id")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, text, (spans, kept) in zip(
            docs_pdf.doc_id, docs_pdf.text, brute_force_deduplicate(docs_pdf.text, 400)
        )
    ]
    actual = sorted(repeated_passages(spark, get_sample_dir("sf0.001")).collect())
    assert [row[:5] for row in actual] == expected
    cleaned_texts = [
        kept.decode(errors="replace")
        for _, kept in brute_force_deduplicate(docs_pdf.text, 400)
    ]
    assert [row.cleaned_text for row in actual] == cleaned_texts
    shared_spans = list(
        brute_force_shared_spans(list(zip(docs_pdf.doc_id, docs_pdf.text)), 51)
    )
    assert [row.n_shared_words for row in actual] == [
        sum(end - start for start, end in spans) for spans in shared_spans
    ]
    assert [row.duplicated for row in actual] == [
        bool(row[3] or spans) for row, spans in zip(expected, shared_spans)
    ]


def test_exact_duplicates_are_not_removed_without_suffix_sort(spark, monkeypatch):
    monkeypatch.setattr(repeat_shards, "descending_suffixes", lambda *args: [])
    df = documents(
        spark,
        [prose(200, 1)] * 3
        + [f"{prose(9, seed)} {prose(200, 1)}" for seed in range(2, 6)],
    )
    assert (
        remove_repeats(df, shard_bytes=4096).filter("size(removed_spans) > 0").isEmpty()
    )


def test_runs_from_split_routes_are_merged_without_data_loss(spark, monkeypatch):
    depths, original_fn = [], repeats.routed_pieces
    monkeypatch.setattr(
        repeats,
        "routed_pieces",
        lambda texts, routing: depths.append(routing.depth)
        or original_fn(texts, routing),
    )
    rng, passage = random.Random(3), prose(4, 0)
    two_letter_texts = [
        "".join(rng.choices("ab", [6, 1], k=rng.randrange(300))) for _ in range(60)
    ]
    shared_passage_texts = [
        f"{prose(3, seed % 50)} {passage} {prose(3, seed % 41)}"
        for seed in range(1, 70)
    ]
    two_word_texts = [" ".join(text[:90]) for text in two_letter_texts[:30]]
    with settings(spark, NO_BROADCAST_CONF):
        df = documents(spark, two_letter_texts + shared_passage_texts + two_word_texts)
        assert_equals_brute_force(df, 24, 15, shard_bytes=1024, memory_bytes=2048)
    assert depths == [0, 1, 2]


def test_handles_edge_cases(spark):
    long_text = prose(30_000, 1)
    passage = prose(200, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 400),
        (4, "b" * 401),
        (5, "é€" * 3000),
        (6, long_text + long_text[1000:1500]),
        (7, f"<{passage[:400]}>{passage[500:899]}>"),
        (7, f"[{passage[:400]}]{passage[500:899]}]"),
        *[(8, prose(100, 3))] * 2,
        (None, prose(100, 4)),
        (None, prose(100, 4)[:300]),
        (None, prose(100, 4)[300:600]),
    ]
    conflicting_columns = (
        "kept",
        "_doc",
        "_sought__doc",
        "_removed_spans",
        "shared_spans",
        "owner",
        "rule",
    )
    df = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(0) for name in conflicting_columns}
    )
    assert_equals_brute_force(df, 400, 51)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_minimum_length_repeats_do_not_cross_document_boundaries(spark):
    assert_equals_brute_force(
        documents(spark, ["ab", "cd", "bc", "xxx", "p q", "r", "q r", "P\nQ"]), 2, 2
    )
