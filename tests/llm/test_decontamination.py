import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.llm import decontamination
from halfstar.llm.decontamination import (
    BLOCK_BYTES,
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tests.llm.support import DOCUMENTS_SCHEMA, documents, prose
from tests.support import to_multiset, frame

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def generate_small_vocab_documents(count, lengths, seed):
    rng = random.Random(seed)
    return [rng.choices("abcde", k=rng.choice(lengths)) for _ in range(count)]


TEXTS = generate_small_vocab_documents(40, range(40), 1)
ITEMS = [*generate_small_vocab_documents(12, range(2, 30), 2), ["unseen", "a", "b"]]


@pytest.fixture
def tables(spark):
    items = [(item_id, " ".join(item)) for item_id, item in enumerate(ITEMS)]
    return documents(spark, [", ".join(text).upper() for text in TEXTS]), frame(
        spark, items, BENCHMARK_SCHEMA
    )


def places(tokens, phrase):
    return [i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_hits_match_brute_force(tables, block_bytes):
    results = find_contamination(*tables, window=4, block_bytes=block_bytes).collect()
    assert len(results) == len(TEXTS)
    for row in results:
        ngrams = [
            (str(item_id), item[start : start + 4])
            for item_id, item in enumerate(ITEMS)
            for start in range(max(len(item) - 3, 1))
        ]
        hits = [
            (item_id, range(start, start + len(ngram)))
            for item_id, ngram in ngrams
            for start in places(TEXTS[row.doc_id], ngram)
        ]
        hit_positions = sorted({pos for _, span in hits for pos in span})
        assert [pos for span in row.hit_spans for pos in range(*span)] == hit_positions
        assert (row.n_words, row.n_hit) == (len(TEXTS[row.doc_id]), len(hit_positions))
        assert row.item_ids == sorted({item_id for item_id, _ in hits})


def test_longest_matches_agree_with_brute_force(tables):
    expected = Counter()
    for item_id, item in enumerate(ITEMS):
        for start in range(len(item)):
            prefixes = (item[start:end] for end in range(len(item), start, -1))
            texts = list(enumerate(TEXTS))
            matches = (
                (len(prefix), doc_id, pos)
                for prefix in prefixes
                for doc_id, text in texts
                for pos in places(text, prefix)
            )
            if longest := next(matches, None):
                expected[str(item_id), start, *longest] = 1
    assert (
        to_multiset(
            longest_matches(tables[0].repartition(3), tables[1], block_bytes=250)
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    item = prose(12, 1)
    benchmark_df = frame(
        spark,
        [(9, item), (9, item), (10, item), (None, "É 42"), (3, None), (4, "?!")],
        BENCHMARK_SCHEMA,
    )
    rows = [
        (1, None, 0, 0, ()),
        (2, "", 0, 0, ()),
        (3, f"{prose(200_000, 2)} {item}", 200_012, 12, ("10", "9")),
        (4, prose(9, 1), 9, 0, ()),
        (5, item.removeprefix(prose(9, 1)), 3, 0, ()),
        *[(None, "É-42, é 42", 4, 2, ("",))] * 2,
    ]
    conflicting_cols_df = frame(
        spark, [row[:2] for row in rows], DOCUMENTS_SCHEMA
    ).withColumns({"n_hit": F.lit(-1), "row": F.lit(-2)})
    results = find_contamination(conflicting_cols_df, benchmark_df).collect()
    actual = (
        (row.doc_id, row.text, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in results
    )
    assert Counter(actual) == Counter(rows)
    assert to_multiset(
        remove_contaminated(conflicting_cols_df, benchmark_df)
    ) == Counter((*row[:2], -1, -2) for row in rows if not row[3])
    assert remove_contaminated(
        conflicting_cols_df, benchmark_df.limit(0)
    ).count() == len(rows)
    assert remove_contaminated(conflicting_cols_df.limit(0), benchmark_df).count() == 0


def test_null_item_ids_are_distributed_across_blocks(spark):
    items_df = frame(
        spark,
        [(None, prose(15, seed)) for seed in range(200)],
        "item_id STRING, text STRING",
    )
    block_sizes = [
        block.count() for block in decontamination._split_benchmark(items_df, 6000)
    ]
    assert sum(block_sizes) == 200 and max(block_sizes) < 100
