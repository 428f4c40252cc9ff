import pytest

from halfstar.llm import sieve
from halfstar.llm.near_duplicates import remove_near_duplicates
from halfstar.llm.repeats import remove_repeats
from halfstar.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable, lookup
from tests.llm.support import documents, prose
from tests.support import to_multiset, frame, settings

TWO_BITMAP_BROADCAST_CONF = {BROADCAST_LIMIT_SETTING: str(2 * sieve.BITMAP_BYTES)}


@pytest.fixture(scope="module")
def rows(spark):
    doc_ids = [*range(-5000, 5000), None, None, 0, 1]
    return frame(
        spark,
        [(doc_id, str(doc_id), "x") for doc_id in doc_ids],
        "doc_id INT, text STRING, _bitmap STRING",
    )


@pytest.fixture(scope="module")
def table(spark):
    lookup_rows = [
        (doc_id, f"mark {doc_id}") for doc_id in (*range(-5000, 5000, 10), None)
    ]
    return LookupTable.stage(
        frame(spark, lookup_rows, "doc_id BIGINT, mark STRING"), "doc_id"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filtered_lookup_matches_plain_join(spark, rows, table, how):
    expected_df = lookup(rows, table, how=how)
    with settings(spark, TWO_BITMAP_BROADCAST_CONF):
        actual_df = sieve.bloom_filtered_lookup(rows, table, how)
        assert actual_df.dtypes == expected_df.dtypes and to_multiset(
            actual_df
        ) == to_multiset(expected_df)


@pytest.mark.parametrize(
    "limit, fewest, most", [(2 * sieve.BITMAP_BYTES, 1003, 1100), (100, 10_004, 10_004)]
)
def test_unmatched_rows_are_pruned_when_bloom_filter_fits_broadcast_limit(
    spark, rows, table, monkeypatch, limit, fewest, most
):
    monkeypatch.setattr(sieve, "lookup", lambda df, *_, **__: df)
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert (
            fewest <= sieve.bloom_filtered_lookup(rows, table, "inner").count() <= most
        )


def test_near_duplicate_and_repeat_removal_are_exact_with_bloom_filter(spark):
    texts = [prose(30 + i // 600, i % 600) for i in range(850)]
    with settings(spark, TWO_BITMAP_BROADCAST_CONF):
        deduplicated_df = remove_near_duplicates(documents(spark, texts))
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
            range(600)
        )
        span_counts_df = remove_repeats(
            documents(spark, texts), min_bytes=100
        ).selectExpr("doc_id", "size(removed_spans)")
        assert to_multiset(span_counts_df) == {
            (doc_id, int(doc_id % 600 < 250)): 1 for doc_id in range(850)
        }
