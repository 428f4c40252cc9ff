import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import components, crowds, near_duplicates
from halfstar.llm.minhash import MinHash
from halfstar.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from halfstar.llm.shingles import shingle_sets
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    mutate_words,
    prose,
    shingles,
    find_similar_pairs,
    find_connected_components,
    generate_templated_texts,
    words,
)
from tests.support import NO_BROADCAST_CONF, to_multiset, frame, settings


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_estimates_are_corrected_for_random_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for overlap in (0, 100, 180):
        unions = [words(400 - overlap, seed) for seed in range(60)]
        texts = pa.array(
            [" ".join(doc) for union in unions for doc in (union[:200], union[-200:])]
        )
        signatures = minhash.signatures(minhash.minima(minhash.shingle_sets(texts)))
        assert signatures[0].nbytes * 8 == minhash.hashes * bits
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert estimates.mean() == pytest.approx(overlap / (400 - overlap), abs=0.03)


def test_pairs_at_threshold_pass_banding_and_estimate_filters():
    minhash = MinHash(shingle_words=1, threshold=0.85)
    texts = pa.array(
        [" ".join(words(20, seed)[:size]) for seed in range(3000) for size in (17, 20)]
    )
    minima = minhash.minima(minhash.shingle_sets(texts))
    keys = minhash.band_keys(minima)
    signatures = minhash.signatures(minima)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert np.mean(keys[::2] == keys[1::2]) == pytest.approx(
        0.85**minhash.band_rows, abs=0.01
    )
    assert (
        minhash.estimate(signatures[::2], signatures[1::2]) >= minhash.lowest_estimate
    ).all()


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0}, {"threshold": 0.05}, {"bits": 3}, {"shingle_words": 0}],
)
def test_rejects_invalid_minhash_options(options):
    with pytest.raises(ValueError):
        MinHash(**options)


def test_large_buckets_with_small_blocks_match_brute_force(spark):
    base = words(120, 1)
    variants = [
        mutate_words(base, changes, seed)
        for seed, changes in enumerate([1, 2, 3, 4, 5] * 12)
    ]
    windows = [words(400, 2)[start : start + 100] for start in range(0, 300, 6)]
    docs = (
        variants
        + [mutate_words(doc, 2, 500 + i) for i, doc in enumerate(variants)]
        + windows
        + [base] * 80
    )
    texts = [" ".join(doc) for doc in random.Random(1).sample(docs, len(docs))]
    sets = [shingles(text, 3) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    similar = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    }

    with settings(spark, NO_BROADCAST_CONF):
        classes, edges_df = find_near_duplicates(
            documents(spark, texts), MinHash(3, 0.85), block_places=12
        )
        actual = dict(classes.select("doc_id", "component_id").collect())
        verified_edges = edges_df.collect()
    assert actual == find_connected_components(range(len(texts)), similar)
    assert {(edge.other_id, edge.doc_id) for edge in verified_edges} <= similar


def test_documents_sharing_only_boilerplate_skip_blockwise_comparison(
    spark, monkeypatch
):
    boilerplate = prose(75, 1)
    texts = [f"{boilerplate} {prose(25, 100 + i)}" for i in range(300)]
    texts += [f"{texts[i]} more" for i in range(5)]
    tiled_ids = set()

    def spy_suspects(minhash, hot_bucket_df, block_size):
        tiled_ids.update(row.doc_id for row in hot_bucket_df.collect())
        return crowds.suspects(minhash, hot_bucket_df, block_size)

    monkeypatch.setattr(near_duplicates, "suspects", spy_suspects)
    classes = find_near_duplicates(documents(spark, texts), block_places=12).classes
    assert dict(classes.select("doc_id", "component_id").collect()) == {
        doc_id: doc_id % 300 for doc_id in range(305)
    }
    assert {doc_id % 300 for doc_id in tiled_ids} <= set(range(5))


def assert_templated_documents_equal_brute_force(spark, count, **options):
    texts = generate_templated_texts(count)
    texts += [
        " ".join(mutate_words(texts[i].split(), 5 + i % 2, i))
        for i in range(count // 20)
    ]
    similar = find_similar_pairs(texts, 3, 85)
    assert len(similar) >= count // 40
    classes = find_near_duplicates(
        documents(spark, texts), MinHash(3, 0.85), **options
    ).classes
    assert dict(
        classes.select("doc_id", "component_id").collect()
    ) == find_connected_components(range(len(texts)), similar)


def test_tile_rows_scale_near_linearly_on_templated_documents(spark, monkeypatch):
    row_counts, original_tiles = [], crowds._tiles
    monkeypatch.setattr(
        crowds,
        "_tiles",
        lambda *args: row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    for count in (2000, 4000):
        assert_templated_documents_equal_brute_force(spark, count)
    assert row_counts[1] <= 2.5 * row_counts[0]


def test_repeated_rebanding_of_hot_buckets_preserves_components(spark, monkeypatch):
    layouts, original_layout = [], crowds._layout
    monkeypatch.setattr(
        crowds,
        "_layout",
        lambda *args: layouts.append(original_layout(*args)) or layouts[-1],
    )
    assert_templated_documents_equal_brute_force(spark, 1000, block_places=8)
    assert (
        len(layouts) > 2
        and layouts[-1].stats["tile_rows"] < layouts[0].stats["tile_rows"] / 2
    )


def test_longer_bands_preserve_false_negative_bound():
    minhash = MinHash(shingle_words=1, threshold=0.85)
    sets = minhash.shingle_sets(
        pa.array(
            [
                " ".join(words(20, seed)[:size])
                for seed in range(500)
                for size in (17, 20)
            ]
        )
    )
    np.testing.assert_array_equal(
        minhash.banding.keys(sets), minhash.band_keys(minhash.minima(sets))
    )
    banding = minhash.banding.longer(4).longer(6)
    keys = banding.keys(sets)
    assert (1 - 0.85**banding.rows) ** banding.bands <= minhash.miss_rate
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert np.mean(keys[::2] == keys[1::2]) == pytest.approx(
        0.85**banding.rows, abs=0.005
    )


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    texts = [
        " ".join(words(size, 1)[start:])
        for size in (1, 31, 33, 64, 70, 300, 5000)
        for start in (0, size // 9)
    ]
    sets = [shingles(text, 1) for text in texts]
    pairs = np.indices((len(texts),) * 2).reshape(2, -1)
    bounds = crowds.difference_lower_bounds(
        *crowds.parity_bitmaps(shingle_sets(pa.array(texts), 1)), pairs
    )
    exact = np.array([len(sets[a] ^ sets[b]) for a, b in pairs.T])
    is_similar = pairs[0] // 2 == pairs[1] // 2
    assert (bounds <= exact).all() and bounds[is_similar].sum() > 0.9 * exact[
        is_similar
    ].sum()


def test_edge_case_rows(spark):
    long_doc = words(60_000, 3)
    short_doc = words(20, 4)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Ein\tÄ"),
        (5, "ein Ä"),
        (6, "ein ä"),
        (7, " ".join(long_doc)),
        (-8, " ".join(mutate_words(long_doc, 500, 1))),
        (9, " ".join(long_doc[:40_000])),
        (10, " ".join(short_doc)),
        (11, " ".join(short_doc[:17])),
        (12, " ".join(short_doc[4:])),
        (13, "twice"),
        (13, "twice"),
        (None, "twice"),
    ]
    name_collision_df = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("x") for name in ("kept", "hub", "node")}
    )
    classes = find_near_duplicates(name_collision_df, MinHash(1, 0.85)).classes
    roots = {5: 4, 7: -8, 11: 10}
    expected = [
        (doc_id, len(shingles(text, 1)), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, text in rows
    ]
    assert to_multiset(classes.drop("original_id")) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(200, 5)
    rows = [
        *[(1, text, "a")] * 2,
        (2, text + " more", "b"),
        (3, "a b", None),
        (4, "A  B", "c"),
        (5, None, "d"),
    ]
    deduplicated_df = remove_near_duplicates(
        frame(spark, rows, f"{DOCUMENTS_SCHEMA}, kept STRING")
    )
    assert to_multiset(deduplicated_df) == Counter([rows[0], rows[3], rows[5]])


def test_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_converge_with_small_batches(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_CONTRACTION", 1)
    nodes = random.Random(2).sample(range(-100, 100), 120)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], node) for node in nodes[61:]),
        (nodes[0], nodes[1]),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        roots = components.connected_components(
            frame(spark, edges, "node BIGINT, other BIGINT")
        )
    assert to_multiset(roots.frame) == Counter(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
