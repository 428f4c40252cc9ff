import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.shingles import shingle_sets
from halfstar.llm.token_groups import TokenGroup, covering_keys, part_keys
from halfstar.llm.words import NON_WHITESPACE_MASK, hash_words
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


@pytest.fixture
def visits(monkeypatch):
    """Record the `opened` flag of every row returned by `JaccardJoin.visit`."""
    opened_flags = []
    original_visit = JaccardJoin.visit

    def spy_visit(*args):
        result_df = original_visit(*args)
        opened_flags.extend(row.opened for row in result_df.collect())
        return result_df

    monkeypatch.setattr(JaccardJoin, "visit", spy_visit)
    return opened_flags


def test_word_hashes_match_only_for_equal_lowercased_words():
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices("aA\0é", [9, 1, 1, 1], k=rng.randint(1, 40)))
        for _ in range(5000)
    ]
    tokens += ["x" * 8 + "y" * 8, "y" * 8 + "x" * 8]
    hashes, offsets = hash_words(
        pa.array([" ".join(tokens[:9]), None, *tokens[9:]]), NON_WHITESPACE_MASK
    )
    lowered = [word.lower() for word in tokens]
    assert list(offsets[:4]) == [0, 9, 9, 10]
    assert (
        len(set(zip(hashes.tolist(), lowered, strict=True)))
        == len(set(lowered))
        == len(set(hashes.tolist()))
    )


def test_token_group_computes_union_and_per_member_overlap():
    texts = [
        " ".join(mutate_words(words(90, 1), changes, changes))
        for changes in range(0, 60, 6)
    ]
    query, *members = shingle_sets(pa.array(texts[::-1]), 2).each()
    group = TokenGroup.of(shingle_sets(pa.array(texts[-2::-1]), 2))
    assert len(group.overlap(query)) == len(set(query) & set(np.concatenate(members)))
    assert list(group.open(group.overlap(query))) == [
        len(set(query) & set(member)) for member in members
    ]


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)])
def test_sets_at_threshold_share_required_part_keys(threshold):
    for size in range(10, 400):
        min_size = -(-size * threshold.numerator // threshold.denominator)
        texts = pa.array(
            [" ".join(words(size, size)[:count]) for count in (min_size, size)]
        )
        set_ids, min_matches, keys, offsets = part_keys(
            shingle_sets(texts, 1), threshold
        )
        key_sets = [set(keys[start:end]) for start, end in pairwise(offsets)]
        pairs = [
            (a, b)
            for a, b in combinations(range(len(key_sets)), 2)
            if set_ids[a] != set_ids[b]
        ]
        assert any(
            len(key_sets[a] & key_sets[b]) >= max(min_matches[a], min_matches[b], 1)
            for a, b in pairs
        )


@pytest.mark.parametrize("threshold, values", [(0.9, {}), (0.8, NO_BROADCAST_CONF)])
def test_pairs_counts_and_classes_match_brute_force(spark, visits, threshold, values):
    base = words(120, 1)
    variants = [
        mutate_words(base, changes, seed)
        for seed, changes in enumerate([1, 2, 3, 4, 5] * 12)
    ]
    windows = [words(400, 2)[start : start + 100] for start in range(0, 300, 5)]
    prefixes = [words(150, 3)[:size] for size in range(1, 150, 4)]
    docs = (
        variants
        + [mutate_words(doc, 2, 500 + i) for i, doc in enumerate(variants)]
        + windows
        + prefixes
        + [base] * 80
    )
    texts = [" ".join(doc) for doc in random.Random(1).sample(docs, len(docs))]
    sets = [shingles(text, 3) for text in texts]
    scores = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
    }
    similar = {pair: score for pair, score in scores.items() if score >= threshold}
    originals = {
        doc_id: sets.index(shingle_set) for doc_id, shingle_set in enumerate(sets)
    }
    degrees = Counter(doc_id for pair in similar for doc_id in pair)

    with settings(spark, values):
        join = JaccardJoin.build(documents(spark, texts), 3, threshold, group_places=5)
        assert dict(
            join.classes().drop("n_shingles").collect()
        ) == find_connected_components(originals, similar)
        assert dict(join.originals().collect()) == originals
        assert dict(join.link_counts().collect()) == {
            doc_id: degrees[doc_id] for doc_id in originals
        }
        expected_pairs = [
            (a, b, score)
            for (a, b), score in similar.items()
            if (a, b) == (originals[a], originals[b])
        ]
        assert to_multiset(join.pairs()) == Counter(expected_pairs)
    assert 0 < np.mean(visits) < 0.8


def test_near_duplicates_and_boilerplate_need_few_visits(spark, visits):
    base, boilerplate = words(200, 1), prose(170, 2)
    near_duplicates = [
        " ".join(mutate_words(base, seed % 7, seed)) for seed in range(600)
    ]
    texts = near_duplicates + [
        f"{boilerplate} {prose(20, 5000 + i)}" for i in range(300)
    ]
    classes = JaccardJoin.build(
        documents(spark, texts), 3, 0.9, group_places=8
    ).classes()
    sets = [frozenset(map(hash, shingles(text, 3))) for text in texts]
    similar = [
        (a, b)
        for a, b in combinations(range(900), 2)
        if 19 * len(sets[a] & sets[b]) >= 18 * len(sets[a])
    ]
    assert dict(classes.drop("n_shingles").collect()) == find_connected_components(
        range(900), similar
    )
    assert len(visits) < 2 * len(texts)


def test_edge_case_rows(spark):
    long_doc = words(60_000, 3)
    short_doc = words(20, 4)
    rows = [
        (1, None, 1),
        (2, "", 2),
        (3, " \n", 3),
        (4, "Ein\tÄ", 4),
        (5, "ein Ä", 4),
        (6, "ein ä", 6),
        (7, " ".join(long_doc), -8),
        (-8, " ".join(mutate_words(long_doc, 500, 1)), -8),
        (9, " ".join(long_doc[:50_000]), 9),
        (10, " ".join(short_doc), 10),
        (11, " ".join(short_doc[:18]), 10),
        (11, "another text", 11),
        (12, " ".join(short_doc[3:]), 12),
        *[(13, "twice", 13)] * 2,
        (None, "twice", 13),
        (None, " ".join([*short_doc, "more"]), 10),
        (None, "alone", None),
    ]
    df = frame(spark, [row[:2] for row in rows], DOCUMENTS_SCHEMA)
    name_collision_df = df.withColumns(
        {name: F.lit("x") for name in ("size", "group", "variant", "component_id")}
    )
    expected = Counter(
        (doc_id, len(shingles(text, 1)), root) for doc_id, text, root in rows
    )
    assert (
        to_multiset(JaccardJoin.build(name_collision_df, 1, 0.9).classes()) == expected
    )


def test_empty_input(spark):
    join = JaccardJoin.build(documents(spark, []))
    assert (
        join.classes().collect()
        == join.pairs().collect()
        == join.link_counts().collect()
        == []
    )


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        JaccardJoin.build(documents(spark, []), **options)


@pytest.mark.parametrize("strength", [1, 3, 5])
def test_similar_sets_always_share_a_covering_key(strength):
    pairs = [(words(size, size), size // 10) for size in range(10, 700)]
    texts = pa.array(
        [
            " ".join(doc)
            for full, num_dropped in pairs
            for doc in (full, full[num_dropped:])
        ]
    )
    set_ids, keys = covering_keys(shingle_sets(texts, 1), Fraction(9, 10), strength)
    key_sets = [
        set(doc_keys)
        for doc_keys in np.split(keys, set_ids.searchsorted(range(1, len(texts))))
    ]
    assert all(
        full_keys & suffix_keys
        for full_keys, suffix_keys in zip(key_sets[::2], key_sets[1::2])
    )


def test_visits_scale_near_linearly_on_templated_documents(spark, monkeypatch):
    visit_counts = []
    original_visit = JaccardJoin.visit

    def spy_visit(join, df, reporter):
        visit_counts[-1] += df.count()
        return original_visit(join, df, reporter)

    monkeypatch.setattr(JaccardJoin, "visit", spy_visit)
    for count in (1000, 2000):
        texts = generate_templated_texts(count)
        texts += [
            " ".join(mutate_words(texts[i].split(), 3 + i % 2, i))
            for i in range(count // 20)
        ]
        visit_counts.append(0)
        classes = JaccardJoin.build(
            documents(spark, texts), 3, 0.9, group_places=32
        ).classes()
        expected = find_connected_components(
            range(len(texts)), find_similar_pairs(texts, 3, 90)
        )
        assert dict(classes.select("doc_id", "component_id").collect()) == expected
    assert visit_counts[1] <= 2.5 * visit_counts[0]


def test_finds_all_templated_document_pairs_with_near_linear_visits(spark):
    visit_counts = []
    for count in (1000, 2000):
        texts = generate_templated_texts(count)
        texts += [
            " ".join(mutate_words(texts[i % 30].split(), 1 + i % 4, i))
            for i in range(count // 10)
        ]
        similar = [tuple(pair) for pair in find_similar_pairs(texts, 3, 90)]
        degrees = Counter(doc_id for pair in similar for doc_id in pair)
        join = JaccardJoin.build(documents(spark, texts), 3, 0.9, group_places=32)
        assert similar and to_multiset(join.pairs().drop("similarity")) == Counter(
            similar
        )
        assert dict(join.link_counts().collect()) == {
            doc_id: degrees[doc_id] for doc_id in range(len(texts))
        }
        visit_counts.append(join._all_visits.count())
    assert visit_counts[1] <= 2.5 * visit_counts[0]
