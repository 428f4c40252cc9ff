import math

import numpy as np
import pytest

from halfstar.operators import profile
from halfstar.operators.sketches import count_frequent_keys
from tests.support import frame


def test_median_averages_middle_values_and_ignores_non_finite(spark):
    df = frame(
        spark,
        [(value,) for value in (1.0, 2.0, 3.0, 6.0, None, math.nan, -math.inf)],
        "x DOUBLE",
    )
    assert profile.summarize(df, "x").collect() == [(4, 1, 6, 3, 2.5)]
    assert profile.summarize(df.filter("x IS NULL"), "x").collect() == [
        (0, None, None, None, None)
    ]


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_median_of_large_input_is_exact_after_range_narrowing(spark, monkeypatch, by):
    monkeypatch.setattr(profile, "MAX_MEDIAN_VALUES", 3)
    rng = np.random.default_rng(1)
    half_zeros = [0.0] * 500 + [*rng.random(500)]
    groups = {
        "even": rng.normal(size=2000),
        None: rng.normal(size=1001),
        "hot": half_zeros,
    }
    df = frame(
        spark,
        [(kind, float(x)) for kind, group in groups.items() for x in group],
        "kind STRING, x DOUBLE",
    )
    values_by_key = (
        {(kind,): group for kind, group in groups.items()}
        if by
        else {(): np.concatenate([*groups.values()])}
    )
    result = {
        row[: len(by)]: row[len(by) :]
        for row in profile.summarize(df, "x", by).collect()
    }
    assert result == {
        key: pytest.approx(
            (len(group), min(group), max(group), np.mean(group), np.median(group)),
            abs=1e-12,
        )
        for key, group in values_by_key.items()
    }


@pytest.mark.parametrize(
    "means, expected",
    [
        ([(3, 1), (61, 20), (153, 50), (33, 10)], {30: 2, 31: 1, 32: 0, 33: 1}),
        ([(13, 4), (33, 10)], {33: 2}),
        ([(13, 4), (26, 8)], {33: 2}),
        ([(13, 4), (69, 20)], {33: 1, 34: 1}),
        ([], {}),
    ],
)
def test_histogram_bins_are_right_closed_and_first_bin_includes_lower_edge(
    spark, means, expected
):
    bins_df = profile.histogram(
        frame(spark, means, "total INT, size INT"), "total", per_star=10, count="size"
    )
    assert dict(bins_df.select("bin_no", "n").collect()) == expected


def test_popularity_ties_are_broken_by_key_with_nulls_last(spark):
    counts_df = frame(spark, [(10, 2), (None, 2), (50, 6), (9, 2)], "key INT, n BIGINT")
    curve_df = (
        profile.popularity_curves({"movie": counts_df})
        .orderBy("nr")
        .select("key_value", "nr", "mean_count")
    )
    assert curve_df.collect() == [("50", 1, 3), ("9", 2, 3), ("10", 3, 3), (None, 4, 3)]


def test_frequent_keys_are_found_in_high_cardinality_column(spark):
    key_expr = "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS k"
    df = spark.range(0, 20_000, numPartitions=7).selectExpr(key_expr)
    counts = dict(count_frequent_keys(df, "k", share=0.02).collect())
    assert (counts[None], counts[-1]) == (400, 400)
    assert len(counts) <= 100
