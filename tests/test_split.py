from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings as hypothesis_settings, strategies as st
from pyspark.sql import functions as F

from halfstar.functions.stars import STAR_SCALE
from halfstar.operators import rows, split
from halfstar.plans.splits_sql import THREE_WAY_SPLIT
from halfstar.sources.tables import Site
from tests.support import assert_same_rows, to_multiset, frame, run_sql


@hypothesis_settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(STAR_SCALE), min_size=1))
def test_breaks_match_interpolated_quartiles(ratings):
    expected = sorted(
        {
            quartile
            for quartile in np.quantile(ratings, [0.25, 0.5, 0.75])
            if quartile > min(ratings)
        }
    )
    assert split.compute_quartile_breaks(Counter(ratings)) == expected


def test_sample_size_is_rounded_up_per_stratum(spark):
    ratings_df = frame(
        spark,
        [
            (i, i, rating, i)
            for i, rating in enumerate([1.0, 1.0, 2.0, 4.0, 4.0, 4.0, 3.7, None])
        ],
    )
    counts = to_multiset(
        split.stratified_split(ratings_df).select("stratum", "set_name")
    )
    assert counts == {
        (0, "test"): 1,
        (0, "train"): 1,
        (1, "test"): 1,
        (2, "test"): 1,
        (2, "train"): 2,
    }


def test_split_fraction_is_treated_as_exact_decimal(spark):
    ratings_df = spark.range(100).selectExpr("id", "3D AS rating")
    assert (
        split.stratified_split(ratings_df, share=0.07)
        .filter("set_name = 'test'")
        .count()
        == 7
    )
    with pytest.raises(ValueError):
        split.stratified_split(ratings_df, share=1)


def test_split_depends_on_seed_but_not_row_order(spark, awkward_dir):
    ratings_df = Site(spark, awkward_dir).read("ratings")
    baseline = to_multiset(split.stratified_split(ratings_df))
    assert (
        to_multiset(
            split.stratified_split(ratings_df.orderBy(F.rand(3)).repartition(5))
        )
        == baseline
    )
    assert to_multiset(split.stratified_split(ratings_df, seed=2)) != baseline


def test_extra_counting_passes_produce_same_split(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(split, "LEAD_DIGITS", 0)
    monkeypatch.setattr(split, "DIGITS_PER_PASS", 1)
    split_df = split.three_way_split(Site(spark, awkward_dir).read("ratings"))
    assert_same_rows(split_df.toArrow(), run_sql(awkward_dir, THREE_WAY_SPLIT))


def test_duplicates_at_split_boundary_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_TASK", 64)
    split_df = split.three_way_split(frame(spark, [(None, 1, 4.0, None)] * 1000))
    assert to_multiset(split_df.select("set_name")) == {
        ("train",): 810,
        ("test",): 90,
        ("holdout",): 100,
    }


def test_repair_holdout_checks_keys_independently_in_single_pass(spark):
    schema = "user_id INT, movie_id INT"
    development_df = frame(spark, [(1, 10), (2, 99), (None, 10)], schema)
    holdout_df = frame(
        spark, [(1, 99), (None, 99), (3, 10), (3, 10), (1, None)], schema
    )
    assert to_multiset(split.repair_holdout(development_df, holdout_df)) == {
        (1, 10, "development", False): 1,
        (2, 99, "development", False): 1,
        (None, 10, "development", False): 1,
        (1, 99, "holdout", False): 1,
        (None, 99, "holdout", False): 1,
        (3, 10, "development", True): 2,
        (1, None, "development", True): 1,
    }
    assert to_multiset(split.filter_known_keys(holdout_df, development_df)) == {
        (1, 99): 1,
        (None, 99): 1,
    }
