"""Check jobs against hand-computed results on a minimal dataset."""

import math

import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.plans import diagnostics, effects, ingest, penalties, serving, splits
from tests.awkward_site import write_site_table
from tests.support import to_multiset

# The global mean is 3. Movie 10 averages one star above it and movie 20 one below; the two users differ by one star.
TABLES = {
    "ratings": [(1, 10, 4.5, 0), (2, 10, 3.5, 0), (1, 20, 2.5, 0), (2, 20, 1.5, 0)],
    "test_ratings": [(8, 10, 2.0, 0), (8, 20, 4.0, 0), (9, 30, 3.5, 0)],
    "movies": [(10, "A", "Farce|Heist"), (20, "B", "Farce")],
    "rating_lines": [(1, "1::2::3::4"), (2, "x::2::3,5"), (3, "")],
    "movie_lines": [(1, "m1::A::")],
}
# With the final penalty, a movie's effect is its residual sum (2 stars) divided by 2 + 4.755.
# The genres effect is the same fraction of the remaining residual.
SHRINKAGE_FACTOR = 2 / 6.755
COMBINED_EFFECT = SHRINKAGE_FACTOR + SHRINKAGE_FACTOR * (1 - SHRINKAGE_FACTOR)


def write_site(data_dir, **overrides) -> str:
    for name, rows in {**TABLES, **overrides}.items():
        write_site_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("paper"))


def collect_by_first_column(df) -> dict:
    return {row[0]: pytest.approx(row[1:]) for row in df.collect()}


def test_unreadable_fields(spark, site):
    assert set(to_multiset(ingest.unreadable_fields(spark, site))) == {
        ("rating_lines", "user_id", 1, 1, 1),
        ("rating_lines", "movie_id", 1, 0, 2),
        ("rating_lines", "rating", 1, 1, 1),
        ("rating_lines", "rated_at", 2, 0, 1),
        ("movie_lines", "movie_id", 0, 1, 0),
        ("movie_lines", "title", 0, 0, 1),
        ("movie_lines", "genres", 1, 0, 0),
    }


def test_sequential_effects(spark, site):
    actual = dict(
        effects.sequential_effects(spark, site).select("key_value", "effect").collect()
    )
    assert actual == pytest.approx(
        {None: 3, "10": 1, "20": -1, "1": 0.5, "2": -0.5, "Farce|Heist": 0, "Farce": 0}
    )


def test_penalty_estimates(spark, site):
    # The within-movie sum of squares is 1 with two degrees of freedom; the between-movie sum of squares is 4.
    assert collect_by_first_column(penalties.penalty_estimates(spark, site))[
        "movie"
    ] == (2, 0.5, 1.75, 2 / 7)


def test_error_by_genre(spark, site):
    expected = {
        "Farce": (2, 1 + COMBINED_EFFECT, 0),
        "Heist": (1, 1 + COMBINED_EFFECT, 1 + COMBINED_EFFECT),
        None: (1, 0.5, -0.5),
    }
    assert collect_by_first_column(diagnostics.error_by_genre(spark, site)) == expected


def test_prediction_calibration(spark, site):
    expected = {
        3.5: (1, 3 + COMBINED_EFFECT, 2, 1 + COMBINED_EFFECT),
        2.5: (1, 3 - COMBINED_EFFECT, 4, 1 + COMBINED_EFFECT),
        3: (1, 3, 3.5, 0.5),
    }
    assert (
        collect_by_first_column(diagnostics.prediction_calibration(spark, site))
        == expected
    )


def test_ranking_quality(spark, site):
    ndcg = (2 + 4 / math.log2(3)) / (4 + 2 / math.log2(3))
    assert collect_by_first_column(diagnostics.ranking_quality(spark, site)) == {
        8: (2, ndcg)
    }


def test_median_model(spark, tmp_path):
    ratings = [(1, 10, rating, 0) for rating in (0.5, 3.0, 3.5, 3.5, 99.0, None)]
    site = write_site(
        tmp_path / "site",
        ratings=ratings,
        score_requests=[(1, 1, 10, None), (2, None, None, None)],
    )
    assert set(to_multiset(serving.median_model(spark, site, str(tmp_path)))) == {
        (1, 1, 10, 3.25),
        (2, None, None, 3.25),
    }
    saved_model = AdditiveModel.load(spark.newSession(), f"{tmp_path}/median_model")
    assert (
        saved_model.baseline,
        saved_model.mean,
        saved_model.n,
        saved_model.effects,
    ) == ("median", 3.25, 4, {})


def test_natural_anti_join(spark, tmp_path):
    superseded_row = (1, 10, 2.0, 5)
    out_of_range_row = (3, 30, 9.0, 5)
    null_user_row = (None, 20, 3.0, 5)
    ratings = [
        superseded_row,
        superseded_row,
        out_of_range_row,
        null_user_row,
        (2, 10, 4.0, None),
        *[(2, 20, 1.0, 7)] * 2,
    ]
    site = write_site(
        tmp_path,
        ratings=ratings,
        rating_feed=[(1, 1, 10, 3.0, 6, None), (2, 2, 20, 1.0, 7, None)],
    )
    assert to_multiset(ingest.natural_anti_join(spark, site)) == {
        (*superseded_row, "A", "Farce|Heist"): 2,
        (*out_of_range_row, None, None): 1,
        (*null_user_row, "B", "Farce"): 1,
    }


def test_split_leakage_audit(spark, tmp_path):
    # Every valid training rating is 3, so every prediction is also 3.
    train_rows = [*[(1, 10, 3.0, None)] * 2, (None, 10, 3.0, 0), (2, 20, 99.0, 0)]
    test_rows = [
        (1, 10, 3.0, None),
        (1, 10, 5.0, None),
        (None, 10, 3.0, 0),
        (2, 20, 4.0, 0),
    ]
    site = write_site(
        tmp_path, ratings=train_rows, test_ratings=test_rows, holdout_ratings=[]
    )
    expected = {
        "test": (4, 2, 1, 1.25**0.5, 2**0.5, 0.5**0.5),
        "holdout": (0, 0, 0, None, None, None),
    }
    assert collect_by_first_column(splits.split_leakage_audit(spark, site)) == expected
