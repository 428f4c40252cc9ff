"""Tests for scores that tie within a tolerance but fall on opposite sides of a rounding boundary."""

import math

import pytest
from halfstar.models.evaluation import get_worst_predicted_movies
from halfstar.operators.lookup import LookupTable
from halfstar.operators.ties import with_score_tiers
from tests.support import frame


def scores(tolerance: float) -> dict[int, float]:
    """Return scores by movie ID: 1 and 2 tie for first, and 3 and 4 tie for third, the top-N cutoff used below."""
    return {
        movie_id: base + offset * tolerance
        for movie_id, (base, offset) in enumerate(
            [(4, 0.4), (4, 0.6), (3, 0.4), (3, 0.6)], 1
        )
    }


def test_tiers_split_on_score_gaps_within_each_group(spark):
    chained_scores = [-3 + 0.9 * i for i in range(9)]
    rows = [
        *((None, score) for score in [*chained_scores, 5.3]),
        *((1, score) for score in (0.6, 2.4, 1e17, 2e17)),
    ]
    tiers_df = with_score_tiers(
        frame(spark, rows, "own INT, score DOUBLE"), "score", 1.0, by=["own"]
    ).orderBy("own", "score")
    tiers = [row.tier for row in tiers_df.collect()]
    assert (
        len(set(tiers[:9])) == 1
        and tiers[8] < tiers[9]
        and tiers[10:] == sorted(set(tiers[10:]))
    )


def test_worst_predicted_movies_break_ties_by_movie_id(spark):
    rows = [(movie_id, 0.0, math.sqrt(loss)) for movie_id, loss in scores(1e-9).items()]
    worst_df = get_worst_predicted_movies(
        frame(spark, rows, "movie_id INT, rating DOUBLE, prediction DOUBLE"), 3
    )
    assert dict(worst_df.select("nr", "movie_id").collect()) == {1: 1, 2: 2, 3: 3}
