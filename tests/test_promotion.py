"""Check which model is served after retraining, including after a rerun, an interruption or a later refresh."""

from datetime import datetime, timedelta

import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.plans import serving
from halfstar.sources import bundles
from halfstar.sources.store import read_table
from tests.awkward_site import write_site_table
from tests.support import to_multiset

LAST_EVENT_TIME = datetime(2025, 1, 28)
WEEK_BEFORE = LAST_EVENT_TIME - timedelta(hours=168)
TRIAL_START = WEEK_BEFORE + timedelta(microseconds=1)


def feed(trial_rating: float) -> list[tuple]:
    """Return a duplicated event just before the trial window, one just inside it, and a last one with a null rating."""
    pre_trial_event = (1, 2, 20, 4.0, 0, WEEK_BEFORE)
    return [
        pre_trial_event,
        pre_trial_event,
        (2, 3, 30, trial_rating, 0, TRIAL_START),
        (3, 4, 40, None, 0, LAST_EVENT_TIME),
    ]


def write_site_with_events(data_dir, events: list[tuple]) -> str:
    """Write a dataset whose mean training rating is 2, or 3 once the pre-trial event is included.

    Every scored row has an unseen user and movie, so its prediction is the global mean.
    """
    tables = {
        "ratings": [(1, 10, 2.0, 0)],
        "test_ratings": [(9, 90, 3.0, 0)],
        "movies": [(10, "A", "Farce"), (20, "B", "Heist")],
        "score_requests": [(1, 9, 90, LAST_EVENT_TIME)],
        "rating_feed": events,
    }
    for name, rows in tables.items():
        write_site_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize(
    "stars, promoted",
    [(5.0, True), (1.0, False), (2.5, False)],
    ids=["better", "worse", "tied"],
)
def test_challenger_is_promoted_only_when_strictly_better(
    spark, tmp_path, stars, promoted
):
    data_dir = write_site_with_events(tmp_path / "site", feed(stars))
    output_dir = str(tmp_path / "output")
    decision = to_multiset(serving.retrain_and_promote(spark, data_dir, output_dir))
    assert decision == {
        ("current", 4.755, 1, 1, abs(stars - 2), not promoted): 1,
        ("challenger", 1.0, 2, 1, abs(stars - 3), promoted): 1,
    }
    assert (
        to_multiset(read_table(spark, f"{output_dir}/promotion_decision")) == decision
    )
    assert dict(
        read_table(spark, f"{output_dir}/challenger_curve").collect()
    ) == dict.fromkeys(range(1, 12), 0)
    assert [
        AdditiveModel.load(spark, f"{output_dir}/{name}_model").mean
        for name in ("current", "challenger")
    ] == [2, 3]
    assert serving.predict_ratings(spark, data_dir, output_dir).first().prediction == (
        3 if promoted else 2
    )


def test_empty_feed_keeps_current_model(spark, tmp_path):
    decision_df = serving.retrain_and_promote(
        spark, write_site_with_events(tmp_path, [])
    )
    assert set(to_multiset(decision_df)) == {
        ("current", 4.755, 1, 0, None, True),
        ("challenger", 1.0, 1, 0, None, False),
    }


def test_interrupted_promotion_keeps_served_model_and_reruns_are_idempotent(
    spark, tmp_path, monkeypatch
):
    data_dir = write_site_with_events(tmp_path / "site", feed(5.0))
    output_dir = str(tmp_path / "output")
    serving.train_final_model(spark, data_dir, output_dir)
    original_commit = bundles.commit_version

    def fail_on_promotion_commit(session, version_dir, manifest):
        if version_dir.startswith(f"{output_dir}/model/"):
            raise InterruptedError
        return original_commit(session, version_dir, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bundles, "commit_version", fail_on_promotion_commit)
        serving.retrain_and_promote(spark, data_dir, output_dir)
    assert serving.predict_ratings(spark, data_dir, output_dir).first().prediction == 2

    first_run, second_run = (
        to_multiset(serving.retrain_and_promote(spark, data_dir, output_dir))
        for _ in range(2)
    )
    assert first_run == second_run
    assert serving.predict_ratings(spark, data_dir, output_dir).first().prediction == 3

    for _ in range(2):
        assert (
            serving.refresh_model(spark, data_dir, output_dir)
            .filter("dimension = 'mean'")
            .first()
            .old_effect
            == 2
        )
