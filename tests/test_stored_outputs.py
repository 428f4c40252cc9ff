"""Tests for persisted job outputs and their behavior across reruns and restarts."""

import os
from collections import Counter

import pytest

from halfstar import cli
from halfstar.models.additive import AdditiveModel
from halfstar.plans import ingest, penalties, profiles, serving, splits, study
from halfstar.plans.study_sql import FILES_TO_HOLDOUT_SCORE
from halfstar.sources import store
from halfstar.sources.store import get_latest_version, fingerprint, read_table
from tests.awkward_site import build_edge_case_tables
from tests.support import assert_same_rows, to_multiset, run_sql


def get_latest_version_dirs(spark, output_dir) -> dict[str, str]:
    versions = {
        path.name: get_latest_version(spark, str(path)) for path in output_dir.iterdir()
    }
    return {name: version.folder for name, version in versions.items() if version}


@pytest.fixture
def export_files(tmp_path):
    paths = {name: tmp_path / f"{name}.dat" for name in ("rating_lines", "movie_lines")}
    for name, path in paths.items():
        path.write_text(
            "".join(f"{line}\n" for _, line in build_edge_case_tables()[name]),
            encoding="utf-8-sig",
        )
    return [str(path) for path in paths.values()]


def test_load_movies_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = to_multiset(ingest.load_movies(spark, awkward_dir, str(tmp_path)))
    ingest.load_movies(spark, awkward_dir, str(tmp_path))
    assert to_multiset(read_table(spark, f"{tmp_path}/movies")) == first_run_rows


@pytest.mark.parametrize(
    "job, kind",
    [
        (ingest.quarantine_rating_lines, "rating"),
        (ingest.quarantine_movie_lines, "movie"),
    ],
)
def test_accepted_and_quarantined_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path, job, kind
):
    job(spark, awkward_dir, str(tmp_path))
    accepted_df, quarantined_df = (
        read_table(spark, f"{tmp_path}/{name}_{kind}s")
        for name in ("accepted", "quarantined")
    )
    assert accepted_df.dropna().count() + quarantined_df.count() == len(
        build_edge_case_tables()[f"{kind}_lines"]
    )


@pytest.mark.parametrize("job", [ingest.merge_new_ratings, ingest.merge_catalog_export])
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_df, second_df = (job(spark, awkward_dir, str(tmp_path)) for _ in range(2))
    assert set(to_multiset(first_df.select("outcome"))) == {
        ("inserted",),
        ("updated",),
        ("kept",),
    }
    assert set(to_multiset(second_df.select("outcome"))) == {("kept",)}
    assert to_multiset(second_df.drop("outcome")) == to_multiset(
        first_df.drop("outcome")
    )


def test_refresh_model_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        serving.refresh_model(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    refreshed_effects = first_df.selectExpr(
        "dimension", "key_value", "new_effect AS effect", "n"
    ).toArrow()
    assert_same_rows(second_df.toArrow(), first_df.toArrow())
    assert_same_rows(
        AdditiveModel.load(spark, f"{tmp_path}/model").describe().toArrow(),
        refreshed_effects,
    )


def test_each_split_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    split_df = splits.three_way_split(spark, awkward_dir, str(tmp_path))
    sizes = dict(read_table(spark, f"{tmp_path}/set_sizes").collect())
    assert sizes == Counter(row.set_name for row in split_df.collect())
    for name, size in sizes.items():
        partition_df = spark.read.parquet(
            f"{get_latest_version_dirs(spark, tmp_path)['sets']}/set_name={name}"
        )
        assert (partition_df.columns, partition_df.count()) == (
            ["user_id", "movie_id", "rating", "rated_at"],
            size,
        )


def test_report_tables_match_summary(spark, awkward_dir, tmp_path):
    summary = {
        row.description: row
        for row in profiles.exploration_report(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    tables = {
        name: read_table(spark, f"{tmp_path}/{name}").toPandas()
        for name in get_latest_version_dirs(spark, tmp_path)
    }
    rating_counts = summary[profiles.RATINGS_DESCRIPTION]
    key_counts = {
        name: summary[description].test_n
        for name, description in profiles.COUNT_DESCRIPTIONS.items()
    }
    sizes = tables["columns"].groupby("set_name").n_rows.max().to_dict()
    assert sizes == {"train": rating_counts.train_n, "test": rating_counts.test_n}
    assert tables["rating_histogram"].n.sum() == rating_counts.test_n
    assert (
        tables["mean_histograms"].groupby("dimension").n.sum().to_dict() == key_counts
    )
    assert (
        tables["popularity_curves"].groupby("dimension").nr.max().to_dict()
        == key_counts
    )


def test_best_penalty_is_persisted(spark, awkward_dir, tmp_path):
    curves_df = penalties.tune_penalty(spark, awkward_dir, str(tmp_path))
    best_row = (
        curves_df.where("stage = 'fine'")
        .orderBy("rmse")
        .select("penalty", "rmse")
        .first()
    )
    assert read_table(spark, f"{tmp_path}/chosen_penalty").collect() == [best_row]


def test_restarted_study_reuses_completed_stages(
    spark, awkward_dir, export_files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study.evaluation, "evaluate", raise_interrupted)
        study.Study(spark, *export_files, str(output_dir)).holdout_score()
    completed_stages = get_latest_version_dirs(spark, output_dir)
    assert {"sets", "model", "tuning_curves", "summary"} <= set(
        completed_stages
    ) and "scores" not in completed_stages

    scores_df = study.Study(spark, *export_files, str(output_dir)).holdout_score()
    assert completed_stages.items() < get_latest_version_dirs(spark, output_dir).items()
    assert_same_rows(scores_df.toArrow(), run_sql(awkward_dir, FILES_TO_HOLDOUT_SCORE))
    assert to_multiset(
        read_table(spark, f"{output_dir}/tuning_curves").select("grid")
    ) == {("coarse",): 11, ("fine",): 9}


def test_study_recomputes_when_input_changes(spark, export_files, tmp_path):
    count_before = study.Study(spark, *export_files, f"{tmp_path}/output").sets.count()
    with open(export_files[0], "a") as ratings_file:
        ratings_file.write("1::123456::4::1\n")
    assert (
        study.Study(spark, *export_files, f"{tmp_path}/output").sets.count()
        == count_before + 1
    )


def test_same_size_edit_changes_directory_fingerprint(spark, tmp_path):
    (file := tmp_path / "ratings.dat").write_text("1::2::3.0::4\n")
    os.utime(file, (1, 1))
    fingerprint_before = fingerprint(spark, str(tmp_path))
    file.write_text("1::2::5.0::4\n")
    assert fingerprint(spark, str(tmp_path)) != fingerprint_before


def test_completed_study_does_not_unpack_exports_again(
    spark, awkward_dir, tmp_path, monkeypatch
):
    first_run_rows = to_multiset(
        study.prepare_datasets(spark, awkward_dir, str(tmp_path))
    )
    monkeypatch.setattr(
        study.Site, "unpack", lambda *_: pytest.fail("An export was unpacked again")
    )
    assert (
        to_multiset(study.prepare_datasets(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )


def test_only_expired_versions_from_current_process_are_deleted(spark, tmp_path):
    path = str(tmp_path)
    other_process_dir = tmp_path / "v0000000001-abc"
    other_process_dir.mkdir()
    for i in range(2):
        store.write_table(spark.range(i, i + 1), path)
    for i in range(2, 5):
        store.upsert_table(spark.range(i, i + 1), path, ["id"])
    store.delete_expired_versions(spark, path)
    assert len(list(tmp_path.iterdir())) == 5 and store.list_expired_versions(
        spark, path
    ) == [str(other_process_dir)]
    assert to_multiset(read_table(spark, path)) == to_multiset(spark.range(1, 5))


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.JOBS
    )
    cli.main(
        ["run", "distinct_counts", "--data", awkward_dir, "--output", str(tmp_path)]
    )
    assert "n_keys" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/distinct_counts").count() == 3
