"""Check the physical plans of queries that process every rating, and job behavior on empty input."""

import re
from unittest.mock import Mock

import pytest

from halfstar.cli import JOBS
from halfstar.models.additive import AdditiveModel
from halfstar.operators import lookup
from halfstar.plans import effects, profiles
from halfstar.sources.delimited import read_ratings
from halfstar.sources.tables import SCHEMAS, Site
from tests.awkward_site import write_site_table
from tests.support import NO_BROADCAST_CONF, get_query_plan, get_sample_dir, settings


def test_scoring_uses_one_pruned_scan_without_shuffle_or_python_udfs(
    spark, awkward_dir
):
    tables = Site(spark, awkward_dir)
    plan = get_query_plan(
        AdditiveModel.fit(tables.train, tables.genres)
        .predict(tables.test, tables.genres)
        .select("prediction")
    )
    assert "PushedFilters: [In(rating" in plan
    assert not re.search(
        "rated_at|title|Exchange hashpartitioning|Python|NestedLoop|Cartesian", plan
    )
    assert (
        plan.count(
            "HashedRelationBroadcastMode(List(coalesce(input[0, bigint, true], 0))"
        )
        == 3
    )


def test_profiles_aggregate_before_shuffle_or_join(spark, awkward_dir):
    plan_lines = get_query_plan(
        profiles.group_rating_stats(spark, awkward_dir)
    ).splitlines()
    scan_parents = [
        parent
        for parent, line in zip(plan_lines, plan_lines[1:])
        if re.search(r"FileScan.*rating:double", line)
    ]
    assert len(scan_parents) == 3
    assert all("partial_count" in line for line in scan_parents)


def test_nulls_are_counted_before_joining_ratings_to_movies(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan_above_scan, _ = re.split(
            r"FileScan.*rating:double",
            get_query_plan(profiles.table_profile(spark, awkward_dir)),
        )
    assert "partial_count" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.filterwarnings("ignore:The blocks explain only")
@pytest.mark.parametrize(
    "name, most", [("converged_effects", 3), ("cocluster_model", 5)]
)
def test_hot_key_detection_runs_once_per_input_and_key(spark, monkeypatch, name, most):
    spy = Mock(wraps=lookup.ways_sql)
    monkeypatch.setattr(lookup, "ways_sql", spy)
    with settings(spark, NO_BROADCAST_CONF):
        JOBS[name](spark, get_sample_dir("sf0.001"))
    assert 0 < spy.call_count <= most


def test_lines_are_split_once_and_parsed_in_the_jvm(spark, tmp_path):
    plan = get_query_plan(read_ratings(spark, str(tmp_path)))
    assert plan.count("split(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name, rows",
    [
        ("three_way_split", 0),
        ("popularity_curve", 0),
        ("clamp_impact", 4),
        ("cluster_users", 0),
        ("cocluster_model", 0),
        ("point_in_time_effects", 0),
        ("prediction_intervals", 0),
        ("stream_load_ratings", 0),
        ("stream_movie_effects", 0),
        ("stream_latest_ratings", 0),
    ],
)
def test_empty_input_returns_only_fixed_rows(spark, tmp_path, name, rows):
    for table in SCHEMAS:
        write_site_table(tmp_path, table, [])
    assert JOBS[name](spark, str(tmp_path)).count() == rows
