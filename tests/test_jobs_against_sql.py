"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.cli import JOBS
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    run_sql,
    get_sample_dir,
    settings,
)


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def site_results(request, spark, awkward_dir):
    """Return the data directory and a future for each selected job's result.

    Jobs run concurrently because a single job leaves most cores idle. The edge-case ("awkward") dataset runs with
    broadcast joins disabled, as on a large cluster, and in a non-UTC session time zone.
    """
    cluster_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }
    data_dir, conf = (
        (get_sample_dir("sf0.001"), {})
        if request.param == "sample"
        else (awkward_dir, cluster_conf)
    )
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "site_results" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["site_results"] == request.param
    ]
    with settings(spark, conf), ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
    return data_dir, futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(site_results, name):
    data_dir, futures = site_results
    expected = run_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
