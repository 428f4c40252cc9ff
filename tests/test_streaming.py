"""Tests that streaming jobs match batch results despite out-of-order input and a crash before a checkpoint commit."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from halfstar.sources.delimited import LINE_SCHEMA
from halfstar.sources.store import get_latest_version
from halfstar.sources.tables import Site
from halfstar.streaming import flows, jobs, jobs_sql
from tests.awkward_site import build_edge_case_tables, write_site_table
from tests.support import assert_same_rows, run_sql

NUM_BATCHES = 3


def get_batch_rows(rows: list, batch_id: int) -> list:
    return random.Random(1).sample(rows, len(rows))[batch_id::NUM_BATCHES]


def delete_last_checkpoint_commit(output_dir) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in output_dir.glob("*_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_load_ratings,
        jobs.stream_movie_effects,
        jobs.stream_latest_ratings,
        jobs.stream_predict_ratings,
        jobs.stream_daily_error,
        jobs.stream_daily_popularity,
        jobs.stream_request_outcomes,
    ],
)
def test_job_resumes_without_losing_or_duplicating_rows(
    spark, awkward_dir, tmp_path, job
):
    tables = build_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name in ("ratings", "movies"):
        write_site_table(data_dir, name, tables[name])
    for batch_id in range(NUM_BATCHES):
        for name in ("rating_feed", "score_requests", "rating_lines"):
            write_site_table(
                data_dir / f"{name}.parquet",
                name,
                get_batch_rows(tables[name], batch_id),
                f"{batch_id}.parquet",
            )
        if batch_id == NUM_BATCHES - 1:
            delete_last_checkpoint_commit(output_dir)
        result_df = job(spark, str(data_dir), str(output_dir))
    assert_same_rows(
        result_df.toArrow(),
        run_sql(awkward_dir, getattr(jobs_sql, job.__name__.upper())),
    )


def test_incoming_lines_are_loaded_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    site = Site(spark, awkward_dir)
    lines = [line for _, line in build_edge_case_tables()["rating_lines"]]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for batch_id in range(NUM_BATCHES):
        (input_dir / f"{batch_id}.dat").write_text(
            "".join(f"{line}\n" for line in get_batch_rows(lines, batch_id)),
            encoding="utf-8-sig",
        )
        if batch_id == NUM_BATCHES - 1:
            delete_last_checkpoint_commit(output_dir)
        stream_df = spark.readStream.schema(LINE_SCHEMA).text(str(input_dir))
        for query in flows.ingest_rating_lines(
            stream_df,
            site.catalog,
            site.train,
            f"{output_dir}/kept",
            f"{output_dir}/rejected",
        ):
            query.awaitTermination()
    accepted = spark.read.parquet(f"{output_dir}/kept").toArrow()
    assert_same_rows(accepted, run_sql(awkward_dir, jobs_sql.STREAM_LOAD_RATINGS))
    assert accepted.num_rows + spark.read.parquet(
        f"{output_dir}/rejected"
    ).count() == len(lines)


def test_micro_batch_writes_only_updated_movies(spark, tmp_path):
    feed_dir = tmp_path / "rating_feed.parquet"
    now = datetime(2025, 1, 1)
    for batch_id, events in enumerate(
        [[(i, 1, i, 3.0, 0, now) for i in range(9)], [(9, 1, 0, 5.0, 0, now)]]
    ):
        write_site_table(feed_dir, "rating_feed", events, f"{batch_id}.parquet")
        effects_df = jobs.stream_movie_effects(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert (
        spark.read.parquet(
            get_latest_version(spark, f"{tmp_path}/output/movie_effects").folder
        ).count()
        == 1
    )
    assert effects_df.filter("movie_id = 8").first().effect == pytest.approx(
        (3 - 3.2) / 5.755
    )


def test_hot_join_key_in_later_batch_is_distributed_across_tasks(spark, tmp_path):
    timestamps = [datetime(2025, 1, 1) + timedelta(seconds=i) for i in range(40)]
    for batch_id, (user_id, event_ids) in enumerate([(1, [0]), (2, range(1, 40))]):
        rows_by_table = {
            "rating_feed": [(i, user_id, 7, 3.0, 0, timestamps[i]) for i in event_ids],
            "score_requests": [(i, user_id, 7, timestamps[0]) for i in event_ids],
        }
        for name in rows_by_table:
            write_site_table(
                tmp_path / f"{name}.parquet",
                name,
                rows_by_table[name],
                f"{batch_id}.parquet",
            )
        outcomes_df = jobs.stream_request_outcomes(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("output/request_outcomes/*.parquet")
    ]
    assert outcomes_df.count() == 1 + 39 * 39 > 2 * max(rows_per_task)


def test_active_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, awkward_dir, tmp_path
):
    conf_before = spark.conf.getAll
    query = flows.track_movie_effects(
        Site(spark, awkward_dir).stream("rating_feed"),
        f"{tmp_path}/t",
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert (
            "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.getAll == conf_before
