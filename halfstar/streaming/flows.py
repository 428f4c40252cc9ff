"""Streaming pipelines from any source to stored tables. Results are independent of batching, order and late data.

Each pipeline function starts its query and returns it; ``every`` is the trigger interval described in
:mod:`halfstar.streaming.sinks`. ``sample_df`` is a batch DataFrame whose key distribution resembles the
stream's, such as last week's rows. It is used to detect hot keys when a lookup table is too large to broadcast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import utc_day
from halfstar.functions.literals import double_sql
from halfstar.functions.metrics import mean_error, rmse, row_count
from halfstar.functions.stars import on_scale
from halfstar.models.additive import AdditiveModel
from halfstar.models.family import DEFAULT_PENALTY
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.matrix import with_both_ids
from halfstar.operators.merge import (
    RATING_KEY_COLUMNS,
    deduplicate_rating_events,
    latest_ratings,
)
from halfstar.operators.rows import top_n_per_group
from halfstar.sources.delimited import RATING_FIELDS, parse_lines
from halfstar.sources.scratch import materialize
from halfstar.sources.store import (
    allocate_version_dir,
    commit_version,
    get_latest_version,
    read_table,
    read_version,
    require_latest_version,
    upsert_table,
    write_table,
)
from halfstar.streaming.sinks import append_to_parquet, start_foreach_batch


def ingest_rating_lines(
    lines: DataFrame,
    catalog: LookupTable,
    sample_df: DataFrame,
    path: str,
    quarantine_path: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Parse rating lines, append those with a valid rating joined to the catalog, and quarantine the rest."""
    parsed_df = parse_lines(lines, RATING_FIELDS)
    valid_df = lookup(
        parsed_df.filter(on_scale()).select(*RATING_FIELDS), catalog, like=sample_df
    )
    rejected_df = parsed_df.filter(~on_scale().eqNullSafe(True)).select("raw_line")
    return [
        append_to_parquet(valid_df, path, every),
        append_to_parquet(rejected_df, quarantine_path, every),
    ]


def track_movie_effects(
    events: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each movie's ``n`` and ``mean_rating``, upserting only the movies updated in each micro-batch.

    Every micro-batch changes the global mean, and therefore every effect. The mean is stored once, in the
    manifest, and :func:`read_movie_effects` derives the effects from it at read time.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        updates_df, stats = materialize(
            batch_df, mean="max(if(overall, mean_rating, NULL))"
        )
        if stats["rows"] or not get_latest_version(batch_df.sparkSession, path):
            upsert_table(
                updates_df.filter("NOT overall").drop("overall"),
                path,
                ["movie_id"],
                mean=stats["mean"],
            )

    stacked_df = deduplicate_rating_events(events).selectExpr(
        "rating", "stack(2, false, movie_id, true, NULL) AS (overall, movie_id)"
    )
    totals_df = stacked_df.groupBy("overall", "movie_id").agg(
        row_count(), F.avg("rating").alias("mean_rating")
    )
    return start_foreach_batch(totals_df, "update", path, upsert_batch, every)


def read_movie_effects(
    spark: SparkSession, path: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Read the latest output of :func:`track_movie_effects` and add each movie's regularized ``effect``."""
    version = require_latest_version(spark, path)
    effect_sql = f"n * (mean_rating - {double_sql(version.manifest['mean'])}) / (n + {double_sql(penalty)})"
    return read_version(spark, version).withColumn("effect", F.expr(effect_sql))


def track_latest_ratings(
    events: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest rating per user and movie, upserting only the keys updated in each micro-batch."""
    latest_df = latest_ratings(deduplicate_rating_events(events))
    return start_foreach_batch(
        latest_df,
        "update",
        path,
        lambda batch_df: upsert_table(batch_df, path, RATING_KEY_COLUMNS),
        every,
    )


def score_requests(
    requests: DataFrame,
    model: AdditiveModel,
    genres: LookupTable,
    sample_df: DataFrame,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each request's ``prediction``, with cold-start flags for users and movies unseen in training."""
    predictions_df = model.predict(requests, genres, sample_df).selectExpr(
        "request_id",
        "prediction",
        "user_id_n IS NULL AS unseen_user",
        "movie_id_n IS NULL AS unseen_movie",
    )
    return append_to_parquet(predictions_df, path, every)


def track_daily_error(
    events: DataFrame,
    model: AdditiveModel,
    genres: LookupTable,
    sample_df: DataFrame,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the model's ``rmse`` and ``mean_error`` for each day on which ratings were received."""
    scored_df = model.predict(deduplicate_rating_events(events), genres, sample_df)
    metrics_df = scored_df.groupBy(F.expr("date(received_at) AS received_day")).agg(
        row_count(), rmse(), mean_error()
    )
    return start_foreach_batch(
        metrics_df,
        "complete",
        path,
        lambda batch_df: write_table(batch_df, path),
        every,
    )


def track_daily_top_movies(
    events: DataFrame,
    titles: LookupTable,
    path: str,
    top_n: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``top_n`` most rated movies for each rating day.

    Counts only increase, so each micro-batch only needs to rank the previous top movies and the updated ones.
    """

    def update_ranking(updates_df: DataFrame) -> None:
        spark = updates_df.sparkSession
        candidates_df = updates_df
        if get_latest_version(spark, path):
            combined_df = updates_df.union(
                read_table(spark, path).select(*updates_df.columns)
            )
            latest_aggs = (
                F.expr("max(n) AS n"),
                F.expr("max_by(mean_rating, n) AS mean_rating"),
            )
            candidates_df = combined_df.groupBy("rating_day", "movie_id").agg(
                *latest_aggs
            )
        ranked_df = lookup(
            top_n_per_group(
                candidates_df, ["rating_day"], [F.desc("n"), "movie_id"], top_n
            ),
            titles,
            even=True,
        )
        write_table(
            ranked_df.select(
                "rating_day", "nr", "movie_id", "title", "n", "mean_rating"
            ),
            path,
        )

    dated_df = (
        deduplicate_rating_events(events)
        .withColumn("rating_day", utc_day())
        .dropna(subset=["rating_day", "movie_id"])
    )
    totals_df = dated_df.groupBy("rating_day", "movie_id").agg(
        row_count(), F.avg("rating").alias("mean_rating")
    )
    return start_foreach_batch(totals_df, "update", path, update_ranking, every)


def join_requests_to_ratings(
    requests: DataFrame,
    events: DataFrame,
    path: str,
    window_hours: int = 168,
    num_salts: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Join each request to the ratings for its user and movie received within the following ``window_hours``.

    Any join key can become hot at any time, so every key is bucketed by periods of ``window_hours`` and salted.
    Each row gets one of ``num_salts`` salts and is replicated across all salts of the other side. More salts
    spread a hot key further but multiply the state size. The state depends on both settings, so they cannot
    change on restart.
    """
    spark = events.sparkSession
    join_config = {"hours": window_hours, "lanes": num_salts}
    config_path = f"{path}_lanes"
    config_version = get_latest_version(spark, config_path) or commit_version(
        spark, allocate_version_dir(spark, config_path), join_config
    )
    if config_version.manifest != join_config:
        raise ValueError(
            f"The stream into {path} was started with {config_version.manifest}"
        )

    def add_salt_columns(
        df: DataFrame, side: str, other_side: str, time_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"floor((24L * unix_date(date({time_col})) + hour({time_col})) / {window_hours}) AS period",
            f"pmod(hash({side}_id), {num_salts}) AS {side}_lane",
            f"explode(sequence(0, {num_salts - 1})) AS {other_side}_lane",
        )

    salted_requests = add_salt_columns(
        with_both_ids(requests), "request", "event", "requested_at"
    )
    salted_requests = salted_requests.withColumn(
        "period", F.expr("explode(array(period, period + 1))")
    )
    salted_events = add_salt_columns(
        deduplicate_rating_events(with_both_ids(events).drop("rated_at")),
        "event",
        "request",
        "received_at",
    )
    joined_df = salted_requests.join(
        salted_events, [*RATING_KEY_COLUMNS, "period", "request_lane", "event_lane"]
    ).filter(
        f"received_at BETWEEN requested_at AND requested_at + INTERVAL {window_hours} HOURS"
    )
    wait_sql = (
        "bigint(CAST(received_at - requested_at AS INTERVAL SECOND)) AS wait_seconds"
    )
    return append_to_parquet(
        joined_df.selectExpr(
            "request_id", "event_id", *RATING_KEY_COLUMNS, "rating", wait_sql
        ),
        path,
        every,
    )
