"""Upserts of new ratings and catalog entries into tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import on_scale

RATING_KEY_COLUMNS = ("user_id", "movie_id")


def deduplicate_rating_events(events: DataFrame) -> DataFrame:
    """Filter to valid star ratings and deduplicate by ``event_id``.

    No watermark is set on streams, because a duplicate can arrive arbitrarily late.
    """
    return events.filter(on_scale()).dropDuplicates(["event_id"])


def latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and movie, with the pair's valid event count as ``n_events``.

    Selects the greatest ``rated_at``, breaking ties by greatest ``event_id`` and then highest rating.
    Nulls sort lowest. Supports batch and streaming DataFrames.
    """
    valid_df = events.filter(on_scale()).dropna(subset=list(RATING_KEY_COLUMNS))
    latest_event = F.max(F.struct("rated_at", "event_id", "rating")).alias("newest")
    latest_df = valid_df.groupBy(*RATING_KEY_COLUMNS).agg(
        latest_event, row_count("n_events")
    )
    return latest_df.select(
        *RATING_KEY_COLUMNS,
        "newest.rating",
        "newest.rated_at",
        "newest.event_id",
        "n_events",
    )


def merge_ratings(target: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert events into the current ratings (see :func:`latest_ratings`). Late events never overwrite newer ratings."""
    return upsert(
        target,
        latest_ratings(events),
        RATING_KEY_COLUMNS,
        ["rated_at", "event_id", "rating"],
        "new > old",
    )


def merge_catalog(target: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert catalog entries, which must be unique by ``movie_id``."""
    return upsert(target, entries, ["movie_id"], ["title", "genres"], "new != old")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    condition: str,
) -> DataFrame:
    """Merge ``source`` into ``target``, returning one row per key with its ``outcome``: inserted, updated or kept.

    Keys must be unique and non-null on both sides. ``condition`` is an SQL predicate on the structs
    ``old`` and ``new`` of ``values`` that determines when the source row replaces the target row.
    """
    joined_df = target.select(*keys, F.struct(*values).alias("old")).join(
        source.select(*keys, F.struct(*values).alias("new")), list(keys), "full"
    )
    outcome_sql = f"CASE WHEN old IS NULL THEN 'inserted' WHEN {condition} THEN 'updated' ELSE 'kept' END AS outcome"
    merged_df = joined_df.selectExpr("*", outcome_sql).selectExpr(
        "*", "if(outcome = 'kept', old, new) AS chosen"
    )
    return merged_df.select(*keys, "chosen.*", "outcome")
