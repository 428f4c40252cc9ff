"""Overlap checks between a holdout set and the rating history. The much larger history is scanned only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.merge import RATING_KEY_COLUMNS


def get_distinct_pairs(ratings_df: DataFrame) -> LookupTable:
    """Return the distinct user-movie pairs, excluding those with a null ID."""
    return LookupTable.stage(
        ratings_df.select(*RATING_KEY_COLUMNS).dropna().distinct(), *RATING_KEY_COLUMNS
    )


def get_unrated_pairs(pairs: LookupTable, history_df: DataFrame) -> DataFrame:
    """Return the pairs from :func:`get_distinct_pairs` that do not appear in ``history_df``."""
    rated_pairs = get_distinct_pairs(lookup(history_df, pairs, how="left_semi"))
    return lookup(pairs.frame, rated_pairs, how="left_anti", even=True)


def flag_leaked_rows(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``is_leaked`` (the user-movie pair is in the history) and ``is_copy`` (rating and timestamp also match).

    Both flags are false for rows with a null ID. Null timestamps compare equal, and duplicates in the history
    do not cause join fan-out.
    """
    match_columns = (*RATING_KEY_COLUMNS, "rating", "rated_at")
    overlap_df = (
        lookup(history_df, get_distinct_pairs(df), how="left_semi")
        .select(*match_columns)
        .distinct()
    )
    duplicate_lookup = LookupTable.stage(
        overlap_df.withColumn("is_copy", F.lit(True)), *match_columns
    )
    leaked_lookup = LookupTable.stage(
        duplicate_lookup.frame.selectExpr(
            *RATING_KEY_COLUMNS, "true AS is_leaked"
        ).distinct(),
        *RATING_KEY_COLUMNS
    )
    return lookup(df, leaked_lookup, duplicate_lookup).fillna(
        {"is_leaked": False, "is_copy": False}
    )
