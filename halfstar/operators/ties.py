"""Tie detection for scores that differ by no more than a tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.scratch import materialize


def with_score_tiers(
    df: DataFrame, score_col: str, tolerance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``tier``, which sorts like ``score_col`` but is equal for a group's scores with no gap above ``tolerance``.

    Rounding alone would separate two close scores on opposite sides of a bin edge. Scores are therefore rounded
    into bins of width ``tolerance``, and adjacent bins are merged when their closest scores are within the
    tolerance. No sort is required.
    """
    binned_df, _ = materialize(
        df.withColumn(
            "tier", F.expr(f"rint({score_col} / {double_sql(tolerance)}) + 0D")
        )
    )
    edge_scores_df = binned_df.selectExpr(
        *by,
        f"stack(2, tier, {score_col}, NULL, tier - 1, NULL, {score_col}) AS (tier, below, above)",
    )
    gaps_df = edge_scores_df.groupBy(*by, "tier").agg(
        F.expr("min(above) - max(below) AS gap")
    )
    mergeable_df = gaps_df.filter(
        f"gap <= {double_sql(tolerance)} AND tier - 1 < tier AND tier < tier + 1"
    )
    tier_mapping = LookupTable.stage(
        mergeable_df.selectExpr(*by, "tier", "tier + 1 AS _top"),
        *by,
        "tier",
        climbing="count(1)",
    )
    while tier_mapping.stats["climbing"]:
        next_tier_df = tier_mapping.frame.selectExpr(
            *by, "tier AS _top", "_top AS _next"
        )
        next_tier_lookup = LookupTable(
            next_tier_df, *by, "_top", size=tier_mapping.size()
        )
        updated_mapping_df = lookup(
            tier_mapping.frame.drop("_next"), next_tier_lookup, even=True
        ).withColumn("_top", F.coalesce("_next", "_top"))
        tier_mapping = LookupTable.stage(
            updated_mapping_df, *by, "tier", climbing="count(_next)"
        )
    return (
        lookup(binned_df, tier_mapping.select("_top"))
        .withColumn("tier", F.coalesce("_top", "tier"))
        .drop("_top")
    )
