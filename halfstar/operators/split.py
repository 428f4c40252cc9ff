"""Reproducible stratified splits of ratings, and repair of holdout sets that contain unseen keys.

Sampling hashes each row's content and selects the lowest hashes in each rating stratum up to an
exact quota. The result depends only on the rows, not on their order or partitioning.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import STAR_SCALE, on_scale
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import repeat_rows
from halfstar.sources.scratch import stage

ID_KEYS = ("movie_id", "user_id")
HELD_OUT_SHARE = Fraction(1, 10)

# Hashes are first counted by a prefix of LEAD_DIGITS hex digits, which each later pass extends by DIGITS_PER_PASS.
LEAD_DIGITS = 2
DIGITS_PER_PASS = 3
LOT_DIGITS = 32


class _QuotaBoundary(NamedTuple):
    """The hash prefix at which a stratum's quota is reached, its row count, and how many of those rows to sample."""

    digits: str
    rows: int
    quota: int


def stratified_split(
    ratings: DataFrame, share: Fraction = HELD_OUT_SHARE, seed: int = 1
) -> DataFrame:
    """Add ``stratum`` and ``set_name``: ``test`` for ``share`` of each stratum, rounded up, else ``train``.

    Ratings that are not on the star scale are dropped. Duplicate rows are sampled independently.
    """
    columns = ratings.columns
    numbered_df = repeat_rows(
        ratings.filter(on_scale()).groupBy(*columns).agg(row_count("_copies")),
        "_copies",
    )
    hashed_df = numbered_df.select(
        *columns, F.xxhash64(F.lit(seed), *columns, "copy_no").alias("_hash")
    )
    row_hash = F.expr("lpad(hex(_hash), 16, '0')")
    flagged_df = _sample_strata(
        hashed_df.withColumn("_lead", _lead(row_hash)),
        row_hash,
        "_lead",
        columns,
        share,
    )
    return flagged_df.select(
        *columns, "stratum", F.expr("if(drawn, 'test', 'train') AS set_name")
    )


def three_way_split(
    ratings: DataFrame, share: Fraction = HELD_OUT_SHARE, seed: int = 1
) -> DataFrame:
    """Add ``set_name``: sample and repair ``holdout``, then split the remaining rows into ``test`` and ``train``.

    Ratings that are not on the star scale are dropped. Rows are sampled in :func:`row_digest` order, with
    ties broken by their other columns, so that any engine with MD5 can reproduce the split.
    """
    columns = ratings.columns
    holdout_hash, test_hash = (
        row_digest(f"{seed}:{name}") for name in ("holdout", "test")
    )
    prefix_columns = {
        "_holdout_lead": _lead(holdout_hash),
        "_test_lead": _lead(test_hash),
    }
    staged_df, _ = stage(ratings.filter(on_scale()).withColumns(prefix_columns))

    holdout_split_df = _sample_strata(
        staged_df, holdout_hash, "_holdout_lead", columns, share
    )
    remaining_df, candidates_df = (
        holdout_split_df.filter(condition).select(*columns, "_test_lead")
        for condition in ("NOT drawn", "drawn")
    )
    flagged_df, _ = stage(_flag_moved_rows(candidates_df, remaining_df, ID_KEYS))
    development_df = remaining_df.unionByName(flagged_df.filter("moved").drop("moved"))

    test_split_df = _sample_strata(
        development_df, test_hash, "_test_lead", columns, share
    )
    holdout_df = flagged_df.filter("NOT moved").select(
        *columns, F.lit("holdout").alias("set_name")
    )
    return test_split_df.select(
        *columns, F.expr("if(drawn, 'test', 'train') AS set_name")
    ).unionByName(holdout_df)


def row_digest(salt: str) -> Column:
    """Return the hex MD5 of ``salt|user_id|movie_id|2*rating|rated_at``, with nulls as empty strings.

    All fields are integers because engines format fractional numbers differently.
    """
    fields = ("user_id", "movie_id", "int(2 * rating)", "rated_at")
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(salt),
            *(F.expr(f"coalesce(string({field}), '')") for field in fields),
        )
    )


def filter_known_keys(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str] = ID_KEYS
) -> DataFrame:
    """Return the rows whose key values all appear in ``history_df``, though not necessarily in the same row."""
    return lookup(rows, *_get_known_keys(history_df, keys), how="left_semi")


def flag_unseen_keys(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str] = ID_KEYS
) -> DataFrame:
    """Add ``<key>_unseen`` for each key, true if the row's value does not appear in ``history_df``."""
    joined_df = lookup(rows, *_get_known_keys(history_df, keys))
    return joined_df.withColumns(
        {f"{key}_unseen": F.expr(f"{key}_unseen IS NULL") for key in keys}
    )


def repair_holdout(
    development_df: DataFrame, holdout: DataFrame, keys: Sequence[str] = ID_KEYS
) -> DataFrame:
    """Union both sets with ``set_name`` and ``moved``, reassigning holdout rows with an unseen key to development."""
    flagged_df = _flag_moved_rows(holdout, development_df, keys).withColumn(
        "set_name", F.expr("if(moved, 'development', 'holdout')")
    )
    return development_df.selectExpr(
        "*", "'development' AS set_name", "false AS moved"
    ).unionByName(flagged_df)


def compute_quartile_breaks(value_counts: Mapping[float, int]) -> list[float]:
    """Return the distinct interpolated quartiles above the minimum, given the frequency of each value."""
    values = sorted(value_counts)
    cumulative_counts = list(accumulate(value_counts[value] for value in values))
    quartiles = set()
    for quarter in (1, 2, 3):
        position = Fraction((cumulative_counts[-1] - 1) * quarter, 4)
        lower, upper = (
            values[bisect_right(cumulative_counts, rank)]
            for rank in (math.floor(position), math.ceil(position))
        )
        quartiles.add(lower + float(position % 1) * (upper - lower))
    return sorted(quartile for quartile in quartiles if quartile > values[0])


def _get_known_keys(history_df: DataFrame, keys: Sequence[str]) -> list[LookupTable]:
    """Return a lookup table of distinct values for each key, all computed in a single pass."""
    flag_exprs = (F.expr(f"grouping({key}) = 1 AS {key}_unseen") for key in keys)
    count_exprs = {key: f"count_if(NOT {key}_unseen)" for key in keys}
    known_keys = LookupTable.materialize(
        history_df.groupingSets([[key] for key in keys], *keys).agg(*flag_exprs),
        **count_exprs,
    )
    bytes_per_row = math.ceil(known_keys.size() / max(known_keys.stats["rows"], 1))
    key_dfs = (
        known_keys.frame.filter(f"NOT {key}_unseen").select(key, f"{key}_unseen")
        for key in keys
    )
    return [
        LookupTable(df, key, size=bytes_per_row * known_keys.stats[key])
        for key, df in zip(keys, key_dfs)
    ]


def _flag_moved_rows(
    holdout: DataFrame, development_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    has_unseen_key = F.expr(" OR ".join(f"{key}_unseen" for key in keys)).alias("moved")
    return flag_unseen_keys(holdout, development_df, keys).select(
        *holdout.columns, has_unseen_key
    )


def _lead(row_hash: Column) -> Column:
    return F.substring(row_hash, 1, LEAD_DIGITS)


def _sample_strata(
    rows: DataFrame,
    row_hash: Column,
    prefix_col: str,
    tiebreak_cols: Sequence[str],
    share: Fraction,
) -> DataFrame:
    """Add ``stratum`` and ``drawn``, true for each stratum's first rows by hex ``row_hash``, then ``tiebreak_cols``.

    Sorting each stratum would limit parallelism to four tasks. Instead, hashes are counted by prefix
    until the cutoff hash for each quota is known, and every row is compared with that cutoff.
    ``prefix_col`` holds the precomputed hash prefix, so that few hashes have to be recomputed.
    """
    share = Fraction(str(share))
    if not 0 < share < 1:
        raise ValueError(f"The share to draw must lie between 0 and 1, not {share}")
    prefix_counts = rows.groupBy("rating", prefix_col).count().collect()
    if not prefix_counts:
        return rows.selectExpr("*", "0 AS stratum", "false AS drawn")

    breaks = compute_quartile_breaks(
        {
            rating: counts.total()
            for rating, counts in _collect_group_counts(prefix_counts).items()
        }
    )
    stratum_by_rating = {rating: bisect_left(breaks, rating) for rating in STAR_SCALE}
    rows = rows.withColumn("stratum", _lookup_by_rating(stratum_by_rating.values()))

    def get_boundary_column(
        boundaries: Mapping[int, _QuotaBoundary], field: str
    ) -> Column:
        return _lookup_by_rating(
            getattr(boundaries[stratum], field) if stratum in boundaries else None
            for stratum in stratum_by_rating.values()
        )

    counts_by_stratum = _collect_group_counts(
        (stratum_by_rating[rating], prefix, count)
        for rating, prefix, count in prefix_counts
    )
    coarse_boundaries = {
        stratum: _find_quota_boundary(counts, math.ceil(share * counts.total()))
        for stratum, counts in counts_by_stratum.items()
    }
    cutoff_prefix = get_boundary_column(coarse_boundaries, "digits")
    has_cutoff_prefix = F.col(prefix_col) == cutoff_prefix
    exact_boundaries = _refine_boundaries(
        rows.filter(has_cutoff_prefix)
        .groupBy("stratum", row_hash.alias("lot"))
        .agg(row_count()),
        coarse_boundaries,
    )
    cutoff_hash = get_boundary_column(exact_boundaries, "digits")
    flagged_df = rows.withColumn(
        "drawn",
        F.when(has_cutoff_prefix, row_hash <= cutoff_hash).otherwise(
            F.col(prefix_col) < cutoff_prefix
        ),
    )
    if all(boundary.quota == boundary.rows for boundary in exact_boundaries.values()):
        return flagged_df
    is_tied = F.when(has_cutoff_prefix, row_hash == cutoff_hash).otherwise(False)
    return flagged_df.filter(~is_tied).unionByName(
        _break_ties(
            rows.filter(is_tied),
            tiebreak_cols,
            get_boundary_column(exact_boundaries, "quota"),
        )
    )


def _break_ties(
    rows: DataFrame, tiebreak_cols: Sequence[str], quota: Column
) -> DataFrame:
    """Flag ``quota`` rows per stratum as ``drawn``, among rows that share the same hash.

    Duplicates are collapsed before sorting because there may be very many of them.
    """
    distinct_df = rows.groupBy(*rows.columns).agg(row_count("_copies"))
    preceding_window = (
        Window.partitionBy("stratum")
        .orderBy(*tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quota_df = distinct_df.withColumn(
        "_open", quota - F.coalesce(F.sum("_copies").over(preceding_window), F.lit(0))
    )
    return repeat_rows(remaining_quota_df, "_copies").select(
        *rows.columns, F.expr("copy_no < _open AS drawn")
    )


def _refine_boundaries(
    hash_counts_df: DataFrame, boundaries: dict[int, _QuotaBoundary]
) -> dict[int, _QuotaBoundary]:
    """Refine each boundary prefix to a full hash, given row counts ``n`` by ``stratum`` and ``lot`` for that prefix.

    Each pass collects at most ``16 ** DIGITS_PER_PASS`` counts per stratum.
    """
    prefix_length = LEAD_DIGITS
    max_candidates = max(boundary.rows for boundary in boundaries.values())
    while prefix_length < LOT_DIGITS:
        if max_candidates > 16**DIGITS_PER_PASS:
            boundary_filter = " OR ".join(
                f"stratum = {stratum} AND startswith(lot, '{boundary.digits}')"
                for stratum, boundary in boundaries.items()
            )
            hash_counts_df, stats = stage(hash_counts_df.filter(boundary_filter))
            max_candidates = stats["rows"]
        prefix_length = (
            prefix_length + DIGITS_PER_PASS
            if max_candidates > 16**DIGITS_PER_PASS
            else LOT_DIGITS
        )
        prefix_counts_df = (
            hash_counts_df
            if prefix_length >= LOT_DIGITS
            else hash_counts_df.groupBy(
                "stratum", F.substring("lot", 1, prefix_length)
            ).sum("n")
        )
        boundaries = {
            stratum: _find_quota_boundary(counts, boundaries[stratum].quota)
            for stratum, counts in _collect_group_counts(
                prefix_counts_df.collect()
            ).items()
        }
    return boundaries


def _lookup_by_rating(values: Iterable[int | str | None]) -> Column:
    """Map each row's rating to an entry of ``values``, which has one entry per step of the star scale."""
    values_sql = ", ".join("NULL" if value is None else repr(value) for value in values)
    return F.expr(f"get(array(NULL, {values_sql}), int(2 * rating))")


def _collect_group_counts(
    prefix_counts: Iterable[tuple[float, str, int]],
) -> dict[float, Counter]:
    counts_by_group = defaultdict(Counter)
    for group, prefix, count in prefix_counts:
        counts_by_group[group][prefix] += count
    return counts_by_group


def _find_quota_boundary(
    counts_by_prefix: Mapping[str, int], quota: int
) -> _QuotaBoundary:
    for prefix in sorted(counts_by_prefix):
        if quota <= counts_by_prefix[prefix]:
            return _QuotaBoundary(prefix, counts_by_prefix[prefix], quota)
        quota -= counts_by_prefix[prefix]
    raise RuntimeError("The ratings changed while they were being split")
