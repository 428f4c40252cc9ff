"""Bucket ratings by user once, so that later passes can join and aggregate them without reshuffling.

The ratings are stored as bucketed Parquet, one *block* per bucket, with an extra column identifying the block. While
a DataFrame has that column, :func:`halfstar.operators.lookup.lookup` shuffles only the lookup table: user rows are
routed to that user's block, and movie rows, unless the table is broadcast, to every block containing the movie.

Hot users are salted by movie across several blocks, so all rows for a (user, movie) pair are always co-located.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import (
    ONE_WAY,
    LookupTable,
    get_user_blocks,
    get_broadcast_threshold,
    lookup,
    active_user_blocks,
    ways_sql,
)
from halfstar.session import memoize_once, sparing_disk
from halfstar.sources.scratch import (
    find_bucket_keys,
    discard,
    bucket_key_sql,
    stage,
    stage_bucketed,
)

ROWS_PER_BLOCK = 2_000_000


class UserBlocks:
    """Ratings bucketed by user.

    ``rows`` is the stored DataFrame, ``column`` names its block column and ``labels`` lists that column's values.
    """

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        num_blocks = max(
            math.ceil(ratings.count() / ROWS_PER_BLOCK),
            spark.sparkContext.defaultParallelism,
        )
        salt_count_sql = ways_sql(ratings, ["user_id"], num_blocks)
        self.column = f"_block_{uuid.uuid4().hex[:12]}"
        self.labels = find_bucket_keys(spark, num_blocks)
        self.ways = f"least({salt_count_sql}, {num_blocks})"
        self.splits_users = salt_count_sql != ONE_WAY
        # Cast to a common type, because equal IDs of different integer widths hash differently.
        self._user = (
            f"try_cast(user_id AS {ratings.schema['user_id'].dataType.simpleString()})"
        )
        blocked_df = ratings.withColumn(
            self.column,
            F.expr(self._block_sql(f"pmod(xxhash64(movie_id), {self.ways})")),
        )
        self.rows = stage_bucketed(blocked_df, self.column, num_blocks, "user_id")
        self._routes = memoize_once(self._find_routes)

    def serves(self, table: LookupTable) -> bool:
        """Return whether the table should be joined block by block, using :meth:`deliver`."""
        is_movie_keyed = table.keys == ("movie_id",)
        return (
            "user_id" in table.keys
            or is_movie_keyed
            and table.size() > get_broadcast_threshold(self.rows.sparkSession)
        )

    def deliver(self, table: LookupTable) -> LookupTable:
        """Replicate each row of a user- or movie-keyed table to every block that may need it."""
        if self.column in table.frame.columns:
            return table
        if "user_id" in table.keys:
            salted_df = table.frame.withColumn(
                self.column, F.expr(f"explode(sequence(0, {self.ways} - 1))")
            )
            replicated_df = salted_df.withColumn(
                self.column, F.expr(self._block_sql(self.column))
            )
        else:
            routed_df = lookup(self._routes(), table, how="inner", even=True)
            replicated_df = routed_df.select(
                *table.frame.columns,
                F.explode(f"{self.column}_list").alias(self.column),
            )
        return LookupTable(replicated_df, *table.keys, repeats=table.repeats)

    def _block_sql(self, salt_sql: str) -> str:
        return bucket_key_sql(
            self.labels, f"shiftright(xxhash64({self._user}), 1) + {salt_sql}"
        )

    def _find_routes(self) -> DataFrame:
        by_movie = (
            self.rows.select(self.column, "movie_id")
            .distinct()
            .repartition("movie_id")
            .groupBy("movie_id")
        )
        return stage(
            by_movie.agg(F.collect_list(self.column).alias(f"{self.column}_list"))
        ).frame


@contextmanager
def in_user_blocks(ratings: DataFrame) -> Iterator[DataFrame]:
    """Yield the ratings bucketed by user. The blocks are deleted on exit, so materialize any derived results first."""
    if get_user_blocks(ratings):
        yield ratings
        return
    with sparing_disk(ratings.sparkSession):
        blocks = UserBlocks(ratings)
        active_user_blocks[blocks.column] = blocks
        try:
            yield blocks.rows
        finally:
            del active_user_blocks[blocks.column]
            discard(blocks.rows)


def get_user_grouping_keys(df: DataFrame) -> list[str]:
    """Return grouping keys equivalent to ``user_id``. They avoid a shuffle if each user is in a single block."""
    blocks = get_user_blocks(df)
    return (
        ["user_id", blocks.column]
        if blocks and not blocks.splits_users
        else ["user_id"]
    )
