"""Key salting to co-locate a large probe side with the few build-side rows that a task must hold in memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import LookupTable, lookup

VISITORS_PER_CELL = 1024


def colocate_in_cells(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    probe_id_col: str,
    like: DataFrame | None = None,
    visitors_per_cell: int = VISITORS_PER_CELL,
) -> DataFrame:
    """Union both sides by name, adding ``is_visitor`` (true for probe rows) and a salted grouping key, ``cell``.

    A cell holds all build rows for one ``key`` and up to roughly ``visitors_per_cell`` of its probe rows. Build rows
    for a hot key are replicated across several cells, and those with no matching probe rows are dropped. Probe rows
    are counted from ``like``, a cheaper DataFrame with the same keys; if it is omitted, ``probe_df`` is read twice.
    """
    counts = (probe_df if like is None else like).groupBy(key).count()
    fanout = LookupTable.stage(
        counts.select(key, F.ceil(F.col("count") / visitors_per_cell).alias("ways")),
        key,
    )
    replicated = lookup(build_df, fanout, how="inner", even=True).withColumn(
        "way", F.expr("explode(sequence(0L, ways - 1))")
    )
    hot_keys = LookupTable(fanout.frame.filter("ways > 1"), key)
    salt = F.pmod(F.xxhash64(probe_id_col), F.coalesce("ways", F.lit(1)))
    salted = lookup(probe_df, hot_keys, like=like).withColumn("way", salt)
    combined = replicated.withColumn("is_visitor", F.lit(False)).unionByName(
        salted.withColumn("is_visitor", F.lit(True)), allowMissingColumns=True
    )
    return combined.withColumn("cell", F.xxhash64(key, "way")).drop("ways", "way")
