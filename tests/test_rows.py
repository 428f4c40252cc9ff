from pyspark.sql import functions as F

from halfstar.operators import rows
from tests.support import to_multiset, frame, get_query_plan, settings


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = rows.add_row_numbers(
            spark.range(1000), [(F.col("id") % 3).desc(), "id"]
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = sorted(range(1000), key=lambda value: (-(value % 3), value))
    assert dict(numbered_df.select("nr", "id").collect()) == dict(
        enumerate(expected, start=1)
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert rows.add_row_numbers(spark.range(0), ["id"]).collect() == []


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = rows.top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS odd"), ["odd"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert sorted(top_df.collect()) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_repeat_rows_distributes_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_TASK", 10)
    counts = {"one": 1, "limit": 10, "many": 205}
    repeated_df = rows.repeat_rows(
        frame(spark, list(counts.items()), "name STRING, copies BIGINT"), "copies"
    )
    assert to_multiset(repeated_df) == {
        (name, i): 1 for name, count in counts.items() for i in range(count)
    }
    assert (
        repeated_df.filter("name = 'many'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
