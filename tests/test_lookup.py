from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    lookup,
    anti_join_on_common_columns,
)
from halfstar.operators.visits import colocate_in_cells
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    frame,
    get_query_plan,
    settings,
)

NAMES_BY_KEY = {None: "nobody", 0: "zero", 1: "one", 2**62: "big"}
SKEWED_KEYS = [None] * 700 + [0] * 700 + [5] * 700 + [1, 2**62, 2**62 + 1]


@pytest.mark.parametrize("values", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
@pytest.mark.parametrize(
    "how, expected",
    [
        ("left", [(key, NAMES_BY_KEY.get(key)) for key in SKEWED_KEYS]),
        (
            "inner",
            [(key, NAMES_BY_KEY[key]) for key in SKEWED_KEYS if key in NAMES_BY_KEY],
        ),
        ("left_semi", [(key,) for key in SKEWED_KEYS if key in NAMES_BY_KEY]),
        ("left_anti", [(key,) for key in SKEWED_KEYS if key not in NAMES_BY_KEY]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_join_is_null_safe_and_does_not_drop_or_duplicate_rows(
    spark, values, how, expected
):
    table = LookupTable(
        frame(spark, list(NAMES_BY_KEY.items()), "key BIGINT, name STRING"), "key"
    )
    with settings(spark, values):
        assert to_multiset(
            lookup(
                frame(spark, [(key,) for key in SKEWED_KEYS], "key BIGINT"),
                table,
                how=how,
            )
        ) == Counter(expected)


def test_hot_int_keys_match_bigint_lookup_keys(spark):
    table = LookupTable(spark.range(3).selectExpr("id AS key", "-id AS value"), "key")
    df = spark.range(0, 3000, numPartitions=8).selectExpr("int(id % 3) AS key")
    with settings(spark, NO_BROADCAST_CONF):
        assert to_multiset(lookup(df, table)) == {(key, -key): 1000 for key in range(3)}


def test_broadcast_depends_on_measured_bytes_not_rows(spark):
    def get_join_plan(text_length: int) -> str:
        table = LookupTable(
            spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text"),
            "id",
        )
        return get_query_plan(lookup(spark.range(100), table))

    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(5000)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_salted_across_partitions(spark, hot_key):
    df = spark.range(0, 300_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    table = LookupTable(
        spark.range(300_000).selectExpr("id AS key", "id AS value"), "key"
    )
    with settings(
        spark,
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        },
    ):
        partition_sizes = [
            row[1]
            for row in lookup(df, table)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 2 * 300_000 / 20


def test_large_tables_with_same_join_key_share_one_shuffle(spark):
    tables = [
        LookupTable(spark.range(9).selectExpr("id", f"id AS {name}"), "id")
        for name in ("a", "b", "c")
    ]
    with settings(spark, NO_BROADCAST_CONF):
        df = spark.range(9000).selectExpr("nullif(id % 3, 2) AS id")
        assert get_query_plan(lookup(df, *tables)).count("Exchange") == len(tables) + 1


def test_chained_lookup_can_join_on_column_from_earlier_table(spark):
    kinds = LookupTable(spark.range(4).selectExpr("id", "id % 2 AS kind"), "id")
    labels = LookupTable(
        frame(spark, [(0, "even"), (None, "unknown")], "kind BIGINT, label STRING"),
        "kind",
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(spark.range(5000).selectExpr("id % 5 AS id"), kinds, labels)
        assert to_multiset(joined_df.select("label")) == {
            ("even",): 2000,
            (None,): 2000,
            ("unknown",): 1000,
        }


def test_natural_anti_join_matches_on_all_common_columns(spark):
    left_df = frame(
        spark,
        [(1, None, 0), (1, "a", 0), (1, "a", 0), (2, "b", 0)],
        "key INT, name STRING, ours INT",
    )
    right_df = frame(
        spark,
        [(None, 1, 9), ("a", 2, 9), ("b", 2, 9)],
        "name STRING, key INT, theirs INT",
    )
    assert to_multiset(anti_join_on_common_columns(left_df, right_df)) == {
        (1, "a", 0): 2
    }


@pytest.mark.parametrize("values", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def test_natural_anti_join_supports_special_column_names_and_nested_types(
    spark, values
):
    schema = "key INT, tags ARRAY<STRING>"
    column_names = ("a.b", "the `tags`")
    left_df = frame(
        spark,
        [(1, ["x"])] * 900 + [(1, ["y"])] * 900 + [(None, None), (0, None)],
        schema,
    ).toDF(*column_names)
    right_df = frame(spark, [(1, ["x"]), (None, None)], schema).toDF(*column_names)
    with settings(spark, values):
        unmatched_df = anti_join_on_common_columns(left_df, right_df)
        assert unmatched_df.columns == list(column_names)
        assert (
            sorted(map(tuple, unmatched_df.collect()))
            == [(0, None)] + [(1, ["y"])] * 900
        )


@pytest.mark.parametrize("values", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def test_input_columns_do_not_collide_with_temporary_columns(spark, values):
    df = spark.range(0, 900, numPartitions=4).selectExpr(
        "id % 2 AS key", "1 AS _sought_key", "2 AS _KEY_salt"
    )
    table = LookupTable(
        spark.range(2).selectExpr("id AS key", "3 AS __sought_key", "4 AS __key_salt"),
        "key",
    )
    with settings(spark, values):
        assert to_multiset(lookup(df, table)) == {
            (key, 1, 2, 3, 4): 450 for key in range(2)
        }


@pytest.mark.parametrize("values", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def test_each_probe_row_is_colocated_once_with_matching_build_rows_in_bounded_cell(
    spark, values
):
    build_df = spark.range(8).selectExpr("id % 4 AS key", "id AS host")
    probe_df = spark.range(1000).selectExpr(
        "if(id < 990, 0, id % 3) AS key", "id AS guest"
    )
    with settings(spark, values):
        cells = colocate_in_cells(
            build_df, probe_df, "key", "guest", visitors_per_cell=50
        ).groupBy("cell", "key")
        cells = cells.agg(
            F.sort_array(F.collect_list("host")), F.collect_list("guest")
        ).collect()
    assert sorted(
        probe_id for *_, probe_ids in cells for probe_id in probe_ids
    ) == list(range(1000))
    assert all(
        build_ids == [key, key + 4] and key < 3 and len(probe_ids) < 100
        for _, key, build_ids, probe_ids in cells
    )
