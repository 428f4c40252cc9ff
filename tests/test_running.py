import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators import lookup
from halfstar.operators.running import with_past_totals
from tests.support import NO_BROADCAST_CONF, to_multiset, frame, settings

EVENTS_SCHEMA = "key STRING, time BIGINT, value DOUBLE"


@pytest.fixture(autouse=True)
def probe_all_rows(monkeypatch):
    monkeypatch.setattr(lookup, "PROBE_FRACTION", 1.0)


@pytest.mark.parametrize(
    "values", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_past_totals_match_brute_force(spark, values):
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 20 + list(map(str, range(40)))
    times = [7] * 40 + [-(2**63), 2**63 - 1, *range(80)]
    rows = [
        (rng.choice(keys), rng.choice(times), rng.randint(1, 10) / 2)
        for _ in range(600)
    ]
    expected = Counter()
    for key, time, value in rows:
        past_rows = [(k, v) for k, t, v in rows if t < time]
        key_values = [v for k, v in past_rows if k == key]
        expected[
            key,
            time,
            value,
            "x",
            len(key_values),
            sum(key_values),
            len(past_rows),
            sum(v for _, v in past_rows),
        ] += 1
    with settings(spark, values):
        events_df = (
            frame(spark, rows, EVENTS_SCHEMA)
            .repartition(3)
            .withColumn("_lane", F.lit("x"))
        )
        assert (
            to_multiset(
                with_past_totals(
                    events_df, "time", "value", {"own": ["key"], "all": []}
                )
            )
            == expected
        )


def test_hot_key_and_timestamp_do_not_skew_partitions(spark):
    events_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "'a' AS key", "id * (id % 2) AS time", "1D AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_past_totals(events_df, "time", "value", {"own": ["key"]})
        partition_sizes = Counter(
            pid
            for pid, _ in totals_df.select(F.spark_partition_id(), "own_n").collect()
        )
    assert max(partition_sizes.values()) < 6000 / 3
