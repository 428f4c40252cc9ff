"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.conversations import repair_conversations
from halfstar.llm.edit_tables import NUM_SYMBOLS, EditCosts, EditTables
from halfstar.llm.jobs import conversation_repairs
from tests.llm.plain_repair import (
    group_by_conversation,
    find_min_cost_repair,
    build_report_row,
)
from tests.llm.support import prose, load_sample_table
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    frame,
    get_query_plan,
    get_sample_dir,
    settings,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = ("system", "user", "assistant", "tool")


def symbols_to_turns(symbols):
    return [
        (i, ROLES[(symbol - 1) % 4], f"{i}{'.' * (symbol < 5)}" if symbol else "")
        for i, symbol in enumerate(symbols)
    ]


def generate_random_turns(conv_id, count, rng):
    for i in range(count):
        role = (
            ROLES[1 + i % 2]
            if rng.random() < 0.6
            else rng.choice([*ROLES, None, "", "User", "ünknown"])
        )
        text = f"{rng.randrange(3 * count)}{rng.choice(['.', '?', '! ', '', '.', '.'])}"
        yield conv_id, rng.choice([i] * 7 + [None, i // 5, 2 * i]), role, rng.choice(
            [text] * 9 + [None, "\v"]
        )


def assert_matches_reference_repair(spark, rows, schema=TURNS_SCHEMA, **options):
    turns_df = frame(spark, rows, schema).withColumns(
        {name: F.lit(1) for name in ("rows", "segment", "cost", "nr")}
    )
    repairs = repair_conversations(turns_df.repartition(3), **options)
    conversations = group_by_conversation(rows)
    assert to_multiset(repairs.report()) == Counter(
        build_report_row(*item) for item in conversations.items()
    )
    expected_turns = (
        (conv_id, i, *turn)
        for conv_id, conv_rows in conversations.items()
        for i, turn in enumerate(find_min_cost_repair(conv_rows)[2])
    )
    assert to_multiset(
        repairs.conversations().select("conv_id", "turn", "role", "text")
    ) == Counter(expected_turns)
    return repairs


@pytest.mark.parametrize(
    "costs, block",
    [
        (EditCosts(), 4),
        (EditCosts(), 1),
        (EditCosts(1, 1, 1, 0), 3),
        (EditCosts(5, 2, 3, 1), 2),
    ],
)
def test_block_tables_return_min_cost_script_with_alphabetical_tie_break(costs, block):
    rng = random.Random(block)
    cases = [
        case for size in range(4) for case in product(range(NUM_SYMBOLS), repeat=size)
    ]
    cases += [
        rng.choices(range(NUM_SYMBOLS), k=rng.randrange(4, 23)) for _ in range(150)
    ]
    sizes = np.array(list(map(len, cases)))
    zeros = np.zeros(len(cases), int)
    symbols = np.array([symbol for case in cases for symbol in case], np.uint8)
    script = EditTables(costs, block).solve(symbols, sizes, zeros, zeros, zeros == 0)
    actual = [
        (cost, script.letters[script.segments == i].tobytes().decode())
        for i, cost in enumerate(script.costs)
    ]
    assert actual == [
        find_min_cost_repair(symbols_to_turns(case), costs)[:2] for case in cases
    ]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi?"),
        (1, "user", "Hi?"),
        (4, "tool", "Yes."),
        (5, "user", "So?"),
    ]
    repairs = repair_conversations(
        frame(spark, [(7, *row) for row in rows], TURNS_SCHEMA)
    )
    assert repairs.report().first()[:8] == (7, 2, 0, 1, 0, 3, 10, "KKDRKI")
    assert [row[1:] for row in repairs.conversations().orderBy("turn").collect()] == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi?", "K", 1),
        (2, "assistant", "Yes.", "R", 4),
        (3, "user", "So?", "K", 5),
        (4, "assistant", "", "I", None),
    ]


def test_job_matches_reference_and_shuffles_once(spark):
    report_df = conversation_repairs(spark, get_sample_dir("sf0.01"))
    assert get_query_plan(report_df).count("Exchange") == 1
    conversations = group_by_conversation(
        load_sample_table("conversations", "sf0.01").itertuples(index=False)
    )
    assert to_multiset(report_df) == Counter(
        build_report_row(*item) for item in conversations.items()
    )


def test_segmenting_long_conversations_does_not_change_repairs(spark):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in [None, *range(25)]
        for row in generate_random_turns(conv_id, rng.choice([1, 3, 12, 40, 130]), rng)
    ]
    rows += [(3, 5, "user", "Again.")] * 300
    with settings(spark, NO_BROADCAST_CONF):
        repairs = assert_matches_reference_repair(spark, rows, segment_places=7)
    assert (
        repairs.whole.count() and repairs.cut.agg(F.max(F.size("rows"))).first()[0] <= 7
    )


def test_handles_edge_case_rows(spark):
    rows = [
        ("nulls", None, None, None),
        ("blank", 0, "user", " \t\n\v\f\r"),
        ("other space", 0, "user", "Fine.\N{NO-BREAK SPACE}"),
        ("only a system turn", 0, "system", "Rules."),
        ("long", 0, "user", f"{prose(900_000, 1)}?"),
        ("long", 1, "assistant", "Yes.\n"),
        *[("repeated", 1, "assistant", "Twice.")] * 2,
        ("tied", 1, "user", "B."),
        ("tied", 1, "user", "A."),
        ("tied", None, "usher", "First."),
        (None, -4, "user", "No id?"),
        (None, 9, "agent", "None."),
    ]
    assert_matches_reference_repair(
        spark, rows, TURNS_SCHEMA.replace("conv_id BIGINT", "conv_id STRING")
    )


def test_gap_count_is_null_on_bigint_overflow(spark):
    turns_df = frame(
        spark,
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")],
        TURNS_SCHEMA,
    )
    assert repair_conversations(turns_df).report().select("gaps", "audit").first() == (
        None,
        "KK",
    )


def test_handles_empty_conversations(spark):
    repairs = repair_conversations(frame(spark, [], TURNS_SCHEMA))
    assert repairs.report().collect() == repairs.conversations().collect() == []
    expected_ids_df = frame(spark, [(1,), (1,), (None,)], "conv_id BIGINT")
    assert to_multiset(repairs.report(expected_ids_df)) == Counter(
        [build_report_row(1, []), build_report_row(None, [])]
    )


def test_rejects_invalid_settings():
    for factory in (
        lambda: EditCosts(insert=0),
        lambda: EditCosts(delete=-1),
        lambda: EditTables(block=9),
    ):
        with pytest.raises(ValueError):
            factory()
