import math
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings as hypothesis_settings, strategies as st
from pyspark.sql import functions as F
from halfstar.functions.metrics import accuracy, mean_error, rmse
from halfstar.functions.stars import (
    clamp,
    half_stars,
    on_scale,
    sum_ignoring_missing,
    whole_stars,
)
from halfstar.functions.text import parse_double, parse_long, split_genres
from tests.support import frame, settings


def apply(spark, expr, values, data_type="DOUBLE"):
    return [
        row[0]
        for row in frame(spark, [(value,) for value in values], f"x {data_type}")
        .select(expr)
        .collect()
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            half_stars,
            {
                -0.4: 0,
                0.25: 0,
                0.75: 1,
                3.25: 3,
                3.26: 3.5,
                3.74: 3.5,
                3.75: 4,
                4.75: 5,
                5.6: 5,
                None: None,
            },
        ),
        (
            half_stars,
            {
                3.25 + 9e-10: 3,
                3.25 + 2e-9: 3.5,
                3.75 - 9e-10: 4,
                3.75 - 2e-9: 3.5,
                2.5: 2.5,
                3.5: 3.5,
            },
        ),
        (
            whole_stars,
            {0.5: 1, 1.5: 2, 2.5: 2, 2.51: 3, 3.0: 3, 4.5: 4, 9.0: 5, None: None},
        ),
        (whole_stars, {2.5 + 9e-10: 2, 2.5 + 2e-9: 3, 3.5 - 9e-10: 4, 3.5 - 2e-9: 3}),
        (clamp, {0.2: 0.5, 0.5: 0.5, 3.3: 3.3, 5.4: 5, None: None}),
        (
            on_scale,
            {
                0.5: True,
                5.0: True,
                0.0: False,
                2.25: False,
                5.5: False,
                math.nan: False,
                None: None,
            },
        ),
    ],
)
def test_star_functions(spark, function, cases):
    assert apply(spark, function("x"), cases) == list(cases.values())


def test_sum_ignores_null_and_nan(spark):
    df = frame(
        spark,
        [(3.5, None, -0.25), (None, None, None), (1.0, math.nan, 2.0)],
        "a DOUBLE, b DOUBLE, c DOUBLE",
    )
    assert [
        row[0] for row in df.select(sum_ignoring_missing("a", "b", "c")).collect()
    ] == [3.25, 0, 3]


def test_metrics(spark):
    scored_df = frame(
        spark,
        [(3.0, 3.25), (4.0, 3.0), (None, 1.0)],
        "rating DOUBLE, prediction DOUBLE",
    )
    assert scored_df.agg(rmse(), accuracy(), mean_error()).first() == pytest.approx(
        (math.sqrt(17 / 32), 0.5, -0.375)
    )


def test_parse_long_is_exact_to_64_bits(spark):
    # Synthetic, deliberately malformed fields.
    cases = {
        "007": 7,
        " +7\t": 7,
        "3.7": 3,
        "-3.7": -3,
        ".5": 0,
        "5.": 5,
        "1.2e+09": 1_200_000_000,
        "1234e-2": 12,
        "0.0007E4": 7,
        "0e999999999999": 0,
        "1e-999999999999": 0,
        "2." + "9" * 50: 2,
        "0" * 5000 + "1": 1,
        "9007199254740993.5": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "1e19", "1e" + "9" * 400, "9" * 5000], None
        ),
        **dict.fromkeys(
            [None, "", ".", "-", "e5", "1e", "NA", "3,5", "4f", "0x1F"], None
        ),
        **dict.fromkeys(['"4"', "４", "1 2", "4\n", "\x0b4"], None),
    }
    assert apply(spark, parse_long(F.col("x")), cases, "STRING") == list(cases.values())


def test_parse_double_accepts_only_finite_decimal_literals(spark):
    cases = {"4": 4.0, " .5\t": 0.5, "-45e-1": -4.5, "99": 99.0, "1e-999": 0.0}
    cases |= dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "inf",
            "Infinity",
            "4f",
            "4d",
            "0x1p3",
            "3,5",
            "1e999",
            "-1e999",
        ],
        None,
    )
    assert apply(spark, parse_double(F.col("x")), cases, "STRING") == list(
        cases.values()
    )


@hypothesis_settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("019+-.e ", max_size=6)
        | st.from_regex(
            r"[+-]?[0-9]{0,21}\.?[0-9]{0,21}(e-?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=30,
        max_size=60,
    )
)
def test_parse_long_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = int(Decimal(text))
        return value if -(2**63) <= value < 2**63 else None

    assert apply(spark, parse_long(F.col("x")), texts, "STRING") == list(
        map(parse_with_decimal, texts)
    )


def test_split_genres_deduplicates_without_normalizing(spark):
    cases = {
        "A|B": ["A", "B"],
        "A||a|A |A": ["A", "a", "A "],
        "": [],
        "|": [],
        None: None,
    }
    assert apply(spark, split_genres("x"), cases, "STRING") == list(cases.values())
