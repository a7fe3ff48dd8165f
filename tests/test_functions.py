"""Check column expressions against pure-Python reference implementations."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tillcast.functions import arrays, parsing, statistics
from tillcast.timeline import Timeline, add_months


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def generate_mutations(seeds, alphabet, count=4000):
    """Generate synthetic fuzz inputs: the well-formed ``seeds`` plus random mutations of them."""
    rng, texts = random.Random(1), list(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice([*alphabet, ""])
                + text[position + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def reference_parse_number(text, unit, min_value, max_value):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
        return None
    value = Decimal(text).quantize(Decimal(unit), ROUND_HALF_UP, Context(prec=5000))
    return value if min_value <= value <= max_value else None


def exact_date(text):
    try:
        return date(
            *map(
                int,
                re.fullmatch(
                    r" *([1-9][0-9]{3})-([0-9]{2})-([0-9]{2}) *", text
                ).groups(),
            )
        )
    except (AttributeError, ValueError):
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_reference_on_fuzzed_input(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    alphabet = "0459 .-+,eT\t\n٣\xa0"
    numbers = [
        "6.235",
        "2.5",
        "-0.4",
        "2147483647.4",
        "-2147483648.5",
        "99999999.995",
        "9" * 60,
    ]
    numbers = generate_mutations(
        [*numbers, "0" * 50 + "7.5", "0.004" + "9" * 2000, "0.4" + "9" * 45], alphabet
    )
    max_price = Decimal("99999999.99")
    expected_prices = [
        reference_parse_number(text, "0.01", -max_price, max_price) for text in numbers
    ]
    assert apply_to_values(spark, parsing.parse_money, numbers) == expected_prices
    expected_counts = [
        reference_parse_number(text, "1", -(2**31), 2**31 - 1) for text in numbers
    ]
    assert apply_to_values(spark, parsing.parse_count, numbers) == expected_counts
    dates = generate_mutations(
        ["2020-02-29", "1900-02-28", "1000-01-01", "9999-12-31", "1582-10-10"], alphabet
    )
    assert apply_to_values(spark, parsing.parse_date, dates) == list(
        map(exact_date, dates)
    )


def test_parse_id_rejects_whitespace_and_plus_sign(spark):
    texts = ["007", str(-(2**63)), str(2**63), " 7", "+7", "7.0", "7\n", "-", "", None]
    assert apply_to_values(spark, parsing.parse_id, texts) == [7, -(2**63), *[None] * 8]


@pytest.mark.parametrize("df", [1, 2, 9, 10, 11, 24])
def test_chi_square_tail_is_accurate_for_extreme_values(spark, df):
    values = [0.0, 1e-12, 0.3, 3.841459, 12.49, 12.51, 40.0, 600.0]
    p_values = apply_to_values(
        spark, lambda x: statistics.chi_square_tail(x, lit(df)), values, "double"
    )
    assert p_values == pytest.approx(
        [brute_force.chi_square_sf(x, df) for x in values], rel=1e-10, abs=0
    )


def test_array_helpers_accept_short_arrays(spark):
    assert apply_to_values(spark, arrays.indices, [-2, 0, 2], "int") == [[], [], [0, 1]]
    values = [[], [4.0], [1.0, 3.0, 9.0]]
    assert apply_to_values(spark, arrays.lag_differences, values, "array<double>") == [
        [],
        [],
        [2, 6],
    ]
    assert apply_to_values(spark, arrays.mean, values[:2], "array<double>") == [None, 4]


def test_timeline_computes_months_and_validates_arguments():
    timeline = Timeline.trained_through(date(2020, 11, 1), 2)
    assert timeline.held_out_months == [date(2020, 12, 1), timeline.last_month]
    assert add_months(timeline.last_month, -13) == date(2019, 12, 1)
    with pytest.raises(ValueError, match="first day"):
        Timeline(date(2021, 12, 31))
    with pytest.raises(ValueError, match="horizon"):
        Timeline(horizon=0)
