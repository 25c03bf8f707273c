"""Test column expressions on rounding, time zone and JSON parsing edge cases."""

import itertools
import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from snapmart.functions.dates import parse_utc_timestamp
from snapmart.functions.json_text import parse_json_object
from snapmart.functions.numbers import to_basis_points, rounded_ratio
from snapmart.functions.repos import description_words, popularity_tier, tags
from snapmart.schemas import LONG, struct
from tests.support import parse_timestamp, collect_dicts, table, collect_sorted_tuples


def evaluate_expression(spark, schema, inputs, expression):
    """Evaluate `expression` on a single-column DataFrame and map each input to its result."""
    df = table(spark, schema, [(value,) for value in inputs]).withColumn(
        "outcome", expression
    )
    return dict(row.values() for row in collect_dicts(df))


@pytest.mark.parametrize("decimals", [0, 2, 4])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark, decimals):
    def expected_ratio(numerator, denominator):
        if numerator is None or not denominator:
            return None
        scaled_magnitude = math.floor(
            abs(Fraction(numerator, denominator)) * 10**decimals + Fraction(1, 2)
        )
        return math.copysign(scaled_magnitude, numerator * denominator) / 10**decimals

    numerators = [None, 0, 1, 5, 201, 1005, 2675, -1005, 10**11 + 5]
    pairs = list(
        itertools.product(numerators, [None, 0, 2, 3, 8, -8, 200, 1000, 20_000, 2**62])
    )
    ratio = rounded_ratio(col("top"), col("bottom"), decimals)
    actual = collect_sorted_tuples(
        table(spark, "top long, bottom long", pairs).withColumn("ratio", ratio)
    )
    assert {row[:2]: row[2] for row in actual} == {
        pair: expected_ratio(*pair) for pair in pairs
    }


def test_percentages_convert_to_basis_points_without_precision_loss(spark):
    percentages_df = spark.range(10_001).withColumn("pct", col("id") / 100)
    assert percentages_df.filter(to_basis_points("pct") != col("id")).isEmpty()


def test_popularity_tier_lower_bounds_are_inclusive(spark):
    expected = {
        None: "niche",
        99: "niche",
        100: "growing",
        999: "growing",
        1000: "popular",
        9999: "popular",
        10_000: "very-popular",
    }
    assert (
        evaluate_expression(spark, "stars long", expected, popularity_tier())
        == expected
    )


def test_parse_utc_timestamp_converts_offsets_and_returns_null_for_invalid_input(spark):
    expected = {
        "2025-03-09T02:30:00Z": parse_timestamp("2025-03-09 02:30"),
        "2024-05-01T00:30:00+02:00": parse_timestamp("2024-04-30 22:30"),
        "2024-12-31T23:30:00-05:30": parse_timestamp("2025-01-01 05:00"),
        **dict.fromkeys([None, "", "now", "2024-05-01", "2024-05-01T10:00:00"]),
        **dict.fromkeys(
            ["2025-02-30T00:00:00Z", "2024-05-01T25:00:00Z", "2024-05-01T10:00:00Z\n"]
        ),
    }
    assert (
        evaluate_expression(
            spark, "text string", expected, parse_utc_timestamp(col("text"))
        )
        == expected
    )


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    # These inputs are synthetic; all but the first three are intentionally invalid.
    valid_cases = {
        '{"n": 1}': {"n": 1},
        ' {"other": [{}]}\n': {"n": None},
        "{}": {"n": None},
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"n": 1',
        '{"n": 1}}',
        "{},{}",
        "{} x",
        "{'n': 1}",
    ]
    invalid_inputs += [
        '{"n": "one"}',
        '{"n": 1,}',
        '{"n": NaN}',
        '{"n": 1}],"closed":true}',
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    parsed = parse_json_object(col("text"), struct(n=LONG))
    assert evaluate_expression(spark, "text string", expected, parsed) == expected


def test_tags_are_deduplicated_by_exact_match(spark):
    expected = {None: [], "": [], ",,": [], "b,a,,b,A, a": [" a", "A", "a", "b"]}
    assert evaluate_expression(spark, "topics string", expected, tags()) == expected


def test_description_words_tokenizes_unicode_text(spark):
    expected = {
        None: [],
        " -- ": [],
        "Fast, fast\nnaïve 数据!": ["fast", "naïve", "数据"],
    }
    assert (
        evaluate_expression(spark, "description string", expected, description_words())
        == expected
    )
