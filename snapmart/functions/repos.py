"""Derived columns computed from a single repo row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    when,
)

from snapmart.functions.numbers import rounded_ratio

# Minimum star count for each popularity tier. Repos below all thresholds get the lowest tier.
TIER_MIN_STARS = {"very-popular": 10_000, "popular": 1_000, "growing": 100}
LOWEST_TIER = "niche"


def popularity_tier(stars_col: str = "stars") -> Column:
    """Map a star count to its popularity tier. Null counts map to the lowest tier."""
    cases = [
        when(col(stars_col) >= minimum, tier)
        for tier, minimum in TIER_MIN_STARS.items()
    ]
    return coalesce(*cases, lit(LOWEST_TIER))


def is_very_popular() -> Column:
    """Return whether the repo is in the top tier."""
    return col("stars") >= TIER_MIN_STARS["very-popular"]


def is_active() -> Column:
    """Return whether the repo is not archived. A null flag yields null, so filters drop the row."""
    return ~col("is_archived")


def fork_to_star_ratio() -> Column:
    """Return forks per star to four decimals, or null if the repo has no stars."""
    return rounded_ratio(col("forks"), col("stars"), 4)


def stars_per_day(age_days: Column) -> Column:
    """Return stars per day since creation to two decimals, or null on the creation date."""
    return rounded_ratio(col("stars"), age_days, 2)


def tags() -> Column:
    """Split the comma-separated `topics` into distinct, non-empty tags, sorted by code point."""
    raw_tags = split(coalesce("topics", lit("")), ",")
    return sort_array(array_distinct(array_remove(raw_tags, "")))


def description_words() -> Column:
    """Tokenize the full `description` into distinct lowercase words in any Unicode script."""
    text = lower(coalesce("description", lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
