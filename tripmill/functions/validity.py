"""Range checks. Each returns true or false, never null; null and NaN inputs are invalid."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, BoundingBox, TripRules
from tripmill.functions.numbers import round_hundredths
from tripmill.functions.reuse import built_once

TripEndpoint = Literal["pickup", "dropoff"]


def _within(value: Column, low: float, high: float) -> Column:
    # Unlike `coalesce`, this form supports Parquet predicate pushdown.
    return value.isNotNull() & value.between(low, high)


def in_bounds(
    latitude: Column, longitude: Column, box: BoundingBox = DEFAULT_RULES.city
) -> Column:
    """Check that a point is within the bounding box (inclusive)."""
    return _within(latitude, box.south, box.north) & _within(
        longitude, box.west, box.east
    )


def is_endpoint_in_city(
    endpoint: TripEndpoint, rules: TripRules = DEFAULT_RULES
) -> Column:
    """Check that the given trip endpoint is within the city bounding box."""
    return in_bounds(
        F.col(f"{endpoint}_latitude"), F.col(f"{endpoint}_longitude"), rules.city
    )


@built_once
def valid_coordinates(rules: TripRules = DEFAULT_RULES) -> Column:
    """Check that both pickup and dropoff are within the city bounding box."""
    return is_endpoint_in_city("pickup", rules) & is_endpoint_in_city("dropoff", rules)


def valid_amount(amount: Column, rules: TripRules = DEFAULT_RULES) -> Column:
    """Check that the unrounded amount is within the configured range."""
    return _within(amount, rules.min_amount, rules.max_amount)


def valid_fare(fare: Column, rules: TripRules = DEFAULT_RULES) -> Column:
    """Check that the fare is a valid amount after rounding to cents, so -0.004 passes."""
    return valid_amount(round_hundredths(fare), rules)


def is_valid_duration(seconds: Column, rules: TripRules = DEFAULT_RULES) -> Column:
    """Check that the trip duration is within the configured range."""
    return F.coalesce(
        seconds.between(rules.min_seconds, rules.max_seconds), F.lit(False)
    )
