"""Results of the enrichment rules alongside their raw string inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.identity import trip_id
from tripmill.functions.numbers import truncated_count
from tripmill.functions.text import parse_number, parse_time
from tripmill.functions.times import season, trip_duration
from tripmill.functions.validity import (
    TripEndpoint,
    in_bounds,
    valid_amount,
    valid_fare,
)


def text_time_rules(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw timestamp strings with the derived trip ID, strictly parsed timestamps, duration and season.

    The ID hashes the raw strings, so a trip with an unparseable timestamp still gets one.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    return raw.select(
        pickup,
        dropoff,
        trip_id(pickup, dropoff, rules.id_digits).alias("trip_id"),
        parse_time(pickup, strict=True).alias("pickup_time"),
        parse_time(dropoff, strict=True).alias("dropoff_time"),
    ).withColumns(
        {
            "trip_duration_minutes": trip_duration(
                F.col("pickup_time"), F.col("dropoff_time"), rules
            ),
            "season": season(F.col("pickup_time")),
        }
    )


def text_value_rules(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw fare and passenger strings with coordinate and fare validity flags and the passenger count.

    `fare_in_range` checks the unrounded fare, while `is_valid_fare` checks it after rounding to cents.
    """

    def is_in_city(endpoint: TripEndpoint) -> Column:
        latitude, longitude = (
            parse_number(F.col(f"{endpoint}_{axis}"))
            for axis in ("latitude", "longitude")
        )
        return in_bounds(latitude, longitude, rules.city)

    pickup_in_city = is_in_city("pickup")
    dropoff_in_city = is_in_city("dropoff")
    fare = parse_number(F.col("fare_amount"))
    return raw.select(
        "pickup_datetime",
        F.col("fare_amount").alias("fare_text"),
        F.col("passenger_count").alias("passenger_text"),
        pickup_in_city.alias("pickup_in_bounds"),
        dropoff_in_city.alias("dropoff_in_bounds"),
        (pickup_in_city & dropoff_in_city).alias("is_valid_coordinates"),
        valid_amount(fare, rules).alias("fare_in_range"),
        valid_fare(fare, rules).alias("is_valid_fare"),
        truncated_count(parse_number(F.col("passenger_count"))).alias(
            "passenger_count"
        ),
    )
