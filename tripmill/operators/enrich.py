"""Row-level enrichment of the eleven raw trip columns into 23 analysis-ready columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.identity import trip_id
from tripmill.functions.numbers import round_hundredths, truncated_count
from tripmill.functions.reuse import built_once
from tripmill.functions.text import parse_number, parse_time
from tripmill.functions.times import (
    date_key,
    format_time,
    season,
    to_local,
    to_utc,
    trip_duration,
)
from tripmill.functions.validity import valid_amount, valid_coordinates
from tripmill.schema import (
    DOUBLE_COLUMNS,
    ENRICHED_COLUMNS,
    MONEY_COLUMNS,
    TIME_COLUMNS,
    require_columns,
)


def enrich_trips(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Add the trip ID, local times, duration, calendar features and validity flags, and round amounts.

    Invalid trips are flagged, never dropped. Extra columns are dropped unless named in `keep`. There
    is no shuffle and no action, so `trips` may be a streaming DataFrame.

    Columns may be typed or strings. String timestamps are hashed verbatim, and are used for the
    duration and season only if they pass strict parsing.
    """
    string_columns = frozenset(
        name for name, dtype in require_columns(trips).dtypes if dtype == "string"
    )
    with_time_features = trips.select(
        *_typed_columns(string_columns, rules), *keep
    ).withColumns(_time_features(rules))
    return select_enriched(
        flag_fare(flag_coordinates(round_amounts(with_time_features), rules), rules),
        keep,
    )


def round_amounts(trips: DataFrame) -> DataFrame:
    """Round fare, tip and total to cents independently, and add `trip_distance_miles`."""
    return trips.withColumns(_rounded_amounts())


def flag_coordinates(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Add `is_valid_coordinates`, true when both pickup and dropoff are within the city bounds."""
    return trips.withColumn("is_valid_coordinates", valid_coordinates(rules))


def flag_fare(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Add `is_valid_fare`. Amounts must already be rounded."""
    return trips.withColumn("is_valid_fare", valid_amount(F.col("fare_amount"), rules))


def select_enriched(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 23 enriched columns in schema order, followed by the `keep` columns."""
    return trips.select(*ENRICHED_COLUMNS, *keep)


@built_once
def _typed_columns(texts: frozenset[str], rules: TripRules) -> list[Column]:
    """Cast the trip columns to the types the rules expect, parsing the string columns named in `texts`."""

    def to_double(name: str) -> Column:
        return (
            parse_number(F.col(name)) if name in texts else F.col(name).cast("double")
        )

    return [
        *(
            column
            for name in TIME_COLUMNS
            for column in _parse_time_columns(name, name in texts, rules)
        ),
        *(to_double(name).alias(name) for name in DOUBLE_COLUMNS),
        truncated_count(to_double("passenger_count")).alias("passenger_count"),
    ]


def _parse_time_columns(name: str, is_string: bool, rules: TripRules) -> list[Column]:
    """Derive a timestamp column's UTC value, strictly parsed UTC value and the string hashed into the trip ID."""
    column = F.col(name)
    endpoint = name.removesuffix("_datetime")
    if is_string:
        time = parse_time(column)
        strict_time = parse_time(column, strict=True)
        text = column
    else:
        time = strict_time = column.cast("timestamp_ntz")
        text = format_time(time)
    return [
        to_utc(time, rules.source_zone).alias(f"{endpoint}_time_utc"),
        to_utc(strict_time, rules.source_zone).alias(f"_{endpoint}_strict"),
        text.alias(f"_{endpoint}_text"),
    ]


@built_once
def _time_features(rules: TripRules) -> dict[str, Column]:
    pickup = F.col("pickup_time_utc")
    dropoff = F.col("dropoff_time_utc")
    return {
        "trip_id": trip_id(
            F.col("_pickup_text"), F.col("_dropoff_text"), rules.id_digits
        ),
        "pickup_time_local": format_time(to_local(pickup, rules.local_zone)),
        "dropoff_time_local": format_time(to_local(dropoff, rules.local_zone)),
        "trip_duration_minutes": trip_duration(
            F.col("_pickup_strict"), F.col("_dropoff_strict"), rules
        ),
        "pickup_hour": F.hour(pickup),
        "pickup_day_of_week": F.dayofweek(pickup),
        "season": season(F.col("_pickup_strict")),
        "year": F.year(pickup),
        "month": F.month(pickup),
        "date": date_key(pickup),
    }


@built_once
def _rounded_amounts() -> dict[str, Column]:
    amounts = {name: round_hundredths(F.col(name)) for name in MONEY_COLUMNS}
    return {**amounts, "trip_distance_miles": round_hundredths(F.col("trip_distance"))}
