"""Audits of typed trips whose places, times, distances or fares cannot be right."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import straight_miles
from tripmill.functions.numbers import is_finite
from tripmill.functions.times import (
    MONTHS_IN_CALENDAR,
    month_number,
    pickup_day,
    trip_seconds,
    year_month,
)
from tripmill.functions.validity import (
    is_endpoint_in_city,
    valid_amount,
    valid_coordinates,
    valid_fare,
    is_valid_duration,
)
from tripmill.schema import COORDINATE_COLUMNS, TIME_COLUMNS
from tripmill.toolkit.joins import broadcast_if_small
from tripmill.toolkit.quantiles import nearest_rank, exact_quantiles
from tripmill.toolkit.ranking import with_running_totals
from tripmill.toolkit.scratch import materialize

# A meter may read this little below the straight line, and this much above it.
SHORTFALL_MILES = 0.1
DETOUR_FACTOR = 3
DETOUR_MILES = 1

MAX_MILE_BUCKET = 30
# Tukey's fence for values that are "far out", in interquartile ranges.
IQR_MULTIPLIER = 3


def daily_validity(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """For each pickup day, how many trips break each rule and how many break none."""
    seconds = trip_seconds()
    fare_ok = valid_fare(F.col("fare_amount"), rules)
    conditions = {
        "bad_pickup_place": ~is_endpoint_in_city("pickup", rules),
        "bad_dropoff_place": ~is_endpoint_in_city("dropoff", rules),
        "bad_fare": ~fare_ok,
        "missing_time": seconds.isNull(),
        "not_after": seconds <= 0,
        "too_short": seconds.between(1, rules.min_seconds - 1),
        "too_long": seconds > rules.max_seconds,
        "clean_trips": valid_coordinates(rules)
        & fare_ok
        & is_valid_duration(seconds, rules),
    }
    return (
        trips.groupBy(pickup_day())
        .agg(
            F.count("*").alias("trips"),
            *(F.count_if(holds).alias(name) for name, holds in conditions.items())
        )
        .withColumn("clean_share", F.col("clean_trips") / F.col("trips"))
    )


def distance_check(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Trips within the city whose metered distance is `too_short` or `too_long` for their two points."""
    metered = F.col("trip_distance")
    straight = F.col("straight_miles")
    reason = F.when(metered < straight - SHORTFALL_MILES, "too_short").when(
        metered > DETOUR_FACTOR * straight + DETOUR_MILES, "too_long"
    )
    return (
        trips.filter(is_finite(metered) & valid_coordinates(rules))
        .select(
            *TIME_COLUMNS,
            *COORDINATE_COLUMNS,
            metered,
            straight_miles().alias("straight_miles")
        )
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )


def fare_outliers(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Valid fares that lie far outside the exact quartiles of trips of the same whole number of miles."""
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    band = F.least(miles, F.lit(MAX_MILE_BUCKET)).try_cast("int").alias("mile_band")
    priced = trips.filter(
        valid_amount(fare, rules) & is_finite(miles) & (miles > 0)
    ).select(*TIME_COLUMNS, miles, fare, band)
    fares = priced.groupBy("mile_band", fare.alias("value")).agg(
        F.count("*").alias("weight")
    )
    quartiles = exact_quantiles(
        materialize(fares, "fares"),
        ["mile_band"],
        {"q1": nearest_rank(1, 4), "q3": nearest_rank(3, 4)},
    )
    reach = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    side = F.when(fare < F.col("q1") - reach, "low").when(
        fare > F.col("q3") + reach, "high"
    )
    return (
        priced.join(broadcast_if_small(quartiles, MAX_MILE_BUCKET + 1), "mile_band")
        .select(*priced.columns, "q1", "q3", side.alias("side"))
        .filter(F.isnotnull("side"))
    )


def monthly_fare_drift(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """How far each month's fares have moved from the month before, which shows tariff or feed changes.

    `ks_distance` is the exact two-sample Kolmogorov-Smirnov statistic over every valid fare.
    """
    fare = F.col("fare_amount")
    current = F.col("current")
    previous = F.col("previous")
    priced = trips.filter(F.isnotnull("pickup_datetime") & valid_amount(fare, rules))
    counts = materialize(_count_fares_with_previous_month(priced), "fares")
    months = counts.groupBy("number").agg(
        F.sum(current).alias("trips"),
        F.sum(previous).alias("previous_trips"),
        F.try_divide(F.sum(fare * current), F.sum(current)).alias("mean_fare"),
        F.try_divide(F.sum(fare * previous), F.sum(previous)).alias(
            "previous_mean_fare"
        ),
    )
    # The months are sent to the fares, because a shuffle by month would undo the slicing of those.
    months = broadcast_if_small(
        months.filter(F.least("trips", "previous_trips") > 0), MONTHS_IN_CALENDAR
    )

    so_far = with_running_totals(
        counts,
        ["number"],
        ["fare_amount"],
        {"up_to": current, "previous_up_to": previous},
    )
    gap = F.abs(
        F.col("up_to") / F.col("trips")
        - F.col("previous_up_to") / F.col("previous_trips")
    )
    return (
        so_far.join(months, "number")
        .groupBy(
            *year_month(F.col("number")),
            "trips",
            "previous_trips",
            "mean_fare",
            "previous_mean_fare"
        )
        .agg(F.max(gap).alias("ks_distance"))
    )


def _count_fares_with_previous_month(trips: DataFrame) -> DataFrame:
    """For each month `number` and fare, how often it was paid in the `current` and the `previous` month."""
    number = F.col("number")
    count = F.col("count")
    none = F.lit(0).cast("long")
    as_current = F.struct(number, count.alias("current"), none.alias("previous"))
    as_previous = F.struct(
        (number + 1).alias("number"), none.alias("current"), count.alias("previous")
    )
    return (
        trips.groupBy(
            month_number(F.col("pickup_datetime")).alias("number"), "fare_amount"
        )
        .count()
        .select("fare_amount", F.inline(F.array(as_current, as_previous)))
        .groupBy(number, "fare_amount")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
