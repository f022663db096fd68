"""Taxi demand reports by time and location. Hours and days are in UTC."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import CELL_COLUMNS, grid_cell
from tripmill.functions.numbers import sum_finite_revenue, is_finite
from tripmill.functions.times import (
    HOURS_PER_WEEK,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    second_of_day,
    trip_seconds,
)
from tripmill.functions.validity import (
    TripEndpoint,
    is_endpoint_in_city,
    is_valid_duration,
)
from tripmill.toolkit.quantiles import (
    MEDIAN_POSITIONS,
    exact_quantiles,
    histogram_quantiles,
    median,
)
from tripmill.toolkit.scratch import materialize


def hour_weekday_profile(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return trip counts and exact median duration and speed for each of the 168 hours of the week.

    Medians use only trips with a valid duration and a finite, positive distance (`timed_trips`).
    """
    pickup = F.col("pickup_datetime")
    miles = F.col("trip_distance")
    has_valid_speed = (
        is_valid_duration(trip_seconds(), rules) & is_finite(miles) & (miles > 0)
    )
    bucketed_trips = trips.filter(pickup.isNotNull()).select(
        ((F.dayofweek(pickup) - 1) * 24 + F.hour(pickup)).alias("slot"),
        F.when(has_valid_speed, trip_seconds()).alias("seconds"),
        miles,
    )
    duration_histogram = bucketed_trips.groupBy(
        "slot", F.col("seconds").alias("value")
    ).agg(F.count("*").alias("weight"))
    duration_histogram = materialize(duration_histogram, "durations")
    demand = duration_histogram.groupBy("slot").agg(F.sum("weight").alias("trips"))

    hour_of_week = F.col("slot")
    trip_count = F.zeroifnull("trips")
    return (
        trips.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
        .select(F.col("id").cast("int").alias("slot"))
        .join(demand, "slot", "left")
        .join(_median_duration(duration_histogram), "slot", "left")
        .join(_median_speed(bucketed_trips), "slot", "left")
        .select(
            (F.floor(hour_of_week / 24) + 1).cast("int").alias("pickup_day_of_week"),
            (hour_of_week % 24).alias("pickup_hour"),
            trip_count.alias("trips"),
            F.try_divide(
                trip_count, duration_histogram.agg(F.sum("weight")).scalar()
            ).alias("trip_share"),
            F.zeroifnull("timed_trips").alias("timed_trips"),
            "median_duration_minutes",
            "median_mph",
        )
    )


def top_pickup_cells(
    trips: DataFrame, top_n: int = 10, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `top_n` busiest pickup cells per hour of day, with revenue and share of that hour's trips."""
    hour_window = Window.partitionBy("pickup_hour")
    return (
        trips.filter(
            F.isnotnull("pickup_datetime") & is_endpoint_in_city("pickup", rules)
        )
        .groupBy(F.hour("pickup_datetime").alias("pickup_hour"), *grid_cell("pickup"))
        .agg(F.count("*").alias("trips"), sum_finite_revenue().alias("revenue"))
        .select(
            "pickup_hour",
            F.row_number()
            .over(hour_window.orderBy(F.desc("trips"), *CELL_COLUMNS))
            .alias("place"),
            *CELL_COLUMNS,
            "trips",
            (F.col("trips") / F.sum("trips").over(hour_window)).alias("hour_share"),
            "revenue",
        )
        .filter(F.col("place") <= top_n)
    )


def cell_net_flow(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return dropoffs minus pickups per cell and hour of day, showing taxi surpluses and shortages.

    Each trip endpoint is validated independently and counted even if the other is invalid.
    """

    def build_event(endpoint: TripEndpoint) -> Column:
        event_time = F.col(f"{endpoint}_datetime")
        return F.struct(
            (event_time.isNotNull() & is_endpoint_in_city(endpoint, rules)).alias(
                "counts"
            ),
            *grid_cell(endpoint),
            F.hour(event_time).alias("hour_of_day"),
            F.lit(endpoint == "pickup").alias("is_pickup"),
        )

    cumulative_window = Window.partitionBy(*CELL_COLUMNS).orderBy("hour_of_day")
    return (
        trips.select(F.inline(F.array(build_event("pickup"), build_event("dropoff"))))
        .filter("counts")
        .groupBy(*CELL_COLUMNS, "hour_of_day")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(cumulative_window))
    )


def peak_concurrent_trips(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return each day's peak trip concurrency, when it was first reached, and total trip seconds.

    The peak is the minimum fleet size for that day. Trips are split at midnight and aggregated to a net
    change per second, so the sweep line processes at most 86,401 rows per day regardless of trip count.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    start = F.col("start")
    end = F.col("end")
    second = F.col("second")
    # `start` and `end` are offsets in seconds from the start of the pickup day.
    intervals = trips.select(
        pickup.cast("date").alias("first_day"),
        second_of_day(pickup).alias("start"),
        (
            F.datediff(dropoff, pickup).cast("long") * SECONDS_PER_DAY
            + second_of_day(dropoff)
        ).alias("end"),
    ).filter(is_valid_duration(end - start, rules))

    def build_event(offset: Column, delta: int) -> Column:
        offset_in_day = offset - F.col("days_later") * SECONDS_PER_DAY
        clamped_offset = F.least(
            F.greatest(offset_in_day, F.lit(0)), F.lit(SECONDS_PER_DAY)
        )
        return F.struct(clamped_offset.alias("second"), F.lit(delta).alias("change"))

    deltas = (
        intervals.withColumn(
            "days_later",
            F.explode(F.sequence(F.lit(0), ((end - 1) / SECONDS_PER_DAY).cast("int"))),
        )
        .select(
            F.date_add("first_day", "days_later").alias("service_day"),
            F.inline(F.array(build_event(start, 1), build_event(end, -1))),
        )
        .groupBy("service_day", second)
        .agg(F.sum("change").alias("change"))
    )
    # Pick the highest concurrency, breaking ties by the earliest second.
    peak_second = F.max_by(second, F.col("under_way") * (SECONDS_PER_DAY + 1) - second)
    return (
        deltas.withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy("service_day").orderBy(second)),
        )
        .groupBy("service_day")
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.timestamp_add(
                "SECOND", peak_second, F.col("service_day").cast("timestamp_ntz")
            ).alias("peak_at"),
            F.sum(-F.col("change") * second).alias("busy_seconds"),
        )
    )


def _median_duration(duration_histogram: DataFrame) -> DataFrame:
    """Compute median duration per hour of week from the full histogram, as valid durations have low cardinality."""
    timed_trips = F.sum("weight").alias("timed_trips")
    quantiles = histogram_quantiles(
        duration_histogram.filter(F.isnotnull("value")),
        ["slot"],
        MEDIAN_POSITIONS,
        timed_trips,
    )
    return quantiles.select(
        "slot", "timed_trips", (median() / 60).alias("median_duration_minutes")
    )


def _median_speed(bucketed_trips: DataFrame) -> DataFrame:
    """Compute median speed per hour of week by iteratively refining bins, as speeds have high cardinality."""
    mph = F.col("trip_distance") * SECONDS_PER_HOUR / F.col("seconds")
    speeds = bucketed_trips.filter(F.isnotnull("seconds")).select(
        "slot", mph.alias("value"), F.lit(1).alias("weight")
    )
    return exact_quantiles(speeds, ["slot"], MEDIAN_POSITIONS).select(
        "slot", median().alias("median_mph")
    )
