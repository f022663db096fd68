"""Timeliness and completeness audits for trip data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.times import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    hour_number,
    hour_start,
    landing_month,
    pickup_day,
)
from tripmill.toolkit.quantiles import nearest_rank, exact_quantiles
from tripmill.toolkit.scratch import materialize

BASELINE_WEEKS = 4
HIGH_RATIO = 2.0
LOW_RATIO = 0.5


def landing_lateness(
    trips: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Report out-of-month trip counts and exact pickup-to-landing delay quantiles per landing month.

    A trip is late if its delay exceeds `late_after_seconds`, the interval between scheduled loads.
    """
    pickup = F.col("pickup_datetime")
    delay = F.col("value")
    weight = F.col("weight")
    delay_counts = trips.groupBy(
        "folder",
        F.trunc(pickup, "month").alias("month"),
        elapsed_seconds(pickup, F.col("landed_at")).alias("value"),
    ).agg(F.count("*").alias("weight"))
    delay_counts = materialize(delay_counts, "delays")
    quantiles = exact_quantiles(
        delay_counts.filter(delay >= 0),
        ["folder"],
        {
            "median_delay_seconds": nearest_rank(1, 2),
            "p99_delay_seconds": nearest_rank(99, 100),
            "max_delay_seconds": nearest_rank(1, 1),
        },
    )
    conditions = {
        "trips": F.lit(True),
        "null_pickups": delay.isNull(),
        "stray_trips": landing_month(F.col("month")) != F.col("folder"),
        "future_trips": delay < 0,
        "late_trips": delay > late_after_seconds,
    }
    trip_counts = delay_counts.groupBy("folder").agg(
        *(
            F.sum(F.when(condition, weight).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return trip_counts.join(quantiles, "folder", "left")


def coverage_gaps(trips: DataFrame) -> DataFrame:
    """Find gaps of one or more full UTC hours with no pickups, which suggest an outage or a missing file."""
    pickup = F.col("pickup_datetime")
    hour = F.col("hour")
    hourly_counts = (
        trips.filter(pickup.isNotNull())
        .groupBy(hour_number(pickup).alias("hour"))
        .count()
    )
    hourly_counts = materialize(
        hourly_counts.withColumn("year", F.year(hour_start(hour))), "hours"
    )
    # Partition gap detection by year. Each year's last active hour is compared with the first active hour
    # of the next year with data, so the only unpartitioned window has one row per year.
    active_hour = F.struct(hour, "count")
    first_hour_by_year = hourly_counts.groupBy("year").agg(
        F.min(active_hour).alias("first")
    )
    next_year_starts = first_hour_by_year.select(
        "year", F.lead("first").over(Window.orderBy("year")).alias("opening")
    )
    next_in_year = F.lead(active_hour).over(Window.partitionBy("year").orderBy(hour))

    gap_start, gap_end = hour + 1, F.col("next.hour")
    return (
        hourly_counts.join(next_year_starts, "year")
        .withColumn("next", F.coalesce(next_in_year, "opening"))
        .filter(gap_end > gap_start)
        .select(
            hour_start(gap_start).alias("gap_start"),
            hour_start(gap_end).alias("gap_end"),
            (gap_end - gap_start).alias("empty_hours"),
            F.greatest(F.floor(gap_end / 24) - F.ceil(gap_start / 24), F.lit(0)).alias(
                "empty_days"
            ),
            F.col("count").alias("trips_before"),
            F.col("next.count").alias("trips_after"),
        )
    )


def daily_volume_anomalies(trips: DataFrame) -> DataFrame:
    """Compare each day's trip count with the median for the same weekday over the previous four weeks.

    Days with no trips are included if they have a baseline and the feed resumed afterwards.
    """
    weeks_back = F.col("weeks_back")
    count = F.col("count")
    day = F.col("pickup_day")
    lagged_counts = [
        F.sum(F.when(weeks_back == week, count).otherwise(0))
        for week in range(BASELINE_WEEKS + 1)
    ]
    baseline_counts = F.sort_array(F.array(*lagged_counts[1:]))
    median = (
        baseline_counts[(BASELINE_WEEKS - 1) // 2]
        + baseline_counts[BASELINE_WEEKS // 2]
    ) / 2
    daily_counts = (
        trips.filter(F.isnotnull("pickup_datetime"))
        .groupBy(pickup_day())
        .count()
        .withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .groupBy(F.date_add(day, weeks_back * 7).alias("pickup_day"))
        .agg(lagged_counts[0].alias("trips"), median.alias("baseline"))
    )

    has_trips = F.col("trips") > 0
    has_baseline = F.col("baseline") > 0
    ratio = F.col("ratio")
    last_active_day = daily_counts.agg(
        F.max(F.when(has_trips & has_baseline, day))
    ).scalar()
    status = (
        F.when(~has_baseline, "no_baseline")
        .when(ratio > HIGH_RATIO, "high")
        .when(ratio < LOW_RATIO, "low")
        .otherwise("normal")
    )
    return (
        daily_counts.filter(has_trips | (has_baseline & (day < last_active_day)))
        .withColumn("ratio", F.try_divide("trips", "baseline"))
        .withColumn("status", status)
    )
