"""Hourly pickup demand forecasting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES
from tripmill.functions.times import (
    HOURS_PER_WEEK,
    hour_number,
    hour_start,
    time_literal,
    to_local,
)
from tripmill.toolkit.scratch import materialize

DEFAULT_START = "2024-12-01"
# Half-life of the exponential decay that weights each day in the weekly seasonal profile.
HALF_LIFE_DAYS = 364
LEVEL_DAYS = 21
# A day with under half or over twice its weekday's rolling median is an outlier (an outage or a spike).
OUTLIER_RATIO = 2.0
# Number of weeks on either side of a day in its rolling median window.
NEIGHBOUR_WEEKS = 3
# Bad timestamps show up as isolated days, or as days with less than this share of the typical volume.
MIN_VOLUME_SHARE = 0.05


def demand_forecast(
    trips: DataFrame,
    start: str = DEFAULT_START,
    days: int = 31,
    zone: str = DEFAULT_RULES.local_zone,
) -> DataFrame:
    """Return actual, baseline and forecast pickups for each UTC hour of `days` days from `start`.

    The forecast is the weekly seasonal profile of the full history, scaled to the level of its last
    three weeks. The profile uses local time in `zone`, because demand follows local time. It is fitted
    only on days before `start`, excluding outages, spikes and bad timestamps. `naive_trips` is the
    seasonal naive baseline, which repeats the last week before `start`.
    """
    pickup = F.col("pickup_datetime")
    hours_ahead = F.col("hours_ahead")
    count = F.col("count")
    origin = hour_number(time_literal(start))
    local_time = to_local(hour_start(origin + hours_ahead), zone)
    calendar_columns = {
        "day": F.unix_date(local_time.cast("date")),
        "weekday": F.weekday(local_time),
        "hour": F.hour(local_time),
    }
    hourly_counts = (
        trips.filter(pickup < hour_start(origin + days * 24))
        .groupBy((hour_number(pickup) - origin).alias("hours_ahead"))
        .count()
    )
    hourly_counts = materialize(hourly_counts.withColumns(calendar_columns), "hours")

    return (
        trips.sparkSession.range(days * 24, numPartitions=1)
        .toDF("hours_ahead")
        .withColumns(
            {
                **calendar_columns,
                "in_last_week": hours_ahead % HOURS_PER_WEEK - HOURS_PER_WEEK,
            }
        )
        .join(
            hourly_counts.select(hours_ahead, count.alias("actual_trips")),
            "hours_ahead",
            "left",
        )
        .join(
            hourly_counts.select(
                hours_ahead.alias("in_last_week"), count.alias("naive_trips")
            ),
            "in_last_week",
            "left",
        )
        .join(
            _forecast_hourly_trips(hourly_counts.filter(hours_ahead < 0)),
            ["weekday", "hour"],
            "left",
        )
        .select(
            hour_start(origin + hours_ahead).alias("hour_start"),
            "actual_trips",
            "naive_trips",
            "forecast_trips",
        )
        .fillna(0)
    )


def _forecast_hourly_trips(history: DataFrame) -> DataFrame:
    """Compute `forecast_trips` per local `weekday` and `hour` from the non-zero hourly counts in `history`."""
    trips = F.col("trips")
    weight = F.col("weight")
    weekday_window = Window.partitionBy("weekday")
    age_days = F.max("day").over(weekday_window) - F.col("day")
    weighted_days = (
        _filter_outlier_days(history)
        .withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .withColumn("weight", weight / F.sum(weight).over(weekday_window))
        .withColumn("mean", F.sum(weight * trips).over(weekday_window))
    )
    level = (
        weighted_days.orderBy(F.desc("day"))
        .limit(LEVEL_DAYS)
        .agg(F.sum(trips) / F.sum("mean"))
        .scalar()
    )
    return (
        history.join(weighted_days, ["day", "weekday"])
        .groupBy("weekday", "hour")
        .agg(F.sum(weight * F.col("count")).alias("pattern"))
        .select("weekday", "hour", (F.col("pattern") * level).alias("forecast_trips"))
    )


def _filter_outlier_days(history: DataFrame) -> DataFrame:
    """Return `day`, `weekday` and `trips` for complete days, excluding outages, spikes and bad timestamps."""
    trips = F.col("trips")
    rolling_median = F.col("usual")
    radius_days = 7 * NEIGHBOUR_WEEKS
    rolling_window = (
        Window.partitionBy("weekday")
        .orderBy("day")
        .rangeBetween(-radius_days, radius_days)
    )
    # The history ends at midnight UTC, so its last local day is incomplete.
    is_complete = F.max("hours_ahead") - F.max("hour") + 24 <= 0
    daily_counts = (
        history.groupBy("day", "weekday")
        .agg(F.sum("count").alias("trips"), is_complete.alias("is_whole"))
        .filter("is_whole")
        .withColumns(
            {
                "usual": F.percentile(trips, 0.5).over(rolling_window),
                "weeks": F.count("*").over(rolling_window),
            }
        )
        .withColumn("most_weeks", F.max("weeks").over(Window.partitionBy("weekday")))
        .filter(F.col("weeks") >= F.least("most_weeks", F.lit(NEIGHBOUR_WEEKS)))
        .filter((trips / rolling_median).between(1 / OUTLIER_RATIO, OUTLIER_RATIO))
    )
    daily_counts = materialize(daily_counts, "days")
    # Volume-weighted mean of the rolling medians.
    typical_volume = daily_counts.agg(
        F.sum(rolling_median * rolling_median) / F.sum(rolling_median)
    ).scalar()
    return daily_counts.filter(
        rolling_median >= MIN_VOLUME_SHARE * typical_volume
    ).select("day", "weekday", "trips")
