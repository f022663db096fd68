"""UTC conversion for feeds recorded in local wall-clock time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES
from tripmill.functions.times import elapsed_seconds, to_local, to_utc, trip_seconds


def local_times_to_utc(
    trips: DataFrame, zone: str = DEFAULT_RULES.local_zone
) -> DataFrame:
    """Return the original and UTC timestamps of each trip, with its wall-clock and elapsed duration in seconds.

    `pickup_kind` flags pickups affected by DST transitions in `zone`: `skipped` for nonexistent local
    times, `repeated` for ambiguous ones, and `normal` for the rest.
    """
    converted = trips.select(
        "pickup_datetime",
        "dropoff_datetime",
        to_utc(F.col("pickup_datetime"), zone).alias("pickup_time_utc"),
        to_utc(F.col("dropoff_datetime"), zone).alias("dropoff_time_utc"),
    )
    return converted.withColumns(
        {
            "pickup_kind": _classify_local_time(
                F.col("pickup_datetime"), F.col("pickup_time_utc"), zone
            ),
            "clock_seconds": trip_seconds(),
            "elapsed_seconds": elapsed_seconds(
                F.col("pickup_time_utc"), F.col("dropoff_time_utc")
            ),
        }
    )


def _classify_local_time(local: Column, utc: Column, zone: str) -> Column:
    # A local time is ambiguous if the next day's UTC offset gives a different instant with the same local time.
    next_day = utc + F.make_dt_interval(days=F.lit(1))
    alternate_utc = local - (to_local(next_day, zone) - next_day)
    return (
        F.when(to_local(utc, zone) != local, "skipped")
        .when(
            (alternate_utc != utc) & (to_local(alternate_utc, zone) == local),
            "repeated",
        )
        .when(local.isNotNull(), "normal")
    )
