"""The daily revenue mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import pickup_day


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue, mean distance and mean passengers by pickup day, in date order.

    The input is not cleaned: duplicates and outliers are included, NaN propagates, and trips with a null
    pickup time are grouped into the last row. Each aggregate ignores nulls in its own column.
    """
    return order_by_day(daily_totals(trips))


def daily_totals(trips: DataFrame) -> DataFrame:
    """Compute `daily_revenue` without sorting, so that `trips` may be a streaming DataFrame."""
    return trips.groupBy(pickup_day()).agg(
        F.count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def order_by_day(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("pickup_day"))
