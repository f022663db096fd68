"""Incrementally upsert trip batches into the stored daily mart without reprocessing earlier trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import pickup_day
from tripmill.operators.mart import order_by_day
from tripmill.toolkit.snapshots import SnapshotTable


def merge_daily_revenue(trips: DataFrame, batch_id: int, path: str) -> bool:
    """Merge a batch into the mart at `path`. Return False without writing if `batch_id` was already applied.

    Averages are stored as sums and counts, so late-arriving trips update past days exactly.
    """
    mart = SnapshotTable(trips.sparkSession, path)
    applied_batches = mart.batches()
    if batch_id in applied_batches:
        return False

    additive_measures = {
        "total_trips": F.count("*"),
        "total_revenue": F.sum("total_amount"),
        "distance_sum": F.sum("trip_distance"),
        "distances": F.count("trip_distance"),
        "passenger_sum": F.sum("passenger_count"),
        "passenger_counts": F.count("passenger_count"),
    }
    daily_df = trips.groupBy(pickup_day()).agg(
        *(measure.alias(name) for name, measure in additive_measures.items()),
        F.lit(batch_id).alias("last_batch")
    )
    if applied_batches:
        daily_df = (
            daily_df.unionByName(mart.read())
            .groupBy("pickup_day")
            .agg(
                *(F.sum(name).alias(name) for name in additive_measures),
                F.max("last_batch").alias("last_batch")
            )
        )
    mart.write(daily_df, [*applied_batches, batch_id])
    return True


def read_merged_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily mart, including the highest batch ID that contributed to each day."""
    return order_by_day(SnapshotTable(spark, path).read()).select(
        "pickup_day",
        "total_trips",
        "total_revenue",
        F.try_divide("distance_sum", "distances").alias("avg_distance"),
        F.try_divide("passenger_sum", "passenger_counts").alias("avg_passengers"),
        "last_batch",
    )
