"""Streaming daily totals.

The state is one row per day, so no watermark is needed and late rows are never dropped.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.times import trip_seconds
from tripmill.functions.validity import valid_coordinates, valid_fare, is_valid_duration
from tripmill.operators.mart import daily_totals
from tripmill.schema import DOUBLE_COLUMNS, TRIP_COLUMNS
from tripmill.streaming.runner import run_available_now, state_store_settings
from tripmill.toolkit.snapshots import SnapshotTable

MAX_STATE_STORES = 4


def stream_daily_revenue(deliveries: DataFrame, output: str, checkpoint: str) -> None:
    """Update the daily revenue mart at `output`, including past days."""
    _run_totals_stream(daily_totals(deliveries), output, checkpoint)


def stream_quality_counts(
    deliveries: DataFrame,
    output: str,
    checkpoint: str,
    rules: TripRules = DEFAULT_RULES,
) -> None:
    """Update the counts of incomplete and invalid trips per arrival day at `output`."""
    violations = {
        "incomplete_trips": reduce(or_, map(F.isnull, TRIP_COLUMNS)),
        "nan_trips": reduce(or_, map(F.isnan, DOUBLE_COLUMNS)),
        "bad_coordinates": ~valid_coordinates(rules),
        "bad_fare": ~valid_fare(F.col("fare_amount"), rules),
        "bad_duration": ~is_valid_duration(trip_seconds(), rules),
    }
    counts = deliveries.groupBy(
        F.col("landed_at").cast("date").alias("landed_day")
    ).agg(
        F.count("*").alias("trips"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items())
    )
    _run_totals_stream(counts, output, checkpoint)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot written by either totals stream."""
    return SnapshotTable(spark, output).read()


def _run_totals_stream(totals: DataFrame, output: str, checkpoint: str) -> None:
    table = SnapshotTable(totals.sparkSession, output)
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: table.write(df, [batch_id])
    )
    run_available_now(
        totals.sparkSession,
        {"totals": writer},
        checkpoint,
        state_store_settings(totals.sparkSession, MAX_STATE_STORES),
    )
