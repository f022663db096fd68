"""Streaming deduplication of trips within each arrival day."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tripmill.functions.times import to_instant
from tripmill.schema import TRIP_COLUMNS, TRIP_SCHEMA, extend
from tripmill.session import DEFAULT_SETTINGS
from tripmill.sources.store import read_store
from tripmill.streaming.runner import state_store_settings
from tripmill.streaming.watermarks import EVENT_TIME, WatermarkedJob

DISTINCT_SCHEMA = extend(TRIP_SCHEMA, landed_day=DateType())
# Each task holds its state store's partition of a batch in memory, at about 500 bytes per trip.
MAX_STORE_ROWS = 300_000
# Every trip in a batch stays in state until the next batch. RocksDB is slower than on-heap state, but holds more.
MAX_HEAP_ROWS_PER_CORE = 1_500_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: DEFAULT_SETTINGS[_STATE_STORE_PROVIDER_KEY],
    # Tracking the state row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
# A scan task holds all distinct trips from its files in memory during partial aggregation.
_SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": 32 << 20}


def stream_distinct_trips(
    deliveries: DataFrame,
    output: str,
    checkpoint: str,
    disorder_days: int = 1,
    batch_rows: int = 0,
) -> None:
    """Deduplicate trips within each arrival day and append them to `output`.

    The watermark uses the arrival day rather than the pickup time, so bad pickup timestamps drop no
    rows and only recent days are kept in state. Deliveries may be out of order by `disorder_days`;
    later rows are stored for `read_late_trips`.

    `batch_rows` is the largest expected batch size. It is a sizing hint, not a limit: it gives a new
    stream enough state stores to keep each task small, and selects RocksDB for large state unless the
    session configures a provider. Both choices are persisted in the checkpoint.
    """
    landed_day = F.col("landed_at").cast("date")

    def deduplicate(df: DataFrame) -> DataFrame:
        # `dropDuplicates` would shuffle all duplicates of a trip to one task, whereas an aggregation combines
        # them map-side. A trip is new if it has been seen in only one batch. The batch timestamp identifies
        # the batch and is stable across replays.
        return (
            df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*TRIP_COLUMNS, landed_day.alias("landed_day"), EVENT_TIME)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .select(*DISTINCT_SCHEMA.names)
        )

    day_end = to_instant((landed_day + 1).cast("timestamp_ntz"))
    job = WatermarkedJob(
        "distinct", day_end, timedelta(days=disorder_days + 1), deduplicate, "update"
    )
    spark = deliveries.sparkSession
    fits_in_heap = (
        batch_rows <= MAX_HEAP_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    defaults = (
        _SMALL_PARTITION_SETTINGS
        if fits_in_heap
        else _SMALL_PARTITION_SETTINGS | _ROCKSDB_SETTINGS
    )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    store_settings = state_store_settings(
        spark, at_least=math.ceil(batch_rows / MAX_STORE_ROWS)
    )
    job.run(deliveries, output, output, checkpoint, missing_settings | store_settings)


def read_distinct_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated trips: the eleven trip columns and `landed_day`."""
    return read_store(spark, output, DISTINCT_SCHEMA)
