"""Merge deliveries into a deduplicated trip store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from tripmill.functions.times import date_key, pickup_day
from tripmill.schema import (
    DELIVERY_SCHEMA,
    ENRICHED_SCHEMA,
    MONEY_COLUMNS,
    TRIP_COLUMNS,
    extend,
    require_columns,
)
from tripmill.sources.store import (
    enrich_by_day,
    date_partition_filter,
    read_store,
    write_partitioned,
)
from tripmill.toolkit.files import FileSystem
from tripmill.toolkit.frames import cached
from tripmill.toolkit.joins import MAX_BROADCAST_BYTES
from tripmill.toolkit.journal import Journal

# Enrichment rounds these columns, so the store also keeps their original values for deduplication.
_UNROUNDED_COLUMNS = {
    name: f"unrounded_{name}" for name in ("trip_distance", *MONEY_COLUMNS)
}
_STORED_COLUMN_NAMES = {
    "pickup_datetime": "pickup_time_utc",
    "dropoff_datetime": "dropoff_time_utc",
    **_UNROUNDED_COLUMNS,
}
_FINGERPRINT_BYTES = 16

MERGED_SCHEMA = extend(ENRICHED_SCHEMA, first_landed_at=TimestampNTZType())
_STORED_SCHEMA = extend(
    MERGED_SCHEMA, **dict.fromkeys(_UNROUNDED_COLUMNS.values(), DoubleType())
)


def merge_new_trips(delivery: DataFrame, path: str) -> None:
    """Insert the trips from `delivery` (typed and in UTC) that are not yet in the store at `path`.

    Rows are duplicates when all eleven trip columns match, including nulls and NaNs; the trip ID
    is ignored. Only the delivery's date partitions are read, and new trips are appended as new files.
    The merge is idempotent. Stored trips are never updated, so merge deliveries in arrival order
    for `first_landed_at` to be the earliest arrival time.
    """
    spark = delivery.sparkSession
    required_columns = [*TRIP_COLUMNS, "landed_at"]
    typed_columns = [
        F.col(name).cast(DELIVERY_SCHEMA[name].dataType) for name in required_columns
    ]
    incoming_df = require_columns(delivery, required_columns).select(*typed_columns)
    # A plain append would also commit any files that a killed write left in the temporary folder.
    journal = Journal(
        spark,
        path,
        "merge",
        lambda folder: FileSystem(spark, path).merge_into(folder, path),
    )
    journal.resume()

    with cached(_deduplicate_new_trips(incoming_df, path)) as new_df:
        if not new_df.isEmpty():
            unrounded_df = new_df.withColumns(
                {alias: F.col(name) for name, alias in _UNROUNDED_COLUMNS.items()}
            )
            enriched_df = enrich_by_day(
                unrounded_df, keep=["first_landed_at", *_UNROUNDED_COLUMNS.values()]
            )
            journal.run(lambda folder: write_partitioned(enriched_df, folder))


def read_merged_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated, enriched trips with the time each first arrived."""
    return read_store(spark, path, MERGED_SCHEMA)


def _deduplicate_new_trips(incoming_df: DataFrame, path: str) -> DataFrame:
    """Deduplicate a delivery both internally and against the store in a single aggregation.

    Partial aggregation collapses duplicates before the shuffle, so heavily repeated trips cause no skew.
    """
    existing_df = _find_duplicate_candidates(incoming_df, path)
    return (
        incoming_df.unionByName(
            existing_df.withColumn("held", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*TRIP_COLUMNS)
        .agg(F.min("landed_at").alias("first_landed_at"), F.count("held").alias("held"))
        .filter(F.col("held") == 0)
        .drop("held")
    )


def _find_duplicate_candidates(incoming_df: DataFrame, path: str) -> DataFrame:
    """Return stored trips in the delivery's date partitions whose fingerprint matches an incoming row.

    This keeps the shuffle close to the size of a small delivery, even if it spans many days. If there
    are too many fingerprints to broadcast, all trips in those partitions are returned.
    """
    date_counts = dict(
        incoming_df.groupBy(pickup_day())
        .count()
        .select(date_key(F.col("pickup_day")), "count")
        .collect()
    )
    stored_df = read_store(incoming_df.sparkSession, path, _STORED_SCHEMA).filter(
        date_partition_filter(date_counts)
    )
    existing_df = stored_df.select(
        *(
            F.col(_STORED_COLUMN_NAMES.get(name, name)).alias(name)
            for name in TRIP_COLUMNS
        )
    )
    if sum(date_counts.values()) * _FINGERPRINT_BYTES > MAX_BROADCAST_BYTES:
        return existing_df
    fingerprints_df = F.broadcast(
        incoming_df.select(F.xxhash64(*TRIP_COLUMNS).alias("fingerprint"))
    )
    return existing_df.join(
        fingerprints_df, F.xxhash64(*TRIP_COLUMNS) == F.col("fingerprint"), "semi"
    )
