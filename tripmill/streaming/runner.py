"""Helpers for reading the delivery stream and running queries with the available-now trigger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmill.schema import DELIVERY_SCHEMA
from tripmill.toolkit.settings import settings

# By default Spark ignores files a week older than the newest one, which could skip restored files.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_deliveries(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed trips from the Parquet files anywhere under `input_dir`, oldest file first."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).options(**FILE_SOURCE_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def count_deliveries(spark: SparkSession, input_dir: str) -> int:
    """Count the rows currently under `input_dir`, which a new stream would read as its first batch."""
    return (
        spark.read.schema(DELIVERY_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(input_dir)
        .count()
    )


def run_available_now(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    checkpoint: str,
    query_settings: Mapping[str, object] | None = None,
) -> None:
    """Run the queries concurrently over all available input, each checkpointed at `<checkpoint>/<name>`.

    A query copies the session's settings when it starts, so `query_settings` apply only to these queries.
    """
    queries = []
    try:
        with settings(spark, query_settings or {}):
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=f"{checkpoint}/{name}"
                    )
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def state_store_settings(
    spark: SparkSession, at_most: int | None = None, at_least: int = 1
) -> dict[str, int]:
    """Return the setting for a query's state store count: the configured value, or else one per core.

    Each store writes files in every batch, so queries with small state should set `at_most`.
    Queries with large state should set `at_least`.
    """
    config_key = "spark.sql.shuffle.partitions"
    num_stores = max(
        int(spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism),
        at_least,
    )
    return {config_key: min(num_stores, at_most or num_stores)}


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to `<path>/batch=<id>`, overwriting it so that replays are idempotent."""
    batch_df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
