"""Run the batch jobs on the tables in a data directory, each with its own scratch lake and database."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans import adhoc, export, publish, revenue_mart, sampling
from tripmill.sources.catalog import create_database
from tripmill.sources.lake import Lake
from tripmill.tables import read_trip_texts, read_trips
from tripmill.toolkit.scratch import create_scratch_folder

LAYER_ROW_COUNTS = """
    SELECT 'raw_trips' AS relation, count(*) AS trips, count(pickup_datetime) AS with_pickup
    FROM raw_trips
    UNION ALL
    SELECT 'staged_trips', count(*), count(pickup_datetime) FROM staged_trips
    UNION ALL
    SELECT 'daily_revenue', zeroifnull(sum(total_trips)), zeroifnull(sum(nvl2(pickup_day, total_trips, 0)))
    FROM daily_revenue
    UNION ALL
    SELECT 'processed', count(*), count(date) FROM processed
"""


def create_scratch_lake(spark: SparkSession) -> tuple[Lake, str]:
    """Create an empty lake with a new database, and return the lake and the database name."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    database = f"tripmill_{uuid.uuid4().hex}"
    create_database(spark, database, lake.database(database))
    return lake, database


def build_revenue_mart(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Land the raw trips as CSV, create the staging view, and rebuild and return the daily mart."""
    lake, database = create_scratch_lake(spark)
    return revenue_mart.build_revenue_mart(
        read_trip_texts(spark, data_dir), lake.flat, database, strict
    )


def publish_processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and register the whole store, and summarise each partition of the registered table."""
    lake, database = create_scratch_lake(spark)
    table = publish.publish_processed_trips(
        read_trips(spark, data_dir), lake.processed, database, "trips_"
    )
    return publish.partition_summary(spark, table)


def export_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched trips in pickup order, and return each trip's row number in the export."""
    path = f"{create_scratch_folder(spark, 'export')}/trips"
    export.export_by_pickup(read_trips(spark, data_dir), path)
    return export.read_export(spark, path).select(
        "ordinal", "pickup_time_utc", "dropoff_time_utc", "trip_id"
    )


def sample_trips_by_day(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Take a reproducible 1% sample stratified by pickup day, and write it as a small landing file."""
    path = Lake(create_scratch_folder(spark, "sample")).flat
    return sampling.sample_trips_by_day(read_trips(spark, data_dir), path, seed)


def run_adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = LAYER_ROW_COUNTS
) -> DataFrame:
    """Build the raw, staged, mart and processed layers and run `query`, which defaults to per-layer row counts."""
    lake, database = create_scratch_lake(spark)
    revenue_mart.build_revenue_mart(
        read_trip_texts(spark, data_dir), lake.flat, database
    )
    publish.publish_processed_trips(
        read_trips(spark, data_dir), lake.processed, database
    )
    return adhoc.run_adhoc_sql(spark, database, query)
