"""Build the daily revenue mart from landed CSV files through a typed staging view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import pickup_day
from tripmill.operators.mart import daily_totals
from tripmill.operators.staging import staging_query
from tripmill.schema import TRIP_COLUMNS, require_columns
from tripmill.sources.catalog import (
    register_csv,
    materialize_table,
    create_view,
    qualified_name,
    query_sql,
)
from tripmill.sources.upload import write_csv

RAW_TABLE = "raw_trips"
STAGING_VIEW = "staged_trips"
MART_TABLE = "daily_revenue"


def build_revenue_mart(
    raw_trips: DataFrame, landing_path: str, database: str, strict: bool = False
) -> DataFrame:
    """Overwrite `landing_path` with `raw_trips`, then rebuild and return the mart."""
    trips_df = require_columns(raw_trips).select(*TRIP_COLUMNS)
    # Replacing line breaks with spaces would make an invalid value such as "12\n" parse successfully.
    write_csv(trips_df, landing_path, "overwrite", line_break="\N{SYMBOL FOR NEWLINE}")
    build_marts(raw_trips.sparkSession, landing_path, database, strict)
    return read_mart(raw_trips.sparkSession, database)


def build_marts(
    spark: SparkSession, landing_path: str, database: str, strict: bool = False
) -> None:
    """Create the staging view over the CSV files at `landing_path`, and rebuild the mart from it.

    If `strict`, an unparseable value in any trip column fails the build and leaves the existing mart unchanged.
    """
    view = create_staging_view(spark, landing_path, database, strict)
    materialize_table(daily_totals(spark.table(view)), database, MART_TABLE)


def create_staging_view(
    spark: SparkSession, landing_path: str, database: str, strict: bool = False
) -> str:
    """Register the files as `raw_trips` and create the typed `staged_trips` view over them. No data is copied."""
    raw_table = register_csv(spark, landing_path, RAW_TABLE, database)
    require_columns(spark.table(raw_table))
    return create_view(spark, staging_query(raw_table, strict), database, STAGING_VIEW)


def refresh_staging_view(spark: SparkSession, database: str) -> None:
    """Refresh the session's cached file listing so that the staging view includes newly landed files."""
    spark.catalog.refreshTable(qualified_name(database, RAW_TABLE))


def read_mart(spark: SparkSession, database: str) -> DataFrame:
    """Read the stored mart ordered by pickup day, nulls last."""
    return query_sql(
        spark,
        f"SELECT * FROM {qualified_name(database, MART_TABLE)} ORDER BY pickup_day NULLS LAST",
    )


def find_stale_mart_days(spark: SparkSession, database: str) -> DataFrame:
    """Return the days whose trip counts differ between the stored mart and the current staging view.

    `status` is `missing` if the mart lacks the day, and `stale` otherwise.
    """
    refresh_staging_view(spark, database)
    mart_counts_df = spark.table(qualified_name(database, MART_TABLE)).select(
        "pickup_day", "total_trips"
    )
    staging_counts_df = (
        spark.table(qualified_name(database, STAGING_VIEW))
        .groupBy(pickup_day())
        .count()
    )
    return (
        mart_counts_df.unionByName(staging_counts_df, allowMissingColumns=True)
        .groupBy("pickup_day")
        .agg(
            F.zeroifnull(F.sum("total_trips")).alias("mart_trips"),
            F.zeroifnull(F.sum("count")).alias("view_trips"),
        )
        .filter(F.col("mart_trips") != F.col("view_trips"))
        .withColumn(
            "status", F.when(F.col("mart_trips") == 0, "missing").otherwise("stale")
        )
    )
