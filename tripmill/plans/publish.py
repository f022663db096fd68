"""Publish the store to the catalog and report the changes from a table refresh."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.text import quote_identifier
from tripmill.sources.catalog import query_sql, refresh_dataset, register_dataset
from tripmill.sources.store import enrich_by_day, write_partitioned
from tripmill.toolkit.scratch import materialize


def publish_processed_trips(
    trips: DataFrame,
    path: str,
    database: str,
    prefix: str = "",
    rules: TripRules = DEFAULT_RULES,
) -> str:
    """Rebuild the whole store at `path` from `trips`, register it, and return the table name."""
    write_partitioned(enrich_by_day(trips, rules), path)
    return register_dataset(trips.sparkSession, path, database, prefix)


def partition_summary(spark: SparkSession, table: str) -> DataFrame:
    """Return the trip, distinct ID and valid trip counts and the pickup time range for each partition of `table`."""
    return query_sql(
        spark,
        f"""
        SELECT year, month, date,
               count(*) AS trips,
               count(DISTINCT trip_id) AS distinct_trip_ids,
               count_if(is_valid_coordinates AND is_valid_fare) AS valid_trips,
               min(pickup_time_utc) AS first_pickup,
               max(pickup_time_utc) AS last_pickup
        FROM {table}
        GROUP BY year, month, date
        """,
    )


def snapshot_partition_counts(spark: SparkSession, table: str) -> DataFrame:
    """Materialize each partition's current `name` and `rows` as a baseline for comparison after the files change."""
    return materialize(_count_rows_by_partition(spark, table), "census")


def refresh_catalog(
    spark: SparkSession, table: str, baseline_counts: DataFrame
) -> DataFrame:
    """Refresh a table from its files and report the changes since an earlier `snapshot_partition_counts`.

    Each partition is `added`, `kept` or `deprecated`, with its row counts before and after. The null-date
    partition is named `none`. Each new column is reported as `added`, with its non-null count.
    """
    new_columns = refresh_dataset(spark, table).added_columns
    outcome = F.when(F.isnull("before.rows"), "added").when(
        F.isnull("after.rows"), "deprecated"
    )
    report_df = (
        baseline_counts.alias("before")
        .join(_count_rows_by_partition(spark, table).alias("after"), "name", "full")
        .select(
            _report_columns(
                "partition",
                outcome.otherwise("kept"),
                F.col("before.rows"),
                F.col("after.rows"),
            )
        )
    )
    if not new_columns:
        return report_df
    non_null_counts_df = spark.table(table).agg(
        *(F.count(quote_identifier(name)).alias(name) for name in new_columns)
    )
    unpivoted_df = non_null_counts_df.unpivot([], None, "name", "rows")
    return report_df.union(
        unpivoted_df.select(
            _report_columns("column", F.lit("added"), F.lit(0), F.col("rows"))
        )
    )


def _count_rows_by_partition(spark: SparkSession, table: str) -> DataFrame:
    partition_name = F.coalesce("date", F.lit("none")).alias("name")
    return spark.table(table).groupBy(partition_name).agg(F.count("*").alias("rows"))


def _report_columns(
    kind: str, outcome: Column, rows_before: Column, rows_after: Column
) -> list[Column]:
    return [
        F.lit(kind).alias("kind"),
        F.col("name"),
        outcome.alias("outcome"),
        F.zeroifnull(rows_before).alias("rows_before"),
        F.zeroifnull(rows_after).alias("rows_after"),
    ]
