"""Ad hoc SQL over every layer of a lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.text import quote_identifier
from tripmill.plans.revenue_mart import (
    MART_TABLE,
    RAW_TABLE,
    refresh_staging_view,
    create_staging_view,
)
from tripmill.sources.catalog import (
    create_database,
    dataset_name,
    ensure_registered,
    qualified_name,
    query_sql,
    table_folder,
)
from tripmill.sources.findings import register_findings
from tripmill.sources.lake import Lake
from tripmill.toolkit.files import FileSystem


def register_lake_layers(
    spark: SparkSession,
    root: str,
    database: str,
    prefix: str = "",
    query: str | None = None,
) -> None:
    """Register the lake's existing layers in `database`, without loading or rebuilding any of them.

    The relations are `raw_trips` (the flat zone's CSV files), `staged_trips` (their typed view),
    `daily_revenue` (the mart), `<prefix>processed` (the store) and `<prefix>findings` (load findings). If
    `query` is given, the last two are skipped, including their file listing, unless its text mentions them.
    """
    lake, fs = Lake(root), FileSystem(spark, root)

    def should_register(path: str) -> bool:
        return query is None or dataset_name(path, prefix).lower() in query.lower()

    create_database(spark, database, lake.database(database))
    if should_register(lake.processed):
        ensure_registered(spark, lake.processed, database, prefix)
    if should_register(lake.findings) and fs.exists(lake.findings):
        register_findings(spark, lake.findings, database, prefix)
    if fs.exists(lake.flat):
        create_staging_view(spark, lake.flat, database)
    mart_table = qualified_name(database, MART_TABLE)
    mart_folder = table_folder(spark, database, MART_TABLE)
    if FileSystem(spark, mart_folder).exists(
        mart_folder
    ) and not spark.catalog.tableExists(mart_table):
        spark.catalog.createTable(mart_table, mart_folder, "parquet")


def run_adhoc_sql(
    spark: SparkSession,
    database: str,
    query: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a user's SQL query, resolving unqualified table names against `database`."""
    if spark.catalog.tableExists(qualified_name(database, RAW_TABLE)):
        refresh_staging_view(spark, database)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote_identifier(database))
    try:
        return query_sql(spark, query, args)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
