"""Register files and queries as catalog tables and views, and keep their metadata in sync."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.functions.text import quote_identifier
from tripmill.schema import ENRICHED_SCHEMA, PARTITION_COLUMNS
from tripmill.sources.lake import CSV_DIALECT, parse_year_month
from tripmill.sources.store import (
    NULL_PARTITION,
    discover_schema,
    partition_folder,
    partition_sizes,
)
from tripmill.toolkit.files import FileSystem
from tripmill.toolkit.scratch import materialize


@dataclass(frozen=True)
class CatalogChanges:
    """Changes detected by a refresh. Partitions are identified by path, `year=.../month=.../date=...`."""

    added_columns: list[str]
    added_partitions: list[str]
    dropped_partitions: list[str]
    deprecated: bool


def query_sql(
    spark: SparkSession, text: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL against the registered tables and views, binding named parameters such as `:day` from `args`."""
    return spark.sql(text, dict(args) if args else None)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, at `location` or by default in Spark's warehouse."""
    location_clause = (
        f" LOCATION {_sql_string_literal(_absolute_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
    )


def qualified_name(database: str, name: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(name)}"


def table_folder(spark: SparkSession, database: str, name: str) -> str:
    """Return the path where `materialize_table` stores the given table."""
    return f"{unquote(spark.catalog.getDatabase(quote_identifier(database)).locationUri)}/{name}"


def register_csv(
    spark: SparkSession,
    path: str,
    name: str,
    database: str | None = None,
    delimiter: str = ",",
    detect_types: bool = False,
) -> str:
    """Register the CSV files at `path` for querying in place and return the table or view name.

    Column names come from the header, and columns are strings unless `detect_types` is set. A mismatched
    header fails the query instead of being misread. Without a `database`, a temporary view is created.
    """
    options = {
        **CSV_DIALECT,
        "sep": delimiter,
        "enforceSchema": "false",
        "inferSchema": str(detect_types),
    }
    if database is None:
        spark.read.options(**options).csv(path).createOrReplaceTempView(
            quote_identifier(name)
        )
        return quote_identifier(name)
    table = _drop_existing_registration(spark, database, name)
    spark.catalog.createTable(table, _absolute_path(spark, path), "csv", **options)
    return table


def create_view(spark: SparkSession, query: str, database: str, name: str) -> str:
    """Create or replace a non-materialized view for `query` and return its qualified name."""
    create_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name(database, name)} AS {query}")
    return qualified_name(database, name)


def materialize_table(rows: DataFrame, database: str, name: str) -> str:
    """Save `rows` as a Parquet table in the database's folder and return its qualified name.

    The rows are materialized before the overwrite, so a failing query leaves the existing data intact.
    """
    spark = rows.sparkSession
    rows = materialize(rows, name)
    create_database(spark, database)
    # An explicit path lets a rebuild succeed even if the table's catalog entry has been lost.
    path = table_folder(spark, database, name)
    rows.write.saveAsTable(
        qualified_name(database, name), format="parquet", mode="overwrite", path=path
    )
    return qualified_name(database, name)


def register_dataset(
    spark: SparkSession, path: str, database: str, prefix: str = ""
) -> str:
    """Register a store as the table `<prefix><folder name>` and return its qualified name.

    Columns and partitions are discovered from the files; a store without files uses `ENRICHED_SCHEMA`.
    """
    schema = discover_schema(spark, path) or ENRICHED_SCHEMA
    table = register_partitioned_table(
        spark, path, database, dataset_name(path, prefix), schema, PARTITION_COLUMNS
    )
    _sync_partitions(spark, table, path)
    return table


def ensure_registered(
    spark: SparkSession,
    path: str,
    database: str,
    prefix: str = "",
    months: Collection[str] | None = None,
) -> str:
    """Register the store with `register_dataset` if needed and return the qualified table name.

    An existing table keeps its schema, so no files are opened. Its partitions are synced by listing
    the changed `months` (as `yyyy/MM`), or the whole store if `months` is None.
    """
    table = qualified_name(database, dataset_name(path, prefix))
    fs = FileSystem(spark, path)
    if not spark.catalog.tableExists(table) or _get_table_location(
        spark, table
    ).replace(":///", ":/") != fs.absolute(path):
        return register_dataset(spark, path, database, prefix)
    partition_prefixes = (
        [""]
        if months is None
        else ["year={}/month={}/".format(*parse_year_month(month)) for month in months]
    )
    _sync_partitions(spark, table, path, partition_prefixes)
    spark.catalog.refreshTable(table)
    return table


def dataset_name(path: str, prefix: str = "") -> str:
    return prefix + path.rstrip("/").rpartition("/")[2]


def register_partitioned_table(
    spark: SparkSession,
    path: str,
    database: str,
    name: str,
    schema: StructType,
    by: Sequence[str],
) -> str:
    """Create an external Parquet table without registering its partitions and return its qualified name."""
    table = _drop_existing_registration(spark, database, name)
    FileSystem(spark, path).make_folder(path)
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(by)}) LOCATION {_sql_string_literal(_absolute_path(spark, path))}"
    )
    return table


def refresh_dataset(spark: SparkSession, table: str) -> CatalogChanges:
    """Sync a registered table's metadata with its files, without rewriting any data.

    Adds new columns and partitions and drops stale partitions. The table's `deprecated`
    property indicates whether all of its data has been removed.
    """
    path = _get_table_location(spark, table)
    existing_columns = {name.lower() for name in spark.table(table).columns}
    new_fields = [
        field
        for field in discover_schema(spark, path) or []
        if field.name.lower() not in existing_columns
    ]
    if new_fields:
        columns_ddl = ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in new_fields
        )
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns_ddl})")

    before, after = _sync_partitions(spark, table, path)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (deprecated = {not after})")
    spark.catalog.refreshTable(table)
    return CatalogChanges(
        added_columns=[field.name for field in new_fields],
        added_partitions=sorted(after - before),
        dropped_partitions=sorted(before - after),
        deprecated=not after,
    )


def _get_table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return [row.data_type for row in details if row.col_name == "Location"][-1]


def _sync_partitions(
    spark: SparkSession, table: str, path: str, within: Sequence[str] = ("",)
) -> tuple[set[str], set[str]]:
    """Sync the catalog with the partitions under `within` that contain files. Return the old and new sets."""
    on_disk = {
        row[0]
        for row in partition_sizes(spark, path, within)
        .select(partition_folder())
        .collect()
    }
    in_catalog = {
        row[0]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
        if row[0].startswith(tuple(within))
    }
    if on_disk - in_catalog:
        spark.sql(
            f"ALTER TABLE {table} ADD {' '.join(_partition_specs(on_disk - in_catalog))}"
        )
    if in_catalog - on_disk:
        spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(_partition_specs(in_catalog - on_disk))}"
        )
    return in_catalog, on_disk


def _partition_specs(folders: Collection[str]) -> list[str]:
    def format_assignment(segment: str) -> str:
        name, _, value = segment.partition("=")
        return f"{name} = {'null' if value == NULL_PARTITION else _sql_string_literal(value)}"

    return [
        f"PARTITION ({', '.join(map(format_assignment, folder.split('/')))})"
        for folder in sorted(folders)
    ]


def _drop_existing_registration(spark: SparkSession, database: str, name: str) -> str:
    """Drop the external table if it exists. Reject a managed table, since dropping it would delete its data."""
    create_database(spark, database)
    table = qualified_name(database, name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} already exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")
    return table


def _absolute_path(spark: SparkSession, path: str) -> str:
    """Make `path` absolute. Unlike readers and writers, the catalog resolves relative paths against the warehouse."""
    return FileSystem(spark, path).absolute(path)


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
