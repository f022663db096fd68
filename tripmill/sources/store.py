"""The store: enriched trips in Parquet, partitioned by the `year=/month=/date=` of the UTC pickup time."""

import datetime
import json
from collections.abc import Collection, Sequence
from functools import reduce
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.operators.enrich import enrich_trips
from tripmill.schema import (
    ENRICHED_SCHEMA,
    PARTITION_COLUMNS,
    TRIP_COLUMNS,
    extend,
    require_columns,
)
from tripmill.sources.lake import parse_year_month
from tripmill.toolkit.balance import repartition_balanced
from tripmill.toolkit.files import FileSystem, escape_glob
from tripmill.toolkit.frames import create_local_df

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_SCHEMA = StructType([ENRICHED_SCHEMA[name] for name in PARTITION_COLUMNS])


def enrich_by_day(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Repartition by pickup date to avoid writing many small files, then apply `enrich_trips`.

    The shuffle runs first, while the rows are still narrow, and salts skewed days across tasks in
    proportion to their size. Counting rows per day takes an extra scan of the two timestamp columns.
    """
    projected_df = require_columns(trips).select(*TRIP_COLUMNS, *keep)
    repartitioned_df = repartition_balanced(
        projected_df, F.col("pickup_datetime").try_cast("date"), salt="dropoff_datetime"
    )
    return enrich_trips(repartitioned_df, rules, keep)


def repartition_by_key(enriched_df: DataFrame, key: Column) -> DataFrame:
    """Repartition already enriched trips by `key`, with the same skew handling as `enrich_by_day`."""
    return repartition_balanced(enriched_df, key, salt="dropoff_time_utc")


def write_partitioned(
    enriched_df: DataFrame,
    path: str,
    replace: Literal["all", "partitions", "nothing"] = "all",
    by: Sequence[str] = PARTITION_COLUMNS,
) -> None:
    """Write partitioned Parquet without a shuffle, sorting each file by pickup time.

    `replace` selects a full overwrite (`all`), a dynamic partition overwrite (`partitions`) or an append (`nothing`).
    """
    (
        enriched_df.sortWithinPartitions(*by, "pickup_time_utc")
        .write.mode("append" if replace == "nothing" else "overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if replace == "partitions" else "static"
        )
        .partitionBy(*by)
        .parquet(path)
    )


def overwrite_month(enriched_df: DataFrame, path: str, year: int, month: int) -> None:
    """Overwrite one month, deleting any dates absent from `enriched_df`. Other months are untouched."""
    write_partitioned(
        enriched_df.drop("year", "month"),
        f"{path}/year={year}/month={month}",
        by=["date"],
    )


def read_store(
    spark: SparkSession,
    path: str,
    schema: StructType = ENRICHED_SCHEMA,
    within: str = "",
) -> DataFrame:
    """Read a partitioned dataset with the column order and types of `schema`.

    If `within` is given, only that partition folder is listed. A missing path yields an empty DataFrame.
    """
    folder = f"{path}/{within}"
    if not FileSystem(spark, path).exists(folder):
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(escape_glob(folder))
        .select(*schema.names)
    )


def read_period(
    spark: SparkSession,
    path: str,
    year: int,
    month: int | None = None,
    date: str | None = None,
) -> DataFrame:
    """Read the enriched trips for a year, month or `yyyy-MM-dd` date without listing other partitions."""
    partition_path = f"year={year}" if month is None else f"year={year}/month={month}"
    if date is not None:
        day = datetime.date.fromisoformat(date)
        if day.year != year or month not in (None, day.month):
            raise ValueError(f"{date} does not lie in {partition_path}")
        partition_path = f"year={year}/month={day.month}/date={day.isoformat()}"
    return read_store(spark, path, within=partition_path)


def read_months(spark: SparkSession, path: str, folders: Collection[str]) -> DataFrame:
    """Read the enriched trips for the `yyyy/MM` months in `folders` without listing other partitions."""
    month_dfs = (
        read_period(spark, path, *parse_year_month(folder)) for folder in folders
    )
    return reduce(
        DataFrame.union, month_dfs, create_local_df(spark, [], ENRICHED_SCHEMA)
    )


def month_folder() -> Column:
    """Format a stored row's year and month as the landing folder name `yyyy/MM`."""
    return F.concat_ws(
        "/",
        F.lpad(F.col("year").cast("string"), 4, "0"),
        F.lpad(F.col("month").cast("string"), 2, "0"),
    )


def partition_folder() -> Column:
    """Format a stored row's partition path as `year=.../month=.../date=...`."""
    values = (
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))
        for name in PARTITION_COLUMNS
    )
    return F.format_string("year=%s/month=%s/date=%s", *values)


def prepare_partitions(
    enriched_df: DataFrame, partitions: Collection[str], folder: str
) -> None:
    """Stage replacement files for `partitions` in `folder`. The swap will remove partitions that have no rows."""
    write_partitioned(enriched_df, f"{folder}/partitions")
    FileSystem(enriched_df.sparkSession, folder).write_text(
        f"{folder}/plan.json", json.dumps({"swap": list(partitions)})
    )


def swap_partitions(spark: SparkSession, path: str, folder: str) -> None:
    """Move the partitions staged in `folder` into the store. Safe to retry after an interruption.

    Replaced files are backed up under the store's `_superseded` folder, which readers ignore.
    """
    fs = FileSystem(spark, path)
    backup_path = f"{path}/_superseded/{folder.rpartition('/')[2]}"
    for partition in fs.read_json(f"{folder}/plan.json")["swap"]:
        fs.swap_in(
            f"{folder}/partitions/{partition}",
            f"{path}/{partition}",
            f"{backup_path}/{partition}",
        )


def date_partition_filter(dates: Collection[str | None]) -> Column:
    """Build a partition filter for `dates`, where None matches trips with a null pickup time."""
    predicate = F.col("date").isin([date for date in dates if date is not None])
    return predicate | F.isnull("date") if None in dates else predicate


def discover_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the merged schema of the store's files followed by the partition columns, or None if it has no files."""
    try:
        df = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
            escape_glob(path)
        )
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return None
        raise
    return StructType([*df.schema.fields, *PARTITION_SCHEMA.fields])


def partition_sizes(
    spark: SparkSession, path: str, within: Collection[str] = ("",)
) -> DataFrame:
    """Count the `files` and `bytes` per partition by listing the `within` folders, without opening any files."""
    listing_df = create_local_df(spark, [], extend(PARTITION_SCHEMA, length=LongType()))
    fs = FileSystem(spark, path)
    if folders := [
        escape_glob(f"{path}/{folder}")
        for folder in within
        if fs.exists(f"{path}/{folder}")
    ]:
        files_df = (
            spark.read.format("binaryFile").option("basePath", path).load(folders)
        )
        if "date" in files_df.columns:
            listing_df = files_df
    partition_columns = [
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in PARTITION_SCHEMA
    ]
    return listing_df.groupBy(*partition_columns).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
