"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed trips as delivered: the eleven trip columns, `folder` and `landed_at`."""
    return read_table(spark, data_dir, "trips")


def read_trip_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trips before casting: the eleven trip columns as strings, plus any extra columns."""
    return read_table(spark, data_dir, "trip_texts")


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landing archive as (files, lines), covering every version of every landed file."""
    return read_table(spark, data_dir, "landing_files"), read_table(
        spark, data_dir, "landing_lines"
    )
