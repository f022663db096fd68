"""Queries that run the readers and writers on the tables in a data folder, writing to scratch storage."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.sources import store
from tripmill.sources.catalog import register_csv, query_sql
from tripmill.sources.upload import write_csv
from tripmill.tables import read_archive, read_trip_texts, read_trips
from tripmill.toolkit.scratch import create_scratch_folder


def query_raw_csv(
    spark: SparkSession, data_dir: str, delimiter: str = ",", detect_types: bool = False
) -> DataFrame:
    """Write the unparsed trips as CSV, register the files as a view and select all rows with SQL."""
    path = f"{create_scratch_folder(spark, 'raw')}/trip_texts"
    write_csv(read_trip_texts(spark, data_dir), path, delimiter=delimiter)
    view_name = register_csv(
        spark, path, "raw_trip_texts", delimiter=delimiter, detect_types=detect_types
    )
    return query_sql(spark, f"SELECT * FROM {view_name}")


def read_period(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = ("2023", "2024-02", "2024-01-20"),
) -> DataFrame:
    """Write the enriched trips, read back each of `periods` (a year, month or day) and union the results."""
    path = f"{create_scratch_folder(spark, 'periods')}/processed"
    store.write_partitioned(store.enrich_by_day(read_trips(spark, data_dir)), path)

    def read_labeled_period(period: str) -> DataFrame:
        parts = [int(part) for part in period.split("-")]
        df = store.read_period(
            spark, path, *parts[:2], date=period if len(parts) == 3 else None
        )
        return df.select(F.lit(period).alias("period"), "*")

    return reduce(DataFrame.union, map(read_labeled_period, periods))
