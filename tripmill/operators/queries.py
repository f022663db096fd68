"""Query entry points that run the trip transformations on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import clocks, enrich, mart, profile, staging, text_rules
from tripmill.tables import read_trip_texts, read_trips

STAGED_TEXTS_VIEW = "staged_trip_texts"


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trip with its ID, local times, duration, calendar features and validity flags."""
    return enrich.enrich_trips(read_trips(spark, data_dir))


def enrich_trip_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the string-typed trips directly, without staging. Unparseable values become null."""
    return enrich.enrich_trips(read_trip_texts(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue, mean distance and mean passengers by pickup day."""
    return mart.daily_revenue(read_trips(spark, data_dir))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string-typed trips to the typed schema and register them as the temp view `staged_trip_texts`."""
    staging.stage_trips(read_trip_texts(spark, data_dir)).createOrReplaceTempView(
        STAGED_TEXTS_VIEW
    )
    return spark.table(STAGED_TEXTS_VIEW)


def text_time_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the trip ID, strictly parsed timestamps, duration and season from each pair of timestamp strings."""
    return text_rules.text_time_rules(read_trip_texts(spark, data_dir))


def text_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the coordinates and fare of each string-typed trip and parse its passenger count."""
    return text_rules.text_value_rules(read_trip_texts(spark, data_dir))


def local_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpret trip timestamps as local time and convert them to UTC, flagging nonexistent and ambiguous pickups."""
    return clocks.local_times_to_utc(read_trips(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the null count of each column of the typed trips."""
    return profile.null_counts(read_trips(spark, data_dir))


def nan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the NaN count of each numeric column of the typed trips."""
    return profile.nan_counts(read_trips(spark, data_dir))
