"""Entry points that run the audits against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import casts, completeness, duplicates, landing, plausibility
from tripmill.operators import enrich, profile
from tripmill.tables import read_archive, read_trip_texts, read_trips
from tripmill.toolkit.scratch import create_scratch_folder


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, corrupt rows, nulls and NaNs per landing month."""
    return landing.quality_report(*read_archive(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and the data line count for each landing file."""
    return landing.check_required_columns(*read_archive(spark, data_dir))


def quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt lines with their source and failure reason, partitioned by landing month."""
    path = f"{create_scratch_folder(spark, 'quarantine')}/lines"
    return landing.quarantine_corrupt_lines(*read_archive(spark, data_dir), path)


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each current file from all of its values."""
    return landing.infer_landing_schema(*read_archive(spark, data_dir))


def preview_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows and first twenty corrupt rows of each landing month."""
    return landing.preview_landing(*read_archive(spark, data_dir))


def file_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added lines for each corrected or withdrawn file."""
    return landing.file_version_diff(*read_archive(spark, data_dir))


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw values in each column that would fail a strict mart build."""
    return casts.staging_cast_failures(read_trip_texts(spark, data_dir))


def reconcile_mart_with_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue and passenger counts under the mart and enrichment rounding rules."""
    return casts.reconcile_mart_with_processed(read_trip_texts(spark, data_dir))


def daily_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per day that fail the coordinate, fare and duration rules."""
    return plausibility.daily_validity(read_trips(spark, data_dir))


def distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose metered distance is inconsistent with their haversine distance."""
    return plausibility.distance_check(read_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid fares that are outliers among trips of similar distance."""
    return plausibility.fare_outliers(read_trips(spark, data_dir))


def monthly_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare distribution."""
    return plausibility.monthly_fare_drift(read_trips(spark, data_dir))


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip ID collisions, their cause, and whether a longer ID would resolve them."""
    return duplicates.trip_id_collisions(read_trips(spark, data_dir))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated trips with the excess revenue their duplicates add."""
    return duplicates.find_duplicate_trips(read_trips(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund (negative total) to the charge it reverses."""
    return duplicates.match_refunds(read_trips(spark, data_dir))


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-month trip counts per landing month."""
    return completeness.landing_lateness(read_trips(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more full hours with no pickups."""
    return completeness.coverage_gaps(read_trips(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous trip counts relative to the same weekday in previous weeks."""
    return completeness.daily_volume_anomalies(read_trips(spark, data_dir))
