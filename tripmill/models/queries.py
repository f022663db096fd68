"""Query entry points that train and apply each model on the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import anomalies, clusters, duration, forecast, tips
from tripmill.tables import read_trips


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve pickup cluster centres as candidate sites for cab stands."""
    return clusters.pickup_clusters(read_trips(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier trips and return actual and predicted minutes for later trips."""
    return duration.duration_model(read_trips(spark, data_dir))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier trips and return the `tipped` label and predicted probability for later trips."""
    return tips.tip_model(read_trips(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one month of hourly pickups from the preceding history."""
    return forecast.demand_forecast(read_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each trip that passes the range checks."""
    return anomalies.trip_anomaly_scores(read_trips(spark, data_dir))
