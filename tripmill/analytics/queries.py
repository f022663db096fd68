"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import demand, revenue, routes, sketches
from tripmill.tables import read_trips
from tripmill.toolkit.scratch import create_scratch_folder


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, revenue and duration by day, month and year, with a grand total."""
    return revenue.period_rollup(read_trips(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year ratios, with year-to-date revenue."""
    return revenue.monthly_trends(read_trips(spark, data_dir))


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with trailing 7-day and 28-day totals and each day's rank in its month."""
    return revenue.rolling_daily_revenue(read_trips(spark, data_dir))


def local_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by local date, accounting for daylight saving time."""
    return revenue.local_day_revenue(read_trips(spark, data_dir))


def season_passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares and tips by season and passenger count, with subtotals."""
    return revenue.season_passenger_summary(read_trips(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and median duration and speed for each hour of the week."""
    return demand.hour_weekday_profile(read_trips(spark, data_dir))


def top_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup cells per hour of day."""
    return demand.top_pickup_cells(read_trips(spark, data_dir))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropoffs minus pickups per cell and hour of day."""
    return demand.cell_net_flow(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return demand.peak_concurrent_trips(read_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, median and p90 travel time, and mean fare per origin-destination pair."""
    return routes.route_travel_times(read_trips(spark, data_dir))


def fastest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path travel time from the busiest pickup cell to every reachable cell."""
    return routes.fastest_travel_times(read_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's PageRank over the trip flow graph."""
    return routes.cell_flow_rank(read_trips(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense pickup cells into regions of arbitrary shape."""
    return routes.hotspot_regions(read_trips(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each trip column, by landing month and overall."""
    return sketches.approx_column_cardinality(read_trips(spark, data_dir))


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of fares, distances and durations."""
    return sketches.approx_monthly_percentiles(read_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches, then estimate distinct routes per day and per trailing 28-day window."""
    path = f"{create_scratch_folder(spark, 'routes')}/sketches"
    sketches.store_route_sketches(read_trips(spark, data_dir), path)
    return sketches.approx_distinct_routes(spark, path)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes (heavy hitters) with estimated trip counts."""
    return sketches.approx_frequent_routes(read_trips(spark, data_dir))
