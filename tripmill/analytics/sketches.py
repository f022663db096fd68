"""Approximate aggregations using mergeable sketches. Each needs one scan and shuffles kilobytes per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import pack_route, unpack_route
from tripmill.functions.numbers import finite_or_null
from tripmill.functions.times import month_number, pickup_day, trip_seconds, year_month
from tripmill.functions.validity import (
    valid_amount,
    valid_coordinates,
    is_valid_duration,
)
from tripmill.schema import TRIP_COLUMNS
from tripmill.toolkit.snapshots import SnapshotTable
from tripmill.toolkit.subtotals import with_subtotals

# 2^15 HyperLogLog registers: 16 KB per sketch and a standard error under 0.6%.
HLL_REGISTER_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ROUTE_WINDOW_DAYS = 28

# Enough counters to keep the error in a route's count below 0.025% of all trips.
MAX_TRACKED_ROUTES = 12_000
MIN_FREQUENT_ROUTE_SHARE = 0.0015
# At most 1,000 routes can each have 0.1% of trips, so this top-k limit never drops a qualifying route.
_MAX_FREQUENT_ROUTES = 1_000

# One task merges all of a month's sketches, so cap the task count and use larger partitions for huge scans.
_MAX_SKETCHING_TASKS = 16_000
_MERGE_GROUPS = 512


def approx_column_cardinality(trips: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per trip column, by landing month and overall (null `folder`)."""
    # xxhash64 maps all NaNs to the same hash and treats 0 and -0 as equal.
    summaries = [
        F.struct(
            F.count(name).alias("filled"),
            F.hll_sketch_agg(
                F.when(F.isnotnull(name), F.xxhash64(name)), HLL_REGISTER_BITS
            ).alias("sketch"),
        ).alias(name)
        for name in TRIP_COLUMNS
    ]
    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(f"{name}.filled")).alias("filled_values"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")).alias(
                "approx_distinct"
            ),
        )
        for name in TRIP_COLUMNS
    ]
    monthly_sketches = (
        trips.coalesce(_MAX_SKETCHING_TASKS).groupBy("folder").agg(*summaries)
    )
    return with_subtotals(
        monthly_sketches, [["folder"]], {"columns": F.array(*estimates)}
    ).select("folder", F.inline("columns"))


def approx_monthly_percentiles(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of valid fares, distances and durations in seconds."""
    fare = F.col("fare_amount")
    seconds = trip_seconds()
    measures = {
        "fare": F.when(valid_amount(fare, rules), fare),
        "distance": finite_or_null(F.col("trip_distance")),
        "duration": F.when(is_valid_duration(seconds, rules), seconds.cast("double")),
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("value_count"),
            F.percentile_approx(
                value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        for name, value in measures.items()
    ]
    return (
        trips.filter(F.isnotnull("pickup_datetime"))
        .coalesce(_MAX_SKETCHING_TASKS)
        .groupBy(month_number(F.col("pickup_datetime")).alias("number"))
        .agg(F.array(*summaries).alias("summaries"))
        .select(*year_month(F.col("number")), F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def store_route_sketches(
    trips: DataFrame, path: str, rules: TripRules = DEFAULT_RULES
) -> None:
    """Write a new snapshot to `path` with the trip count and an HLL sketch of routes per pickup day."""
    sketches = (
        trips.filter(F.isnotnull("pickup_datetime") & valid_coordinates(rules))
        .groupBy(pickup_day())
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(pack_route(), HLL_REGISTER_BITS).alias("routes"),
        )
    )
    SnapshotTable(trips.sparkSession, path).write(sketches)


def approx_routes_between(
    spark: SparkSession, path: str, start_date: str, end_date: str
) -> DataFrame:
    """Merge the stored sketches in an inclusive date range into one row of trips and estimated distinct routes."""
    daily_sketches = (
        SnapshotTable(spark, path)
        .read()
        .filter(F.col("pickup_day").between(start_date, end_date))
    )
    return daily_sketches.agg(
        F.zeroifnull(F.sum("trips")).alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
    )


def approx_distinct_routes(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct routes per day and per trailing 28-day window from the stored sketches."""
    is_original = F.col("days_later") == 0
    return (
        SnapshotTable(spark, path)
        .read()
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(ROUTE_WINDOW_DAYS - 1)))
        )
        .groupBy(F.date_add("pickup_day", "days_later").alias("pickup_day"))
        .agg(
            F.max(F.when(is_original, F.col("trips"))).alias("trips"),
            F.max(F.when(is_original, F.hll_sketch_estimate("routes"))).alias(
                "approx_routes"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias(
                f"approx_routes_{ROUTE_WINDOW_DAYS}d"
            ),
        )
        .filter(F.isnotnull("trips"))
    )


def approx_frequent_routes(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the routes whose estimated share of all trips is at least 0.15%.

    Given the sketch's error bound, every route with at least 0.2% of trips is reported and none below 0.1%.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    return (
        trips.filter(valid_coordinates(rules))
        .select(
            pack_route().alias("route"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate(route, {MAX_TRACKED_ROUTES})").alias(
                "sketch"
            ),
        )
        # Group by a constant: in a global aggregation, Spark fails to combine an empty partition's sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("trips").alias("all_trips"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ROUTES})").alias(
                "sketch"
            ),
        )
        .select(
            "all_trips",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_FREQUENT_ROUTES})")),
        )
        .filter(F.col("count") >= MIN_FREQUENT_ROUTE_SHARE * F.col("all_trips"))
        .select(
            *unpack_route(F.col("item")),
            F.col("count").alias("approx_trips"),
            "all_trips",
        )
    )
