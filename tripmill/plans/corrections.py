"""Apply corrections to a store whose out-of-month trips have already been rehomed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.numbers import sum_finite_revenue
from tripmill.plans.backfill import reload_corrected_months
from tripmill.plans.rehome import recover_interrupted_rehoming, rehome_stray_trips
from tripmill.sources.lake import Lake
from tripmill.sources.side import read_quarantine
from tripmill.sources.store import read_store
from tripmill.toolkit.scratch import materialize


def reload_after_rehome(
    spark: SparkSession, root: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Reload corrected months and rerun rehoming to reconcile rehomed trips with their source files.

    A reload preserves trips rehomed into its month and cannot update those rehomed out of it. Rehoming
    then retracts the trips a correction removed and moves the ones it added. For each date, return the trip
    counts before the reload, after it and after rehoming, plus the final rehomed count and total revenue.
    """
    lake = Lake(root)
    recover_interrupted_rehoming(spark, root)
    reloaded_df = reload_corrected_months(spark, root, rules).withColumnRenamed(
        "trips_after", "trips_reloaded"
    )
    reloaded_df = materialize(
        reloaded_df.select("date", "trips_before", "trips_reloaded"), "days-reloaded"
    )
    rehome_stray_trips(spark, root)

    grouped_by_date = (
        read_store(spark, lake.processed).filter(F.isnotnull("date")).groupBy("date")
    )
    final_totals_df = grouped_by_date.agg(
        F.count("*").alias("trips_after"), sum_finite_revenue().alias("revenue_after")
    )
    rehomed_counts_df = (
        read_quarantine(spark, lake.rehomed)
        .groupBy("date")
        .agg(F.count("*").alias("moved_trips"))
    )
    count_columns = ("trips_before", "trips_reloaded", "trips_after", "moved_trips")
    report_df = reloaded_df.join(final_totals_df, "date", "full").join(
        rehomed_counts_df, "date", "left"
    )
    return report_df.select(
        "date",
        *(F.zeroifnull(name).alias(name) for name in count_columns),
        "revenue_after"
    )
