"""Audits of raw string trip data: staging cast failures and rounding differences between the two outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import finite_or_null, round_hundredths, truncated_count
from tripmill.functions.text import is_non_blank, parse_number
from tripmill.functions.times import pickup_day
from tripmill.operators.staging import staged_value
from tripmill.schema import TRIP_COLUMNS
from tripmill.toolkit.frames import create_local_df


def staging_cast_failures(raw_trips: DataFrame) -> DataFrame:
    """Count empty values, successful casts and failed casts per trip column, with the most frequent failing value.

    `strict_ok` indicates whether the column would pass a strict mart build.
    """
    cast_results = []
    for name in TRIP_COLUMNS:
        is_populated = is_non_blank(F.col(name))
        failed_value = F.when(is_populated & staged_value(name).isNull(), F.col(name))
        cast_results.append(
            F.struct(
                F.lit(name).alias("column_name"),
                is_populated.alias("filled"),
                failed_value.alias("failure"),
            )
        )

    count = F.col("count")
    cast_failed = F.isnotnull("failure")
    top_failure = F.min(F.when(cast_failed, F.struct(-count, "failure")))["failure"]
    column_stats = (
        raw_trips.select(F.inline(F.array(*cast_results)))
        .groupBy("column_name", "filled", "failure")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(F.when(~F.col("filled"), count)).alias("empty_values"),
            F.sum(F.when(F.col("filled") & ~cast_failed, count)).alias("cast_values"),
            F.sum(F.when(cast_failed, count)).alias("failed_values"),
            F.count("failure").alias("distinct_failures"),
            top_failure.alias("top_failure"),
        )
    )
    all_columns = create_local_df(
        raw_trips.sparkSession, [[name] for name in TRIP_COLUMNS], "column_name string"
    )
    return (
        all_columns.join(column_stats, "column_name", "left")
        .fillna(0)
        .withColumn("strict_ok", F.col("failed_values") == 0)
    )


def reconcile_mart_with_processed(raw_trips: DataFrame) -> DataFrame:
    """Compare daily revenue and passenger counts under the mart and enrichment rounding rules.

    The mart sums unrounded totals and rounds passenger counts half to even. Enrichment rounds totals to
    cents and truncates passenger counts toward zero. The mismatch columns count the rows where they differ.
    """
    total = F.col("total")
    parsed_trips = raw_trips.select(
        staged_value("pickup_datetime").alias("pickup_datetime"),
        finite_or_null(staged_value("total_amount")).alias("total"),
        staged_value("passenger_count").alias("rounded_party"),
        truncated_count(parse_number(F.col("passenger_count"))).alias("cut_party"),
    ).withColumn("rounded_total", round_hundredths(total))
    return parsed_trips.groupBy(pickup_day()).agg(
        F.count("*").alias("trips"),
        F.sum(total).alias("mart_revenue"),
        F.sum("rounded_total").alias("processed_revenue"),
        F.sum("rounded_party").alias("mart_passengers"),
        F.sum("cut_party").alias("processed_passengers"),
        F.count_if(total != F.col("rounded_total")).alias("amount_mismatches"),
        F.count_if(F.col("rounded_party") != F.col("cut_party")).alias(
            "passenger_mismatches"
        ),
    )
