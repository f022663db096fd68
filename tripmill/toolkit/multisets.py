"""Multiset operations for DataFrames in which a row may have too many duplicates for one task to write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_PER_TASK = 100_000


def count_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its count in each input, as `left_copies` and `right_copies`.

    Null equals null, NaN equals NaN and 0 equals -0. Duplicates are partially aggregated before the shuffle.
    """
    combined_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return combined_df.groupBy(*left.columns).agg(
        F.count_if("_is_left").alias("left_copies"),
        F.count_if(~F.col("_is_left")).alias("right_copies"),
    )


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute a skew-resistant `left.exceptAll(right)`. The built-in generates all copies of a row in one task."""
    return _combine_multisets(left, right, F.col("left_copies") - F.col("right_copies"))


def intersect_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute `left.intersectAll(right)`, distributing heavily duplicated rows across tasks."""
    return _combine_multisets(left, right, F.least("left_copies", "right_copies"))


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, with a 1-based index in `copy`. Large groups are split across all cores."""
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    small_groups = counts_df.filter(copies.between(1, COPIES_PER_TASK)).withColumn(
        "first_copy", F.lit(1)
    )
    large_groups = (
        counts_df.filter(copies > COPIES_PER_TASK)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_TASK))),
        )
        .repartition(counts_df.sparkSession.sparkContext.defaultParallelism)
    )
    last_copy = F.least(first_copy + (COPIES_PER_TASK - 1), copies)
    return (
        small_groups.unionByName(large_groups)
        .withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))
        .drop("first_copy")
    )


def _combine_multisets(left: DataFrame, right: DataFrame, copies: Column) -> DataFrame:
    return explode_copies(
        count_occurrences(left, right).withColumn("copies", copies)
    ).select(*left.columns)
