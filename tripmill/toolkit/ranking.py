"""Running totals and row numbers for groups of any size.

A window function processes a whole group in one task. Here the rows are evenly range-partitioned
by sort order, so a hot group spans many partitions. Running totals are computed within each
partition and then offset by the group's total from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.toolkit.balance import repartition_by_range
from tripmill.toolkit.joins import broadcast_if_small, null_safe_join
from tripmill.toolkit.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running total for each of `totals`, from the first row of the group through the current row.

    Rows are sorted ascending by `order_by`, nulls first, with ties in unspecified order. `df` is
    counted and sampled before it is repartitioned, so it should be cheap to read.
    """
    partitioned_df, num_partitions = repartition_by_range(
        df.withColumns(dict(totals)), [*keys, *order_by]
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    partition_keys = [*keys, "_slice"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset row per partition.
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *partition_keys,
            F.count("*").over(preceding_window).alias("_earlier_slices"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ).alias("_carried"),
        )
        .filter(F.col("_earlier_slices") > 0)
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = partitioned_df.repartitionById(
        num_partitions, F.col("_slice")
    ).withColumns({name: F.sum(name).over(running_window) for name in totals})
    return (
        null_safe_join(
            local_totals_df,
            broadcast_if_small(offsets_df, num_partitions),
            partition_keys,
            "left",
        )
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in totals}
        )
        .select(*df.columns, *totals)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 64-bit column of consecutive row numbers, starting at 1 within each group."""
    return with_running_totals(df, keys, order_by, {output_col: F.lit(1)})
