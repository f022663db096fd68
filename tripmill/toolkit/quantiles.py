"""Exact quantiles computed without shuffling all of a group's values to one task.

A quantile is specified by its position: a function that maps a group's size to a 1-based rank
in ascending order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import ceil_div
from tripmill.toolkit.joins import broadcast_if_small, null_safe_join
from tripmill.toolkit.scratch import materialize

Position = Callable[[Column], Column]

BINS = 1024
MAX_SORTED_VALUES = 2_000_000


def nearest_rank(numerator: int, denominator: int) -> Position:
    """Return the nearest-rank position function: `ceil(size * numerator / denominator)`."""
    return lambda size: ceil_div(size * numerator, denominator)


def upper_middle(size: Column) -> Column:
    return ceil_div(size + 1, 2)


MEDIAN_POSITIONS = {"lower_middle": nearest_rank(1, 2), "upper_middle": upper_middle}


def median() -> Column:
    """Return the median as the mean of the values computed for `MEDIAN_POSITIONS`."""
    return F.col("lower_middle") / 2 + F.col("upper_middle") / 2


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, Position],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with the value at each position, plus any `extra_aggs`.

    `histogram` has a `weight` for each `value` of a group. Use this for low-cardinality values,
    such as the seconds of a day, because a single task scans each group's histogram.
    """
    cumulative_df = _with_cumulative_weight(histogram, keys, "value")
    quantile_aggs = [
        F.min(
            F.when(F.col("_through") >= position(F.col("_size")), F.col("value"))
        ).alias(name)
        for name, position in positions.items()
    ]
    return cumulative_df.groupBy(*keys).agg(*quantile_aggs, *extra_aggs)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, Position],
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return one row per group with the value at each position, for values of any cardinality.

    `df` must have a numeric `value`, neither null nor NaN, and a positive `weight`. Each pass bins
    the values and keeps only the bins containing a requested position, so only counts are shuffled.
    A bin's values are sorted once its total weight is at most `max_sorted_values`. This typically
    takes two passes.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    target_positions = F.array(
        *(
            F.struct(
                F.lit(name).alias("quantile"),
                position(F.col("_size")).alias("position"),
            )
            for name, position in positions.items()
        )
    )
    log_bin = F.rint(F.signum(value) * F.log1p(F.abs(value)) * BINS)
    initial_bins = _build_bins(df, keys, log_bin).select(
        "*", F.inline(target_positions)
    )
    target_bins = _find_position_bins(initial_bins, keys)
    is_oversized = (F.col("weight") > max_sorted_values) & (low < high)
    linear_bin = F.when(low < high, F.floor((value - low) / (high - low) * BINS))

    needs_split = True
    while needs_split:
        target_bins = materialize(target_bins, "quantile-bins")
        num_bins, needs_split = target_bins.agg(
            F.count("*"), F.bool_or(is_oversized)
        ).first()
        joined_df = null_safe_join(
            df, broadcast_if_small(target_bins.drop("weight"), num_bins), keys
        )
        in_range_df = joined_df.filter(value.between(low, high))
        refined_bins = _build_bins(
            in_range_df,
            [*keys, "quantile", "position"],
            linear_bin if needs_split else value,
        )
        target_bins = _find_position_bins(refined_bins, keys)

    quantile_aggs = [
        F.min(F.when(F.col("quantile") == name, low)).alias(name) for name in positions
    ]
    return target_bins.groupBy(*keys).agg(*quantile_aggs)


def _build_bins(df: DataFrame, keys: Sequence[str], bin_expr: Column) -> DataFrame:
    bins = df.groupBy(*keys, bin_expr.alias("_bin")).agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return _with_cumulative_weight(bins, keys, "low")


def _find_position_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bin containing each `position`, with the position made relative to the start of that bin."""
    position_in_bin = F.col("position") - (F.col("_through") - F.col("weight"))
    return bins.filter(position_in_bin.between(1, F.col("weight"))).select(
        *keys, "quantile", position_in_bin.alias("position"), "low", "high", "weight"
    )


def _with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return df.withColumns(
        {
            "_through": F.sum("weight").over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "_size": F.sum("weight").over(window.rowsBetween(start, end)),
        }
    )
