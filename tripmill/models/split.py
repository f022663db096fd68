"""Time-based train/test split, so that models are evaluated only on unseen trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import time_literal

DEFAULT_CUT_OFF = "2024-10-01"


def split_by_pickup_time(trips: DataFrame, cut_off: str) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before `cut_off` and those picked up at or after it."""
    is_before_cut_off = F.col("pickup_datetime") < time_literal(cut_off)
    return trips.filter(is_before_cut_off), trips.filter(~is_before_cut_off)
