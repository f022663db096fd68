"""Audits for duplicate trips, refunds and trip ID collisions.

Two rows are duplicates when all eleven trip columns match, treating null as equal to null, NaN to NaN
and 0 to -0. A single trip may have a very large number of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES
from tripmill.functions.identity import trip_id
from tripmill.functions.numbers import finite_or_null, is_finite
from tripmill.functions.times import format_time, whole_seconds
from tripmill.schema import TIME_COLUMNS, TRIP_COLUMNS
from tripmill.toolkit.joins import filter_groups_having
from tripmill.toolkit.ranking import with_row_numbers
from tripmill.toolkit.scratch import materialize


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return each duplicated trip with the excess revenue its duplicates add to the mart.

    A first pass over 8-byte hashes narrows the input to a small set of candidates. These are then
    grouped by their actual values, so hash collisions cannot cause false positives.
    """
    return (
        filter_groups_having(trips, F.xxhash64(*TRIP_COLUMNS), F.count("*") > 1)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("landed_at").alias("deliveries"),
            F.count_distinct("folder").alias("folders"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("copies") > 1)
        .withColumn(
            "excess_revenue",
            (F.col("copies") - 1) * finite_or_null(F.col("total_amount")),
        )
    )


def trip_id_collisions(
    trips: DataFrame, digits: int = DEFAULT_RULES.id_digits, wide_digits: int = 16
) -> DataFrame:
    """Return trip IDs shared by multiple rows, with the distinct ID count at a length of `wide_digits`.

    `cause` is `hash` if different timestamp pairs hash to the same ID, `same_times` if distinct trips
    have the same timestamps, and `repeat` if the rows are duplicates.
    """
    pickup, dropoff = map(F.col, TIME_COLUMNS)
    time_pair = F.struct(
        *(whole_seconds(F.col(name)).alias(name) for name in TIME_COLUMNS)
    )

    def build_trip_id(pair: Column, num_digits: int) -> Column:
        return trip_id(*(format_time(pair[name]) for name in TIME_COLUMNS), num_digits)

    # Distinct timestamp pairs hash uniformly, so each ID's set stays small however many trips share them.
    id_stats = (
        trips.filter(pickup.isNotNull() & dropoff.isNotNull())
        .groupBy(*TRIP_COLUMNS)
        .count()
        .groupBy(build_trip_id(F.struct(*TIME_COLUMNS), digits).alias("trip_id"))
        .agg(
            F.sum("count").alias("trips"),
            F.count("*").alias("distinct_trips"),
            F.collect_set(time_pair).alias("pairs"),
        )
    )
    wide_ids = F.array_distinct(
        F.transform("pairs", lambda pair: build_trip_id(pair, wide_digits))
    )
    cause = F.when(F.size("pairs") > 1, "hash").when(
        F.col("distinct_trips") > 1, "same_times"
    )
    return id_stats.filter(F.col("trips") > 1).select(
        "trip_id",
        "trips",
        F.size("pairs").cast("long").alias("time_pairs"),
        "distinct_trips",
        F.size(wide_ids).cast("long").alias("wide_ids"),
        cause.otherwise("repeat").alias("cause"),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return each refund (negative total) with the landing time of its matching charge, if any.

    A charge matches if it has the same pickup and dropoff times and the opposite total. When several
    match, the k-th refund is paired with the k-th charge in arrival order, so no charge is used twice.
    """
    total = F.col("total_amount")
    match_keys = [*TIME_COLUMNS, "amount"]
    transactions = trips.filter(is_finite(total) & (total != 0)).select(
        *TIME_COLUMNS,
        F.abs(total).alias("amount"),
        (total < 0).alias("is_refund"),
        "landed_at",
    )
    # Most charges have no refund, so filter them out before sorting.
    candidates = materialize(
        filter_groups_having(
            transactions, F.xxhash64(*match_keys), F.bool_or("is_refund")
        ),
        "refunds",
    )
    ranked = with_row_numbers(
        candidates, [*match_keys, "is_refund"], ["landed_at"], "turn"
    )
    charges = ranked.filter(~F.col("is_refund")).select(
        *match_keys, "turn", F.col("landed_at").alias("charge_landed_at")
    )
    return (
        ranked.filter("is_refund")
        .join(charges, [*match_keys, "turn"], "left")
        .select(
            *TIME_COLUMNS,
            (-F.col("amount")).alias("total_amount"),
            F.col("landed_at").alias("refund_landed_at"),
            "charge_landed_at",
            F.isnotnull("charge_landed_at").alias("matched"),
        )
    )
