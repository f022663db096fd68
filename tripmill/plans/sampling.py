"""Write a reproducible random sample, stratified by pickup day, as a small landing file for development."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import ceil_div
from tripmill.functions.times import pickup_day
from tripmill.schema import DOUBLE_COLUMNS, TRIP_COLUMNS, require_columns
from tripmill.sources.upload import write_csv
from tripmill.toolkit.joins import broadcast_if_small, null_safe_join
from tripmill.toolkit.multisets import explode_copies
from tripmill.toolkit.ranking import with_row_numbers
from tripmill.toolkit.scratch import materialize

DEFAULT_SEED = 42


def sample_trips_by_day(
    trips: DataFrame, path: str, seed: int = DEFAULT_SEED, one_in: int = 100
) -> DataFrame:
    """Write the result of `stratified_sample_by_day` to the new directory `path` as landing CSV, and return it."""
    sample_df = materialize(stratified_sample_by_day(trips, seed, one_in), "sample")
    write_csv(sample_df.select(*TRIP_COLUMNS), path)
    return sample_df


def stratified_sample_by_day(
    trips: DataFrame, seed: int = DEFAULT_SEED, one_in: int = 100, margin: float = 7.0
) -> DataFrame:
    """Sample exactly one in `one_in` rows per day, rounded up, uniformly and without replacement.

    Each row gets a pseudorandom score hashed from the seed, its values and its index among duplicates, so
    the result is independent of input order and partitioning. Each day's lowest-scoring rows are selected.
    Only scores up to `margin` standard deviations above the expected threshold are sorted. If any day has
    too few candidates, the margin is widened, which does not change the resulting sample.
    """
    strata_df = (
        require_columns(trips)
        .groupBy(pickup_day())
        .agg(F.count("*").alias("day_trips"))
    )
    strata_df = materialize(
        strata_df.withColumn("quota", ceil_div(F.col("day_trips"), one_in)), "day-sizes"
    )
    strata_lookup_df = broadcast_if_small(strata_df, strata_df.count())
    quota = F.col("quota")
    keyed_df = trips.select(
        pickup_day(), *TRIP_COLUMNS, _negative_zero_mask().alias("signs")
    )
    # xxhash64 skips nulls, so include a null indicator for each column in the hash.
    keyed_df = keyed_df.withColumn(
        "digest",
        F.xxhash64(F.lit(seed), "signs", *TRIP_COLUMNS, *map(F.isnull, TRIP_COLUMNS)),
    )
    while True:
        threshold = (quota + margin * (F.sqrt(quota) + margin)) / F.col("day_trips")
        candidates_df = materialize(
            _select_candidates(keyed_df, strata_lookup_df, threshold), "contenders"
        )
        candidate_counts_df = null_safe_join(
            strata_df,
            candidates_df.groupBy("pickup_day").count(),
            ["pickup_day"],
            "left",
        )
        if candidate_counts_df.filter(F.zeroifnull("count") < quota).isEmpty():
            break
        margin = 2 * margin + 1
    ranked_df = with_row_numbers(
        candidates_df, ["pickup_day"], ["ticket", *TRIP_COLUMNS], "draw"
    )
    return ranked_df.filter(F.col("draw") <= quota).select(
        "pickup_day", "draw", "day_trips", *TRIP_COLUMNS
    )


def _select_candidates(
    trips: DataFrame, strata: DataFrame, threshold: Column
) -> DataFrame:
    """Return the rows whose sampling score (`ticket`) is at most `threshold`, joined to `strata` by pickup day.

    The score of a row's first occurrence is derived from its values. Qualifying duplicates are identified
    from the 8-byte digests alone, so full rows are shuffled only if at least one copy is a candidate.
    """

    def compute_score(copy_number: Column) -> Column:
        return F.xxhash64("digest", copy_number.cast("long")) / 2.0**64 + 0.5

    def explode_candidates(row_counts: DataFrame) -> DataFrame:
        exploded_df = null_safe_join(
            explode_copies(row_counts.withColumnRenamed("count", "copies")),
            strata,
            ["pickup_day"],
        )
        return exploded_df.withColumn("ticket", compute_score(F.col("copy"))).filter(
            F.col("ticket") <= threshold
        )

    duplicates_df = explode_candidates(
        trips.groupBy("pickup_day", "digest").count().filter(F.col("count") > 1)
    )
    duplicates_df = materialize(
        duplicates_df.select("digest", F.lit(True).alias("repeat_contends")).distinct(),
        "repeats",
    )
    flagged_df = null_safe_join(trips, strata, ["pickup_day"]).join(
        broadcast_if_small(duplicates_df, duplicates_df.count(), row_bytes=32),
        "digest",
        "left",
    )
    prefiltered_df = flagged_df.filter(
        (compute_score(F.lit(1)) <= threshold) | F.col("repeat_contends")
    )
    restore_sign_exprs = {
        name: F.when(F.getbit("signs", F.lit(bit)) == 1, -F.col(name)).otherwise(
            F.col(name)
        )
        for bit, name in enumerate(DOUBLE_COLUMNS)
    }
    return explode_candidates(
        prefiltered_df.groupBy(*trips.columns).count()
    ).withColumns(restore_sign_exprs)


def _negative_zero_mask() -> Column:
    """Build a bitmask of the columns holding -0.0, used to restore the sign after grouping normalizes it to 0.0."""
    negative_zero_flags = (
        (F.col(name) == 0) & F.col(name).cast("string").startswith("-")
        for name in DOUBLE_COLUMNS
    )
    return sum(
        F.when(is_negative_zero, 2**bit).otherwise(0)
        for bit, is_negative_zero in enumerate(negative_zero_flags)
    )
