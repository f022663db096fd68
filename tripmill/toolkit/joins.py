"""Join helpers for null keys, skewed keys and inputs of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.toolkit.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
MAX_PUSHED_KEYS = 1_000
MAX_HOT_GROUPS = 500_000
MIN_HOT_ROWS = 10_000
NUM_SALT_BUCKETS = 64


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int = 64) -> DataFrame:
    """Add a broadcast hint if `df`, known to have at most `rows` rows, fits within `MAX_BROADCAST_BYTES`."""
    return F.broadcast(df) if rows * row_bytes <= MAX_BROADCAST_BYTES else df


def broadcast_if_measured_small(
    df: DataFrame, payload_bytes: Column, row_bytes: int = 64
) -> DataFrame:
    """Measure a DataFrame with variable-length values and add a broadcast hint if it is small enough."""
    total_bytes = df.agg(
        F.zeroifnull(F.sum(F.zeroifnull(payload_bytes).cast("long") + row_bytes))
    ).first()[0]
    return broadcast_if_small(df, total_bytes, row_bytes=1)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def skew_join(
    large_df: DataFrame, small_df: DataFrame, key: str, small_bytes: int | None = None
) -> DataFrame:
    """Perform an inner join that keeps the rows of a hot key distributed across tasks.

    Broadcasts `small_df` if it is small enough, measuring its size unless `small_bytes` is given.
    Otherwise salts the join key, replicating each row of `small_df` into `NUM_SALT_BUCKETS` buckets
    and distributing the rows of `large_df` among them.
    """
    if small_bytes is None:
        small_bytes = small_df.agg(
            F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32))
        ).first()[0]
    if small_bytes <= MAX_BROADCAST_BYTES:
        return F.broadcast(small_df).join(large_df, key)
    salted_df = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        large_df.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS),
        [key, "_salt"],
    ).drop("_salt")


def pruned_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Perform an inner join. If `small_df` has few rows, broadcast it and push its keys down to the `large_df` scan."""
    key_values = [row[0] for row in small_df.select(key).take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) > MAX_PUSHED_KEYS:
        return skew_join(large_df, small_df, key)
    return large_df.filter(F.col(key).isin(set(key_values) - {None})).join(
        F.broadcast(small_df), key
    )


def filter_groups_having(
    rows: DataFrame, fingerprint: Column, condition: Column
) -> DataFrame:
    """Return the rows whose group, identified by a 64-bit `fingerprint`, meets the aggregate `condition`.

    Handles arbitrarily skewed groups. Rows of hot groups are flagged using a broadcast lookup and
    given substitute join keys, so they stay distributed during the join against the remaining groups.
    """
    keyed_df = rows.withColumn("_group", fingerprint)
    groups = keyed_df.groupBy("_group").agg(
        F.count("*").alias("size"), condition.alias("wanted")
    )
    groups = materialize(groups.filter("wanted"), "groups")
    num_groups, total_rows = groups.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()

    is_hot = F.col("size") > max(total_rows / MAX_HOT_GROUPS, MIN_HOT_ROWS)
    hot_groups = groups.filter(is_hot).select("_group", F.lit(True).alias("_is_hot"))
    other_groups = groups.filter(~is_hot).select(
        F.col("_group").alias("_key"), F.lit(True).alias("_is_other")
    )
    return (
        keyed_df.join(broadcast_if_small(hot_groups, MAX_HOT_GROUPS), "_group", "left")
        .withColumn(
            "_key",
            F.when(F.col("_is_hot"), F.spark_partition_id()).otherwise(F.col("_group")),
        )
        .join(broadcast_if_small(other_groups, num_groups), "_key", "left")
        .filter(F.col("_is_hot") | F.col("_is_other"))
        .select(*rows.columns)
    )
