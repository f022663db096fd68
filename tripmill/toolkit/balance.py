"""Skew-resistant repartitioning based on row counts.

Adaptive query execution sizes tasks by compressed bytes. Duplicate trips compress to almost nothing, so
it could assign a hundred million of them to one task. These shuffles count rows first instead.
"""

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tripmill.schema import extend
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.joins import broadcast_if_small, null_safe_join

MIN_TASK_ROWS = 32_000
# About 128 MB of enriched trips in Parquet.
MAX_TASK_ROWS = 2_000_000

_NUM_BUCKETS = 32
_TIEBREAKER_COLUMN = "_tiebreak"
TASK_COLUMN = "_task"
# Maps each key to the range of task IDs that process its rows.
TaskPlan = dict[Hashable, range]


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that respects `MAX_TASK_ROWS` and uses every core if there are enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_TASK_ROWS)
    )
    return max(math.ceil(rows / MAX_TASK_ROWS), parallelism, 1)


def repartition_by_range(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return `df` range-partitioned by `order`, and the partition count. Long runs of equal values are split."""
    row_count, max_duplicates = (
        _duplicate_count_upper_bound(df, F.hash(*order))
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    num_tasks = task_count(df.sparkSession, row_count)
    salted = _with_tiebreaker(
        df, by_row=max_duplicates > _target_rows_per_task(df.sparkSession, row_count)
    )
    return (
        salted.repartitionByRange(num_tasks, *order, _TIEBREAKER_COLUMN).drop(
            _TIEBREAKER_COLUMN
        ),
        num_tasks,
    )


def repartition_balanced(df: DataFrame, key: Column, salt: str) -> DataFrame:
    """Colocate the rows of each `key` in as few tasks as their count allows, ready for a partitioned write.

    The key must have low cardinality, such as a date. Skewed keys are split using the `salt` column.
    """
    key_stats = (
        _duplicate_count_upper_bound(df, F.hash(salt), key.alias("key"))
        .groupBy("key")
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    sizes = {value: row_count for value, row_count, _ in key_stats}
    rows_per_task = _target_rows_per_task(df.sparkSession, sum(sizes.values()))
    plan = plan_tasks(df.sparkSession, sizes, rows_per_task)
    salted = _with_tiebreaker(
        df,
        by_row=any(
            max_duplicates > rows_per_task for _, _, max_duplicates in key_stats
        ),
    )
    assigned = with_task_numbers(
        salted, key, plan, F.hash(salt).cast("long") + F.col(_TIEBREAKER_COLUMN)
    )
    return assigned.repartitionById(count_planned_tasks(plan), F.col(TASK_COLUMN)).drop(
        TASK_COLUMN, _TIEBREAKER_COLUMN
    )


def plan_tasks(
    spark: SparkSession, sizes: Mapping[Hashable, int], limit: float
) -> TaskPlan:
    """Assign tasks to keys. A key with more than `limit` rows gets several dedicated tasks; small keys share one.

    Each file has a fixed creation cost, so small keys are distributed across all cores.
    """
    target_load = min(
        limit, sum(sizes.values()) / spark.sparkContext.defaultParallelism
    )
    plan, task_id, load = {}, 0, 0
    for key in sorted(sizes, key=sizes.get, reverse=True):
        plan[key] = range(task_id, task_id + math.ceil(sizes[key] / limit))
        load += sizes[key]
        if load >= target_load:
            task_id, load = plan[key].stop, 0
    return plan


def count_planned_tasks(plan: TaskPlan) -> int:
    return max((tasks.stop for tasks in plan.values()), default=1)


def with_task_numbers(
    df: DataFrame, key: Column, plan: TaskPlan, spread: Column
) -> DataFrame:
    """Add `TASK_COLUMN`, assigning each row to one of its key's tasks by `spread` modulo their count."""
    keyed = df.withColumn("_key", key)
    schema = extend(
        StructType(),
        _key=keyed.schema["_key"].dataType,
        _first=IntegerType(),
        _count=IntegerType(),
    )
    lookup = create_local_df(
        df.sparkSession,
        [(value, tasks.start, len(tasks)) for value, tasks in plan.items()],
        schema,
    )
    task_id = F.zeroifnull(F.col("_first") + F.pmod(spread, F.col("_count"))).cast(
        "int"
    )
    joined = null_safe_join(
        keyed, broadcast_if_small(lookup, len(plan)), ["_key"], "left"
    )
    return joined.withColumn(TASK_COLUMN, task_id).drop(*schema.names)


def _target_rows_per_task(spark: SparkSession, rows: int) -> float:
    """Return the target number of rows per task for the given total row count."""
    return max(rows / task_count(spark, rows), MIN_TASK_ROWS)


def _duplicate_count_upper_bound(
    df: DataFrame, row_hash: Column, *keys: Column
) -> DataFrame:
    """Count rows per key, partition and hash bucket: an upper bound on a partition's rows with the same hash."""
    bucketed = df.select(
        *keys,
        F.spark_partition_id().alias("origin"),
        F.pmod(row_hash, F.lit(_NUM_BUCKETS)).alias("bucket"),
    )
    return bucketed.groupBy(*bucketed.columns).count()


def _with_tiebreaker(df: DataFrame, by_row: bool) -> DataFrame:
    """Add a tiebreaker column for equal rows. Unlike a random salt, it is deterministic across task retries.

    The partition ID is enough unless one partition holds too many equal rows. In that case (`by_row`), each
    row gets a unique ID, after a sort that makes the IDs independent of input order.
    """
    if not by_row:
        return df.withColumn(_TIEBREAKER_COLUMN, F.spark_partition_id())
    sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
    return sorted_df.withColumn(_TIEBREAKER_COLUMN, F.monotonically_increasing_id())
