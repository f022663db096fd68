"""Compact the small files that repeated appends leave in the store."""

import math
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import sum_finite_revenue
from tripmill.functions.times import second_of_day
from tripmill.schema import PARTITION_COLUMNS
from tripmill.sources.store import (
    discover_schema,
    date_partition_filter,
    partition_folder,
    partition_sizes,
    prepare_partitions,
    read_store,
    swap_partitions,
    write_partitioned,
)
from tripmill.toolkit.balance import (
    TASK_COLUMN,
    TaskPlan,
    plan_tasks,
    count_planned_tasks,
    with_task_numbers,
)
from tripmill.toolkit.files import FileSystem, escape_glob
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.joins import broadcast_if_small, null_safe_join
from tripmill.toolkit.journal import Journal
from tripmill.toolkit.parallel import map_single_task_jobs

TARGET_FILE_BYTES = 128 << 20
# Files above this row count are sorted across several tasks. Sorting uses about 350 bytes of memory per row.
MAX_SORT_ROWS = 500_000

_MINUTES_PER_DAY = 1_440
_RUN_COLUMN = "sorted_run"


def compact_processed(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compact partitions with at least twice their target file count, and return statistics for every partition.

    New files are staged and then swapped in, so an interrupted run loses no rows and the next run resumes
    it. Large partitions are split by pickup time range, with one task per output file. Compaction reduces
    a partition's size and can lower its target file count, so it repeats until no partition qualifies.
    This makes a rerun a no-op.

    File size is a poor proxy for row count, so files with more than `max_sort_rows` rows are sorted in chunks.
    """
    journal = Journal(spark, path, "compaction", partial(swap_partitions, spark, path))
    journal.resume()

    def collect_partition_sizes() -> list[Row]:
        return (
            partition_sizes(spark, path)
            .withColumn("folder", partition_folder())
            .collect()
        )

    partitions = partitions_before = collect_partition_sizes()
    while fragmented := [
        day
        for day in partitions
        if day.files >= 2 * math.ceil(day.bytes / target_bytes)
    ]:
        journal.run(
            partial(
                _stage_compacted_files,
                spark,
                path,
                fragmented,
                target_bytes,
                max_sort_rows,
            )
        )
        partitions = collect_partition_sizes()
    return _describe_partitions(spark, path, partitions_before)


def _stage_compacted_files(
    spark: SparkSession,
    path: str,
    crowded: list[Row],
    target_bytes: int,
    max_sort_rows: int,
    folder: str,
) -> None:
    store_df = read_store(spark, path, discover_schema(spark, path))
    file_counts = {day.date: math.ceil(day.bytes / target_bytes) for day in crowded}
    row_counts = dict.fromkeys(file_counts, 0) | dict(
        store_df.filter(date_partition_filter(file_counts))
        .groupBy("date")
        .count()
        .collect()
    )
    large_days = {
        day.date: day.folder
        for day in crowded
        if row_counts[day.date] > file_counts[day.date] * max_sort_rows
    }

    # Pack days into the same task only within both the byte limit and the row limit.
    small_days = [day for day in crowded if day.date not in large_days]
    weights = {
        day.date: max(day.bytes, row_counts[day.date] * target_bytes // max_sort_rows)
        for day in small_days
    }
    plan = plan_tasks(spark, weights, limit=target_bytes)
    small_days_df = store_df.filter(date_partition_filter(plan))
    assigned_df = with_task_numbers(
        _with_file_numbers(small_days_df, plan), F.col("date"), plan, F.col("_file")
    )
    repartitioned_df = assigned_df.repartitionById(
        count_planned_tasks(plan), F.col(TASK_COLUMN)
    ).drop(TASK_COLUMN, "_file")
    prepare_partitions(repartitioned_df, [day.folder for day in crowded], folder)

    if large_days:
        # Range boundaries are estimated from a sample, so target half the row limit per sorted run.
        num_runs = math.ceil(2 * sum(map(row_counts.get, large_days)) / max_sort_rows)
        files_per_partition = {
            partition: file_counts[date] for date, partition in large_days.items()
        }
        _stage_from_sorted_runs(
            store_df.filter(date_partition_filter(large_days)),
            num_runs,
            files_per_partition,
            folder,
        )


def _stage_from_sorted_runs(
    rows: DataFrame, num_runs: int, files_per_partition: dict[str, int], folder: str
) -> None:
    """Stage the requested number of files per partition without holding a whole file in any task's memory.

    Rows are range-partitioned by pickup time into `num_runs` runs, each sorted by its own task. Rows with
    equal timestamps can span runs. Each output file is then streamed from consecutive runs by one task.
    """
    spark = rows.sparkSession
    schema = rows.drop(*PARTITION_COLUMNS).schema
    indexed_df = rows.withColumn(_RUN_COLUMN, F.monotonically_increasing_id())
    repartitioned_df = indexed_df.repartitionByRange(
        num_runs, "date", "pickup_time_utc", _RUN_COLUMN
    )
    write_partitioned(
        repartitioned_df.withColumn(_RUN_COLUMN, F.spark_partition_id()),
        f"{folder}/runs",
        by=[*PARTITION_COLUMNS, _RUN_COLUMN],
    )

    fs, file_groups = FileSystem(spark, folder), []
    for partition, num_files in files_per_partition.items():
        run_dirs = sorted(
            fs.subfolders(f"{folder}/runs/{partition}"),
            key=lambda name: int(name.partition("=")[2]),
        )
        boundaries = sorted(
            {len(run_dirs) * i // num_files for i in range(num_files + 1)}
        )
        file_groups += [
            (partition, run_dirs[start:end]) for start, end in pairwise(boundaries)
        ]

    def concatenate_runs(file_group: tuple[str, list[str]]) -> None:
        partition, run_dirs = file_group
        paths = (escape_glob(f"{folder}/runs/{partition}/{name}") for name in run_dirs)
        sorted_df = reduce(
            DataFrame.union,
            (spark.read.schema(schema).parquet(path).coalesce(1) for path in paths),
        )
        output_path = f"{folder}/files/{partition}/{run_dirs[0]}"
        sorted_df.coalesce(1).write.parquet(output_path)
        for name in fs.file_names(output_path):
            fs.move(f"{output_path}/{name}", f"{folder}/partitions/{partition}/{name}")

    map_single_task_jobs(spark, concatenate_runs, file_groups)


def _with_file_numbers(rows: DataFrame, plan: TaskPlan) -> DataFrame:
    """Add a `_file` index that splits each day into balanced pickup time ranges. A skewed minute can span files."""
    multi_file_days = [
        (date, len(tasks)) for date, tasks in plan.items() if len(tasks) > 1
    ]
    if not multi_file_days:
        return rows.withColumn("_file", F.lit(0))
    with_minute_df = rows.withColumn(
        "_minute", F.floor(second_of_day(F.col("pickup_time_utc")) / 60)
    )
    day_window = Window.partitionBy("date")
    histogram_df = (
        with_minute_df.filter(
            date_partition_filter([date for date, _ in multi_file_days])
        )
        .groupBy("date", "_minute")
        .count()
    )
    histogram_df = null_safe_join(
        histogram_df,
        create_local_df(rows.sparkSession, multi_file_days, "date string, files int"),
        ["date"],
    ).select(
        "date",
        "_minute",
        F.struct(
            "count",
            (F.sum("count").over(day_window.orderBy("_minute")) - F.col("count")).alias(
                "earlier"
            ),
            (F.col("files") / F.sum("count").over(day_window)).alias("files_per_row"),
        ).alias("_place"),
    )
    rank = F.col("_place.earlier") + F.pmod(
        F.monotonically_increasing_id(), F.col("_place.count")
    )
    histogram_df = broadcast_if_small(
        histogram_df, len(multi_file_days) * _MINUTES_PER_DAY
    )
    joined_df = null_safe_join(
        with_minute_df, histogram_df, ["date", "_minute"], "left"
    )
    file_number = F.zeroifnull(F.floor(rank * F.col("_place.files_per_row")))
    return joined_df.withColumn("_file", file_number).drop("_minute", "_place")


def _describe_partitions(
    spark: SparkSession, path: str, partitions_before: list[Row]
) -> DataFrame:
    before_df = create_local_df(
        spark,
        [(day.date, day.files) for day in partitions_before],
        "date string, files_before bigint",
    )
    after_df = partition_sizes(spark, path).select(
        "date", F.col("files").alias("files_after")
    )
    stats_df = (
        read_store(spark, path)
        .groupBy("date")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("trip_id").alias("distinct_trip_ids"),
            sum_finite_revenue().alias("revenue"),
        )
    )
    return null_safe_join(
        null_safe_join(stats_df, before_df, ["date"]), after_df, ["date"]
    )
