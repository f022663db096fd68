"""Move trips that landed in the wrong month folder into their correct date partitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import month_number
from tripmill.sources.lake import Lake
from tripmill.sources.side import (
    QUARANTINE_SCHEMA,
    read_quarantine,
    overwrite_quarantine_month,
    write_side,
)
from tripmill.sources.store import (
    repartition_by_key,
    month_folder,
    date_partition_filter,
    partition_folder,
    prepare_partitions,
    read_months,
    read_period,
    read_store,
    swap_partitions,
    write_partitioned,
)
from tripmill.toolkit.files import FileSystem
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.journal import Journal
from tripmill.toolkit.multisets import except_all
from tripmill.toolkit.scratch import Workspace


def rehome_stray_trips(spark: SparkSession, root: str) -> None:
    """Move quarantined rows that have a pickup time into the store. Rows without one stay in quarantine.

    Rows are appended as new files, so existing partition files are not rewritten. They are also copied to
    the lake's `rehomed` dataset so that later reloads can identify them. Rehomed trips that a correction
    has since removed are retracted, rewriting only the affected date partitions. The operation is
    idempotent, even after an interrupted run.
    """
    lake = Lake(root)
    recover_interrupted_rehoming(spark, root)
    retraction_journal, move_journal = _open_journals(spark, lake)
    if not read_quarantine(spark, lake.withdrawn).isEmpty():
        retraction_journal.run(partial(_prepare_retraction, spark, lake))
    if (
        not read_quarantine(spark, lake.side)
        .filter(F.isnotnull("pickup_time_utc"))
        .isEmpty()
    ):
        move_journal.run(partial(_prepare_move, spark, lake))


def recover_interrupted_rehoming(spark: SparkSession, root: str) -> None:
    """Apply any change left pending by an interrupted rehoming. Monthly loads are blocked until this is done."""
    for journal in _open_journals(spark, Lake(root)):
        journal.resume()


def rehoming_report(spark: SparkSession, root: str) -> DataFrame:
    """Return the original, rehomed and total trip counts and source folder count for each date with rehomed trips."""
    lake = Lake(root)
    rehomed_counts_df = (
        read_store(spark, lake.rehomed, QUARANTINE_SCHEMA)
        .groupBy("date")
        .agg(
            F.count("*").alias("moved_trips"),
            F.count_distinct("folder").alias("source_folders"),
        )
    )
    stored_count = F.zeroifnull("count")
    return rehomed_counts_df.join(
        read_store(spark, lake.processed).groupBy("date").count(), "date", "left"
    ).select(
        "date",
        (stored_count - F.col("moved_trips")).alias("own_trips"),
        "moved_trips",
        "source_folders",
        stored_count.alias("trips_after"),
    )


def with_rehomed_trips(
    in_month_trips: DataFrame, root: str, year: int, month: int
) -> DataFrame:
    """Union a month's trips with those rehomed into it, so that a reload preserves them."""
    spark = in_month_trips.sparkSession
    rehomed_path = Lake(root).rehomed
    if not FileSystem(spark, root).exists(rehomed_path):
        return in_month_trips
    return in_month_trips.unionByName(read_period(spark, rehomed_path, year, month))


def set_aside(quarantined_trips: DataFrame, root: str, folder: str) -> None:
    """Overwrite a landing month's quarantined rows, excluding those already rehomed.

    Rehomed rows that are no longer in the source are recorded in the `withdrawn` dataset for retraction.
    """
    spark = quarantined_trips.sparkSession
    lake = Lake(root)
    if FileSystem(spark, root).exists(lake.rehomed):
        rehomed_df = (
            read_store(spark, lake.rehomed, QUARANTINE_SCHEMA)
            .filter(F.col("folder") == folder)
            .drop("folder")
        )
        overwrite_quarantine_month(
            except_all(rehomed_df, quarantined_trips), lake.withdrawn, folder
        )
        quarantined_trips = except_all(quarantined_trips, rehomed_df)
    overwrite_quarantine_month(quarantined_trips, lake.side, folder)


def _open_journals(spark: SparkSession, lake: Lake) -> tuple[Journal, Journal]:
    return (
        Journal(
            spark,
            lake.processed,
            "rehome-take-back",
            partial(_apply_retraction, spark, lake),
        ),
        Journal(spark, lake.processed, "rehome", partial(_apply_move, spark, lake)),
    )


def _prepare_move(spark: SparkSession, lake: Lake, folder: str) -> None:
    quarantine_df = read_quarantine(spark, lake.side)
    out_of_month_df = quarantine_df.filter(F.isnotnull("pickup_time_utc"))
    staging_lake = Lake(f"{folder}/additions")
    write_partitioned(
        repartition_by_key(out_of_month_df.drop("folder"), F.col("date")),
        staging_lake.processed,
    )
    _write_rehomed(out_of_month_df, staging_lake.rehomed)
    write_side(quarantine_df.filter(F.isnull("pickup_time_utc")), Lake(folder).side)


def _apply_move(spark: SparkSession, lake: Lake, folder: str) -> None:
    FileSystem(spark, folder).merge_into(f"{folder}/additions", lake.root)
    write_side(read_quarantine(spark, Lake(folder).side), lake.side)


def _prepare_retraction(spark: SparkSession, lake: Lake, folder: str) -> None:
    """Stage the affected date partitions and the `rehomed` dataset with the withdrawn trips removed."""
    withdrawn_df = read_quarantine(spark, lake.withdrawn)
    partitions = dict(
        withdrawn_df.select("date", partition_folder()).distinct().collect()
    )
    months = [
        month for (month,) in withdrawn_df.select(month_folder()).distinct().collect()
    ]
    stored_df = read_months(spark, lake.processed, months).filter(
        date_partition_filter(partitions)
    )
    with Workspace("take-back") as workspace:
        remaining_df = workspace.materialize(
            except_all(stored_df, withdrawn_df.drop("folder"))
        )
        prepare_partitions(
            repartition_by_key(remaining_df, F.col("date")), partitions.values(), folder
        )
    except_all(read_quarantine(spark, lake.rehomed), withdrawn_df).write.parquet(
        Lake(folder).rehomed
    )


def _apply_retraction(spark: SparkSession, lake: Lake, folder: str) -> None:
    swap_partitions(spark, lake.processed, folder)
    _write_rehomed(read_quarantine(spark, Lake(folder).rehomed), lake.rehomed)
    write_side(create_local_df(spark, [], QUARANTINE_SCHEMA), lake.withdrawn)


def _write_rehomed(trips: DataFrame, path: str) -> None:
    write_partitioned(
        repartition_by_key(trips, month_number(F.col("pickup_time_utc"))),
        path,
        by=["year", "month"],
    )
