"""Tests for merging, relocating misfiled trips and compaction, including crash recovery."""

import math
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    parse_timestamp,
    column,
    crashing,
    list_data_files,
    write_landing_file,
    make_csv_line,
    trip,
    create_trips_df,
)
from tripmill.operators.mart import daily_revenue
from tripmill.plans import compaction, rehome, trip_merge
from tripmill.plans.backfill import backfill_months
from tripmill.plans.compaction import compact_processed
from tripmill.plans.mart_merge import merge_daily_revenue, read_merged_mart
from tripmill.plans.monthly_load import load_month
from tripmill.plans.rehome import rehome_stray_trips, rehoming_report
from tripmill.plans.trip_merge import merge_new_trips, read_merged_trips
from tripmill.sources import store
from tripmill.sources.side import read_quarantine
from tripmill.sources.store import enrich_by_day, read_store, write_partitioned
from tripmill.toolkit.files import FileSystem


def test_incremental_mart_merge_matches_full_recompute(spark, lake):
    initial_trips = [
        trip(trip_distance=1.0),
        trip(None),
        trip("2024-01-16", total_amount=None, passenger_count=None),
    ]
    late_trips = [
        trip(trip_distance=4.0),
        trip(trip_distance=None),
        trip(None, total_amount=math.nan),
        trip("2024-02-01"),
    ]
    assert merge_daily_revenue(create_trips_df(spark, initial_trips), 1, lake.root)
    with crashing(FileSystem, "write_text"):
        merge_daily_revenue(create_trips_df(spark, late_trips), 2, lake.root)
    assert_same_rows(
        read_merged_mart(spark, lake.root).drop("last_batch"),
        daily_revenue(create_trips_df(spark, initial_trips)),
    )

    assert merge_daily_revenue(create_trips_df(spark, late_trips), 2, lake.root)
    assert not merge_daily_revenue(create_trips_df(spark, initial_trips), 1, lake.root)
    for batch_id in (3, 4, 5):
        merge_daily_revenue(create_trips_df(spark, []), batch_id, lake.root)
    mart_df = read_merged_mart(spark, lake.root)
    assert_same_rows(
        mart_df.drop("last_batch"),
        daily_revenue(create_trips_df(spark, initial_trips + late_trips)),
    )
    assert [row.last_batch for row in mart_df.collect()] == [2, 1, 2, 2]


def test_merge_deduplicates_trips_on_unrounded_values(spark, lake):
    early_arrival = {"landed_at": parse_timestamp("2024-02-01")}
    late_arrival = {"landed_at": parse_timestamp("2024-03-01")}
    existing_trips = [
        trip(tip_amount=0.0),
        trip(None, fare_amount=math.nan),
        trip("2024-01-16", fare_amount=14.001),
    ]
    merge_new_trips(
        create_trips_df(
            spark,
            [
                row | arrival
                for row in existing_trips
                for arrival in (late_arrival, early_arrival)
            ],
        ),
        lake.processed,
    )
    files_before = list_data_files(lake.processed)

    incoming_trips = [
        trip(tip_amount=-0.0),
        existing_trips[1],
        trip("2024-01-16", fare_amount=14.002),
    ]
    for _ in range(2):
        merge_new_trips(
            create_trips_df(spark, [row | late_arrival for row in incoming_trips]),
            lake.processed,
        )
    merged_df = read_merged_trips(spark, lake.processed)
    assert column(merged_df, "first_landed_at") == [early_arrival["landed_at"]] * 3 + [
        late_arrival["landed_at"]
    ]
    assert [
        path.parent.name for path in list_data_files(lake.processed) ^ files_before
    ] == ["date=2024-01-16"]

    compact_processed(spark, lake.processed)
    merge_new_trips(create_trips_df(spark, incoming_trips), lake.processed)
    assert read_merged_trips(spark, lake.processed).count() == 4


def test_merge_deduplicates_across_decimal_and_double_amounts(spark, lake):
    batch_df = create_trips_df(spark, [trip(fare_amount=14.1)])
    merge_new_trips(
        batch_df.withColumn("fare_amount", batch_df.fare_amount.cast("decimal(8, 2)")),
        lake.processed,
    )
    merge_new_trips(batch_df, lake.processed)
    assert column(read_merged_trips(spark, lake.processed), "fare_amount") == [14.1]


@pytest.fixture
def misfiled(spark, lake):
    write_landing_file(
        lake,
        "2024/01/a.csv",
        make_csv_line("2024-01-05"),
        make_csv_line("2024-02-05"),
        make_csv_line("2024-02-05"),
        make_csv_line(None),
    )
    write_landing_file(
        lake, "2024/02/a.csv", make_csv_line("2024-02-05"), make_csv_line("2023-06-01")
    )
    write_landing_file(lake, "2024/03/a.csv", make_csv_line("2024-02-05"))
    backfill_months(spark, lake.root)
    return lake


def assert_trips_in_correct_partitions(spark, lake) -> None:
    assert column(read_store(spark, lake.processed), "date") == [
        "2023-06-01",
        "2024-01-05",
        *["2024-02-05"] * 4,
    ]
    assert read_quarantine(spark, lake.side).select("folder", "date").collect() == [
        ("2024/01", None)
    ]
    assert_same_rows(
        rehoming_report(spark, lake.root),
        [("2023-06-01", 0, 1, 1, 1), ("2024-02-05", 1, 3, 2, 4)],
    )


def test_relocation_is_idempotent_across_reruns_and_reloads(spark, misfiled):
    files_before = list_data_files(misfiled.processed)
    for _ in range(2):
        rehome_stray_trips(spark, misfiled.root)
    assert files_before < list_data_files(misfiled.processed)
    assert_trips_in_correct_partitions(spark, misfiled)

    for month in ("01", "02"):
        load_month(spark, misfiled.root, "2024", month)
    rehome_stray_trips(spark, misfiled.root)
    assert_trips_in_correct_partitions(spark, misfiled)


@pytest.mark.parametrize(
    ("step", "after"),
    [
        ("write_text", False),
        ("merge_into", False),
        ("_rename", True),
        ("merge_into", True),
        ("move", False),
    ],
)
def test_interrupted_relocation_completes_on_next_run(spark, misfiled, step, after):
    with crashing(FileSystem, step, after):
        rehome_stray_trips(spark, misfiled.root)
    rehome_stray_trips(spark, misfiled.root)
    assert_trips_in_correct_partitions(spark, misfiled)


@pytest.mark.parametrize(
    "stop_after", [None, "prepare_partitions", "swap_partitions", "write_side"]
)
def test_relocated_trips_are_deleted_when_removed_from_source(
    spark, misfiled, stop_after
):
    rehome_stray_trips(spark, misfiled.root)
    # Move one of January's two misfiled trips to February's file and drop February's original misfiled trip.
    write_landing_file(
        misfiled,
        "2024/01/a.csv",
        make_csv_line("2024-01-05"),
        make_csv_line("2024-02-05"),
        make_csv_line(None),
    )
    write_landing_file(
        misfiled,
        "2024/02/a.csv",
        make_csv_line("2024-02-05"),
        make_csv_line("2024-02-05"),
        make_csv_line("2024-01-06"),
    )
    backfill_months(spark, misfiled.root)
    unaffected_files = list_data_files(f"{misfiled.processed}/year=2024/month=1")
    if stop_after:
        with crashing(rehome, stop_after, after=True):
            rehome_stray_trips(spark, misfiled.root)

    for _ in range(2):
        rehome_stray_trips(spark, misfiled.root)
    assert column(read_store(spark, misfiled.processed), "date") == [
        "2024-01-05",
        "2024-01-06",
        *["2024-02-05"] * 4,
    ]
    assert_same_rows(
        rehoming_report(spark, misfiled.root),
        [("2024-01-06", 0, 1, 1, 1), ("2024-02-05", 2, 2, 2, 4)],
    )
    assert unaffected_files <= list_data_files(misfiled.processed)
    assert not Path(misfiled.processed, "year=2023/month=6/date=2023-06-01").exists()


@pytest.fixture
def fragmented(spark, lake) -> str:
    for pickup_times in (
        ["2024-01-05 12:00", "2024-01-06", None],
        ["2024-01-05 09:00", None],
        ["2024-01-05 12:00"],
    ):
        write_partitioned(
            enrich_by_day(create_trips_df(spark, map(trip, pickup_times))),
            lake.processed,
            replace="nothing",
        )
    return lake.processed


def test_compaction_rewrites_only_fragmented_partitions_in_pickup_order(
    spark, fragmented
):
    rows_before = collect_rows(read_store(spark, fragmented))
    (untouched_file,) = list_data_files(
        f"{fragmented}/year=2024/month=1/date=2024-01-06"
    )
    expected = [
        ("2024-01-05", 3, 2, 51.0, 3, 1),
        ("2024-01-06", 1, 1, 17.0, 1, 1),
        (None, 2, 0, 34.0, 2, 1),
    ]
    assert_same_rows(compact_processed(spark, fragmented), expected)
    assert_same_rows(read_store(spark, fragmented), rows_before)
    assert untouched_file.exists()
    (compacted_file,) = list_data_files(
        f"{fragmented}/year=2024/month=1/date=2024-01-05"
    )
    assert pq.ParquetFile(compacted_file).read()["pickup_hour"].to_pylist() == [
        9,
        12,
        12,
    ]


def append_small_files(spark, lake, offsets_per_file) -> int:
    """Append one file per list of pickup offsets (seconds into 2024-01-05) and return the store's size in bytes."""
    for offsets in offsets_per_file:
        trips_df = create_trips_df(
            spark,
            [
                trip(parse_timestamp("2024-01-05") + timedelta(seconds=offset))
                for offset in offsets
            ],
        )
        write_partitioned(enrich_by_day(trips_df), lake.processed, replace="nothing")
    return sum(path.stat().st_size for path in list_data_files(lake.processed))


def test_compaction_splits_oversized_partition_evenly_into_disjoint_time_ranges(
    spark, lake
):
    total_bytes = append_small_files(
        spark, lake, [range(start, 3_600, 6) for start in range(6)]
    )
    compact_processed(spark, lake.processed, target_bytes=total_bytes // 3 + 1)
    times_per_file = sorted(
        pq.ParquetFile(path).read()["pickup_time_utc"].to_pylist()
        for path in list_data_files(lake.processed)
    )
    assert list(map(len, times_per_file)) == pytest.approx([1200] * 3, abs=6)
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(times_per_file))


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_sorts_large_files_within_per_task_row_limit(
    spark, lake, monkeypatch, files
):
    total_bytes = append_small_files(
        spark, lake, [[*range(start, 3_000, 4), *[1_500] * 300] for start in range(4)]
    )
    for _ in range(2):
        other_dates_df = create_trips_df(
            spark, [trip("2024-01-06"), *[trip(None)] * 300]
        )
        write_partitioned(
            enrich_by_day(other_dates_df), lake.processed, replace="nothing"
        )
    rows_before = collect_rows(read_store(spark, lake.processed))
    task_row_counts = []

    def write_partitioned_spy(enriched, *args, **kwargs):
        task_row_counts.extend(
            column(enriched.groupBy(F.spark_partition_id()).count(), "count")
        )
        write_partitioned(enriched, *args, **kwargs)

    for module in (store, compaction):
        monkeypatch.setattr(module, "write_partitioned", write_partitioned_spy)
    report_df = compact_processed(
        spark, lake.processed, target_bytes=total_bytes // files + 1, max_sort_rows=500
    )
    assert_same_rows(
        report_df.select("date", "files_after"),
        [("2024-01-05", files), ("2024-01-06", 1), (None, 1)],
    )
    assert_same_rows(read_store(spark, lake.processed), rows_before)
    assert sum(task_row_counts) == len(rows_before) and max(task_row_counts) <= 500
    paths = list_data_files(f"{lake.processed}/year=2024/month=1/date=2024-01-05")
    times_per_file = sorted(
        pq.ParquetFile(path).read()["pickup_time_utc"].to_pylist() for path in paths
    )
    pickup_times = [time for file_times in times_per_file for time in file_times]
    assert pickup_times == sorted(pickup_times)


def test_compaction_writes_single_file_in_one_run_when_output_fits_target_size(
    spark, lake
):
    total_bytes = append_small_files(spark, lake, [[offset] for offset in range(8)])
    assert column(
        compact_processed(spark, lake.processed, target_bytes=total_bytes // 3 + 1),
        "files_after",
    ) == [1]
    compacted_files = list_data_files(lake.processed)
    compact_processed(spark, lake.processed, target_bytes=total_bytes // 3 + 1)
    assert list_data_files(lake.processed) == compacted_files


def test_merge_prunes_duplicate_candidates_for_small_batch(spark, lake):
    existing_trips = [trip(f"2024-01-{1 + i % 20:02}", minutes=i) for i in range(1_000)]
    merge_new_trips(create_trips_df(spark, existing_trips), lake.processed)
    batch_df = create_trips_df(
        spark, [*existing_trips[:20], trip("2024-01-03", minutes=0.5)]
    )
    assert trip_merge._find_duplicate_candidates(batch_df, lake.processed).count() == 20
