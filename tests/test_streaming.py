"""Tests for the streaming jobs across multiple runs, covering out-of-order rows and crash recovery."""

import math
import os
from functools import partial
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    HEADER,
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
from tripmill.session import DEFAULT_SETTINGS
from tripmill.sources.store import read_store
from tripmill.streaming import demand, distinct, totals
from tripmill.streaming.ingest import ingest_new_files, read_refused_files
from tripmill.streaming.runner import count_deliveries, read_deliveries
from tripmill.streaming.watermarks import read_late_trips
from tripmill.toolkit.files import FileSystem
from tripmill.toolkit.settings import settings
from tripmill.toolkit.snapshots import SnapshotTable

CELL = (4075, -7400)


class Feed:
    """Test harness that manages a streaming job's input, output and checkpoint directories."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox, self.output, self.checkpoint = (
            f"{folder}/{name}" for name in ("inbox", "output", "checkpoint")
        )

    def deliver(self, *trips: dict) -> "Feed":
        create_trips_df(self.spark, trips).coalesce(1).write.mode("append").parquet(
            self.inbox
        )
        return self

    def run(self, job, files_per_batch: int | None = None) -> None:
        job(
            read_deliveries(self.spark, self.inbox, files_per_batch),
            self.output,
            self.checkpoint,
        )

    def forget_last_commit(self, query_name: str) -> None:
        """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
        commits_dir = f"{self.checkpoint}/{query_name}/commits"
        last_batch_id = max(
            int(name) for name in os.listdir(commits_dir) if name.isdigit()
        )
        os.remove(f"{commits_dir}/{last_batch_id}")
        os.remove(f"{commits_dir}/.{last_batch_id}.crc")


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path)


def run_ingest(spark, lake, **options) -> list[str]:
    ingest_new_files(
        spark, lake.root, lake.processed, f"{lake.root}/checkpoint", **options
    )
    return column(read_store(spark, lake.processed), "date")


def test_each_landing_file_is_ingested_exactly_once(spark, lake):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    write_landing_file(
        lake, "2024/01/a.csv", make_csv_line(), "", HEADER, make_csv_line("2031-05-05")
    )
    write_landing_file(
        lake,
        "2024/01/b [1].csv",
        make_csv_line(header=reversed_header),
        header=reversed_header,
    )
    write_landing_file(
        lake,
        "2024/01/short.csv",
        make_csv_line(),
        header=HEADER.removesuffix(",tip_amount,total_amount"),
    )
    write_landing_file(lake, "flat/for the mart.csv", make_csv_line())
    assert run_ingest(spark, lake, max_bytes_per_batch=800) == [
        "2024-01-15",
        "2024-01-15",
        "2031-05-05",
        None,
    ]
    files = list_data_files(lake.processed)
    run_ingest(spark, lake)
    assert list_data_files(lake.processed) == files

    backdated_file = write_landing_file(lake, "2024/02/a.csv", make_csv_line())
    os.utime(backdated_file, (1e9, 1e9))
    assert run_ingest(spark, lake) == [*["2024-01-15"] * 3, "2031-05-05", None]
    ((path, missing_cols),) = read_refused_files(spark, lake.processed).collect()
    assert (path.rpartition("/")[2], missing_cols) == (
        "short.csv",
        ["tip_amount", "total_amount"],
    )


@pytest.mark.parametrize(
    ("step", "after"),
    [("write_text", False), ("_rename", True), ("move", False), ("move", True)],
)
def test_ingest_recovers_from_crash_without_data_loss_or_duplicates(
    spark, lake, step, after
):
    write_landing_file(
        lake,
        "2024/01/a.csv",
        make_csv_line(),
        make_csv_line("2023-12-31"),
        make_csv_line(None),
    )
    with crashing(FileSystem, step, after):
        run_ingest(spark, lake)
    write_landing_file(lake, "2024/01/b.csv", make_csv_line())
    assert run_ingest(spark, lake) == ["2023-12-31", "2024-01-15", "2024-01-15", None]


def test_streaming_mart_includes_late_rows_and_recovers_from_crash(spark, feed):
    first_batch = [trip(), trip("2036-02-07"), trip(None)]
    second_batch = [trip(total_amount=3.0), trip("1970-01-01")]
    feed.deliver(*first_batch).run(totals.stream_daily_revenue)
    with crashing(SnapshotTable, "write", after=True):
        feed.deliver(*second_batch).run(totals.stream_daily_revenue)
    feed.deliver(*first_batch).deliver(*second_batch).run(
        totals.stream_daily_revenue, files_per_batch=1
    )
    assert_same_rows(
        totals.read_totals(spark, feed.output),
        daily_revenue(create_trips_df(spark, (first_batch + second_batch) * 2)),
    )


def test_quality_counts_accumulate_across_runs(spark, feed):
    feed.deliver(trip(), trip(fare_amount=math.nan), trip(minutes=0)).run(
        totals.stream_quality_counts
    )
    feed.deliver(trip(pickup_latitude=None), trip("2024-01-16")).run(
        totals.stream_quality_counts
    )
    expected = [
        (parse_timestamp("2024-01-15").date(), 4, 1, 1, 1, 1, 1),
        (parse_timestamp("2024-01-16").date(), 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(totals.read_totals(spark, feed.output), expected)


def test_deduplicates_within_landing_day_across_batches_and_replay(spark, feed):
    null_nan_trip = trip(None, fare_amount=math.nan)
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}):
        feed.deliver(trip(tip_amount=0.0), trip(tip_amount=0.0), null_nan_trip).run(
            distinct.stream_distinct_trips
        )
    feed.forget_last_commit("distinct")
    feed.deliver(
        trip(tip_amount=-0.0, folder="2024/02"), null_nan_trip, trip(tip_amount=0.001)
    )
    feed.deliver(trip(tip_amount=0.0, landed_at=parse_timestamp("2024-01-16"))).run(
        distinct.stream_distinct_trips, 1
    )
    deduplicated_df = distinct.read_distinct_trips(spark, feed.output).selectExpr(
        "tip_amount", "day(landed_day)"
    )
    assert_same_rows(deduplicated_df, [(0.0, 15), (3.0, 15), (0.001, 15), (0.0, 16)])


def test_large_batch_is_partitioned_across_rocksdb_state_stores(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(distinct, "MAX_STORE_ROWS", 3)
    monkeypatch.setattr(distinct, "MAX_HEAP_ROWS_PER_CORE", 0)
    for fares in (range(30), range(20, 40)):
        feed.deliver(*(trip(fare_amount=float(fare)) for fare in fares))
        feed.run(
            partial(
                distinct.stream_distinct_trips,
                batch_rows=count_deliveries(spark, feed.inbox),
            )
        )
    assert column(
        distinct.read_distinct_trips(spark, feed.output), "fare_amount"
    ) == list(range(40))
    rocksdb_snapshots = Path(feed.checkpoint).glob("distinct/state/0/*/*.zip")
    assert len({snapshot.parent for snapshot in rocksdb_snapshots}) == 10


@pytest.mark.parametrize(
    ("job", "counted"),
    [
        (
            distinct.stream_distinct_trips,
            lambda *args: distinct.read_distinct_trips(*args).count(),
        ),
        (
            demand.stream_sliding_demand,
            lambda *args: sum(column(demand.read_sliding_demand(*args), "trips")) / 2,
        ),
        (
            demand.stream_pickup_spells,
            lambda *args: sum(column(demand.read_pickup_sessions(*args), "trips")),
        ),
    ],
)
def test_rows_behind_watermark_are_quarantined_across_retries(
    spark, feed, job, counted
):
    feed.deliver(trip("2024-03-01")).deliver(
        trip("2024-01-01"), trip("2024-03-02")
    ).run(job, files_per_batch=1)
    with crashing(FileSystem, "write_text", after=True):
        feed.deliver(
            trip("2024-02-01"), trip("2024-03-02 05:00"), trip("2024-04-01")
        ).run(job)
    feed.run(job)
    assert column(read_late_trips(spark, feed.output), "pickup_datetime") == [
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-02-01"),
    ]
    assert counted(spark, feed.output) == 4


def test_sliding_windows_count_on_time_trips_twice_and_quarantine_others(spark, feed):
    noon_next_day = parse_timestamp("2024-03-11 12:00")
    invalid_trips = [
        trip(None),
        trip("2036-02-07", landed_at=parse_timestamp("2024-03-10")),
    ]
    feed.deliver(
        trip("2024-03-10 02:30"), trip("2024-03-10 12:29:59"), *invalid_trips
    ).run(demand.stream_sliding_demand)
    feed.deliver(
        trip(noon_next_day, landed_at=noon_next_day, total_amount=math.inf)
    ).run(demand.stream_sliding_demand)
    on_time_trip, late_trip = (
        trip(f"2024-03-10 {time}", landed_at=noon_next_day)
        for time in ("12:00", "11:59:59")
    )
    feed.deliver(on_time_trip, late_trip).run(demand.stream_sliding_demand)

    windows = [
        *((start, 1, 17.0) for start in ("2024-03-10 02:00", "2024-03-10 02:30")),
        *((start, 2, 34.0) for start in ("2024-03-10 11:30", "2024-03-10 12:00")),
        *((start, 1, None) for start in ("2024-03-11 11:30", "2024-03-11 12:00")),
    ]
    expected = [
        (parse_timestamp(start), *CELL, trip_count, revenue)
        for start, trip_count, revenue in windows
    ]
    assert_same_rows(demand.read_sliding_demand(spark, feed.output), expected)
    assert spark.read.parquet(f"{feed.output}/untimely").count() == 3


@pytest.mark.parametrize(
    "session_settings", [{}, DEFAULT_SETTINGS], ids=["heap state", "disk state"]
)
def test_late_pickup_merges_two_sessions(spark, feed, session_settings):
    def make_session_row(first_pickup: str, last_pickup: str, trip_count: int) -> tuple:
        return (
            *CELL,
            parse_timestamp(f"2024-01-{first_pickup}"),
            parse_timestamp(f"2024-01-{last_pickup}"),
            trip_count,
        )

    def run_batch(*trips: dict) -> None:
        with settings(spark, session_settings):
            feed.deliver(*trips).run(demand.stream_pickup_spells)

    run_batch(
        *map(
            trip, ["2024-01-15 08:00", "2024-01-15 08:30", "2024-01-15 08:45:00.000001"]
        )
    )
    assert demand.read_pickup_sessions(spark, feed.output).count() == 3
    next_day = parse_timestamp("2024-01-16 08:15")
    run_batch(trip(next_day, landed_at=next_day))
    with crashing(SnapshotTable, "write"):
        run_batch(
            trip("2024-01-15 08:15", landed_at=next_day), trip("2024-01-20 10:00")
        )
    assert demand.read_pickup_sessions(spark, feed.output).count() == 4

    run_batch(trip("2024-01-20 10:00"))
    expected = [
        make_session_row("15 08:00", "15 08:30", 3),
        make_session_row("15 08:45:00.000001", "15 08:45:00.000001", 1),
        make_session_row("16 08:15", "16 08:15", 1),
        make_session_row("20 10:00", "20 10:00", 2),
    ]
    assert_same_rows(demand.read_pickup_sessions(spark, feed.output), expected)
