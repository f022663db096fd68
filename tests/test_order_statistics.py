"""Tests for quantiles, running totals, sorted export and stratified sampling on skewed data."""

import csv
import math
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.samples import column, list_data_files, trip, create_trips_df
from tripmill.operators.enrich import enrich_trips
from tripmill.plans import queries
from tripmill.plans.export import export_by_pickup, read_export
from tripmill.plans.sampling import stratified_sample_by_day, sample_trips_by_day
from tripmill.schema import TRIP_COLUMNS
from tripmill.tables import read_trips
from tripmill.toolkit import balance, multisets
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.quantiles import nearest_rank, exact_quantiles, upper_middle
from tripmill.toolkit.ranking import with_row_numbers, with_running_totals
from tripmill.toolkit.settings import settings


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the task size limits so a few hundred rows are partitioned the way billions would be."""
    monkeypatch.setattr(balance, "MIN_TASK_ROWS", 20)
    monkeypatch.setattr(balance, "MAX_TASK_ROWS", 200)
    monkeypatch.setattr(multisets, "COPIES_PER_TASK", 7)


@pytest.mark.parametrize("max_sorted_values", [1, 10_000])
def test_exact_quantiles_match_sorted_list_reference(spark, max_sorted_values):
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)]
        + [math.inf] * 9,
        "crowded": [7 + rng.random() * 10 ** -rng.randint(4, 12) for _ in range(500)],
        "equal": [2.5] * 100,
        None: [0.0],
    }
    weighted_rows = [
        (key, value, rng.randint(1, 3))
        for key, values in groups.items()
        for value in values
    ]
    positions = {
        "first": nearest_rank(1, 4),
        "middle": upper_middle,
        "tail": nearest_rank(99, 100),
    }
    df = create_local_df(spark, weighted_rows, "key string, value double, weight int")

    expected = set()
    for key in groups:
        sorted_values = sorted(
            value
            for row_key, value, weight in weighted_rows
            if row_key == key
            for _ in range(weight)
        )
        ranks = [
            math.ceil(len(sorted_values) / 4),
            len(sorted_values) // 2 + 1,
            math.ceil(len(sorted_values) * 99 / 100),
        ]
        expected.add((key, *(sorted_values[rank - 1] for rank in ranks)))
    assert (
        set(collect_rows(exact_quantiles(df, ["key"], positions, max_sorted_values)))
        == expected
    )


def test_running_totals_carry_across_partitions(spark):
    rng = random.Random(4)
    amounts = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in [(None, 90), ("hot", 700), ("z", 1)]
    }
    rows = [
        (key, step, amount)
        for key, values in amounts.items()
        for step, amount in enumerate(values)
    ]
    totals = [total for values in amounts.values() for total in accumulate(values)]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key string, step int, amount int"
    )
    result = with_running_totals(df, ["key"], ["step"], {"total": F.col("amount")})
    assert_same_rows(
        result, [(*row, total) for row, total in zip(rows, totals, strict=True)]
    )


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(spark):
    duplicates = spark.range(1000, numPartitions=20).select(
        F.lit("hot").alias("key"), (F.col("id") * 0).alias("step")
    )
    numbered = with_row_numbers(duplicates, ["key"], ["step"], "number").withColumn(
        "task", F.spark_partition_id()
    )
    assert column(numbered, "number") == list(range(1, 1001))
    assert max(Counter(row.task for row in numbered.collect()).values()) <= 300


def test_export_is_sorted_within_and_across_files(spark, awkward_tables, lake):
    trips = read_trips(spark, awkward_tables)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 90}):
        export_by_pickup(trips, lake.root)
    pickups_in_file_order = [
        pickup
        for path in sorted(list_data_files(lake.root))
        for pickup in pq.read_table(path)[1].to_pylist()
    ]
    assert pickups_in_file_order == sorted(
        pickups_in_file_order, key=lambda pickup: (pickup is not None, pickup)
    )
    exported = read_export(spark, lake.root)
    assert_same_rows(
        exported.select("ordinal", "pickup_time_utc"),
        enumerate(pickups_in_file_order, start=1),
    )
    assert_same_rows(exported.drop("ordinal"), enrich_trips(trips))


def test_stratified_sample_meets_daily_quotas(spark, awkward_tables, lake):
    trips = read_trips(spark, awkward_tables).select(*TRIP_COLUMNS)
    sample = collect_rows(sample_trips_by_day(trips, lake.root, one_in=3))
    daily_counts = Counter(row[0] and row[0].date() for row in collect_rows(trips))
    expected = [
        (day, i + 1, trip_count)
        for day, trip_count in daily_counts.items()
        for i in range(math.ceil(trip_count / 3))
    ]
    assert_same_rows([row[:3] for row in sample], expected)
    assert all(row[0] == (row[3] and row[3].date()) for row in sample)
    # Compare by repr so that NaN matches NaN and -0.0 differs from 0.0.
    assert Counter(repr(row[3:]) for row in sample) <= Counter(
        map(repr, collect_rows(trips))
    )
    written_rows = [
        row
        for path in Path(lake.root).glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert (len(written_rows), tuple(written_rows[0])) == (len(sample), TRIP_COLUMNS)


def test_stratified_sample_is_deterministic_per_seed(spark, awkward_tables):
    trips = read_trips(spark, awkward_tables)
    sample = collect_rows(stratified_sample_by_day(trips, seed=1, one_in=10))
    assert_same_rows(
        stratified_sample_by_day(
            trips.orderBy(F.rand(5)).repartition(5), seed=1, one_in=10, margin=0
        ),
        sample,
    )
    assert set(
        map(repr, collect_rows(stratified_sample_by_day(trips, seed=2, one_in=10)))
    ) != set(map(repr, sample))


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [trip()] * 2000 + [trip(passenger_count=count) for count in range(2, 4002)]
    sampled = column(
        stratified_sample_by_day(create_trips_df(spark, rows), one_in=10),
        "passenger_count",
    )
    assert len(sampled) == 600
    assert sampled.count(1) == pytest.approx(200, abs=45)


@pytest.mark.parametrize(
    "query", [queries.export_by_pickup, queries.sample_trips_by_day]
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
