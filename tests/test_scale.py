"""Tests for the query plan properties and task sizes that matter on a large cluster."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import list_data_files, get_executed_plan, trip, create_trips_df
from tripmill.analytics import queries as analytics
from tripmill.audits import queries as audits
from tripmill.cli import REPORTS
from tripmill.models import queries as models
from tripmill.operators import queries as operators
from tripmill.plans.export import export_by_pickup, order_by_pickup
from tripmill.sources.store import enrich_by_day, write_partitioned
from tripmill.toolkit import balance, multisets
from tripmill.toolkit.joins import filter_groups_having, skew_join
from tripmill.toolkit.scratch import Workspace, materialize, shared_folder
from tripmill.toolkit.settings import settings

# Maximum method bytecode size, in bytes, that the JVM will JIT-compile.
JIT_LIMIT = 8000


@pytest.fixture(
    params=[(), ("dropoff_datetime",)],
    ids=["copies scattered", "copies in one partition"],
)
def one_third_copies(spark, monkeypatch, request):
    """Return 3,000 trips over 20 days, 1,000 of them identical, with task sizes lowered to mimic billions of rows."""
    monkeypatch.setattr(balance, "MIN_TASK_ROWS", 200)
    monkeypatch.setattr(balance, "MAX_TASK_ROWS", 200)
    unique_trips = [trip(f"2024-01-{1 + i % 20:02}", minutes=i) for i in range(2000)]
    return create_trips_df(spark, [trip()] * 1000 + unique_trips).repartition(
        30, *request.param
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, small_tables, name):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        get_executed_plan(REPORTS[name](spark, small_tables)),
    )


@pytest.mark.parametrize(
    "query",
    [
        operators.enrich_trips,
        operators.enrich_trip_texts,
        operators.stage_trips,
        models.trip_anomaly_scores,
    ],
)
def test_row_level_queries_avoid_shuffle_and_fit_jit_limit(
    spark, small_tables, capsys, query
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        query(spark, small_tables).explain("codegen")
    codegen_output = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in codegen_output
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_LIMIT
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.daily_volume_anomalies,
        audits.trip_id_collisions,
        analytics.period_rollup,
        analytics.season_passenger_summary,
        analytics.approx_column_cardinality,
        analytics.cell_net_flow,
    ],
)
def test_trips_table_is_scanned_once(spark, small_tables, query):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert get_executed_plan(query(spark, small_tables)).count("FileScan") == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(analytics.top_pickup_cells(spark, small_tables))
    assert "GreaterThanOrEqual(pickup_latitude,40.4)" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_only_skewed_date_partition_is_split_into_multiple_files(
    one_third_copies, lake
):
    write_partitioned(enrich_by_day(one_third_copies), lake.processed)
    files = list_data_files(lake.processed)
    assert max(pq.ParquetFile(path).metadata.num_rows for path in files) <= 250
    split_days = [
        day
        for day, count in Counter(path.parent.name for path in files).items()
        if count > 1
    ]
    assert split_days == ["date=2024-01-15"]


def test_export_splits_skewed_pickup_time_across_tasks(one_third_copies, lake):
    export_by_pickup(one_third_copies, lake.root)
    assert (
        max(
            pq.ParquetFile(path).metadata.num_rows
            for path in list_data_files(lake.root)
        )
        <= 350
    )


@pytest.mark.parametrize("shuffle", [enrich_by_day, order_by_pickup])
def test_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, one_third_copies, shuffle
):
    shuffled_df = shuffle(one_third_copies).select("trip_id", F.spark_partition_id())
    initial_assignments = Counter(shuffled_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(shuffled_df.collect()) == initial_assignments


def test_skewed_group_stays_distributed_in_shuffle_join(spark):
    row_id = F.col("id")
    df = spark.range(3_300_000, numPartitions=60)
    group_key = F.when(row_id < 1_100_000, 7).otherwise(F.floor(row_id / 2))
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, {**no_broadcast_or_aqe, "spark.sql.shuffle.partitions": 40}):
        filtered_df = filter_groups_having(df, group_key, F.min(row_id) < 3_200_000)
        task_counts_df = (
            filtered_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count()
        )
        assert "SortMergeJoin" in get_executed_plan(task_counts_df)
        rows_per_task = [row["count"] for row in task_counts_df.collect()]
    assert sum(rows_per_task) == 3_200_000
    assert max(rows_per_task) < 200_000


def test_trip_id_collisions_uses_two_shuffles(spark, small_tables):
    assert (
        get_executed_plan(audits.trip_id_collisions(spark, small_tables)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_except_all_distributes_skewed_duplicates_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(multisets, "COPIES_PER_TASK", 50)
    df = spark.range(3_000).select(
        F.when(F.col("id") < 100, F.col("id")).alias("value")
    )
    remaining_df = multisets.except_all(
        df, df.where("value < 90 OR value IS NULL").distinct()
    )
    rows_per_task = Counter(
        row[1] for row in remaining_df.select("value", F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 2_909
    assert (
        max(rows_per_task.values())
        <= 100 + 2_909 / spark.sparkContext.defaultParallelism
    )


def test_skew_join_distributes_hot_key_when_too_large_to_broadcast(spark):
    large_df = spark.range(6_000, numPartitions=60).select(
        F.least("id", F.lit(99)).alias("key")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = skew_join(
            large_df, spark.range(100).toDF("key"), "key", small_bytes=2**40
        )
        rows_per_task = Counter(
            row[1] for row in joined_df.select("key", F.spark_partition_id()).collect()
        )
    assert rows_per_task.total() == 6_000 and max(rows_per_task.values()) < 2_000


def test_workspace_deletes_tables_unless_retained(spark):
    with Workspace("test") as workspace:
        tables = [
            workspace.materialize(spark.range(1, numPartitions=1)) for _ in range(2)
        ]
        tables.append(
            workspace.retain(workspace.materialize(tables[0], replacing=tables[0]))
        )
        paths = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
        assert [path.exists() for path in paths] == [False, True, True]
    assert [path.exists() for path in paths] == [False, False, True]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    (path,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert Path(path.removeprefix("file:")).is_relative_to(checkpoint_dir)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
