"""Streaming demand per grid cell: pickups aggregated over sliding windows and session windows.

Both count only on-time trips, which arrive within a day of their pickup. This filter runs before the
watermark, so a timestamp far in the future cannot advance it. As long as deliveries are ordered by
arrival time to within `disorder_hours`, no on-time trip falls behind the watermark. Any that does is
stored for `read_late_trips`.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import CELL_COLUMNS, grid_cell
from tripmill.functions.numbers import sum_finite_revenue
from tripmill.functions.times import from_instant, to_instant
from tripmill.functions.validity import is_endpoint_in_city
from tripmill.sources.store import read_store
from tripmill.streaming.runner import run_available_now, state_store_settings
from tripmill.streaming.watermarks import EVENT_TIME, WatermarkedJob
from tripmill.toolkit.files import FileSystem
from tripmill.toolkit.snapshots import SnapshotTable

MAX_ARRIVAL_DELAY_HOURS = 24
WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "30 minutes"
SESSION_GAP = "15 minutes"
# State size is bounded by the grid cells and one day of windows, so a larger cluster needs no more state stores.
MAX_STATE_STORES = 256

_WINDOWS_DDL = "window_start timestamp_ntz, cell_y int, cell_x int, trips bigint, revenue double, batch bigint"
_SESSIONS_DDL = "cell_y int, cell_x int, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips bigint, batch bigint"
_MERGE_SESSIONS_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def stream_sliding_demand(
    deliveries: DataFrame,
    output: str,
    checkpoint: str,
    disorder_hours: int = 1,
    rules: TripRules = DEFAULT_RULES,
) -> None:
    """Aggregate pickups and revenue per cell in one-hour windows that slide every 30 minutes.

    Each micro-batch writes its updated windows to `<output>/windows`, so open windows are visible
    immediately. Trips that are not on time are appended to `<output>/untimely`.
    """
    spark = deliveries.sparkSession
    untimely_writer = (
        deliveries.filter(~_is_on_time())
        .writeStream.format("parquet")
        .option("path", f"{output}/untimely")
    )
    run_available_now(spark, {"untimely": untimely_writer}, checkpoint)
    job = _build_pickup_job(
        "windows", _aggregate_sliding_windows, "update", disorder_hours
    )
    query_settings = state_store_settings(spark, MAX_STATE_STORES)
    job.run(
        _filter_eligible_trips(deliveries, rules),
        f"{output}/windows",
        output,
        checkpoint,
        query_settings,
    )


def read_sliding_demand(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest trip count and revenue for each window and cell."""
    updates = read_store(spark, f"{output}/windows", StructType.fromDDL(_WINDOWS_DDL))
    return updates.groupBy("window_start", *CELL_COLUMNS).agg(
        *(F.max_by(metric, "batch").alias(metric) for metric in ("trips", "revenue"))
    )


def stream_pickup_spells(
    deliveries: DataFrame,
    output: str,
    checkpoint: str,
    disorder_hours: int = 1,
    rules: TripRules = DEFAULT_RULES,
) -> None:
    """Sessionize each cell's pickups, allowing a gap of at most 15 minutes between consecutive pickups.

    A session is written to `<output>/closed` once no on-time trip can extend it. Sessions still open at
    the end of the run are copied from the state store to `<output>/open`.
    """
    spark = deliveries.sparkSession
    # Merge sessions within each partition first, so a hot cell shuffles sessions instead of individual trips.
    query_settings = {
        _MERGE_SESSIONS_BEFORE_SHUFFLE: True,
        **state_store_settings(spark, MAX_STATE_STORES),
    }
    job = _build_pickup_job("spells", _aggregate_sessions, "append", disorder_hours)
    job.run(
        _filter_eligible_trips(deliveries, rules),
        f"{output}/closed",
        output,
        checkpoint,
        query_settings,
    )

    batch_dirs = FileSystem(spark, output).subfolders(f"{output}/closed")
    if batch_dirs:
        last_batch_id = max(int(name.removeprefix("batch=")) for name in batch_dirs)
        state = (
            spark.read.format("statestore")
            .option("batchId", last_batch_id)
            .load(f"{checkpoint}/spells")
        )
        open_sessions = (
            state.select("value.*")
            .drop("session_window")
            .toDF(*StructType.fromDDL(_SESSIONS_DDL).names[:-1])
        )
        SnapshotTable(spark, f"{output}/open").write(open_sessions, [last_batch_id])


def read_pickup_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return all closed and open sessions as of the last completed run."""
    closed_sessions = read_store(
        spark, f"{output}/closed", StructType.fromDDL(_SESSIONS_DDL)
    )
    open_table = SnapshotTable(spark, f"{output}/open")
    batch_ids = open_table.batches()
    closed_at_snapshot = closed_sessions.filter(
        F.col("batch") <= max(batch_ids, default=-1)
    ).drop("batch")
    return (
        closed_at_snapshot.unionByName(open_table.read())
        if batch_ids
        else closed_at_snapshot
    )


def _is_on_time() -> Column:
    pickup = F.col("pickup_datetime")
    deadline = pickup + F.make_dt_interval(hours=F.lit(MAX_ARRIVAL_DELAY_HOURS))
    return pickup.isNotNull() & F.col("landed_at").between(pickup, deadline)


def _filter_eligible_trips(deliveries: DataFrame, rules: TripRules) -> DataFrame:
    return deliveries.filter(_is_on_time() & is_endpoint_in_city("pickup", rules))


def _build_pickup_job(
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    output_mode: str,
    disorder_hours: int,
) -> WatermarkedJob:
    delay = timedelta(hours=MAX_ARRIVAL_DELAY_HOURS + disorder_hours, seconds=1)
    return WatermarkedJob(
        name, to_instant(F.col("pickup_datetime")), delay, aggregate, output_mode
    )


def _aggregate_sliding_windows(pickups: DataFrame) -> DataFrame:
    return (
        pickups.select(*grid_cell("pickup"), EVENT_TIME, "total_amount")
        .groupBy(F.window(EVENT_TIME, WINDOW_DURATION, SLIDE_DURATION), *CELL_COLUMNS)
        .agg(F.count("*").alias("trips"), sum_finite_revenue().alias("revenue"))
        .select(
            from_instant(F.col("window.start")).alias("window_start"),
            *CELL_COLUMNS,
            "trips",
            "revenue",
        )
    )


def _aggregate_sessions(pickups: DataFrame) -> DataFrame:
    return (
        pickups.select(*grid_cell("pickup"), EVENT_TIME, "pickup_datetime")
        .groupBy(F.session_window(EVENT_TIME, SESSION_GAP), *CELL_COLUMNS)
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("*").alias("trips"),
        )
        .drop("session_window")
    )
