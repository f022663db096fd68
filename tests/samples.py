"""Test helpers for building trips and files. All rows, including deliberately malformed lines, are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tripmill.schema import DELIVERY_SCHEMA, TRIP_COLUMNS
from tripmill.sources.lake import Lake
from tripmill.toolkit.frames import create_local_df

HEADER = ",".join(TRIP_COLUMNS)


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def trip(
    pickup: str | datetime | None = "2024-01-15 08:30:00",
    minutes: float = 15,
    **changes,
) -> dict:
    """Build a realistic trip record that lands in its pickup month's folder one hour after pickup."""
    pickup_time = pickup if isinstance(pickup, datetime) else parse_timestamp(pickup)
    partition_time = pickup_time or parse_timestamp("2024-01-15")
    return {
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time and pickup_time + timedelta(minutes=minutes),
        "pickup_longitude": -73.991,
        "pickup_latitude": 40.751,
        "dropoff_longitude": -73.961,
        "dropoff_latitude": 40.771,
        "passenger_count": 1,
        "trip_distance": 2.6,
        "fare_amount": 14.0,
        "tip_amount": 3.0,
        "total_amount": 17.0,
        "folder": f"{partition_time:%Y/%m}",
        "landed_at": partition_time + timedelta(hours=1),
    } | changes


def create_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return create_local_df(
        spark,
        [[row[name] for name in DELIVERY_SCHEMA.names] for row in trips],
        DELIVERY_SCHEMA,
    )


def make_csv_line(
    pickup: str | None = "2024-01-15 08:30:00", header: str = HEADER, **changes
) -> str:
    """Format a `trip` record as a CSV line in the column order of `header`."""
    record = trip(pickup, **changes)
    return ",".join(
        "" if record.get(name) is None else str(record[name])
        for name in header.split(",")
    )


def write_landing_file(
    lake: Lake, name: str, *lines: str, header: str = HEADER
) -> Path:
    path = Path(lake.landing, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n")
    return path


def list_data_files(directory: str) -> set[Path]:
    """Return the Parquet files under `directory`, excluding hidden paths that Spark ignores."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("*.parquet")
    )
    return {
        Path(directory, path)
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return sorted(
        df.select(name).toArrow().column(0).to_pylist(),
        key=lambda value: (value is None, value),
    )


@contextmanager
def crashing(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before the first call to `owner.name` (after it if `after`) and assert that the block raises."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


@contextmanager
def bytes_read(spark: SparkSession) -> Iterator[list[int]]:
    """Count the bytes Spark reads from files within the block. The count is appended to the yielded list on exit."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    result = []
    bytes_before = statistics.get("file").getLong("bytesRead")
    yield result
    result.append(statistics.get("file").getLong("bytesRead") - bytes_before)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
