"""Tests that sketch estimates match the exact values within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows, run_sql
from tests.samples import trip, create_trips_df
from tripmill.analytics import duckdb_sql, queries
from tripmill.analytics.sketches import approx_routes_between, store_route_sketches


@pytest.fixture(scope="module")
def varied_tables(spark, tmp_path_factory) -> str:
    """Write enough distinct routes to exceed every sketch's capacity, with a few frequent ones near the thresholds."""
    row_id = F.col("id")
    frequent_id = (
        F.when(row_id < 1500, 1)
        .when(row_id < 2100, 2)
        .when(row_id < 2399, 3)
        .when(row_id > 200_000, 4)
    )
    route_id = F.coalesce(-frequent_id, row_id)

    def generate_coordinate(axis: int, lower_bound: float):
        return (
            lower_bound
            + F.pmod(F.xxhash64(route_id, F.lit(axis)), F.lit(6000)) / 10_000
        )

    trips_df = create_trips_df(spark, [trip()]).withColumn(
        "id", F.explode(F.sequence(F.lit(0), F.lit(299_999)))
    )
    output_dir = tmp_path_factory.mktemp("varied")
    trips_df.withColumns(
        {
            "pickup_datetime": F.timestamp_add(
                "SECOND", row_id * 13, "pickup_datetime"
            ),
            "pickup_latitude": generate_coordinate(1, 40.4),
            "pickup_longitude": generate_coordinate(2, -74.3),
            "dropoff_latitude": generate_coordinate(3, 40.4),
            "dropoff_longitude": generate_coordinate(4, -74.3),
            "fare_amount": F.sqrt(row_id),
        }
    ).drop("id").repartition(4).write.parquet(f"{output_dir}/trips.parquet")
    return str(output_dir)


@pytest.fixture(
    params=["medium_tables", "awkward_tables", "empty_tables", "varied_tables"]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_cardinality(spark, data_dir):
    exact = collect_rows(run_sql(data_dir, duckdb_sql.EXACT_COLUMN_CARDINALITY))
    estimated = collect_rows(queries.approx_column_cardinality(spark, data_dir))
    assert len(estimated) == len(exact)
    assert {row[:2]: row[2:] for row in estimated} == {
        row[:2]: (row[2], approx_count(row[3])) for row in exact
    }


def test_monthly_percentiles(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(data_dir, duckdb_sql.SORTED_MONTHLY_VALUES))
    }
    estimated = collect_rows(queries.approx_monthly_percentiles(spark, data_dir))
    assert sorted(row[:4] for row in estimated) == sorted(
        (*group, len(values)) for group, values in exact.items()
    )
    for row in estimated:
        values = exact[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert max(min_rank, (quantile - 0.002) * len(values) - 1) <= min(
                max_rank, (quantile + 0.002) * len(values) + 1
            )


def test_distinct_routes(spark, data_dir):
    exact = sorted(collect_rows(run_sql(data_dir, duckdb_sql.EXACT_DISTINCT_ROUTES)))
    estimated = sorted(collect_rows(queries.approx_distinct_routes(spark, data_dir)))
    assert estimated == [
        (day, trips, approx_count(routes), approx_count(trailing))
        for day, trips, routes, trailing in exact
    ]


def test_stored_sketches_support_arbitrary_date_ranges(spark, lake):
    lat_by_day = {
        "2024-01-01": 40.71,
        "2024-01-02": 40.72,
        "2024-01-03": 40.71,
        "2024-01-04": 40.73,
    }
    store_route_sketches(
        create_trips_df(
            spark, [trip(day, pickup_latitude=lat_by_day[day]) for day in lat_by_day]
        ),
        lake.root,
    )
    assert approx_routes_between(
        spark, lake.root, "2024-01-01", "2024-01-03"
    ).first() == (3, 2)
    assert approx_routes_between(
        spark, lake.root, "2025-01-01", "2025-01-03"
    ).first() == (0, 0)


def test_frequent_routes(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in collect_rows(run_sql(data_dir, duckdb_sql.TRIPS_BY_ROUTE))
    }
    total = sum(exact.values())
    estimated = {
        row[:4]: row[4:]
        for row in collect_rows(queries.approx_frequent_routes(spark, data_dir))
    }
    assert {route for route, trips in exact.items() if trips >= 0.002 * total} <= set(
        estimated
    )
    assert all(exact[route] >= 0.001 * total for route in estimated)
    assert estimated == {
        route: (pytest.approx(exact[route], abs=0.0005 * total), total)
        for route in estimated
    }
