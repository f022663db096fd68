"""Boundary-value tests for the column-level rules."""

import math

import pytest
from pyspark.sql import functions as F

from tests.samples import parse_timestamp
from tripmill.functions.geo import pack_cell, unpack_cell
from tripmill.functions.identity import trip_id
from tripmill.functions.numbers import truncated_count
from tripmill.functions.text import parse_number, parse_time
from tripmill.functions.times import (
    format_time,
    from_instant,
    landing_month,
    season,
    to_instant,
    to_local,
    to_utc,
    trip_duration,
    whole_seconds,
)
from tripmill.functions.validity import in_bounds, valid_amount, valid_fare
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.settings import settings

NEW_YORK = "America/New_York"


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, request):
    """Return a helper that checks `rule` against `(*inputs, expected)` cases, with inputs of the given SQL type."""

    def assert_rule(rule, input_type: str, cases: list[tuple]) -> None:
        input_cols = [f"input_{i}" for i in range(len(cases[0]) - 1)]
        df = create_local_df(
            spark,
            [case[:-1] for case in cases],
            ", ".join(f"{name} {input_type}" for name in input_cols),
        )
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            # Evaluate in a Spark task to exercise the generated code, as on real data.
            actual = (
                df.coalesce(1)
                .select(rule(*map(F.col, input_cols)))
                .toArrow()
                .column(0)
                .to_pylist()
            )
        assert actual == [case[-1] for case in cases]

    return assert_rule


def test_duration_is_null_outside_six_seconds_to_one_day(check):
    minutes_by_dropoff = {
        "2024-05-02 10:15:00": 15.0,
        "2024-05-02 10:25:20": 25.33,
        "2024-05-02 10:00:06": 0.1,
        "2024-05-03 10:00:00": 1440.0,
        "2024-05-03 10:00:01": None,
        "2024-05-02 10:00:05": None,
        "2024-05-02 10:00:00": None,
        "2024-05-02 09:45:00": None,
        "soon": None,
        None: None,
    }
    cases = [
        ("2024-05-02 10:00:00", dropoff, minutes)
        for dropoff, minutes in minutes_by_dropoff.items()
    ]
    check(
        lambda pickup, dropoff: trip_duration(parse_time(pickup), parse_time(dropoff)),
        "string",
        cases,
    )


def test_duration_ignores_dst_in_session_time_zone(check):
    check(
        trip_duration,
        "timestamp_ntz",
        [
            (
                parse_timestamp("2024-03-10 02:30"),
                parse_timestamp("2024-03-10 03:10"),
                40.0,
            )
        ],
    )


def test_maps_each_month_to_season(check):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    cases = [
        (parse_timestamp(f"2024-{month:02}-10"), name)
        for month, name in enumerate(seasons, start=1)
    ]
    check(season, "timestamp_ntz", [*cases, (None, None)])


def test_trip_id_hashes_pickup_and_dropoff_strings(check):
    cases = [
        ("2024-01-15 08:30:00", "2024-01-15 08:45:00", "trip_90128523"),
        ("2024-01-15 08:30:00", "2024-01-15 08:50:00", "trip_6ff8dc4b"),
        ("2024-01-15 08:30:00", None, None),
        (None, "2024-01-15 08:45:00", None),
    ]
    check(trip_id, "string", cases)


def test_city_bounding_box_is_inclusive(check):
    inside = [(40.73, -73.99), (40.4, -74.3), (41.0, -73.7)]
    outside = [
        (40.3999, -74.0),
        (40.7, -73.6999),
        (48.85, 2.35),
        (math.nan, -74.0),
        (None, -74.0),
        (40.7, None),
    ]
    check(
        in_bounds, "double", [(*point, point in inside) for point in inside + outside]
    )


def test_validates_amounts_unrounded_and_fares_rounded(check):
    valid = ["0", "31.4", "10000"]
    invalid = ["-7", "10000.005", "-0.005", "NaN", "inf", "free", None]
    borderline = ["10000.004", "-0.004"]
    for rule, accepted in [(valid_amount, valid), (valid_fare, valid + borderline)]:
        cases = [(text, text in accepted) for text in valid + invalid + borderline]
        check(lambda text, rule=rule: rule(parse_number(text)), "string", cases)


def test_passenger_counts_are_truncated_toward_zero(check):
    cases = [
        (2.7, 2),
        (-2.7, -2),
        (2147483647.9, 2**31 - 1),
        (2.0**31, None),
        (math.nan, None),
        (math.inf, None),
    ]
    check(truncated_count, "double", cases)


def test_strict_and_lenient_timestamp_parsing(check):
    always_valid = {"2024-1-5 8:3:0": parse_timestamp("2024-01-05 08:03:00")}
    lenient_only = {
        "2024-01-05": parse_timestamp("2024-01-05"),
        " 2024-01-05 08:03:00 ": parse_timestamp("2024-01-05 08:03:00"),
        "2024-01-05T08:03:00.1234569": parse_timestamp("2024-01-05 08:03:00.123456"),
    }
    invalid = [
        "2024-02-30 00:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 08:03",
        "2024-01-05 08:03:00\n",
        "2024",
        "",
    ]
    inputs = [*always_valid, *lenient_only, *invalid]
    check(
        parse_time,
        "string",
        [(text, (always_valid | lenient_only).get(text)) for text in inputs],
    )
    check(
        lambda text: parse_time(text, strict=True),
        "string",
        [(text, always_valid.get(text)) for text in inputs],
    )


def test_local_time_follows_daylight_saving(check):
    cases = [
        (parse_timestamp("2024-03-10 06:59:59.9"), "2024-03-10 01:59:59"),
        (parse_timestamp("2024-03-10 07:00:00"), "2024-03-10 03:00:00"),
        (parse_timestamp("2024-03-10 02:30:00"), "2024-03-09 21:30:00"),
        (parse_timestamp("2024-11-03 05:30:00"), "2024-11-03 01:30:00"),
        (parse_timestamp("2024-11-03 06:30:00"), "2024-11-03 01:30:00"),
        (None, None),
    ]
    check(lambda ts: format_time(to_local(ts, NEW_YORK)), "timestamp_ntz", cases)


def test_to_utc_resolves_nonexistent_and_ambiguous_local_times(check):
    cases = [
        (parse_timestamp("2024-03-10 02:30"), parse_timestamp("2024-03-10 07:30")),
        (parse_timestamp("2024-11-03 01:30"), parse_timestamp("2024-11-03 05:30")),
    ]
    check(lambda ts: to_utc(ts, NEW_YORK), "timestamp_ntz", cases)


def test_time_helpers_support_full_timestamp_range(check):
    timestamps = [
        parse_timestamp("0001-01-01 00:00:00.5"),
        parse_timestamp("1969-12-31 23:59:59.5"),
        parse_timestamp("9999-12-31 23:59:59.999999"),
    ]
    check(
        lambda ts: from_instant(to_instant(ts)),
        "timestamp_ntz",
        [(ts, ts) for ts in timestamps],
    )
    check(
        whole_seconds,
        "timestamp_ntz",
        [(ts, ts.replace(microsecond=0)) for ts in timestamps],
    )
    check(
        landing_month,
        "timestamp_ntz",
        list(zip(timestamps, ["0001/01", "1969/12", "9999/12"], strict=True)),
    )


def test_packed_cells_sort_by_row_then_column(spark):
    cells = [(-3, 5), (-3, -5), (0, 0), (4075, -7400), (4075, -7399), (4076, -7430)]
    packed_df = create_local_df(spark, cells, "y int, x int").select(
        pack_cell(F.col("y"), F.col("x")).alias("cell")
    )
    assert packed_df.orderBy("cell").select(
        *unpack_cell(F.col("cell"))
    ).collect() == sorted(cells)
