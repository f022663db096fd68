"""Edge-case tests for the audits and summaries, using synthetic rows and hand-computed expected values."""

import hashlib
import math
from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.samples import HEADER, parse_timestamp, make_csv_line, trip, create_trips_df
from tripmill.analytics import queries as analytics
from tripmill.audits import queries as audits
from tripmill.operators import queries as operators
from tripmill.schema import TRIP_COLUMNS
from tripmill.tables import table_path
from tripmill.toolkit.frames import create_local_df

DAY = date(2024, 1, 15)
PICKUP_CELL = (4075, -7400)
DROPOFF_CELL = (4077, -7397)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    """Write the landing archive tables and return their directory.

    January has one replaced file and two current files, of which the higher ID arrived first.
    February has one file with a malformed header.
    """
    data_dir = str(tmp_path_factory.mktemp("archive"))
    reversed_header = ",".join(reversed(TRIP_COLUMNS))
    files = [
        (
            1,
            "2024/01",
            "a.csv",
            parse_timestamp("2024-01-01"),
            parse_timestamp("2024-01-03"),
            HEADER,
        ),
        (2, "2024/01", "a.csv", parse_timestamp("2024-01-03"), None, HEADER),
        (3, "2024/01", "b.csv", parse_timestamp("2024-01-02"), None, reversed_header),
        (
            4,
            "2024/02",
            "c.csv",
            parse_timestamp("2024-02-01"),
            None,
            'fare_amount,"a,b", tip_amount,pickup_datetime,x,x',
        ),
    ]
    bodies = {
        1: ["replaced"],
        2: [
            make_csv_line(tip_amount="nan", passenger_count=2.9),
            "  ",
            make_csv_line(fare_amount="$1"),
            *["junk"] * 21,
        ],
        3: [
            make_csv_line(
                header=reversed_header, total_amount="-Inf", passenger_count=3e9
            )
        ],
        4: [
            "+1,1,1,2024-02-01,1, ",
            " -7 ,2147483648,1e3,2024-2-1T1:2:3.5,2024-02-01,",
            "short",
        ],
    }
    lines = [
        (file_id, line_no, line)
        for file_id, body in bodies.items()
        for line_no, line in enumerate(body, start=2)
    ]
    timestamp_ddl = "landed_at timestamp_ntz, replaced_at timestamp_ntz"
    for table_name, rows, schema in [
        (
            "landing_files",
            files,
            f"file_id bigint, folder string, file_name string, {timestamp_ddl}, header string",
        ),
        ("landing_lines", lines, "file_id bigint, line_no bigint, line string"),
    ]:
        create_local_df(spark, rows, schema).write.parquet(
            table_path(data_dir, table_name)
        )
    return data_dir


@pytest.fixture
def over_trips(spark, tmp_path):
    def run_query(query, *trips: dict):
        create_trips_df(spark, trips).write.parquet(table_path(str(tmp_path), "trips"))
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def over_texts(spark, tmp_path):
    """Run a query on string-typed trips, each specified as column overrides on a valid default trip."""

    def run_query(query, *row_overrides: dict):
        rows = [
            [overrides.get(name, str(trip()[name])) for name in TRIP_COLUMNS]
            for overrides in row_overrides
        ]
        raw_df = create_local_df(
            spark, rows, ", ".join(f"{name} string" for name in TRIP_COLUMNS)
        )
        raw_df.write.parquet(table_path(str(tmp_path), "trip_texts"))
        return query(spark, str(tmp_path))

    return run_query


def test_quality_report_distinguishes_nulls_nans_and_infinities(spark, archive):
    january_df = audits.quality_report(spark, archive).filter("folder = '2024/01'")
    metrics = {(row.column_name, row.metric): row.value for row in january_df.collect()}
    expected = {(name, "nulls"): 21 for name in TRIP_COLUMNS} | {
        (name, "nans"): 0 for name in TRIP_COLUMNS[2:]
    }
    expected |= {
        ("fare_amount", "nulls"): 22,
        ("passenger_count", "nulls"): 22,
        ("tip_amount", "nans"): 1,
    }
    assert metrics == expected | {("*", "rows"): 24, ("*", "corrupt"): 22}


def test_column_names_must_match_exactly(spark, archive):
    missing_cols = ",".join(
        name for name in TRIP_COLUMNS if name not in ("fare_amount", "pickup_datetime")
    )
    expected = [(1, "", "", True, 1), (2, "", "", True, 23), (3, "", "", True, 1)]
    result_df = audits.check_required_columns(spark, archive).drop(
        "folder", "file_name"
    )
    assert_same_rows(
        result_df, [*expected, (4, missing_cols, "a,b, tip_amount,x,x", False, 3)]
    )


def test_schema_inference_picks_narrowest_compatible_type(spark, archive):
    expected = [
        (1, "fare_amount", "int", 2),
        (2, "a,b", "bigint", 2),
        (3, " tip_amount", "double", 2),
        (4, "pickup_datetime", "timestamp", 2),
        (5, "x", "string", 2),
        (6, "x", "string", 0),
    ]
    assert_same_rows(
        audits.infer_landing_schema(spark, archive)
        .filter("file_id = 4")
        .drop("file_id"),
        expected,
    )


def test_landing_preview_follows_arrival_order(spark, archive):
    first_lines = [(3, 2), (2, 2), (2, 4), (2, 5), (2, 6)]
    expected = [
        ("first", ordinal, *line_key)
        for ordinal, line_key in enumerate(first_lines, start=1)
    ]
    expected += [("corrupt", ordinal, 2, ordinal + 3) for ordinal in range(1, 21)]
    preview_df = audits.preview_landing(spark, archive).filter("folder = '2024/01'")
    assert_same_rows(
        preview_df.select("kind", "ordinal", "file_id", "line_no"), expected
    )


def test_cast_failures_are_counted_by_raw_value(over_texts):
    values = [None, " ", "NaN", "n/a", "N/A", "N/A ", "3e9"]
    report_df = over_texts(
        audits.staging_cast_failures,
        *({"fare_amount": v, "passenger_count": v} for v in values),
    )
    expected = {name: (0, 7, 0, 0, None, True) for name in TRIP_COLUMNS}
    expected |= {
        "fare_amount": (2, 2, 3, 3, "N/A", False),
        "passenger_count": (2, 0, 5, 5, "3e9", False),
    }
    assert_same_rows(report_df, [(name, *counts) for name, counts in expected.items()])


def test_reconciles_rounding_between_mart_and_processed(over_texts):
    pairs = [("1.005", "2.5"), ("2", "3.5"), ("Infinity", "NaN")]
    overrides = [
        {"total_amount": total, "passenger_count": passengers}
        for total, passengers in pairs
    ]
    null_row = dict.fromkeys(TRIP_COLUMNS)
    expected = [
        (DAY, 3, 3.005, 3.01, 6, 5, 1, 1),
        (None, 1, None, None, None, None, 0, 0),
    ]
    assert_same_rows(
        over_texts(audits.reconcile_mart_with_processed, *overrides, null_row), expected
    )


def test_timestamp_strings_are_hashed_verbatim_and_parsed_strictly(over_texts):
    pairs = [
        ("2024-3-1 0:0:0", "2024-03-01 00:00:06"),
        ("2024-03-01T00:00:00", ""),
        (None, "2024-02-30 00:00:00"),
    ]
    ids = [
        f"trip_{hashlib.md5('_'.join(pair).encode()).hexdigest()[:8]}"
        for pair in pairs[:2]
    ]
    expected = [
        (
            *pairs[0],
            ids[0],
            parse_timestamp("2024-03-01"),
            parse_timestamp("2024-03-01 00:00:06"),
            0.1,
            "Spring",
        ),
        (*pairs[1], ids[1], None, None, None, None),
        (*pairs[2], None, None, None, None, None),
    ]
    overrides = [dict(zip(TRIP_COLUMNS, pair)) for pair in pairs]
    assert_same_rows(over_texts(operators.text_time_rules, *overrides), expected)


def test_text_value_rules_flag_boundary_values(over_texts):
    flags_df = over_texts(
        operators.text_value_rules,
        {
            "fare_amount": "10000.004",
            "passenger_count": "-2.7",
            "pickup_latitude": " 41 ",
        },
        {"fare_amount": "-0.005", "passenger_count": "3e9", "dropoff_longitude": "NaN"},
        {"fare_amount": "1e4", "passenger_count": None, "pickup_latitude": None},
    )
    expected = [
        ("10000.004", "-2.7", True, True, True, False, True, -2),
        ("-0.005", "3e9", True, False, False, False, False, None),
        ("1e4", None, False, True, False, True, True, None),
    ]
    assert_same_rows(flags_df.drop("pickup_datetime"), expected)


def test_daily_validity_counts_each_rule_violation_once(over_trips):
    duration_cases = [
        trip(minutes=seconds / 60) for seconds in (0, 5, 6, 86_400, 86_401)
    ]
    other_cases = [
        trip(pickup_latitude=math.nan, fare_amount=None),
        trip(dropoff_longitude=0.0, fare_amount=-0.004),
    ]
    other_cases.append(trip(None))
    expected = [
        (DAY, 7, 1, 1, 1, 0, 1, 1, 1, 2, 2 / 7),
        (None, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(
        over_trips(audits.daily_validity, *duration_cases, *other_cases), expected
    )


def test_trip_distance_is_validated_against_haversine_distance(over_trips):
    stationary = [
        trip(dropoff_latitude=40.751, dropoff_longitude=-73.991, trip_distance=d)
        for d in (-0.2, 0, 1, 1.1)
    ]
    north_dropoff = {"dropoff_latitude": 40.851, "dropoff_longitude": -73.991}
    northbound = [
        trip(trip_distance=miles, **north_dropoff) for miles in (6.8, 6.9, math.inf)
    ]
    flagged_df = over_trips(audits.distance_check, *stationary, *northbound).select(
        "trip_distance", "straight_miles", "reason"
    )
    tenth_degree_miles = 3958.8 * math.radians(0.1)
    assert_same_rows(
        flagged_df,
        [
            (-0.2, 0.0, "too_short"),
            (1.1, 0.0, "too_long"),
            (6.8, tenth_degree_miles, "too_short"),
        ],
    )


def test_lateness_percentiles_exclude_future_pickups(over_trips):
    pickup = parse_timestamp("2024-01-15")
    delayed = [
        trip(pickup, landed_at=pickup + timedelta(seconds=delay))
        for delay in (-1, -0.5, 86_400, 86_401)
    ]
    report_df = over_trips(
        audits.landing_lateness,
        *delayed,
        trip("2023-12-31", folder="2024/01"),
        trip(None, folder="x"),
    )
    assert_same_rows(
        report_df,
        [
            ("2024/01", 5, 0, 1, 1, 1, 3_600, 86_401, 86_401),
            ("x", 1, 1, 0, 0, 0, *[None] * 3),
        ],
    )


def test_rollup_averages_over_trips_at_every_grain(over_trips):
    trips = [
        trip(minutes=10),
        trip(minutes=20),
        trip("2024-01-16", 60, total_amount=-4.0),
        trip(None),
    ]
    expected = [
        ("day", "2024-01-15", 2, 1, 34.0, 15.0),
        ("day", "2024-01-16", 1, 1, -4.0, 60.0),
        ("day", "2024-02-01", 1, 1, None, None),
        ("month", "2024-01", 3, 2, 30.0, 30.0),
        ("month", "2024-02", 1, 1, None, None),
        ("year", "2024", 4, 3, 30.0, 30.0),
        ("all", "all", 4, 3, 30.0, 30.0),
    ]
    trips.append(trip("2024-02-01", 0, total_amount=math.nan))
    assert_same_rows(over_trips(analytics.period_rollup, *trips), expected)


def test_null_season_and_passenger_count_are_distinct_from_subtotals(over_trips):
    zero_fare_trip = trip(None, passenger_count=None, fare_amount=0.0, tip_amount=0.0)
    winter_metrics = (2, 14.0, 1.0, 3 / 14)
    unknown_metrics = (1, 0.0, 0.0, None)
    expected = [
        *(
            (*group, *winter_metrics)
            for group in [("Winter", "1"), ("Winter", "all"), ("all", "1")]
        ),
        *(
            (*group, *unknown_metrics)
            for group in [
                ("unknown", "unknown"),
                ("unknown", "all"),
                ("all", "unknown"),
            ]
        ),
        ("all", "all", 3, 28 / 3, 2 / 3, 3 / 14),
    ]
    summary_df = over_trips(
        analytics.season_passenger_summary,
        trip(),
        trip("2023-12-01"),
        zero_fare_trip,
        trip(tip_amount=-1.0),
    )
    assert_same_rows(summary_df, expected)


def test_top_cells_break_ties_by_position_and_use_hourly_total_for_shares(over_trips):
    trips = [trip(pickup_latitude=40.505 + offset / 100) for offset in [*range(12), 11]]
    expected = [
        (8, 1, 4061, -7400, 2, 2 / 13, 34.0),
        *((8, 2 + n, 4050 + n, -7400, 1, 1 / 13, 17.0) for n in range(9)),
    ]
    assert_same_rows(
        over_trips(
            analytics.top_pickup_cells, *trips, trip(pickup_latitude=0.0), trip(None)
        ),
        expected,
    )


def test_net_flow_counts_pickups_and_dropoffs_independently(over_trips):
    incomplete_trips = [
        trip(minutes=40, pickup_latitude=None),
        trip("2024-05-05 23:00", dropoff_datetime=None),
    ]
    trips = [trip(), trip(minutes=40), *incomplete_trips]
    expected = [
        (*PICKUP_CELL, 8, 2, 0, -2, -2),
        (*PICKUP_CELL, 23, 1, 0, -1, -3),
        (*DROPOFF_CELL, 8, 0, 1, 1, 1),
        (*DROPOFF_CELL, 9, 0, 2, 2, 3),
    ]
    assert_same_rows(over_trips(analytics.cell_net_flow, *trips), expected)


def test_route_times_are_order_statistics_of_plausible_trips(over_trips):
    trips = [trip(minutes=minutes, fare_amount=minutes - 2.0) for minutes in range(11)]
    expected = [(*PICKUP_CELL, *DROPOFF_CELL, 10, 300, 540, 4.0)]
    assert_same_rows(over_trips(analytics.route_travel_times, *trips), expected)
