"""Tests for the audits and reports, using small datasets with hand-computed expected values."""

import hashlib
import math
from datetime import timedelta
from itertools import count

from tests.compare import assert_same_rows
from tests.samples import parse_timestamp, column, trip, create_trips_df
from tripmill.analytics.demand import hour_weekday_profile, peak_concurrent_trips
from tripmill.analytics.revenue import (
    local_day_revenue,
    monthly_trends,
    rolling_daily_revenue,
)
from tripmill.audits.completeness import coverage_gaps, daily_volume_anomalies
from tripmill.audits.duplicates import (
    match_refunds,
    find_duplicate_trips,
    trip_id_collisions,
)
from tripmill.audits.plausibility import fare_outliers, monthly_fare_drift


def parse_date(text: str):
    return parse_timestamp(text).date()


def create_trips_from_counts(spark, counts: dict[str, int]):
    return create_trips_df(
        spark,
        [
            trip(pickup)
            for pickup, trip_count in counts.items()
            for _ in range(trip_count)
        ],
    )


def find_trip_id_collision() -> list[dict]:
    pickup_by_hash = {}
    for offset in count():
        pickup = parse_timestamp("2024-06-01") + timedelta(seconds=offset)
        hash_prefix = hashlib.md5(
            f"{pickup}_{pickup + timedelta(minutes=15)}".encode()
        ).hexdigest()[:8]
        if pickup_by_hash.setdefault(hash_prefix, pickup) != pickup:
            return [trip(pickup_by_hash[hash_prefix]), trip(pickup)]


def test_trip_id_collisions_are_classified_by_cause(spark):
    same_second_trips = [trip("2024-01-02 10:00:00"), trip("2024-01-02 10:00:00.5")]
    rows = [
        trip(),
        trip(),
        *same_second_trips,
        *find_trip_id_collision(),
        trip("2024-01-03"),
        trip(None),
        trip(None),
    ]
    expected = [
        (2, 1, 1, 1, "repeat"),
        (2, 1, 2, 1, "same_times"),
        (2, 2, 2, 2, "hash"),
    ]
    assert_same_rows(
        trip_id_collisions(create_trips_df(spark, rows)).drop("trip_id"), expected
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # The hash skips nulls, so these two distinct rows collide.
    colliding_trips = [
        trip(fare_amount=None, tip_amount=5.0),
        trip(fare_amount=5.0, tip_amount=None),
    ]
    duplicate_trips = [
        trip(),
        trip(),
        trip(landed_at=parse_timestamp("2024-02-02"), folder="2024/02"),
    ]
    duplicates_df = find_duplicate_trips(
        create_trips_df(spark, colliding_trips + duplicate_trips)
    )
    assert duplicates_df.select(
        "copies", "deliveries", "folders", "excess_revenue"
    ).collect() == [(3, 2, 2, 34.0)]


def test_refunds_match_each_charge_at_most_once_in_arrival_order(spark):
    arrivals = [(-17.0, 1), (17.0, 2), (17.0, 3), (-17.0, 4), (-17.0, 5), (-17.001, 6)]
    rows = [
        trip(total_amount=total, landed_at=parse_timestamp(f"2024-02-0{day}"))
        for total, day in arrivals
    ]
    rows += [
        trip(None, total_amount=total, landed_at=parse_timestamp("2024-02-07"))
        for total in (17.0, -17.0)
    ]
    matches_df = match_refunds(create_trips_df(spark, rows)).selectExpr(
        "day(refund_landed_at)", "day(charge_landed_at)"
    )
    assert_same_rows(matches_df, [(1, 2), (4, 3), (5, None), (6, None), (7, None)])


def test_fare_equal_to_iqr_bound_is_not_an_outlier(spark):
    fares = [3.99, 4.0, *[10.0] * 4, *[12.0] * 4, 18.0, 18.01]
    outliers_df = fare_outliers(
        create_trips_df(spark, [trip(fare_amount=fare) for fare in fares])
    )
    assert_same_rows(
        outliers_df.select("fare_amount", "side"), [(3.99, "low"), (18.01, "high")]
    )


def test_fare_drift_compares_only_consecutive_months(spark):
    fares_by_month = {
        "2023-12": [1, 2, 2, 3],
        "2024-01": [2, 4],
        "2024-02": [2, 2, 4, 4],
        "2024-04": [9],
    }
    rows = [
        trip(f"{month}-10", fare_amount=fare)
        for month, fares in fares_by_month.items()
        for fare in fares
    ]
    expected = [(2024, 1, 2, 4, 3.0, 2.0, 0.5), (2024, 2, 4, 2, 3.0, 3.0, 0.0)]
    assert_same_rows(monthly_fare_drift(create_trips_df(spark, rows)), expected)


def test_coverage_gap_can_span_years(spark):
    counts = {
        "2021-12-31 23:59": 1,
        "2022-01-01 00:00": 2,
        "2024-01-01 05:30": 3,
        "2024-01-01 07:00": 1,
    }
    expected = [
        (
            parse_timestamp("2022-01-01 01:00"),
            parse_timestamp("2024-01-01 05:00"),
            730 * 24 + 4,
            729,
            2,
            3,
        ),
        (
            parse_timestamp("2024-01-01 06:00"),
            parse_timestamp("2024-01-01 07:00"),
            1,
            0,
            3,
            1,
        ),
    ]
    assert_same_rows(coverage_gaps(create_trips_from_counts(spark, counts)), expected)


def test_empty_day_is_reported_only_if_later_data_exists(spark):
    expected = [
        (parse_date("2024-01-01"), 4, 0.0, None, "no_baseline"),
        (parse_date("2024-01-08"), 4, 0.0, None, "no_baseline"),
        (parse_date("2024-01-15"), 4, 2.0, 2.0, "normal"),
        (parse_date("2024-01-22"), 0, 4.0, 0.0, "low"),
        (parse_date("2024-01-29"), 9, 4.0, 2.25, "high"),
    ]
    assert_same_rows(
        daily_volume_anomalies(
            create_trips_from_counts(spark, {str(row[0]): row[1] for row in expected})
        ),
        expected,
    )


def test_rolling_totals_span_months_but_ranks_reset_monthly(spark):
    counts = {"2024-01-31": 8, "2024-02-06": 1, "2024-02-27": 2, "2024-02-28": 2}
    rolling_df = rolling_daily_revenue(create_trips_from_counts(spark, counts))
    metrics_df = rolling_df.orderBy("pickup_day").select(
        "trips_7d", "trips_28d", "trips_rank_in_month"
    )
    assert metrics_df.collect() == [(8, 8, 1), (9, 9, 3), (2, 11, 1), (4, 5, 1)]


def test_monthly_trends_are_null_when_comparison_month_is_missing(spark):
    expected = [
        (2023, 1, 1, 17.0, None, None, None, None, 17.0),
        (2023, 12, 2, 34.0, None, None, None, None, 51.0),
        (2024, 1, 4, 68.0, 2.0, 2.0, 4.0, 4.0, 68.0),
    ]
    assert_same_rows(
        monthly_trends(
            create_trips_from_counts(
                spark, {"2023-01-05": 1, "2023-12-05": 2, "2024-01-05": 4}
            )
        ),
        expected,
    )


def test_local_day_length_accounts_for_dst(spark):
    daily_df = local_day_revenue(
        create_trips_from_counts(
            spark, {"2024-03-10 04:59": 1, "2024-03-10 05:00": 1, "2024-11-04 04:59": 1}
        )
    )
    expected = [
        (parse_date("2024-03-09"), 24, 1),
        (parse_date("2024-03-10"), 23, 0),
        (parse_date("2024-11-03"), 25, 1),
    ]
    assert_same_rows(
        daily_df.select("local_day", "hours_in_day", "shifted_trips"), expected
    )


def test_back_to_back_trips_are_not_concurrent(spark):
    rows = [
        trip("2024-01-01 23:00", 30),
        trip("2024-01-01 23:30", 40),
        trip("2024-01-01 23:50", 10),
    ]
    expected = [
        (parse_date("2024-01-01"), 2, parse_timestamp("2024-01-01 23:50"), 4200),
        (parse_date("2024-01-02"), 1, parse_timestamp("2024-01-02"), 600),
    ]
    assert_same_rows(peak_concurrent_trips(create_trips_df(spark, rows)), expected)


def test_profile_median_averages_middle_values_for_even_trip_count(spark):
    cases = [(10, 1.0), (20, 4.0), (15, math.nan), (0, 2.0)]
    profile_df = hour_weekday_profile(
        create_trips_df(
            spark, [trip(minutes=m, trip_distance=miles) for m, miles in cases]
        )
    )
    assert column(profile_df, "trips") == [0] * 167 + [4]
    assert profile_df.filter("trips > 0").collect() == [(2, 8, 4, 1.0, 2, 15.0, 9.0)]
