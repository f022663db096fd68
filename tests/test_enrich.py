"""Tests for enrichment, staging and profiling on handwritten sample rows."""

import math

import pytest
from pyspark.sql import functions as F

from tests.samples import parse_timestamp, trip, create_trips_df
from tripmill.config import BoundingBox, TripRules
from tripmill.operators.clocks import local_times_to_utc
from tripmill.operators.enrich import enrich_trips
from tripmill.operators.mart import daily_revenue
from tripmill.operators.profile import nan_counts, null_counts, profile
from tripmill.operators.staging import stage_trips
from tripmill.schema import ENRICHED_SCHEMA, TRIP_COLUMNS, MissingColumnsError
from tripmill.sources.csv_lines import get_corrupt_records
from tripmill.toolkit.frames import create_local_df


def create_raw_trips_df(spark, **overrides: str):
    raw_df = create_trips_df(spark, [trip()]).select(
        *(F.col(name).cast("string") for name in TRIP_COLUMNS)
    )
    return raw_df.withColumns({name: F.lit(value) for name, value in overrides.items()})


def test_enrichment_produces_expected_schema_and_values(spark):
    input_trip = trip(
        "2024-01-15 08:30:00", trip_distance=2.675, fare_amount=-0.004, tip_amount=1.005
    )
    enriched_df = enrich_trips(create_trips_df(spark, [input_trip]))
    assert enriched_df.schema.simpleString() == ENRICHED_SCHEMA.simpleString()
    assert enriched_df.first().asDict() == {
        "trip_id": "trip_90128523",
        "pickup_time_utc": parse_timestamp("2024-01-15 08:30:00"),
        "pickup_time_local": "2024-01-15 03:30:00",
        "dropoff_time_utc": parse_timestamp("2024-01-15 08:45:00"),
        "dropoff_time_local": "2024-01-15 03:45:00",
        "trip_duration_minutes": 15.0,
        "pickup_latitude": 40.751,
        "pickup_longitude": -73.991,
        "dropoff_latitude": 40.771,
        "dropoff_longitude": -73.961,
        "passenger_count": 1,
        "trip_distance_miles": 2.68,
        "fare_amount": 0.0,
        "tip_amount": 1.01,
        "total_amount": 17.0,
        "pickup_hour": 8,
        "pickup_day_of_week": 2,
        "season": "Winter",
        "year": 2024,
        "month": 1,
        "date": "2024-01-15",
        "is_valid_coordinates": True,
        "is_valid_fare": True,
    }


def test_all_null_row_is_retained_and_flagged_invalid(spark):
    row = enrich_trips(
        create_trips_df(spark, [trip() | dict.fromkeys(TRIP_COLUMNS)]).coalesce(1)
    ).first()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "is_valid_coordinates": False,
        "is_valid_fare": False,
    }


def test_error_lists_all_missing_columns(spark):
    trips_df = (
        create_trips_df(spark, [trip()])
        .drop("tip_amount")
        .withColumnRenamed("fare_amount", "Fare_Amount")
    )
    with pytest.raises(MissingColumnsError, match="fare_amount, tip_amount"):
        enrich_trips(trips_df)


def test_string_and_typed_inputs_produce_same_result(spark):
    assert (
        enrich_trips(create_raw_trips_df(spark)).collect()
        == enrich_trips(create_trips_df(spark, [trip()])).collect()
    )


def test_alternate_timestamp_format_yields_date_but_null_duration(spark):
    row = enrich_trips(
        create_raw_trips_df(spark, pickup_datetime="2024-01-15T08:30:00")
    ).first()
    assert (row.date, row.trip_duration_minutes, row.season) == (
        "2024-01-15",
        None,
        None,
    )


def test_enrichment_applies_custom_trip_rules(spark):
    rules = TripRules(
        city=BoundingBox(48.7, 49.0, 2.2, 2.5),
        max_amount=10,
        source_zone="Europe/Paris",
        local_zone="Europe/Paris",
        id_digits=16,
    )
    row = enrich_trips(
        create_trips_df(spark, [trip("2024-07-01 01:00:00")]), rules
    ).first()
    assert (row.pickup_time_utc, row.pickup_time_local) == (
        parse_timestamp("2024-06-30 23:00"),
        "2024-07-01 01:00:00",
    )
    assert (
        row.date,
        len(row.trip_id),
        row.is_valid_coordinates,
        row.is_valid_fare,
    ) == ("2024-06-30", 21, False, False)


def test_detects_half_hour_dst_transitions(spark):
    pickups = [
        "2024-04-07 01:15",
        "2024-04-07 01:45",
        "2024-10-06 02:15",
        "2024-10-06 02:45",
    ]
    utc_df = local_times_to_utc(
        create_trips_df(spark, map(trip, pickups)), "Australia/Lord_Howe"
    )
    assert [row.pickup_kind for row in utc_df.collect()] == [
        "normal",
        "repeated",
        "skipped",
        "normal",
    ]


@pytest.mark.parametrize(
    ("text", "staged", "enriched"), [("2.5", 2, 2), ("3.5", 4, 3), ("2.7", 3, 2)]
)
def test_passenger_count_is_rounded_in_staging_and_truncated_in_enrichment(
    spark, text, staged, enriched
):
    raw_df = create_raw_trips_df(spark, passenger_count=text)
    assert (
        stage_trips(raw_df).first().passenger_count,
        enrich_trips(raw_df).first().passenger_count,
    ) == (staged, enriched)


def test_strict_staging_validates_unselected_columns(spark):
    assert (
        stage_trips(create_raw_trips_df(spark, tip_amount=" "), strict=True).count()
        == 1
    )
    with pytest.raises(Exception, match="unreadable tip_amount: lots"):
        stage_trips(create_raw_trips_df(spark, tip_amount="lots"), strict=True).select(
            "fare_amount"
        ).collect()


def test_daily_revenue_is_sorted_by_date_with_nulls_last(spark):
    rows = [
        trip(None),
        trip("2024-01-16", total_amount=None),
        trip(total_amount=-2.0, passenger_count=4),
        trip(),
    ]
    assert [
        tuple(row) for row in daily_revenue(create_trips_df(spark, rows)).collect()
    ] == [
        (parse_timestamp("2024-01-15").date(), 2, 15.0, 2.6, 2.5),
        (parse_timestamp("2024-01-16").date(), 1, None, 2.6, 1.0),
        (None, 1, 17.0, 2.6, 1.0),
    ]


def test_counts_nulls_and_nans_separately_for_any_schema(spark):
    rows = [(math.nan, math.nan, "NaN"), (None, 1.0, None), (math.inf, None, "")]
    df = create_local_df(spark, rows, "`a.b` double, narrow float, label string")
    assert null_counts(df).first().asDict() == {"a.b": 1, "narrow": 1, "label": 1}
    assert nan_counts(df).first().asDict() == {"a.b_nan": 1}
    assert nan_counts(df, types=["float"]).first().asDict() == {"narrow_nan": 1}
    assert nan_counts(df.select("label")).columns == []
    assert profile(df, ["label"]).collect() == [
        ("*", "rows", 3),
        ("*", "corrupt", 0),
        ("label", "nulls", 1),
    ]
    assert get_corrupt_records(df).isEmpty()
