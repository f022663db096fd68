"""Tests for model accuracy on held-out trips, data leakage and degenerate input."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.samples import parse_timestamp, column, trip, create_trips_df
from tripmill.functions import duckdb_sql as sql
from tripmill.functions.times import time_literal
from tripmill.models import queries
from tripmill.models.anomalies import trip_anomaly_scores
from tripmill.models.clusters import pickup_clusters
from tripmill.models.duration import duration_model, fit_duration_model, predict_minutes
from tripmill.models.forecast import demand_forecast
from tripmill.models.tips import tip_model
from tripmill.tables import read_trips

PLAUSIBLE_TRIPS_SQL = f"FROM trips WHERE {sql.BOTH_IN_BOX} AND {sql.DURATION_IS_VALID}"


def overwrite_column_from_date(trips, start_date: str, col_name: str, value):
    return trips.withColumn(
        col_name,
        F.when(F.col("pickup_datetime") >= time_literal(start_date), value).otherwise(
            F.col(col_name)
        ),
    )


def test_pickups_are_assigned_to_nearest_centroid(spark, data_dir):
    points = run_sql(
        data_dir,
        f"SELECT pickup_latitude, pickup_longitude FROM trips WHERE {sql.PICKUP_IN_BOX}",
    )
    clusters = sorted(collect_rows(queries.pickup_clusters(spark, data_dir)))
    assert len(clusters) == (12 if len(points) else 0)
    if clusters:
        centroids = sorted(cluster[1:3] for cluster in clusters)
        coords = np.array(collect_rows(points))
        sq_distances = (
            ((coords[:, None] - np.array(centroids)) * [69.1, 52.4]) ** 2
        ).sum(axis=2)
        cluster_sq_errors = [
            sq_distances[sq_distances.argmin(axis=1) == i, i] for i in range(12)
        ]
        assert_same_rows(
            clusters,
            [
                (i, *centroids[i], len(errors), float(errors.sum()))
                for i, errors in enumerate(cluster_sq_errors)
            ],
        )
        assert sq_distances.min(axis=1).sum() <= 0.08 * (coords * [69.1, 52.4]).var(
            axis=0
        ).sum() * len(coords)


@pytest.mark.parametrize("points", [1, 5, 30])
def test_cluster_count_is_capped_by_distinct_points(spark, points):
    nearby_trips = [trip(pickup_latitude=40.751 + i * 1e-7) for i in range(points)] * 7
    clusters = pickup_clusters(create_trips_df(spark, nearby_trips))
    assert len(column(clusters, "trips")) == min(points, 12)
    assert sum(column(clusters, "trips")) == 7 * points


def test_every_holdout_trip_has_a_positive_predicted_duration(spark, data_dir):
    scored = queries.duration_model(spark, data_dir)
    select_list = f"{', '.join(scored.columns[:5])}, {sql.TRIP_SECONDS} / 60"
    expected = run_sql(
        data_dir,
        f"SELECT {select_list} {PLAUSIBLE_TRIPS_SQL} AND pickup_datetime >= '2024-10-01'",
    )
    assert_same_rows(scored.drop("predicted_minutes"), collect_rows(expected))
    assert all(
        0 < minutes < math.inf for minutes in column(scored, "predicted_minutes")
    )


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_duration_model_halves_median_baseline_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ((median,),) = collect_rows(
        run_sql(
            data_dir,
            f"SELECT median({sql.TRIP_SECONDS} / 60) {PLAUSIBLE_TRIPS_SQL} AND pickup_datetime < '2024-10-01'",
        )
    )
    scored = queries.duration_model(spark, data_dir).select(
        "actual_minutes", "predicted_minutes"
    )
    actual, predicted = np.array(collect_rows(scored)).T
    assert np.median(abs(actual - predicted)) <= 0.5 * np.median(abs(actual - median))


def test_duration_model_has_no_target_leakage(spark, small_tables):
    trips = read_trips(spark, small_tables).filter(
        "dropoff_datetime - pickup_datetime < INTERVAL 3 HOURS"
    )
    trips = trips.filter("dropoff_datetime - pickup_datetime > INTERVAL 1 MINUTE")
    perturbed_trips = overwrite_column_from_date(
        trips,
        "2024-10-01",
        "dropoff_datetime",
        F.expr("dropoff_datetime + INTERVAL 1 HOUR"),
    )
    perturbed_trips = overwrite_column_from_date(
        perturbed_trips, "2024-10-01", "trip_distance", 50.0
    )
    assert_same_rows(
        duration_model(perturbed_trips).drop("actual_minutes"),
        duration_model(trips).drop("actual_minutes"),
    )


@pytest.mark.parametrize("history", [0, 1, 3])
def test_predictions_stay_in_range_with_little_or_no_training_data(spark, history):
    training_rows = [
        trip(f"2024-01-1{day} 0{day}:00", minutes=10 + day) for day in range(history)
    ]
    trips = create_trips_df(
        spark, [*training_rows, trip("2024-11-05 17:00", passenger_count=None)]
    )
    assert 5 < duration_model(trips).first().predicted_minutes < 25
    assert 0 < tip_model(trips).first().tip_probability < 1


def test_predictions_match_after_model_save_and_load(spark, tmp_path):
    trips = create_trips_df(
        spark,
        [
            trip(minutes=5 + step, dropoff_latitude=40.76 + step / 100)
            for step in range(20)
        ],
    )
    model = fit_duration_model(trips)
    model.save(f"{tmp_path}/model")
    assert_same_rows(
        predict_minutes(PipelineModel.load(f"{tmp_path}/model"), trips),
        predict_minutes(model, trips),
    )


def test_tip_model_works_in_a_session_with_observed_metrics(spark):
    trips = create_trips_df(
        spark, [trip(), trip(), trip(tip_amount=0.0), trip("2024-11-05")]
    )
    trips.observe(Observation(), F.count("*")).collect()
    (scored,) = tip_model(trips).collect()
    assert 0.5 < scored.tip_probability < 1


def test_every_holdout_trip_has_a_tip_probability(spark, data_dir):
    scored = queries.tip_model(spark, data_dir)
    valid_filter = f"{sql.BOTH_IN_BOX} AND {sql.in_amount_range('fare_amount')} AND {sql.in_amount_range('tip_amount')}"
    select_list = f"{', '.join(scored.columns[:4])}, tip_amount > 0"
    expected = run_sql(
        data_dir,
        f"SELECT {select_list} FROM trips WHERE {valid_filter} AND pickup_datetime >= '2024-10-01'",
    )
    assert_same_rows(scored.drop("tip_probability"), collect_rows(expected))
    assert all(
        0 <= probability <= 1 for probability in column(scored, "tip_probability")
    )


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_tip_model_meets_auc_and_calibration_thresholds(spark, request, tables):
    scored = queries.tip_model(spark, request.getfixturevalue(tables))
    tipped, untipped = (
        np.array(column(scored.filter(condition), "tip_probability"))
        for condition in ("tipped", "NOT tipped")
    )
    assert (np.sign(tipped[:, None] - untipped).mean() + 1) / 2 >= 0.65
    probabilities = np.concatenate([tipped, untipped])
    assert probabilities.mean() == pytest.approx(
        len(tipped) / len(probabilities), abs=0.08
    )


def test_tip_model_has_no_target_leakage(spark, small_tables):
    trips = read_trips(spark, small_tables).filter("tip_amount BETWEEN 0 AND 100")
    perturbed_trips = overwrite_column_from_date(
        overwrite_column_from_date(trips, "2024-10-01", "tip_amount", 0.0),
        "2024-10-01",
        "total_amount",
        0.0,
    )
    assert column(tip_model(perturbed_trips), "tip_probability") == pytest.approx(
        column(tip_model(trips), "tip_probability")
    )


def test_forecast_includes_actual_counts_and_seasonal_naive_baseline(spark, data_dir):
    hourly_sql = (
        "SELECT date_trunc('hour', pickup_datetime), count(*) FROM trips GROUP BY 1"
    )
    counts = dict(collect_rows(run_sql(data_dir, hourly_sql)))
    hours = [
        (
            parse_timestamp("2024-12-01") + timedelta(hours=n),
            parse_timestamp("2024-11-24") + timedelta(hours=n % 168),
        )
        for n in range(744)
    ]
    forecast = queries.demand_forecast(spark, data_dir)
    expected = [
        (hour, counts.get(hour, 0), counts.get(baseline_hour, 0))
        for hour, baseline_hour in hours
    ]
    assert_same_rows(forecast.drop("forecast_trips"), expected)
    assert all(
        0 <= trip_count < math.inf for trip_count in column(forecast, "forecast_trips")
    )


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, request, tables
):
    trips = read_trips(spark, request.getfixturevalue(tables))
    forecast = demand_forecast(trips)
    actual, naive, predicted = np.array(collect_rows(forecast.drop("hour_start"))).T
    assert np.mean((actual - predicted) ** 2) < np.mean((actual - naive) ** 2)
    history_only_forecast = demand_forecast(
        overwrite_column_from_date(trips, "2024-12-01", "pickup_datetime", None)
    )
    assert_same_rows(
        history_only_forecast.drop("actual_trips"), forecast.drop("actual_trips")
    )


def test_forecast_is_robust_to_spikes_and_outages(spark):
    daily_counts = {
        parse_timestamp("2024-11-30 08:00") - timedelta(days=offset): 4
        for offset in range(70)
    }
    daily_counts |= {
        parse_timestamp("2024-11-27 08:00"): 400,
        parse_timestamp("2024-11-25 08:00"): 0,
        parse_timestamp("2024-11-19 08:00"): 1,
    }
    history = [
        trip(hour)
        for hour, trip_count in daily_counts.items()
        for _ in range(trip_count)
    ]
    forecast = demand_forecast(create_trips_df(spark, history), zone="UTC")
    assert column(forecast, "forecast_trips") == pytest.approx(
        [0] * (744 - 31) + [4] * 31
    )


def test_forecast_uses_old_history_and_ignores_outlier_timestamps(spark):
    daily_counts = {
        parse_timestamp("2022-06-30 08:00") - timedelta(days=offset): 30
        for offset in range(70)
    }
    daily_counts |= {
        parse_timestamp("2024-11-20 03:00") - timedelta(days=offset): 1
        for offset in range(30)
    } | {parse_timestamp("1970-01-01"): 3_000}
    history = [
        trip(hour)
        for hour, trip_count in daily_counts.items()
        for _ in range(trip_count)
    ]
    forecast = demand_forecast(create_trips_df(spark, history), zone="UTC")
    assert column(forecast, "forecast_trips") == pytest.approx(
        [0] * (744 - 31) + [30] * 31
    )


def test_forecast_follows_local_time_across_dst_change(spark):
    dst_trips = [
        trip(parse_timestamp("2024-10-01 12:00") - timedelta(days=offset))
        for offset in range(70)
    ]
    nonzero_forecast = demand_forecast(create_trips_df(spark, dst_trips)).filter(
        "forecast_trips > 0"
    )
    assert [start.hour for start in column(nonzero_forecast, "hour_start")] == [13] * 31


def test_injected_anomalies_are_flagged_with_reasons(spark):
    rng = random.Random(2)

    def make_random_trip(miles: float, **overrides) -> dict:
        metered_miles = miles * rng.uniform(1.2, 1.4)
        minutes = 2 + metered_miles * rng.uniform(3, 5)
        fare = 3 + 2.5 * metered_miles + 0.4 * minutes
        tip = fare * rng.choice([0, 0.2])
        amounts = {"fare_amount": fare, "tip_amount": tip, "total_amount": fare + tip}
        dropoff_coords = {
            "dropoff_latitude": 40.751 + miles / 69.1,
            "dropoff_longitude": -73.991,
        }
        return trip(
            **{
                "minutes": minutes,
                "trip_distance": metered_miles,
                **amounts,
                **dropoff_coords,
                **overrides,
            }
        )

    anomalies = {
        "detour": make_random_trip(4, trip_distance=0.0),
        "pace": make_random_trip(4, minutes=0.2),
        "fare": make_random_trip(
            4, fare_amount=700.0, tip_amount=0.0, total_amount=700.0
        ),
        "extras": make_random_trip(4, total_amount=300.0),
        "party": make_random_trip(4, passenger_count=200),
    }
    normal_trips = [make_random_trip(rng.uniform(1, 8)) for _ in range(1500)] + [
        make_random_trip(4, trip_distance=None, tip_amount=math.nan)
    ]
    scored = trip_anomaly_scores(
        create_trips_df(
            spark,
            [*normal_trips, *anomalies.values(), make_random_trip(4, fare_amount=-5.0)],
        )
    )
    assert scored.count() == len(normal_trips) + len(anomalies)
    assert column(scored.filter("is_anomaly"), "reason") == sorted(anomalies)


def test_every_valid_trip_has_a_finite_anomaly_score(spark, data_dir):
    scores = column(queries.trip_anomaly_scores(spark, data_dir), "anomaly_score")
    assert [(len(scores),)] == collect_rows(
        run_sql(
            data_dir, f"SELECT count(*) {PLAUSIBLE_TRIPS_SQL} AND {sql.FARE_IS_VALID}"
        )
    )
    assert all(0 <= score < math.inf for score in scores)
