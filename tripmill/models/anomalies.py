"""Anomaly scoring for trips that pass every range check but have inconsistent values.

Each signal is a log ratio that is stable across similar trips, such as fare relative to distance and
duration. The model stores the median and spread of each signal per context. A context is a pair of
coarse bands, so the model has at most 625 entries per signal regardless of the number of trips.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import straight_miles
from tripmill.functions.numbers import finite_or_null
from tripmill.functions.times import to_local, trip_seconds
from tripmill.functions.validity import valid_coordinates, valid_fare, is_valid_duration
from tripmill.schema import TRIP_COLUMNS
from tripmill.toolkit.fence import with_columns_barrier
from tripmill.toolkit.quantiles import nearest_rank, histogram_quantiles

MIN_CONTEXT_TRIPS = 30
ANOMALY_SCORE = 6.0
BANDS = 25
CITY_BANDS = 12

# The 5th and 95th percentiles of a normal distribution lie this many standard deviations from the mean.
_NORMAL_Z_95 = 1.645

# Maps signal and context to the 5th, 50th and 95th percentiles. Context None holds the global baseline.
Baselines = dict[str, dict[int | None, tuple[float, float, float]]]


class Signal(NamedTuple):
    """An anomaly signal. `min_spread` prevents small deviations from being flagged in low-variance data."""

    value: Column
    context: Column
    min_spread: float = 0.05


def trip_anomaly_scores(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Fit baselines on the trips that pass the range checks, then score those trips."""
    in_range = valid_coordinates(rules) & valid_fare(F.col("fare_amount"), rules)
    valid_trips = trips.filter(
        in_range & is_valid_duration(trip_seconds(), rules)
    ).select(*TRIP_COLUMNS)
    return score_trips(valid_trips, fit_baselines(valid_trips, rules), rules)


def fit_baselines(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> Baselines:
    """Compute each signal's baseline globally and for each context with at least `MIN_CONTEXT_TRIPS` trips."""
    signals = _build_signals(rules)
    signal_structs = [
        F.struct(
            F.lit(signal_id).alias("signal"),
            signal.context.alias("context"),
            signal.value.alias("value"),
        )
        for signal_id, signal in enumerate(signals.values())
    ]
    # Signals are on a log scale, so a histogram with bin width 0.01 is both small and accurate to 1%.
    histogram = (
        _with_log_features(trips, rules)
        .select(F.inline(F.array(*signal_structs)))
        .filter(F.isnotnull("value"))
        .groupBy(
            "signal", "context", (F.rint(F.col("value") * 100) / 100).alias("value")
        )
        .agg(F.count("*").alias("weight"))
        .groupingSets(
            [["signal", "context", "value"], ["signal", "value"]],
            "signal",
            "context",
            "value",
        )
        .agg(F.sum("weight").alias("weight"))
    )
    positions = {
        "low": nearest_rank(1, 20),
        "median": nearest_rank(1, 2),
        "high": nearest_rank(19, 20),
    }
    quantiles = histogram_quantiles(
        histogram, ["signal", "context"], positions, F.sum("weight").alias("trips")
    )
    baseline_rows = quantiles.filter(
        (F.col("trips") >= MIN_CONTEXT_TRIPS) | F.isnull("context")
    ).collect()
    return {
        name: {
            row.context: (row.low, row.median, row.high)
            for row in baseline_rows
            if row.signal == signal_id
        }
        for signal_id, name in enumerate(signals)
    }


def score_trips(
    trips: DataFrame, baselines: Baselines, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Add `anomaly_score`, `reason` (the signal mainly responsible for the score) and `is_anomaly`.

    Each signal gets a robust z-score, scaled by the spread on the value's side of the median.
    The anomaly score is the Euclidean norm of these z-scores. A signal with null inputs contributes 0.

    Later signals depend on values that earlier ones check: a bad timestamp also makes the fare look wrong.
    The reason is therefore the first signal that is anomalous on its own, or else the one with the largest z-score.
    """
    signals = _build_signals(rules)
    features = _with_log_features(trips, rules)
    features = with_columns_barrier(
        features,
        {
            f"_{name}_norm": _lookup_baseline(baselines[name], signals[name])
            for name in signals
        },
    )
    deviations = {
        f"_{name}_deviation": _robust_z_score(signals[name], F.col(f"_{name}_norm"))
        for name in signals
    }
    score = F.sqrt(sum(F.col(name) * F.col(name) for name in deviations))
    reason_threshold = F.least(F.greatest(*deviations), F.lit(ANOMALY_SCORE))
    reason = F.coalesce(
        *(
            F.when(F.col(f"_{name}_deviation") >= reason_threshold, name)
            for name in signals
        )
    )
    return with_columns_barrier(features, deviations).select(
        *trips.columns,
        score.alias("anomaly_score"),
        reason.alias("reason"),
        (score >= ANOMALY_SCORE).alias("is_anomaly"),
    )


def _with_log_features(trips: DataFrame, rules: TripRules) -> DataFrame:
    """Add signed log1p features and the local pickup time of day in three-hour units."""
    quantities = {
        "_straight": straight_miles(),
        "_metered": F.col("trip_distance"),
        "_minutes": trip_seconds() / 60,
        "_fare": F.col("fare_amount"),
        "_paid": F.col("fare_amount") + F.col("tip_amount"),
        "_total": F.col("total_amount"),
        "_party": F.col("passenger_count").cast("double"),
    }
    features = {
        name: finite_or_null(F.signum(value) * F.log1p(F.abs(value)))
        for name, value in quantities.items()
    }
    features["_part_of_day"] = (
        F.hour(to_local(F.col("pickup_datetime"), rules.local_zone)) / 3
    )
    return with_columns_barrier(trips, features)


def _build_signals(rules: TripRules) -> dict[str, Signal]:
    def encode_context(first: Column, second: Column | None = None) -> Column:
        band = F.least(F.greatest(first, F.lit(0)), F.lit(BANDS - 1)).cast("int")
        return band if second is None else band + BANDS * encode_context(second)

    haversine, metered, minutes, fare, fare_with_tip, total, passengers, part_of_day = (
        map(
            F.col,
            (
                "_straight",
                "_metered",
                "_minutes",
                "_fare",
                "_paid",
                "_total",
                "_party",
                "_part_of_day",
            ),
        )
    )
    city = rules.city
    scaled_lat = (F.col("pickup_latitude") - city.south) / (city.north - city.south)
    scaled_lon = (F.col("pickup_longitude") - city.west) / (city.east - city.west)
    return {
        "detour": Signal(metered - haversine, encode_context(haversine * 3)),
        "pace": Signal(minutes - haversine, encode_context(haversine * 3, part_of_day)),
        "fare": Signal(
            fare - (metered + minutes) / 2, encode_context(metered * 3, minutes * 3)
        ),
        "tip": Signal(fare_with_tip - fare, encode_context(fare * 3)),
        "extras": Signal(total - fare_with_tip, encode_context(fare * 3)),
        "reach": Signal(
            haversine,
            encode_context(scaled_lat * CITY_BANDS, scaled_lon * CITY_BANDS),
            min_spread=0.5,
        ),
        "party": Signal(passengers, encode_context(part_of_day), min_spread=0.1),
    }


def _lookup_baseline(by_context: dict, signal: Signal) -> Column:
    """Look up the baseline for the row's context in a literal array, falling back to the global baseline."""
    lookup_table = [
        by_context.get(context, by_context.get(None))
        for context in range(BANDS * BANDS)
    ]
    return F.get(
        F.parse_json(F.lit(json.dumps(lookup_table))).cast("array<array<double>>"),
        signal.context,
    )


def _robust_z_score(signal: Signal, baseline: Column) -> Column:
    low, median, high = (F.get(baseline, index) for index in range(3))
    spread = F.when(signal.value > median, high - median).otherwise(median - low)
    return F.zeroifnull(
        F.abs(signal.value - median)
        / F.greatest(spread / _NORMAL_Z_95, F.lit(signal.min_spread))
    )
