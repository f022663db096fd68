"""K-means clustering of pickups to find candidate sites for cab stands. Distances are planar, in miles."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import (
    MILES_PER_DEGREE_LATITUDE,
    MILES_PER_DEGREE_LONGITUDE,
    grid_cell,
)
from tripmill.functions.validity import is_endpoint_in_city
from tripmill.toolkit.frames import create_local_df

INIT_ATTEMPTS = 16
INIT_STEPS = 25
# Convergence tolerance: stop once updating the centres would reduce the squared error by at most this fraction.
MIN_IMPROVEMENT = 0.001

_MILES_PER_DEGREE = np.array([MILES_PER_DEGREE_LATITUDE, MILES_PER_DEGREE_LONGITUDE])
_RESULT_SCHEMA = "cluster_id int, centre_latitude double, centre_longitude double, trips bigint, squared_miles double"

Point = tuple[float, float]


class Cluster(NamedTuple):
    """Summary of the pickups assigned to a centre. `farthest` is None if they all share one location."""

    centre: Point
    trips: int
    squared_miles: float
    mean: Point
    farthest: Point | None

    @property
    def gain(self) -> float:
        """The reduction in `squared_miles` from moving the centre to the mean."""
        return self.trips * float(
            np.sum((np.subtract(self.mean, self.centre) * _MILES_PER_DEGREE) ** 2)
        )


def pickup_clusters(
    trips: DataFrame, k: int = 12, seed: int = 7, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per cluster, south to north, with its centre, pickup count and sum of squared distances.

    Lloyd's algorithm runs over all pickups and, thanks to the initialisation, usually converges in one or two passes.
    Fewer than `k` clusters are returned only if there are fewer than `k` distinct points.
    """
    pickups = trips.filter(is_endpoint_in_city("pickup", rules))
    centres, clusters = _initialise_centres(pickups, k, np.random.default_rng(seed)), []
    while centres:
        clusters = _assign_clusters(pickups, sorted(centres))
        # Reseed missing or empty clusters at the farthest points of the clusters with the largest squared error.
        by_error_desc = sorted(clusters, key=lambda cluster: -cluster.squared_miles)
        new_centres = [
            cluster.farthest for cluster in by_error_desc if cluster.farthest
        ][: k - len(clusters)]
        gain = sum(cluster.gain for cluster in clusters)
        if not new_centres and gain <= MIN_IMPROVEMENT * sum(
            cluster.squared_miles for cluster in clusters
        ):
            break
        centres = [cluster.mean for cluster in clusters] + new_centres
    rows = [
        (index, *cluster.centre, cluster.trips, cluster.squared_miles)
        for index, cluster in enumerate(clusters)
    ]
    return create_local_df(trips.sparkSession, rows, _RESULT_SCHEMA)


def _assign_clusters(pickups: DataFrame, centres: list[Point]) -> list[Cluster]:
    """Assign pickups to their nearest centre (the first on ties) in one pass and return the non-empty clusters."""
    latitude = F.col("pickup_latitude")
    longitude = F.col("pickup_longitude")
    min_distance = F.col("nearest")
    squared_distances = [
        ((latitude - lat) * MILES_PER_DEGREE_LATITUDE) ** 2
        + ((longitude - lon) * MILES_PER_DEGREE_LONGITUDE) ** 2
        for lat, lon in centres
    ]
    centre_lat, centre_lon = (
        F.get(F.lit(list(axis)), "number") for axis in zip(*centres, strict=True)
    )
    # Average the offsets from the centre so that it converges exactly on a point shared by many pickups.
    mean = F.array(
        centre_lat + F.avg(latitude - centre_lat),
        centre_lon + F.avg(longitude - centre_lon),
    )
    has_spread = (F.min(latitude) < F.max(latitude)) | (
        F.min(longitude) < F.max(longitude)
    )
    farthest = F.when(
        has_spread,
        F.array(F.max_by(latitude, min_distance), F.max_by(longitude, min_distance)),
    )
    summaries = (
        pickups.withColumn("distances", F.array(*squared_distances))
        .withColumn("nearest", F.array_min("distances"))
        .withColumn(
            "number", F.array_position("distances", min_distance).cast("int") - 1
        )
        .groupBy("number")
        .agg(F.count("*"), F.sum(min_distance), mean, farthest)
    )
    return [
        Cluster(
            centres[index],
            trip_count,
            squared_miles,
            tuple(centroid),
            farthest_point and tuple(farthest_point),
        )
        for index, trip_count, squared_miles, centroid, farthest_point in sorted(
            summaries.collect()
        )
    ]


def _initialise_centres(
    pickups: DataFrame, k: int, rng: np.random.Generator
) -> list[Point]:
    """Return the centres from the best of several weighted k-means++ runs on the city's few thousand grid cells."""
    by_cell = pickups.groupBy(*grid_cell("pickup")).agg(
        F.avg("pickup_latitude"), F.avg("pickup_longitude"), F.count("*")
    )
    cells = np.array(sorted(by_cell.collect()))
    if not len(cells):
        return []
    coords_miles = cells[:, 2:4] * _MILES_PER_DEGREE
    weights = cells[:, 4]

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (coords_miles[:, :1] - centres[:, 0]) ** 2 + (
            coords_miles[:, 1:] - centres[:, 1]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(
                        coords_miles, p=sampling_weights / sampling_weights.sum()
                    ),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(INIT_STEPS):
            member_weights = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * weights
            )
            member_weights = member_weights[member_weights.any(axis=1)]
            centres = (
                member_weights
                @ coords_miles
                / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    candidates = [run_kmeans() for _ in range(INIT_ATTEMPTS)]
    best_centres = min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return [tuple(centre) for centre in (best_centres / _MILES_PER_DEGREE).tolist()]
