"""Route and graph analytics over the city's grid cells and the trips between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import (
    CELL_COLUMNS,
    ROUTE_COLUMNS,
    grid_cell,
    pack_cell,
    route_cells,
    unpack_cell,
)
from tripmill.functions.times import trip_seconds
from tripmill.functions.validity import (
    is_endpoint_in_city,
    valid_amount,
    valid_coordinates,
    is_valid_duration,
)
from tripmill.toolkit.graph import connected_components, page_rank, shortest_paths
from tripmill.toolkit.quantiles import nearest_rank, histogram_quantiles
from tripmill.toolkit.scratch import materialize

FINE_CELLS_PER_DEGREE = 500
# A fine-grid cell is dense if it has at least 1/N of all pickups, so there are at most N dense cells.
DENSITY_THRESHOLD_DIVISOR = 20_000
# The cell itself and four of its eight neighbours; adjacency is symmetric, which covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def route_travel_times(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Build the origin-destination matrix: trip count, exact median and p90 duration in seconds, and mean fare."""
    valid_fare = F.when(valid_amount(F.col("fare_amount"), rules), F.col("fare_amount"))
    duration_histogram = (
        trips.filter(
            valid_coordinates(rules) & is_valid_duration(trip_seconds(), rules)
        )
        .groupBy(*route_cells(), trip_seconds().alias("value"))
        .agg(
            F.count("*").alias("weight"),
            F.sum(valid_fare).alias("fares"),
            F.count(valid_fare).alias("priced"),
        )
    )
    quantile_positions = {
        "median_seconds": nearest_rank(1, 2),
        "p90_seconds": nearest_rank(9, 10),
    }
    return histogram_quantiles(
        duration_histogram,
        ROUTE_COLUMNS,
        quantile_positions,
        F.sum("weight").alias("trips"),
        F.try_divide(F.sum("fares"), F.sum("priced")).alias("avg_fare"),
    ).select(*ROUTE_COLUMNS, "trips", *quantile_positions, "avg_fare")


def fastest_travel_times(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the shortest-path travel time from the busiest pickup cell to every reachable cell.

    Edges are observed routes weighted by median duration. `legs` is the fewest hops among the fastest paths.
    """
    from_y, from_x, to_y, to_x = map(F.col, ROUTE_COLUMNS)
    edges = route_travel_times(trips, rules).select(
        pack_cell(from_y, from_x).alias("source"),
        pack_cell(to_y, to_x).alias("target"),
        F.col("median_seconds").alias("cost"),
        "trips",
    )
    edges = materialize(edges, "routes")
    pickup_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    busiest_cell = pickup_counts.orderBy(F.desc("trips"), "node").limit(1)
    return shortest_paths(edges, busiest_cell).select(
        *unpack_cell(F.col("node")),
        F.col("cost").alias("travel_seconds"),
        F.col("hops").alias("legs"),
    )


def cell_flow_rank(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Compute each cell's PageRank, weighted by trip count, to model the long-run distribution of taxis."""
    edges = (
        trips.filter(valid_coordinates(rules))
        .groupBy(
            pack_cell(*grid_cell("pickup")).alias("source"),
            pack_cell(*grid_cell("dropoff")).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    edges = materialize(edges, "flows")

    def compute_weighted_degree(node_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(F.col(node_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(edges)
        .join(compute_weighted_degree("source", "departures"), "node", "left")
        .join(compute_weighted_degree("target", "arrivals"), "node", "left")
        .fillna(0, ["departures", "arrivals"])
        .select(*unpack_cell(F.col("node")), "departures", "arrivals", "score")
    )


def hotspot_regions(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Assign each dense pickup cell on a fine grid to a region: a connected component of adjacent dense cells.

    Regions can have any shape and are identified by their minimum cell, ordered by row, then column.
    """
    cell_counts = (
        trips.filter(is_endpoint_in_city("pickup", rules))
        .groupBy(*grid_cell("pickup", per_degree=FINE_CELLS_PER_DEGREE))
        .agg(F.count("*").alias("trips"))
    )
    y, x = map(F.col, CELL_COLUMNS)
    is_dense = (
        F.col("trips") * DENSITY_THRESHOLD_DIVISOR
        >= cell_counts.agg(F.sum("trips")).scalar()
    )
    dense_cells = materialize(
        cell_counts.filter(is_dense).withColumn("node", pack_cell(y, x)), "dense-cells"
    )

    neighbours = F.array(*(pack_cell(y + dy, x + dx) for dy, dx in _NEIGHBOUR_OFFSETS))
    edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(neighbours).alias("target")
    ).join(dense_cells.select(F.col("node").alias("target")), "target")
    region_window = Window.partitionBy("component")
    return dense_cells.join(connected_components(edges), "node").select(
        *CELL_COLUMNS,
        "trips",
        *unpack_cell(F.col("component"), ("region_y", "region_x")),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("trips").over(region_window).alias("region_trips"),
    )
