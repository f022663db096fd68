"""Grid cells and distances.

Reports bin trips into a 0.01-degree grid. The city bounding box contains at most 61 x 61 = 3,721
cells, which bounds the size of every per-cell table regardless of trip count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.validity import TripEndpoint

CELLS_PER_DEGREE = 100
CELL_COLUMNS = ("cell_y", "cell_x")
ROUTE_COLUMNS = ("from_y", "from_x", "to_y", "to_x")

EARTH_RADIUS_MILES = 3958.8

# Scale factors for an equirectangular approximation at the city's latitude.
MILES_PER_DEGREE_LATITUDE = 69.1
MILES_PER_DEGREE_LONGITUDE = 52.4

_INT_OFFSET = 2**31
_SHORT_OFFSET = 2**15


def grid_index(degrees: Column, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Return the grid row or column index of a coordinate."""
    return F.floor(degrees * per_degree).try_cast("int")


def grid_cell(
    endpoint: TripEndpoint,
    names: tuple[str, str] = CELL_COLUMNS,
    per_degree: int = CELLS_PER_DEGREE,
) -> list[Column]:
    """Return the grid row and column of the trip's pickup or dropoff point."""
    return [
        grid_index(F.col(f"{endpoint}_latitude"), per_degree).alias(names[0]),
        grid_index(F.col(f"{endpoint}_longitude"), per_degree).alias(names[1]),
    ]


def route_cells() -> list[Column]:
    """Return the pickup and dropoff cells, aliased as `ROUTE_COLUMNS`."""
    return grid_cell("pickup", ROUTE_COLUMNS[:2]) + grid_cell(
        "dropoff", ROUTE_COLUMNS[2:]
    )


def pack_cell(y: Column, x: Column) -> Column:
    """Pack a cell into a 64-bit key that sorts by row, then column."""
    return F.shiftleft(y.cast("long"), 32) + (x.cast("long") + _INT_OFFSET)


def unpack_cell(packed: Column, names: tuple[str, str] = CELL_COLUMNS) -> list[Column]:
    """Unpack a `pack_cell` key into its grid row and column."""
    return [
        F.shiftright(packed, 32).cast("int").alias(names[0]),
        (packed.bitwiseAND(2**32 - 1) - _INT_OFFSET).cast("int").alias(names[1]),
    ]


def pack_route() -> Column:
    """Pack `route_cells` into a 64-bit key, 16 bits per index. Assumes geographically valid coordinates."""
    return sum(
        F.shiftleft(cell_index.cast("long") + _SHORT_OFFSET, 16 * i)
        for i, cell_index in enumerate(route_cells())
    )


def unpack_route(packed: Column) -> list[Column]:
    """Unpack a `pack_route` key into `ROUTE_COLUMNS`."""
    return [
        (F.shiftright(packed, 16 * i).bitwiseAND(2**16 - 1) - _SHORT_OFFSET)
        .cast("int")
        .alias(name)
        for i, name in enumerate(ROUTE_COLUMNS)
    ]


def straight_miles() -> Column:
    """Compute the great-circle distance in miles from pickup to dropoff using the haversine formula."""
    pickup_lat = F.col("pickup_latitude")
    dropoff_lat = F.col("dropoff_latitude")
    sin_half_dlat = F.sin(F.radians(dropoff_lat - pickup_lat) / 2)
    sin_half_dlon = F.sin(
        F.radians(F.col("dropoff_longitude") - F.col("pickup_longitude")) / 2
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(pickup_lat))
        * F.cos(F.radians(dropoff_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(haversine))
